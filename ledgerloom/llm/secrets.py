"""Find credentials in texts: known forms, and strings too random to be prose.

Three kinds have a fixed form: ``assign`` (a password, secret, token or API key
given a value), ``access`` (a cloud access key id) and ``hex`` (a long run of
lower-case hexadecimal digits).  The fourth, ``entropy``, takes the long
unbroken strings of a text and slides a window over their runs of one character
class.  Character counts are updated as the window moves, so the Shannon
entropy of each position costs a constant amount of work.  Windows above the
threshold of their class are merged into spans.  Spans on an allow-list
(identifiers and checksums that are random but public) are suppressed.
"""

from __future__ import annotations

import hashlib
import re
from math import log2

from pyspark.sql import DataFrame

from ledgerloom.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Character classes: name, pattern of a run, window length, least entropy in bits a character.
# Of random letters and digits, 99.4% of tokens of 20 characters reach 3.6 bits, and more of longer ones.
CLASSES = (
    ("hex", r"[0-9A-Fa-f]+", 20, 3.2),
    ("base64", r"[A-Za-z0-9+/=]+", 20, 3.6),
    ("urlsafe", r"[A-Za-z0-9_-]+", 20, 3.6),
)
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"
# Words of two or more letters, and single letters and short numbers between separators: names,
# paths and page titles.  About 1 in 1,000 random tokens of 20 letters and digits looks like this.
WORDS = (r"[-_/+=]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+"
         r"|(?<![A-Za-z0-9])(?:[0-9]{1,4}+|[A-Za-z])(?![A-Za-z0-9]))[-_/+=]*+)+")
# No secrets, though they look random: UUIDs, labelled checksums, alphabets, documentation samples, words.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i:(sha|md|crc)-?[0-9]+[-_=].*)",
    r"(?i:.*abcdefghij.*)",
    r"(?i:.*example.*)",
    WORDS,
)


def random_spans(text: str, window: int, least: float) -> list[tuple[int, int]]:
    """Merged (start, end) of the windows whose entropy is at least ``least``."""
    if len(text) < window:
        return []
    plogp = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, spans, full = 0.0, [], log2(window)
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += plogp[c + 1] - plogp[c]
        if i >= window:
            old = text[i - window]
            c = counts[old]
            counts[old] = c - 1
            total += plogp[c - 1] - plogp[c]
        if i >= window - 1 and full - total / window >= least:
            start = i - window + 1
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def secret_finder(allowed: tuple[str, ...] = ALLOWED):
    """A function from a text to its (start, kind number, end) spans, sorted."""
    assign, candidate = re.compile(ASSIGN), re.compile(CANDIDATE)
    access, hexadecimal = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
    classes = [(re.compile(run), window, least) for _, run, window, least in CLASSES]
    allow = [re.compile(p) for p in allowed]

    def find(text: str) -> list[tuple[int, int, int]]:
        found = []
        low = text.lower()
        if any(word in low for word in ASSIGN_WORDS):
            found += [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        if max(map(len, text.split()), default=0) < 20:  # too short for the other kinds
            return found
        found += [(m.start(), 1, m.end()) for m in access.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in hexadecimal.finditer(text)]
        known = sorted((s, e) for s, _, e in found)
        more: set[tuple[int, int]] = set()
        for m in candidate.finditer(text):
            if any(p.fullmatch(m[0]) for p in allow):
                continue
            for run, window, least in classes:
                for r in run.finditer(m[0]):
                    more.update((m.start() + r.start() + s, m.start() + r.start() + e)
                                for s, e in random_spans(r[0], window, least))
        last, at = -1, 0
        for s, e in sorted(more, key=lambda x: (x[0], -x[1])):
            while at < len(known) and known[at][1] <= s:
                at += 1
            if s >= last and not (at < len(known) and known[at][0] < e):
                found.append((s, 3, e))
                last = e
        return sorted(found)

    return find


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans) per document.

    ``spans`` lists ``kind:start:end`` in code points, end exclusive, by start
    and then kind; an entropy span never overlaps one of a fixed form.
    ``base_sha256`` is the digest of the list without entropy spans.  An empty
    or NULL text has no spans.  Repeated rows are reported once each; columns
    other than doc_id and text are ignored.
    """

    def make():
        find = secret_finder(allowed)

        def work(ids, texts):
            rows = []
            for text in texts:
                spans = find(text.decode())
                names = [f"{KINDS[k]}:{s}:{e}" for s, k, e in spans]
                base = ",".join(n for n, (_, k, _) in zip(names, spans) if k < 3)
                rows.append((*(sum(k == i for _, k, _ in spans) for i in range(4)),
                             hashlib.sha256(base.encode()).hexdigest(), ",".join(names)))
            return [ids, *map(list, zip(*rows))]

        return work

    return map_texts(docs, "doc_id long, n_assign long, n_access long, n_hex long, n_entropy long, "
                           "base_sha256 string, spans string", make)
