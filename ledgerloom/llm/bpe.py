"""Byte-pair encoding and decoding of whole texts, by forced boundaries.

Two neighbouring bytes that stand side by side in no vocabulary token can never
end up in one token.  The place between them is a certain cut: no merge crosses
it.  Words are therefore split at all such places, each fragment is encoded on
its own, and the ids are concatenated.  Fragments and words repeat, so a task
keeps the encodings it has already made.

The reader understands tokenizer files (JSON) of byte-level BPE models with a
word-end suffix, lower-casing and a split pattern.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import unicodedata
from operator import add

import numpy as np
import regex
from pyspark.sql import DataFrame

from ledgerloom.llm.texts import map_texts

# Encodings a task keeps before it starts anew; this bounds memory, not results.
KEPT_WORDS = 350_000


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """What encoding needs of a tokenizer file."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    pattern: str
    word_end: str

    @staticmethod
    def read(path: str) -> "Vocabulary":
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        split = content["pre_tokenizer"]["pretokenizers"][0]
        return Vocabulary(model["vocab"], [tuple(m) for m in model["merges"]],
                          {t["content"]: t["id"] for t in content["added_tokens"]},
                          split["pattern"]["Regex"], model["end_of_word_suffix"] or "")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Encoder:
    """Encodes texts, and decodes ids, with the encodings made so far at hand."""

    def __init__(self, vocabulary: Vocabulary, most_words: int = KEPT_WORDS):
        self.vocabulary, self.most_words = vocabulary, most_words
        self.rank = {pair: i for i, pair in enumerate(vocabulary.merges)}
        self.characters = dict(enumerate(byte_characters()))
        self.split = regex.compile(vocabulary.pattern)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        end = vocabulary.word_end
        bodies = (t.removesuffix(end) if end else t for t in vocabulary.ids if t not in vocabulary.special)
        self.joined = {body[i:i + 2] for body in bodies for i in range(len(body) - 1)}
        self.id_bytes = {t: i.to_bytes(4, "little") for t, i in vocabulary.ids.items()}
        self.strings = {i: t.encode() for t, i in [*vocabulary.ids.items(), *vocabulary.special.items()]}
        self.chunks: dict[bytes, bytes] = {}
        self.words: dict[str, bytes] = {}

    def fragments(self, word: str) -> list[str]:
        """The word cut between all characters that no token joins."""
        pairs = list(map(add, word, word[1:]))
        if self.joined.issuperset(pairs):
            return [word]
        cuts = [0, *(i for i, pair in enumerate(pairs, 1) if pair not in self.joined), len(word)]
        return [word[i:j] for i, j in zip(cuts, cuts[1:])]

    def merge(self, fragment: str, end: str) -> bytes:
        """Ids of a fragment: join the pair of lowest rank until none is left."""
        rank, never = self.rank.get, len(self.rank)
        tokens = list(fragment)
        tokens[-1] += end
        ranks = [rank(pair, never) for pair in zip(tokens, tokens[1:])]
        while ranks and (low := min(ranks)) < never:
            i = ranks.index(low)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((tokens[i], tokens[i + 1]), never)
            if i:
                ranks[i - 1] = rank((tokens[i - 1], tokens[i]), never)
        return b"".join([self.id_bytes.get(t, b"") for t in tokens])

    def word(self, word: str) -> bytes:
        """Ids of one word, as the split pattern finds it."""
        ids = self.words.get(word)
        if ids is None:
            shown = word if word.isascii() and word.isprintable() else "".join(map(self.characters.__getitem__, word.encode()))
            *heads, tail = self.fragments(shown)
            ids = b"".join([self.merge(h, "") for h in heads]) + self.merge(tail, self.vocabulary.word_end)
            self.words[word] = ids
        return ids

    def plain(self, part: str) -> bytes:
        """Ids of a text without special tokens and ASCII white space."""
        if part.isascii():
            part = part.lower()
            return self.word(part) if part.isalpha() else b"".join(map(self.word, self.split.findall(part)))
        # Lower case by single characters: a final sigma gets no form of its own.
        part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        return b"".join(map(self.word, self.split.findall(part)))

    def chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        special = self.vocabulary.special
        if not any(token in text for token in special):
            return self.plain(text)
        return b"".join([special[p].to_bytes(4, "little") if p in special else self.plain(p)
                         for p in self.special.split(text)])

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text, as little-endian 32-bit integers.

        White space separates words and is dropped, so the parts of a text
        between white space are encoded one by one.
        """
        if len(self.chunks) > self.most_words:
            self.chunks.clear()
        if len(self.words) > self.most_words:
            self.words.clear()
        known, parts = self.chunks, text.split()
        for part in parts:
            if part not in known:
                known[part] = self.chunk(part)
        return b"".join(map(known.__getitem__, parts))

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 text of encoded ids.  Vocabularies of this kind have no decoder
        of their own: the token strings stand with a space between them."""
        return b" ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256[, ids]) per document.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, and
    ``ids_sha256`` is its digest; ``decoded_sha256`` is that of the text decoded
    from them.  An empty or NULL text has no ids.  Repeated rows are encoded
    once each; columns other than doc_id and text are ignored.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * keep_ids

    def make():
        encoder = Encoder(vocabulary)

        def work(ids, texts):
            columns = [ids, [], [], []] + [[]] * keep_ids
            for text in texts:
                encoded = encoder.encode(text)
                columns[1].append(len(encoded) // 4)
                columns[2].append(hashlib.sha256(encoded).hexdigest())
                columns[3].append(hashlib.sha256(encoder.decode(encoded)).hexdigest())
                if keep_ids:
                    columns[4].append(encoded)
            return columns

        return work

    return map_texts(docs, schema, make)
