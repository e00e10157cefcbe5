"""Text columns in Arrow batches: reading them, and hashing their words.

A word is a maximal run of characters other than the six ASCII white-space
characters (``bytes.split`` without arguments splits UTF-8 text at exactly
those).  Word hashes are computed for a whole batch with numpy and depend only
on the word's bytes, so every worker agrees on them.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20


def map_texts(docs: DataFrame, schema: str, make: Callable[[], Callable[[list, list], list]],
              extra: str | None = None) -> DataFrame:
    """Apply a function to the ids and UTF-8 texts of every Arrow batch.

    ``make`` runs once in each task (to build tables and caches) and returns
    the function, which gives one list or array per column of ``schema``.
    A NULL text counts as empty.  The values of column ``extra`` are a third argument.
    """
    columns = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary"),
                          *([extra] if extra else []))
    arrow = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = pa.schema([(name, arrow[kind]) for name, kind in map(str.split, schema.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for columns in _pieces(batch):
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(work(*columns), fields)],
                    schema=fields)

    return columns.mapInArrow(run, schema)


def filter_texts(docs: DataFrame, make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the made function accepts.

    The function gets a list of UTF-8 texts (NULL counts as empty) and returns
    a truth value for each.
    """

    schema = docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for rows in _slices(batch):
                texts = [(t or "").encode() for t in rows.column("text").to_pylist()]
                yield rows.filter(pa.array(work(texts), pa.bool_()))

    return docs.mapInArrow(run, schema)


def _slices(batch: pa.RecordBatch, most_rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, batch.num_rows, most_rows):
        yield batch.slice(at, most_rows)


def _pieces(batch: pa.RecordBatch, most_bytes: int = 8 << 20) -> Iterator[list[list]]:
    """The columns of a batch as lists, in runs of a few megabytes of text."""
    sizes = np.diff(np.frombuffer(batch.column(1).buffers()[1], np.int32)[batch.column(1).offset:][:batch.num_rows + 1])
    piece = np.cumsum(sizes, dtype=np.int64) // most_bytes
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    for start, stop in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield [c.to_pylist() for c in batch.slice(start, stop - start).columns]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hasher(with_lengths: bool = False) -> Callable[[list], tuple[np.ndarray, ...]]:
    """A function from UTF-8 texts to (hash of every word, words per text[, bytes per word]).

    Each word is the value of a polynomial over random numbers that stand for
    its bytes, taken from running sums, so no word becomes a Python object.
    """
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    powers: dict[int, np.ndarray] = {}

    def power(of: int, n: int) -> np.ndarray:
        if of not in powers or len(powers[of]) < n:
            factors = np.full(max(n, BLOCK_BYTES + 64), of, np.uint64)
            factors[0] = 1
            powers[of] = np.multiply.accumulate(factors)
        return powers[of][:n]

    def block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, start offsets and lengths of the words in bytes that end with a space."""
        gap = space[data]
        edges = np.flatnonzero(np.diff(gap, prepend=True))
        if len(edges) % 2:
            edges = np.append(edges, len(data))
        start, end = edges[::2], edges[1::2]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * power(base, len(data)), out=total[1:])
        return mixed((total[end] - total[start]) * power(inverse, len(data) + 1)[start]), start, end - start

    def run(texts: list) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        bounds = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
        none = np.zeros(0, np.int64)
        found, at = [(none.astype(np.uint64), none, none)], 0
        while at < len(data):
            stop = min(at + BLOCK_BYTES, len(data))
            while stop < len(data) and not space[data[stop - 1]]:
                stop += 1
            hashes, starts, lengths = block(data[at:stop])
            found.append((hashes, starts + at, lengths))
            at = stop
        hashes, starts, lengths = map(np.concatenate, zip(*found))
        counts = np.diff(np.searchsorted(starts, bounds), prepend=0)
        return (hashes, counts, lengths) if with_lengths else (hashes, counts)

    return run


# Letters lower-cased and punctuation blanked, in ASCII; other characters stay.
PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                        (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def runs_of(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every run of ``k`` consecutive words; empty if there are fewer."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(k):
        total = total * np.uint64(0x9FB21C651E98DF25) + hashes[j:j + n]
    return mixed(total)


def as_symbols(hashes: np.ndarray) -> str:
    """One character for each hash, so that string functions compare sequences.

    The 41,000 characters from U+3400 on are all assigned and none is special.
    Two different hashes look alike once in 41,000 times.
    """
    return (hashes % np.uint64(41_000) + np.uint64(0x3400)).astype("<u2").tobytes().decode("utf-16-le")
