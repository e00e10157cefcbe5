"""Groups of texts that are copies of each other but for small edits.

Order MinHash: the runs of five words of a text are labelled with their
occurrence number, and each of several random orders picks the five smallest.
These five runs, in the order in which the text has them, make one key.  Texts
agree on a key more often the fewer edits lie between them, and moved passages
count as edits.  Candidates are verified by aligning their sequences of
five-word runs: similarity is the number of aligned runs over the number of all
different ones.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.similar import similar_groups, with_aligned
from ledgerloom.llm.texts import as_symbols, map_texts, mixed, runs_of, word_hasher
from ledgerloom.scratch import Scratch

RUN_WORDS = 5
PICKED = 5
ORDERS = 16  # two texts of similarity 0.8 share no key once in 600 times


def order_sketcher(orders: int = ORDERS, picked: int = PICKED):
    """A function from the runs of a text to its keys, one for each random order."""
    factors = mixed(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)
    shifts = mixed(factors)

    def sketch(runs: np.ndarray) -> np.ndarray:
        by_hash = np.argsort(runs, kind="stable")
        ordered = runs[by_hash]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        occurrence = np.empty(len(runs), np.uint64)
        occurrence[by_hash] = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
        labelled = mixed(runs + occurrence * np.uint64(0x9E3779B97F4A7C15))
        keys = np.empty(orders, np.uint64)
        for i in range(orders):
            rank = labelled * factors[i] + shifts[i]
            low = np.argpartition(rank, picked)[:picked] if len(rank) > picked else np.arange(len(rank))
            key = shifts[i]
            for run in runs[np.sort(low)]:
                key = (key ^ run) * np.uint64(0xFF51AFD7ED558CCD)
                key ^= key >> np.uint64(32)
            keys[i] = key
        return keys

    return sketch


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, digest of the text, keys, one symbol for each run of words)."""

    def make():
        hasher, sketch = word_hasher(), order_sketcher()

        def work(ids, texts):
            words, counts = hasher(texts)
            rows = []
            with np.errstate(over="ignore"):
                for text, own in zip(texts, np.split(words, np.cumsum(counts)[:-1])):
                    runs = runs_of(own, min(RUN_WORDS, max(len(own), 1)))
                    rows.append((hashlib.blake2b(text, digest_size=16).digest(),
                                 sketch(runs).view(np.int64) if len(runs) else [], as_symbols(runs)))
            return [ids, *map(list, zip(*rows))]

        return work

    return map_texts(docs.where("doc_id is not null"),
                     "doc_id long, digest binary, keys array<long>, symbols string", make)


def near_duplicate_groups(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """(doc_id, group_id, kept) per document; group_id is the group's smallest doc_id.

    ``kept`` is true for that document.  A document without copies is a group
    of its own.  Texts with equal characters, empty and NULL texts among them,
    are copies.  Texts of fewer than five words are compared as a whole.
    Repeated rows of a document give one row; rows without doc_id none; columns
    other than doc_id and text are ignored.
    """

    def least(n, m):
        # With a runs aligned, n + m - a different ones exist.
        return least_similarity * (n + m) / (1 + least_similarity) - 1e-9

    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table(_sketches(docs))
        copies = scratch.table(sketches.groupBy("digest").agg(F.min("doc_id").alias("id")))
        originals = sketches.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
        groups = similar_groups(originals.select(F.col("doc_id").alias("id"), "keys", "symbols"), with_aligned(least))
        named = copies.join(groups, "id", "left").select("digest", F.coalesce("component", "id").alias("group_id"))
        return scratch.result(sketches.select("doc_id", "digest").join(named, "digest").groupBy("doc_id").agg(
            F.min("group_id").alias("group_id")).withColumn("kept", F.col("doc_id") == F.col("group_id")))


def drop_near_duplicates(docs: DataFrame, least_similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without those that
    :func:`near_duplicate_groups` does not keep."""
    copies = near_duplicate_groups(docs, least_similarity).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
