"""Remove passages that an earlier document already has, by suffix automata.

A suffix automaton of reference text tells, for each word of a streamed text,
how long the longest passage ending there is that the reference also has.
Stretches above a threshold are repeated passages.  Here every document is
reference for all later ones, so the reference is as large as the corpus and
cannot be sent to every worker.  It is cut into shards that fit together:

* In each window of as many words as the threshold, the run of five words with
  the smallest hash is the anchor.  Equal windows have equal anchors.
* Only anchors that occur in two documents matter.  The text around them (all
  windows with that anchor) forms segments; equal segments are one.
* Segments with one anchor are a shard.  Its automaton takes them up in the
  order of their documents, after each has been streamed against the earlier
  ones.
* A common phrase can be the anchor of any number of different segments.  Such
  crowded anchors have several shards, and the hash of a whole window says to
  which one it belongs, so equal windows still meet.

So each window meets every earlier window that could equal it, and no other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.texts import map_texts, mixed, runs_of, word_hasher
from ledgerloom.scratch import Scratch

WINDOW = 13
ANCHOR_WORDS = 5
SHARD_SEGMENTS = 1_000  # an anchor with more different segments than this has several shards


class SuffixAutomaton:
    """Accepts every passage of the sequences added to it."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` + word alone, cut out of a state for longer passages."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
                continue
            new, state = len(self.next), last
            self.next.append({})
            self.length.append(self.length[last] + 1)
            self.link.append(0)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, word, self.next[state][word])
            last = new

    def spans(self, words: list[int], least: int) -> list[tuple[int, int]]:
        """Maximal (start, end) covered by passages of ``least`` words or more that the automaton has."""
        state, matched, found = 0, 0, []
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            if matched >= least:
                if found and end - matched <= found[-1][1]:
                    found[-1] = (found[-1][0], end)
                else:
                    found.append((end - matched, end))
        return found


def anchored(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and end of each segment: a run of windows with one anchor."""
    if len(words) < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    size = min(ANCHOR_WORDS, window)
    runs = runs_of(words, size)
    n = len(words) - window + 1
    low, at = runs[:n].copy(), np.arange(n)
    for shift in range(1, window - size + 1):
        other = runs[shift:n + shift]
        less = other < low
        low[less] = other[less]
        at[less] = np.flatnonzero(less) + shift
    first = np.flatnonzero(np.diff(at, prepend=-1))
    return low[first], first, np.append(first[1:], n) + window - 1


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    def make():
        hasher = word_hasher()

        def work(ids, texts):
            words, counts = hasher(texts)
            return [ids, [np.unique(anchored(own, window)[0]).view(np.int64)
                          for own in np.split(words, np.cumsum(counts)[:-1])]]

        return work

    return map_texts(docs, "doc_id long, anchors array<long>", make)


def _segments(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, size, anchor, segment, words) for the ``wanted`` anchors of each document."""

    def make():
        hasher = word_hasher()

        def work(ids, texts, wanted):
            words, counts = hasher(texts)
            columns: list[list] = [[], [], [], [], [], []]
            for doc, own, some in zip(ids, np.split(words, np.cumsum(counts)[:-1]), wanted):
                anchors, starts, ends = anchored(own, window)
                chosen = np.flatnonzero(np.isin(anchors.view(np.int64), np.array(some, np.int64)))
                for anchor, start, end in zip(anchors[chosen].view(np.int64).tolist(), starts[chosen].tolist(),
                                              ends[chosen].tolist()):
                    content = own[start:end].astype(np.uint32).tobytes()
                    for column, value in zip(columns, (doc, start, end - start, anchor,
                                                       hashlib.blake2b(content, digest_size=12).digest(), content)):
                        column.append(value)
            return columns

        return work

    return map_texts(docs, "doc_id long, start long, size long, anchor long, segment binary, words binary",
                     make, "wanted")


def _dealt_out(crowded: DataFrame, window: int) -> DataFrame:
    """The segments of crowded anchors, cut into runs of windows that belong to the same one of ``shards``.

    (doc_id, segment, start, size, anchor, part, words): the first document
    with the segment, the place of the part in it, and the part's shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], [], []]
            for doc, name, anchor, shards, content in zip(*(batch.column(i).to_pylist() for i in range(5))):
                words = np.frombuffer(content, np.uint32)
                shard = runs_of(words.astype(np.uint64), window) % np.uint64(shards)
                starts = np.flatnonzero(np.diff(shard.astype(np.int64), prepend=-1))
                ends = np.append(starts[1:], len(shard)) + window - 1
                keys = mixed(shard[starts] + np.uint64(anchor % 2 ** 64)).view(np.int64)
                for start, end, key in zip(starts.tolist(), ends.tolist(), keys.tolist()):
                    part = words[start:end].tobytes()
                    for column, value in zip(columns, (doc, name, start, end - start, key,
                                                       hashlib.blake2b(part, digest_size=12).digest(), part)):
                        column.append(value)
            kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "segment", "start", "size", "anchor", "part", "words"])

    return crowded.select("first", "segment", "anchor", "shards", "words").mapInArrow(
        run, "doc_id long, segment binary, start long, size long, anchor long, part binary, words binary")


def _different(segments: DataFrame, name: str) -> DataFrame:
    """(name, first, anchor, words): each segment once, with the first document that has it."""
    return segments.groupBy(name).agg(
        F.min("doc_id").alias("first"), F.min("anchor").alias("anchor"), F.first("words").alias("words"))


def _repeated(segments: DataFrame) -> DataFrame:
    """(doc_id, segment, start, end) of what earlier documents have of each segment.

    ``segments`` has (doc_id, segment, start, size, first, spans): the first
    document with the same words, and what still earlier ones have of them.
    """
    later = segments.where("doc_id > first").select("doc_id", "segment", "start", (F.col("start") + F.col("size")).alias("end"))
    pairs = F.expr("transform(sequence(0, size(spans) - 2, 2), i -> struct(spans[i] as a, spans[i + 1] as b))")
    own = segments.where("doc_id = first and spans is not null").select("doc_id", "segment", "start", F.explode(pairs).alias("s"))
    return later.union(own.select("doc_id", "segment", (F.col("start") + F.col("s.a")).alias("start"),
                                  (F.col("start") + F.col("s.b")).alias("end")))


def _repeated_in_shards(segments: DataFrame, window: int) -> DataFrame:
    """(segment, spans) of the different segments, which are sorted by anchor and first document.

    ``spans`` holds start and end, in turn, of what earlier documents have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, document, automaton, waiting = None, None, None, []
        for batch in batches:
            names, found = [], []
            for a, doc, name, content in zip(*(batch.column(i).to_pylist() for i in range(4))):
                words = np.frombuffer(content, np.uint32).tolist()
                if a != anchor:
                    anchor, document, automaton, waiting = a, doc, None, []
                elif doc != document:
                    automaton = automaton or SuffixAutomaton()
                    for earlier in waiting:
                        automaton.add(earlier)
                    document, waiting = doc, []
                if automaton is not None:
                    spans = automaton.spans(words, window)
                    if spans:
                        names.append(name)
                        found.append([x for span in spans for x in span])
                waiting.append(words)
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                                             names=["segment", "spans"])

    return segments.select("anchor", "first", "segment", "words").mapInArrow(run, "segment binary, spans array<long>")


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, end) of stretches, in words, that a document with a smaller doc_id has.

    The stretches may overlap; their union is exactly what windows of
    ``window`` words cover that also start in an earlier document.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    with Scratch(docs.sparkSession) as scratch:
        anchors = scratch.table(_anchors(docs, window)).select("doc_id", F.explode("anchors").alias("anchor"))
        repeated = scratch.table(anchors.groupBy("anchor").agg(
            F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("anchor"))
        wanted = scratch.table(anchors.join(repeated, "anchor").groupBy("doc_id").agg(
            F.collect_set("anchor").alias("wanted")))
        scratch.drop_last(1)
        segments = scratch.table(_segments(docs.join(wanted, "doc_id"), window))
        scratch.drop_last(1)
        different = scratch.table(_different(segments, "segment"))
        crowded = scratch.table(different.groupBy("anchor").count().where(F.col("count") > SHARD_SEGMENTS).select(
            "anchor", F.ceil(F.col("count") * max(window - ANCHOR_WORDS + 1, 1) / SHARD_SEGMENTS).alias("shards")))
        parts = scratch.table(_dealt_out(different.join(crowded, "anchor"), window))
        different_parts = scratch.table(_different(parts, "part"))
        columns = ["anchor", "first", "segment", "words"]
        shards = different.join(crowded, "anchor", "left_anti").select(*columns).union(
            different_parts.withColumnRenamed("part", "segment").select(*columns))
        spans = scratch.table(_repeated_in_shards(
            shards.repartition("anchor").sortWithinPartitions("anchor", "first"), window))
        held = parts.select("doc_id", "segment", "start", "size", "part").join(
            different_parts.select("part", "first"), "part").join(spans.withColumnRenamed("segment", "part"), "part", "left")
        joined = _repeated(held).groupBy("segment").agg(F.flatten(F.collect_set(F.array("start", "end"))).alias("spans"))
        known = scratch.table(different.select("segment", "first").join(spans.union(joined), "segment", "left"))
        return scratch.result(_repeated(segments.select("doc_id", "segment", "start", "size").join(known, "segment")).select(
            "doc_id", "start", "end"))


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) per document; ``kept`` is the remaining words with single spaces.

    Words are taken as they are, so passages are equal only to the letter.
    Texts shorter than the window, empty and NULL texts lose nothing.  Repeated
    rows of a document do not count as earlier ones and are reported once each;
    rows without doc_id are left out, and columns other than doc_id and text
    ignored.
    """
    cuts = repeated_passages(docs, window).groupBy("doc_id").agg(
        F.flatten(F.collect_set(F.array("start", "end"))).alias("cuts"))

    def make():
        def work(ids, texts, cuts):
            columns: list[list] = [ids, [], [], []]
            for text, own in zip(texts, cuts):
                words = text.split()
                if own:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, own[::2], 1)
                    np.add.at(depth, own[1::2], -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                else:
                    kept = words
                for column, value in zip(columns[1:], (len(words), len(words) - len(kept), b" ".join(kept))):
                    column.append(value)
            return columns

        return work

    joined = docs.select("doc_id", "text").where("doc_id is not null").join(cuts, "doc_id", "left")
    return map_texts(joined, "doc_id long, n_words long, n_removed long, kept binary", make, "cuts")
