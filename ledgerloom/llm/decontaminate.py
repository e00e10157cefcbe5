"""Find passages of test items in training texts, also edited ones.

Test items and texts are compared as lower-case words without punctuation.
Runs of four words that few test items share are the seeds.  Where at least two
seeds of one item fall into a stretch of text about as long as the item, a
Smith-Waterman alignment scores the stretch against the item.  The score is 1
for a verbatim copy and falls with each changed, missing or added word.

Test items are the query set: they go to the workers in blocks of bounded size,
and every block meets every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.llm.texts import PLAIN, filter_texts, map_texts, runs_of, word_hasher

SEED_WORDS = 4
LEAST_SCORE = 0.6
CHANGED, GAP = 0.5, 0.5  # costs; a word in common counts 1
BLOCK_ITEMS = 20_000


def alignment_score(text: np.ndarray, item: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's words."""
    slope = GAP * np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1), 0.0
    for word in item:
        new = np.maximum(row - GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 1.0, -CHANGED))
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, float(row.max()))
    return best / len(item)


def item_matcher(items: list[tuple[int, bytes]], least_score: float = LEAST_SCORE) -> Callable[[list], Iterator]:
    """A function from texts to (text number, item id, score) of the items found in them.

    Of equal seeds, those in the fewest items are the rarest; an item keeps the
    rarer half of its seeds, and all that no other item has.
    """
    hasher = word_hasher()
    words, counts = hasher([text.translate(PLAIN) for _, text in items])
    sequences = np.split(words, np.cumsum(counts)[:-1]) if items else []
    seeds = [runs_of(s, SEED_WORDS) for s in sequences]
    every = np.concatenate([np.unique(s) for s in seeds]) if seeds else np.zeros(0, np.uint64)
    distinct, holders = np.unique(every, return_counts=True)
    rows = []
    for i, own in enumerate(seeds):
        if len(own):
            shared = holders[np.searchsorted(distinct, own)]
            rare = np.flatnonzero(shared <= max(1, np.median(shared)))
            rows += [(own[at], i, at) for at in rare]
    rows.sort(key=lambda r: r[0])
    keys = np.array([r[0] for r in rows], np.uint64)
    owner, offset = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))
    maybe = np.zeros(1 << 22, bool)  # most runs of a text are ruled out by one look-up
    maybe[(keys & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def run(texts: list) -> Iterator[tuple[int, int, float]]:
        text_words, sizes = hasher([text.translate(PLAIN) for text in texts])
        runs = runs_of(text_words, SEED_WORDS)
        hits = np.flatnonzero(maybe[(runs & np.uint64((1 << 22) - 1)).astype(np.int64)])
        first, last = (np.searchsorted(keys, runs[hits], side) for side in ("left", "right"))
        found, hits, first = last > first, hits[last > first], first
        count = (last - first)[found]
        at = np.repeat(hits, count)
        row = np.repeat(first[found], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        ends = np.cumsum(sizes)
        text = np.searchsorted(ends, at, "right")
        inside = text == np.searchsorted(ends, at + SEED_WORDS - 1, "right")
        order = np.lexsort((at[inside], owner[row[inside]], text[inside]))
        at, row, text = at[inside][order], row[inside][order], text[inside][order]
        item = owner[row]
        groups = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        for start, stop in zip(groups, np.append(groups[1:], len(at))):
            sequence = sequences[item[start]]
            reach = len(sequence) + len(sequence) // 4 + SEED_WORDS
            low, high = (ends[text[start]] - sizes[text[start]], ends[text[start]])
            begin = at[start:stop] - offset[row[start:stop]]
            best, done = 0.0, low
            for k in range(stop - start):
                near = k + 1 < stop - start and at[start + k + 1] - at[start + k] <= reach
                if at[start + k] < done or not (near or len(sequence) < 2 * SEED_WORDS):
                    continue
                done = min(high, begin[k] + reach + SEED_WORDS)
                stretch = text_words[max(low, begin[k] - len(sequence) // 4 - SEED_WORDS):done]
                best = max(best, alignment_score(stretch, sequence))
                if best >= 1:
                    break
            if best >= least_score:
                yield int(text[start]), items[item[start]][0], best

    return run


def _blocks(benchmark: DataFrame, size: int = BLOCK_ITEMS) -> Iterator[list[tuple[int, bytes]]]:
    block = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"].encode()))
        if len(block) == size:
            yield block
            block = []
    yield block


def find_test_items(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score) for every text that holds an item, verbatim or edited.

    ``benchmark`` has (item_id, text).  Items with fewer than four words, NULL
    items and NULL or empty texts match nothing.  Items with equal texts are
    each reported, and so are repeated rows of ``docs``; its other columns are
    ignored.
    """

    def found(items: list[tuple[int, bytes]]) -> DataFrame:
        def make():
            match = item_matcher(items, least_score)

            def work(ids, texts):
                rows = [(ids[text], item, score) for text, item, score in match(texts)]
                return [list(c) for c in zip(*rows)] if rows else [[], [], []]

            return work

        return map_texts(docs, "doc_id long, item_id long, score double", make)

    return reduce(DataFrame.union, map(found, _blocks(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no test item."""

    def without(rest: DataFrame, items: list[tuple[int, bytes]]) -> DataFrame:
        def make():
            match = item_matcher(items, least_score)

            def work(texts):
                held = {text for text, _, _ in match(texts)}
                return [i not in held for i in range(len(texts))]

            return work

        return filter_texts(rest, make)

    return reduce(without, _blocks(benchmark), docs)
