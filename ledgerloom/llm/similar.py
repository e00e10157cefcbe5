"""Groups of similar sequences, from shared keys.

Items that share a key are candidates.  First a key's holders are compared with
two of them: the one whose keys are the most widely shared, which is the
original where a group consists of its edited copies, and the one whose keys
are the least shared.  Accepted pairs are joined into connected groups.  Then
the other holders of a key are compared with each other, but only those that
are still in different groups.  So every two similar items that share a key end
up in one group, and a large group costs no more comparisons than it has items.
"""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.scratch import Scratch

BLOCK_ITEMS = 128  # a task compares two blocks of about this many items


def _ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def shared_keys(items: DataFrame, scratch: Scratch) -> DataFrame:
    """(key, id, most, least): the holders of each shared key, and the two that
    all others are compared with; ``items`` has (id, keys)."""
    # Dealt out by key once: finding repeated rows and counting holders needs no further shuffle.
    keys = items.select("id", F.explode("keys").alias("key")).repartition("key").distinct()
    held = scratch.table(keys.withColumn("holders", F.count("*").over(Window.partitionBy("key"))).where("holders > 1"))
    fame = held.groupBy("id").agg(F.sum("holders").alias("fame"))
    held = scratch.table(held.join(fame, "id").select("key", F.struct("fame", "id").alias("who")))
    ends = held.groupBy("key").agg(F.max("who").alias("most"), F.min("who").alias("least"))
    return scratch.table(held.join(ends, "key").select("key", "who.id", F.col("most.id").alias("most"),
                                                       F.col("least.id").alias("least")))


def first_pairs(held: DataFrame) -> DataFrame:
    """Distinct (a, b), a below b: each holder of a key with the two chosen ones."""
    both = held.select("id", F.explode(F.array("most", "least")).alias("other"))
    return _ordered(both.where("id != other"), "id", "other")


def remaining_links(held: DataFrame, groups: DataFrame, texts: DataFrame, linked: Callable[[str, str], bool],
                    scratch: Scratch) -> DataFrame:
    """(a, b) for similar items that share a key and that the first pairs left in different groups.

    A key's open holders are compared in blocks: each block meets each other
    one in a task that gets some hundred items, so items are sent once for a
    block and not for every pair.  Items that share several keys are compared
    for the first of them only, and those that a task has linked already, not at all.
    """
    others = held.where("id != most and id != least").select("key", "id")
    others = scratch.table(others.join(groups, "id", "left").select("key", "id", F.coalesce("component", "id").alias("group")))
    crowded = others.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                        F.ceil(F.count("*") / BLOCK_ITEMS).cast("int").alias("blocks")).where("low < high")
    placed = scratch.table(others.join(crowded.select("key", "blocks"), "key").select(
        "*", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("own")))
    keys = placed.groupBy("id").agg(F.collect_set("key").alias("keys"))
    placed = placed.select("key", "id", "group", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    met = placed.join(keys.join(texts, "id"), "id").select(
        "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "group", "keys",
        "symbols")

    def compare(rows: pa.Table) -> pa.Table:
        key, low, high = (rows.column(c)[0].as_py() for c in ("key", "low", "high"))
        own, ids, root, keys, symbols = (rows.column(c).to_pylist() for c in ("own", "id", "group", "keys", "symbols"))
        first = [{k for k in own_keys if k < key} for own_keys in keys]
        found = []
        for i, j in itertools.combinations(range(len(ids)), 2):
            if root[i] != root[j] and (low == high or own[i] != own[j]) and first[i].isdisjoint(first[j]) and linked(
                    symbols[i], symbols[j]):
                found.append((ids[i], ids[j]))
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
        return pa.table({"a": pa.array([p[0] for p in found], pa.int64()), "b": pa.array([p[1] for p in found], pa.int64())})

    return met.groupBy("key", "low", "high").applyInArrow(compare, "a long, b long")


def distance(s: str, t: str) -> int:
    """Edit distance; each symbol of ``t`` updates a bit for every symbol of ``s`` at once."""
    places = defaultdict(int)
    for i, symbol in enumerate(s):
        places[symbol] |= 1 << i
    full, last = (1 << len(s)) - 1, 1 << len(s) >> 1
    more, less, found = full, 0, len(s)
    for symbol in t:
        same = places.get(symbol, 0)
        kept = ((same & more) + more ^ more) | same
        up, down = less | full & ~(kept | more), more & kept
        found += bool(up & last) - bool(down & last) if s else 1
        up, down = (up << 1 | 1) & full, down << 1 & full
        more, less = down | full & ~(same | less | up), up & (same | less)
    return found


def within_distance(most: Callable) -> tuple[Callable[[Column, Column], Column], Callable[[str, str], bool]]:
    """Whether the edit distance of two symbol strings is at most ``most(length, length)``,
    as a condition on columns, aligned in a band as wide as the limit, and as a function."""

    def condition(s: Column, t: Column) -> Column:
        limit = F.floor(F.lit(most(F.length(s), F.length(t), F.greatest))).cast("int")
        return (limit >= F.abs(F.length(s) - F.length(t))) & (F.call_function("levenshtein", s, t, limit) >= 0)

    def linked(s: str, t: str) -> bool:
        limit = most(len(s), len(t), max)
        return abs(len(s) - len(t)) <= limit and (Counter(s) & Counter(t)).total() >= max(len(s), len(t)) - limit and (
            distance(s, t) <= limit)

    return condition, linked


def aligned(s: str, t: str) -> int:
    """The most symbols of ``s`` that ``t`` has in the same order.

    One number holds a bit for every symbol of ``s``, and each symbol of ``t``
    updates all of them at once.  The bits of rare symbols are set when needed,
    so that memory does not grow with the square of the length.
    """
    places, often = defaultdict(list), {}
    for i, symbol in enumerate(s):
        places[symbol].append(i)
    for symbol, own in places.items():
        if len(own) > 32:
            often[symbol] = sum(1 << i for i in own)
    row = full = (1 << len(s)) - 1
    for symbol in t:
        if symbol in places:
            met = row & (often.get(symbol) or sum(1 << i for i in places[symbol]))
            row = (row + met | row - met) & full
    return len(s) - row.bit_count()


def with_aligned(least: Callable) -> tuple[Callable[[Column, Column], Column], Callable[[str, str], bool]]:
    """Whether at least ``least(length, length)`` symbols of two strings can be
    aligned, as a condition on columns and as a function."""

    def linked(s: str, t: str) -> bool:
        needed = least(len(s), len(t))
        return min(len(s), len(t)) >= needed and (Counter(s) & Counter(t)).total() >= needed and aligned(s, t) >= needed

    @F.arrow_udf("boolean")
    def enough(s: pa.Array, t: pa.Array) -> pa.Array:
        return pa.array([linked(a, b) for a, b in zip(s.to_pylist(), t.to_pylist())], pa.bool_())

    def condition(s: Column, t: Column) -> Column:
        return (F.least(F.length(s), F.length(t)) >= least(F.length(s), F.length(t))) & enough(s, t)

    return condition, linked


def similar_groups(items: DataFrame, similar: tuple[Callable[[Column, Column], Column], Callable[[str, str], bool]]
                   ) -> DataFrame:
    """(id, component) of the items that are similar to another one.

    ``items`` has (id, keys, symbols); rows with equal ids are equal.
    ``similar`` is the result of :func:`within_distance` or :func:`with_aligned`.
    """
    condition, linked = similar

    with Scratch(items.sparkSession) as scratch:

        def accepted(pairs: DataFrame) -> DataFrame:
            pairs = scratch.table(pairs)
            left, right = (texts.select(F.col("id").alias(c), F.col("symbols").alias(f"s_{c}")) for c in "ab")
            return scratch.table(pairs.join(left, "a").join(right, "b").where(
                condition(F.col("s_a"), F.col("s_b"))).select("a", "b"))

        held = shared_keys(items, scratch)
        # Most items share no key; the others' symbols are looked up once for both comparisons.
        named = scratch.table(held.select("id").distinct())
        texts = scratch.table(items.select("id", "symbols").join(named, "id").dropDuplicates(["id"]))
        first = accepted(first_pairs(held))
        rest = scratch.table(remaining_links(held, connected_components(first), texts, linked, scratch))
        return connected_components(first.union(rest))
