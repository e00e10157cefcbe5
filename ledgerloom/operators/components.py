"""Connected components of a graph held as a DataFrame of edges.

Large-star and small-star steps alternate until no edge changes.  Each step
hangs the neighbours of a node onto the smallest node among them, so even a
long chain collapses in a number of steps that grows with the logarithm of its
length.  Every step is a partial aggregate and a join with one row per node on
one side; no neighbourhood is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of an edge; component is its smallest id.

    ``edges`` has two columns of one comparable type.  Self-links, repeated and
    reversed edges are harmless; edges with a NULL end are ignored.  An empty
    input gives an empty result.
    """
    left, right = edges.columns
    edges = edges.where(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct()
    with Scratch(edges.sparkSession) as scratch:
        edges, before = scratch.table(edges), None
        while True:
            # Two numbers that tell whether the set of edges has changed.
            now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if now == before or not now[0]:
                break
            before = now
            edges = scratch.table(_small_star(_large_star(edges)))
            scratch.drop_last(1)
        roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
        return scratch.result(edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots))
