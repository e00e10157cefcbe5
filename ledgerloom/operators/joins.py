"""Join helpers: size-checked broadcast and skew-aware enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits_in_rows(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    The check stops reading after ``max_rows + 1`` rows, so it stays cheap
    even when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint for a side proven to hold at most ``max_rows`` rows.

    Above the bound the frame is returned unchanged and Spark plans a
    shuffle join, with adaptive execution free to split skewed partitions.
    """
    return F.broadcast(df) if fits_in_rows(df, max_rows) else df


def hot_keys(fact: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the fact's non-NULL keys.

    At most ``1 / min_share`` keys can qualify, so the result is bounded.
    Counting is a partial aggregate: one row per key per map task; the
    total is a single number.
    """
    keyed = fact.where(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(total * min_share)).select(key)


def split_hot_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, min_share: float,
                   max_hot_rows: int) -> DataFrame:
    """Inner join that handles hot keys without a skewed partition.

    Fact rows whose key is hot join a broadcast of the (size-checked) dim
    rows for those keys, map-side, so a key holding a third of all rows is
    spread over every task that reads it.  The remaining rows take the
    ordinary shuffle join.  The union equals the plain inner join.
    """
    hot = F.broadcast(hot_keys(fact, fact_key, min_share).withColumnRenamed(fact_key, "_hot"))
    hot_dim = dim.join(hot, dim[dim_key] == hot["_hot"], "left_semi")
    if not fits_in_rows(hot_dim, max_hot_rows):
        return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")
    marked = fact.join(hot.withColumn("_is_hot", F.lit(True)), fact[fact_key] == hot["_hot"], "left").drop("_hot")
    hot_part = marked.where(F.col("_is_hot")).drop("_is_hot").join(
        F.broadcast(hot_dim), F.col(fact_key) == hot_dim[dim_key], "inner")
    cold_dim = dim.join(hot, dim[dim_key] == hot["_hot"], "left_anti")
    cold_part = marked.where(F.col("_is_hot").isNull()).drop("_is_hot").join(
        cold_dim, F.col(fact_key) == cold_dim[dim_key], "inner")
    return hot_part.unionByName(cold_part)
