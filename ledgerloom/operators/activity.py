"""Activity patterns: burst sessions and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.money import counted_amount, decimal_total


def burst_sessions(transactions: DataFrame, gap_minutes: int = 30, min_rows: int = 6,
                   key: str = "customer_id_trans") -> DataFrame:
    """Runs of a key's rows each at most ``gap_minutes`` after the previous one,
    keeping runs of at least ``min_rows`` rows.

    Rows are first combined per (key, instant), so the per-key session pass
    works on distinct instants, bounded by the time span rather than by the
    row count of a hot key.  ``session_window`` joins two instants when the
    later one is strictly before the earlier plus the gap; a gap of the
    limit plus one microsecond makes "at most" inclusive at microsecond
    resolution.
    """
    per_instant = (
        transactions.where(F.col(key).isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(key, "timestamp")
        .agg(F.count(F.lit(1)).alias("_n"), decimal_total("amount").alias("_amt"))
    )
    gap = f"{gap_minutes} minutes 1 microsecond"
    sessions = per_instant.groupBy(key, F.session_window("timestamp", gap).alias("_s")).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.sum("_n").alias("transactions"),
        F.sum("_amt").cast("double").alias("amount"),
    )
    return sessions.where(F.col("transactions") >= min_rows).select(
        key, "session_start", "session_end", "transactions", "amount"
    )


def approx_distinct_per_group(rows: DataFrame, group: str, value: str,
                              relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct count of non-NULL ``value`` per ``group``."""
    return rows.groupBy(group).agg(F.approx_count_distinct(value, relative_sd).alias("estimate"))


def amount_quantiles(rows: DataFrame, group: str, quantiles=(0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of counted amounts per group (rank error 1/accuracy)."""
    counted = rows.where(counted_amount("amount"))
    agg = counted.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select(group, "n", *[F.get(F.col("_q"), i).alias(n) for i, n in enumerate(names)])


def top_counts(rows: DataFrame, key: str, k: int = 20, name: str = "transactions") -> DataFrame:
    """The ``k`` keys with the most rows and their counts.

    Counting is a partial aggregate (one row per key per map task), and the
    top-k is taken per partition before the final merge, so no task ever
    sees more than k rows per partition beyond the counts.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return counts.orderBy(F.col(name).desc(), F.col(key).asc()).limit(k)
