"""Compare the flags raised while data lands with those of a full batch run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.operators import cleanse, enrich, fraud
from ledgerloom.schemas import BUSINESS_COLUMNS, INGEST_TIME
from ledgerloom.session import materialize

ROW_RULES = (fraud.UNUSUAL_AMOUNT, fraud.WATCHLIST, fraud.PATTERN_ANOMALY)


def first_deliveries(raw_rows: DataFrame, entity: str) -> DataFrame:
    """Each different raw row once, with its earliest landing as the ingest time."""
    return raw_rows.groupBy(*BUSINESS_COLUMNS[entity]).agg(F.min("landed_at").cast("timestamp").alias(INGEST_TIME))


def compare_flags(batch_flags: DataFrame, stream_flags: DataFrame) -> DataFrame:
    """(transaction_id, flag_id, batch_rows, stream_rows, difference) where the numbers of flags differ.

    The difference is ``missing`` where the stream has fewer flags than the
    batch run and ``extra`` where it has more.  NULL is one transaction id.
    """
    sides = batch_flags.select("transaction_id", "flag_id", F.lit(1).alias("b"), F.lit(0).alias("s")).union(
        stream_flags.select("transaction_id", "flag_id", F.lit(0), F.lit(1)))
    counts = sides.groupBy("transaction_id", "flag_id").agg(F.sum("b").alias("batch_rows"), F.sum("s").alias("stream_rows"))
    return counts.where("batch_rows != stream_rows").withColumn(
        "difference", F.when(F.col("stream_rows") < F.col("batch_rows"), "missing").otherwise("extra"))


def flags_lost_to_order(transactions: DataFrame, customers: DataFrame, branches: DataFrame, watchlist: DataFrame,
                        settings: Settings = DEFAULT) -> DataFrame:
    """:func:`compare_flags` for a stream that joins each transaction once, when it lands.

    It then meets only the customer and branch rows that landed no later.  All
    three inputs are raw rows with ``landed_at``.  The rows are joined once for
    both sides: the stream's are those whose customer and branch were there.
    """
    clock = settings.with_(report_zone="UTC")  # keeps the order of landing
    enriched = enrich.enrich_transactions(
        cleanse.refine_transactions(first_deliveries(transactions, "transactions"), clock),
        cleanse.refine_customers(first_deliveries(customers, "customers"), clock),
        cleanse.refine_branches(first_deliveries(branches, "branches"), clock), clock)
    in_time = F.greatest("customer_extract_time_IST", "branch_extract_time_IST") <= F.col("transaction_extract_time_IST")
    enriched = materialize(enriched.select(*fraud.RULE_INPUT, in_time.alias("in_time")))
    flags = [fraud.row_level_flags(rows, settings, watchlist=watchlist, which=ROW_RULES)
             for rows in (enriched, enriched.where("in_time"))]
    return compare_flags(*flags)
