"""Star join of transactions with their customer and branch rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.operators.joins import maybe_broadcast, split_hot_join
from ledgerloom.schemas import ENRICHED_COLUMNS, REPORT_TIME


def customer_side(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "email", "phone", "address", "city", "state", "zip_code",
        "credit_score_category",
        F.col(REPORT_TIME).alias("customer_extract_time_IST"),
    )


def branch_side(branches: DataFrame) -> DataFrame:
    return branches.select(
        "branch_id",
        F.col("name").alias("branch_name"),
        "location", "timezone",
        F.col(REPORT_TIME).alias("branch_extract_time_IST"),
    )


def enrich_transactions(transactions: DataFrame, customers: DataFrame, branches: DataFrame,
                        settings: Settings = DEFAULT, check_sizes: bool = True) -> DataFrame:
    """Inner-join silver transactions to silver customers and branches.

    Keys match exactly (case-sensitive); NULL and unmatched keys drop out.
    Every customer or branch version multiplies its transactions.  The
    branch dimension (a fixed network of branches) is broadcast once a row
    count proves it small.  The customer dimension grows with the data, so
    no hint is given: adaptive execution measures the materialized customer
    side and broadcasts it only when it is under the broadcast threshold,
    otherwise it keeps the sort-merge join and splits the hot customer's
    oversized partition.  Branches are joined last, so that their columns are
    not shuffled with the transactions.  ``transactions`` may be a stream.
    """
    # Those without a branch drop out before they are shuffled.
    tx = transactions.where(F.col("branch_id_trans").isNotNull()).withColumnRenamed(REPORT_TIME, "transaction_extract_time_IST")
    cust = customer_side(customers)
    br = branch_side(branches)
    if check_sizes:
        br = maybe_broadcast(br, settings.broadcast_row_limit)
    if settings.hot_key_share and not tx.isStreaming:
        joined = split_hot_join(tx, cust, "customer_id_trans", "customer_id",
                                settings.hot_key_share, settings.broadcast_row_limit)
    else:
        joined = tx.join(cust, tx["customer_id_trans"] == cust["customer_id"], "inner")
    return joined.join(br, joined["branch_id_trans"] == br["branch_id"], "inner").select(*ENRICHED_COLUMNS)


def unmatched_transactions(transactions: DataFrame, customers: DataFrame,
                           branches: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Silver transaction rows the enrichment drops, with the reason.

    Two left joins against the distinct dimension keys mark what is missing;
    every row that misses at least one side is returned once.
    """
    cust_keys = customers.select(F.col("customer_id").alias("_ck")).distinct().withColumn("_has_c", F.lit(True))
    br_keys = maybe_broadcast(
        branches.select(F.col("branch_id").alias("_bk")).distinct().withColumn("_has_b", F.lit(True)),
        settings.broadcast_row_limit,
    )
    marked = (
        transactions
        .join(br_keys, F.col("branch_id_trans") == F.col("_bk"), "left")
        .join(cust_keys, F.col("customer_id_trans") == F.col("_ck"), "left")
    )
    no_c = F.col("_has_c").isNull()
    no_b = F.col("_has_b").isNull()
    reason = (
        F.when(no_c & no_b, "missing_customer_and_branch")
        .when(no_c, "missing_customer")
        .when(no_b, "missing_branch")
    )
    return (
        marked.where(no_c | no_b)
        .select("transaction_id", "customer_id_trans", "branch_id_trans", "amount",
                reason.alias("reason"))
    )
