"""Partial totals of enriched transactions.

Adding up joined rows by customer puts all rows of a busy customer into one
task, because the join has already dealt them out by customer.  Totals by
customer, branch and channel taken before the joins leave a few hundred rows
for any customer.  They add up to the same sums: a further version of a
customer or branch repeats a total just as it repeats the transactions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.money import decimal_total, exact_amount
from ledgerloom.operators.joins import maybe_broadcast


def _first_key() -> Column:
    """Orders transactions by event time, then id, NULLs last."""
    return F.struct(F.col("timestamp").isNull().alias("ts_null"), F.col("timestamp").alias("ts"),
                    F.col("transaction_id").isNull().alias("id_null"), F.col("transaction_id").alias("id"))


def totals_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of ``rows`` by ``keys``; ``rows`` are transactions or totals with finer keys.

    sum_amount is exact; n_amounts, n_transactions and n_rows count amounts,
    transaction ids and rows; first is the earliest transaction.
    """
    if "n_rows" in rows.columns:
        return rows.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("sum_amount", "n_amounts", "n_transactions", "n_rows")),
                                       F.min("first").alias("first"))
    return rows.groupBy(*keys).agg(
        decimal_total("amount").alias("sum_amount"), F.count(exact_amount("amount")).alias("n_amounts"),
        F.count("transaction_id").alias("n_transactions"), F.count(F.lit(1)).alias("n_rows"),
        F.min(_first_key()).alias("first"))


def joined_totals(transactions: DataFrame, customers: DataFrame, branches: DataFrame,
                  settings: Settings = DEFAULT) -> DataFrame:
    """Totals of the enriched rows by customer, branch and channel, with the
    customer's and branch's name and the location, without joining the rows."""
    totals = totals_by(transactions, ["customer_id_trans", "branch_id_trans", "channel"])
    branch = maybe_broadcast(branches.select("branch_id", F.col("name").alias("branch_name"), "location"),
                             settings.broadcast_row_limit)
    customer = customers.select("customer_id", F.col("name").alias("customer_name"))
    return totals.join(branch, totals["branch_id_trans"] == branch["branch_id"]).join(
        customer, totals["customer_id_trans"] == customer["customer_id"]).drop("branch_id", "customer_id")
