"""Keep the enriched gold table current without rebuilding it.

Transactions, customers and branches land in any order.  Each step joins only
what can give new rows: new transactions with every customer and branch row so
far, and new customer or branch rows with the transactions of earlier steps.
Rows of earlier steps are never written again.

What a step covers is known from the silver tables' files: streams only add
files there, and a deduplicated row is in exactly one.  Silver branches are
replaced as a whole, so their rows are compared instead; they are few.

A step writes its rows to a partition of its own and then one record that
names the files it covered.  If it stops in between, the next run has the same
number, replaces that partition and covers the same files, and any newer ones.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.operators.enrich import enrich_transactions
from ledgerloom.schemas import ENRICHED_COLUMNS
from ledgerloom.scratch import Scratch
from ledgerloom.sources.tables import SILVER_TABLES, LayerStore, read_if_present

TABLE = "gold_enriched_current"
BRANCH_COLUMNS = ["branch_id", "name", "location", "timezone"]


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _by_age(rows: DataFrame, known: set[str]) -> tuple[DataFrame | None, DataFrame | None, set[str]]:
    """(rows of unknown files, rows of known ones, names of the unknown files).

    Both sides come from one listing of the table's files, so files that
    arrive meanwhile are in neither.  A side without files is None.
    """
    files = rows.inputFiles()
    new = [f for f in files if _name(f) not in known]
    if not new:
        return None, rows if files else None, set()
    fresh = rows.sparkSession.read.schema(rows.schema).parquet(*new)
    names = {_name(f) for f in new}
    if len(new) == len(files):
        return fresh, None, names
    return fresh, rows.where(~F.col("_metadata.file_name").isin(names)).select(*rows.columns), names


def _unseen(branches: DataFrame, seen: DataFrame | None) -> DataFrame:
    if seen is None:
        return branches
    same = functools.reduce(lambda a, b: a & b, (branches[c].eqNullSafe(seen[c]) for c in BRANCH_COLUMNS))
    return branches.join(seen, same, "left_anti")


def update_enriched(store: LayerStore, settings: Settings = DEFAULT) -> int:
    """Add the rows that silver data since the last step gives; return the step's number.

    Afterwards the table equals :func:`enrich_transactions` over the current
    silver tables, extract times aside.  Without new data nothing is written.
    A silver rebuild writes new files, so start with a new ``store`` root or
    rebuild the table after one.
    """
    spark, state = store.spark, f"{store.root}/state/{TABLE}"
    log = read_if_present(lambda: spark.read.parquet(f"{state}/covered"))
    done = log.groupBy("step").agg(F.collect_set("file").alias("files")).collect() if log else []
    known = {f for row in done for f in row["files"]}
    step = max((row["step"] for row in done), default=0) + 1
    seen = read_if_present(lambda: spark.read.parquet(f"{state}/branches")) if done else None
    seen = seen.where(F.col("step") < step).select(*BRANCH_COLUMNS) if seen else None

    transactions = store.read("silver", SILVER_TABLES["transactions"])
    customers = store.read("silver", SILVER_TABLES["customers"])
    branches = store.read("silver", SILVER_TABLES["branches"])
    new_tx, old_tx, tx_files = _by_age(transactions, known)
    new_customers, old_customers, customer_files = _by_age(customers, known)
    with Scratch(spark) as scratch:
        new_branches = scratch.table(_unseen(branches, seen).select(*branches.columns))
        more_branches = not new_branches.isEmpty()
        if not (tx_files or customer_files or more_branches):
            return step - 1
        parts = [enrich_transactions(transactions.limit(0) if new_tx is None else new_tx, customers, branches, settings)]
        if old_tx is not None and new_customers is not None:
            # Few transactions have a new customer: find them before the wide join.
            ids = new_customers.select(F.col("customer_id").alias("customer_id_trans")).distinct()
            met = old_tx.join(ids, "customer_id_trans", "left_semi").select(*old_tx.columns)
            parts.append(enrich_transactions(met, new_customers, branches, settings))
        if old_tx is not None and old_customers is not None and more_branches:
            parts.append(enrich_transactions(old_tx, old_customers, new_branches, settings))
        store.replace_partitions(functools.reduce(DataFrame.union, parts), "gold", TABLE, {"step": step})
        (new_branches.select(*BRANCH_COLUMNS, F.lit(step).alias("step")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("step").parquet(f"{state}/branches"))
    covered = [(step, f) for f in sorted(tx_files | customer_files)] or [(step, "")]
    spark.createDataFrame(covered, "step int, file string").coalesce(1).write.mode("append").parquet(f"{state}/covered")
    return step


def read_enriched(store: LayerStore) -> DataFrame:
    """The table's rows after the last step; empty if no transaction has met a customer and a branch."""
    return store.spark.table(store.table_name("gold", TABLE)).select(*ENRICHED_COLUMNS)
