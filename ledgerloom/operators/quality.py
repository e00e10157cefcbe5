"""Data-quality operators over raw landing rows: quarantine, profiles and
delivery reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ledgerloom.functions.money import decimal_total
from ledgerloom.functions.timeparse import strict_date, strict_timestamp, utc_date
from ledgerloom.operators.cleanse import row_digest
from ledgerloom.operators.metrics import zone_names
from ledgerloom.schemas import BRANCH_COLUMNS, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, in check order (empty when all pass)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda r: r.isNotNull())


def transaction_checks() -> list[tuple[str, Column]]:
    amount = F.col("amount")
    return [
        ("missing_transaction_id", F.col("transaction_id").isNull()),
        ("missing_customer", F.col("customer_id_trans").isNull()),
        ("missing_branch", F.col("branch_id_trans").isNull()),
        ("bad_timestamp", strict_timestamp("timestamp").isNull()),
        ("bad_amount", amount.isNull() | F.isnan(amount)),
    ]


def customer_checks() -> list[tuple[str, Column]]:
    parts = F.split(F.col("address"), ",", -1)
    tail = F.split(F.get(parts, 2), " ", -1)
    zip_text = F.get(tail, 2)
    long_enough = F.size(parts) >= 3
    return [
        ("bad_join_date", F.col("join_date").isNotNull() & strict_date("join_date").isNull()),
        ("bad_last_update", F.col("last_update").isNotNull() & strict_timestamp("last_update").isNull()),
        ("short_address", F.col("address").isNotNull() & ~long_enough),
        ("bad_zip", F.col("address").isNotNull() & long_enough
         & (zip_text.isNull() | zip_text.try_cast("int").isNull())),
    ]


def branch_checks(spark) -> list[tuple[str, Column]]:
    """A zone is valid if it is UTC or a region/city name, letter for letter."""
    zones = ["UTC", *(z for z in zone_names(spark) if "/" in z)]
    return [
        ("missing_branch_id", F.col("branch_id").isNull()),
        ("bad_timezone", F.col("timezone").isNull() | ~F.col("timezone").isin(zones)),
    ]


def split_quarantine(rows: DataFrame, checks: list[tuple[str, Column]],
                     keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(failing rows with ``reasons``, passing rows) from one evaluation."""
    marked = rows.withColumn("reasons", reasons(checks))
    bad = marked.where(F.size("reasons") > 0).select(*keep, "reasons")
    good = marked.where(F.size("reasons") == 0).drop("reasons")
    return bad, good


def quarantine_transactions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_quarantine(raw, transaction_checks(), TRANSACTION_COLUMNS + ["source_file"])


def quarantine_customers(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_quarantine(raw, customer_checks(), CUSTOMER_COLUMNS + ["source_file"])


def quarantine_branches(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_quarantine(raw, branch_checks(raw.sparkSession), BRANCH_COLUMNS + ["source_file"])


def landing_reconciliation(raw: DataFrame, customers: DataFrame, branches: DataFrame) -> DataFrame:
    """What became of the transaction rows of each landing file.

    Of equal rows the one that landed first counts and the others are repeated.
    It is joined if silver has its customer and its branch, else dropped.  Rows
    are counted per file, customer and branch before the look-ups, so a hot
    customer meets them as a few rows.
    """
    firsts = raw.groupBy(*TRANSACTION_COLUMNS).agg(
        F.min(F.struct("landed_at", "source_file"))["source_file"].alias("source_file"))
    grouped = firsts.groupBy("source_file", "customer_id_trans", "branch_id_trans").agg(
        F.count("*").alias("_n"), decimal_total("amount").alias("_amount"))
    owners = customers.select(F.col("customer_id").alias("customer_id_trans")).distinct().withColumn("_c", F.lit(1))
    places = branches.select(F.col("branch_id").alias("branch_id_trans")).distinct().withColumn("_b", F.lit(1))
    marked = grouped.join(owners, "customer_id_trans", "left").join(places, "branch_id_trans", "left")
    joined = F.col("_c").isNotNull() & F.col("_b").isNotNull()
    fate = marked.groupBy("source_file").agg(
        F.sum("_n").alias("_firsts"), F.sum(F.when(joined, F.col("_n")).otherwise(0)).alias("joined_rows"),
        F.sum(F.when(joined, F.col("_amount"))).cast("double").alias("joined_amount"))
    delivered = raw.groupBy("source_file").agg(F.count("*").alias("delivered_rows"))
    firsts_, joined_ = F.coalesce("_firsts", F.lit(0)), F.coalesce("joined_rows", F.lit(0))
    return delivered.join(fate, "source_file", "left").select(
        "source_file", "delivered_rows", (F.col("delivered_rows") - firsts_).alias("repeated_rows"),
        (firsts_ - joined_).alias("dropped_rows"), joined_.alias("joined_rows"), "joined_amount")


def column_profile(rows: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Rows, NULLs (NaN counted as NULL), blank text and exact distinct values
    for each column, as one row per column.

    All columns are profiled in one aggregate over the table.
    """
    fields = {f.name: f.dataType for f in rows.schema.fields}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        is_float = isinstance(fields[name], (DoubleType, FloatType))
        missing = c.isNull() | F.isnan(c) if is_float else c.isNull()
        value = F.when(~F.isnan(c), c) if is_float else c
        blank = c.rlike(r"^\s*$") if isinstance(fields[name], StringType) else F.lit(False)
        aggs += [
            F.count(F.when(missing, 1)).alias(f"_n{i}"),
            F.count(F.when(F.coalesce(blank, F.lit(False)), 1)).alias(f"_b{i}"),
            F.count_distinct(value).alias(f"_d{i}"),
        ]
    wide = rows.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 F.col(f"_b{i}").alias("blanks"), F.col(f"_d{i}").alias("distinct_values"))
        for i, name in enumerate(columns)
    ]
    return wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("_e")).select(
        F.lit(table_name).alias("table_name"), "_e.column_name", "rows", "_e.nulls", "_e.blanks",
        "_e.distinct_values",
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Transaction ids delivered on more than one row, with versions and files.

    Every row is sent to its id's partition once, as a digest of its columns.
    Versions and files are counted there by marking the first row of each.
    """
    rows = raw.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", row_digest(raw, TRANSACTION_COLUMNS).alias("version"), "source_file", "landed_at")
    per_file = rows.repartition("transaction_id").groupBy("transaction_id", "version", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))

    def first_of(one: str, other: str) -> Column:
        return F.row_number().over(Window.partitionBy("transaction_id", one).orderBy(other)) == 1

    marked = per_file.withColumn("new_version", first_of("version", "source_file")).withColumn(
        "new_file", first_of("source_file", "version") & F.col("source_file").isNotNull())
    return (
        marked.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("raw_rows"),
            F.count_if("new_version").alias("versions"),
            F.count_if("new_file").alias("files"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
        .where(F.col("raw_rows") > 1)
    )


def delay_hours(landed: Column, event: Column) -> Column:
    return ((F.unix_micros(landed) - F.unix_micros(event)) / F.lit(float(_MICROS_PER_HOUR))).cast("double")


def late_arrivals(raw: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per UTC landing day: rows, rows with a valid event time, rows landing
    more than ``late_hours`` after their event, and the largest delay."""
    event = strict_timestamp("timestamp")
    delay = delay_hours(F.col("landed_at"), event)
    return raw.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(event).alias("timed_rows"),
        F.count(F.when(delay > late_hours, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"),
    )


def late_arrival_alerts(raw: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """One alert per row landing more than ``late_hours`` after its event
    (works on a stream: a stateless filter and projection)."""
    event = strict_timestamp("timestamp")
    delay = delay_hours(F.col("landed_at"), event)
    return raw.where(event.isNotNull() & (delay > late_hours)).select(
        "transaction_id", "customer_id_trans", "source_file", "landed_at",
        event.alias("event_time"), delay.alias("delay_hours"),
    )
