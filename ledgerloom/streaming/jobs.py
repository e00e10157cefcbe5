"""Structured Streaming jobs over the layer tables.

Every job is a checkpointed query on a :class:`LayerStore`.  With the
default ``availableNow`` trigger a job processes what has landed and stops,
which is how scheduled refreshes run; a ``processingTime`` trigger keeps it
running in micro-batches.  Rerunning resumes from the checkpoint, so a file
or a bronze row is never processed twice, and streaming deduplication keeps
its seen keys in the state store across runs and restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import schemas
from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.money import exact_amount
from ledgerloom.operators import cleanse, enrich, fraud, quality
from ledgerloom.schemas import TRANSACTION_COLUMNS
from ledgerloom.sources.landing import read_landing, stream_landing
from ledgerloom.sources.tables import BRONZE_TABLES, SILVER_TABLES, LayerStore

AVAILABLE_NOW = {"availableNow": True}


def every(interval: str) -> dict:
    """Processing-time trigger, e.g. ``every("1 minute")``."""
    return {"processingTime": interval}


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {query.exception()}")
    return query


# Bronze -------------------------------------------------------------------------

def ingest_stream(store: LayerStore, entity: str, ingest_ts: dt.datetime | None = None,
                  csv_options: dict | None = None, trigger: dict = AVAILABLE_NOW,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """New landing files of ``entity`` appended to its bronze table.

    ``ingest_ts`` fixes the run's clock; without it every micro-batch is
    stamped with its own ``current_timestamp()``.
    """
    source = stream_landing(store.spark, store.landing_path(entity), entity, csv_options,
                            max_files_per_trigger)
    stamped = cleanse.stamp_ingest_time(source, ingest_ts)
    table = BRONZE_TABLES[entity]
    return store.append_stream(stamped, "bronze", table, trigger, query_name=f"ingest_{table}")


def ingest_branches(store: LayerStore, ingest_ts: dt.datetime | None = None,
                    csv_options: dict | None = None) -> None:
    """Every branch landing file, read in full, replaces the bronze table."""
    rows = read_landing(store.spark, store.landing_path("branches"), "branches", csv_options)
    store.overwrite(cleanse.stamp_ingest_time(rows, ingest_ts), "bronze", BRONZE_TABLES["branches"])


# Silver -------------------------------------------------------------------------

def bronze_stream(store: LayerStore, entity: str) -> DataFrame:
    return store.read_stream("bronze", BRONZE_TABLES[entity], schemas.bronze_schema(entity))


def refine_stream(store: LayerStore, entity: str, settings: Settings = DEFAULT,
                  trigger: dict = AVAILABLE_NOW, fill_missing: bool = False) -> StreamingQuery:
    """Bronze customers or transactions, deduplicated across all runs, into silver."""
    source = bronze_stream(store, entity)
    if entity == "customers":
        refined = cleanse.refine_customers(source, settings)
    else:
        refined = cleanse.refine_transactions(source, settings, fill_missing=fill_missing)
    table = SILVER_TABLES[entity]
    return store.append_stream(refined, "silver", table, trigger, query_name=f"refine_{table}")


def refine_branches(store: LayerStore, settings: Settings = DEFAULT) -> None:
    bronze = store.read("bronze", BRONZE_TABLES["branches"])
    store.overwrite(cleanse.refine_branches(bronze, settings), "silver", SILVER_TABLES["branches"])


def dedupe_within_watermark(store: LayerStore, delay: str = "7 days", settings: Settings = DEFAULT,
                            trigger: dict = AVAILABLE_NOW, table: str = "silver_transactions_bounded"
                            ) -> StreamingQuery:
    """Silver transactions whose dedupe state is bounded by a watermark.

    A redelivery is dropped when it lands within ``delay`` of the first
    delivery (measured on ingest time); older state is evicted, so the state
    store stays proportional to ``delay`` of traffic rather than to all
    history.
    """
    source = bronze_stream(store, "transactions").withWatermark(schemas.INGEST_TIME, delay)
    deduped = source.dropDuplicatesWithinWatermark(TRANSACTION_COLUMNS)
    cleaned = cleanse.report_time(cleanse.clean_transaction_columns(deduped), settings).select(
        *schemas.SILVER_TRANSACTION_COLUMNS)
    return store.append_stream(cleaned, "silver", table, trigger, query_name=f"refine_{table}")


# Continuous rules on silver transactions ------------------------------------------

def silver_transaction_stream(store: LayerStore) -> DataFrame:
    return store.read_stream("silver", SILVER_TABLES["transactions"],
                             _silver_transaction_schema())


def _silver_transaction_schema():
    from pyspark.sql.types import StructField, StructType, TimestampType

    fields = [f for f in schemas.TRANSACTION_SCHEMA.fields if f.name != "timestamp"]
    by_name = {f.name: f for f in fields}
    ordered = []
    for name in schemas.TRANSACTION_COLUMNS:
        ordered.append(by_name.get(name) or StructField("timestamp", TimestampType(), True))
    return StructType(ordered + [StructField(schemas.REPORT_TIME, TimestampType(), True)])


def _silver_static(store: LayerStore, entity: str) -> DataFrame:
    return store.read("silver", SILVER_TABLES[entity])


def enriched_stream(store: LayerStore, settings: Settings = DEFAULT,
                    trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Each micro-batch of silver transactions joined to the current customer
    and branch tables (stream-static joins), appended to the enriched table.

    A transaction whose customer or branch is absent when its batch runs is
    dropped and not joined later.
    """
    joined = enrich.enrich_transactions(
        silver_transaction_stream(store), _silver_static(store, "customers"),
        _silver_static(store, "branches"), settings,
    )
    return store.append_stream(joined, "gold", "gold_enriched_transactions_stream", trigger,
                               query_name="enrich_stream")


def row_level_flag_stream(store: LayerStore, watchlist: DataFrame, settings: Settings = DEFAULT,
                          trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Amount, watchlist and suspicious-type flags raised as transactions stream in."""
    joined = enrich.enrich_transactions(
        silver_transaction_stream(store), _silver_static(store, "customers"),
        _silver_static(store, "branches"), settings,
    )
    flags = fraud.row_level_flags(
        joined, settings, watchlist=watchlist,
        which=(fraud.UNUSUAL_AMOUNT, fraud.WATCHLIST, fraud.PATTERN_ANOMALY),
    )
    return store.append_stream(flags, "gold", "gold_fraud_flags_stream", trigger, query_name="flag_stream")


def channel_totals_stream(store: LayerStore, trigger: dict = AVAILABLE_NOW,
                          table: str = "gold_channel_totals") -> StreamingQuery:
    """Running per-channel counts and exact amounts, refreshed every micro-batch.

    The aggregation state lives in the checkpoint; after each micro-batch the
    complete (small, one row per channel) result replaces the table.
    """
    totals = silver_transaction_stream(store).groupBy("channel").agg(
        F.count("transaction_id").alias("transactions"),
        F.sum(exact_amount("amount")).alias("_amount"),
    ).select("channel", "transactions", F.col("_amount").cast("double").alias("amount"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.overwrite(batch, "gold", table)

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", store.checkpoint_path("gold", table))
        .foreachBatch(publish).trigger(**trigger).queryName("channel_totals").start()
    )


def running_count_stream(store: LayerStore, trigger: dict = AVAILABLE_NOW,
                         table: str = "silver_transactions_count") -> StreamingQuery:
    """A single running row count of the deduplicated silver stream."""
    counts = silver_transaction_stream(store).groupBy().count()

    def publish(batch: DataFrame, epoch_id: int) -> None:
        store.overwrite(batch.withColumn("epoch", F.lit(epoch_id)), "silver", table)

    return (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", store.checkpoint_path("silver", table))
        .foreachBatch(publish).trigger(**trigger).queryName("running_count").start()
    )


def hourly_channel_windows(store: LayerStore, lateness: str = "2 hours", trigger: dict = AVAILABLE_NOW,
                           table: str = "gold_hourly_channel_windows") -> StreamingQuery:
    """Transactions per channel in hourly event-time windows.

    A window is emitted once the watermark (latest event time minus
    ``lateness``) passes its end; rows arriving later than that are dropped,
    and the window state is then evicted.
    """
    source = silver_transaction_stream(store).where(F.col("timestamp").isNotNull())
    windows = (
        source.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour").alias("w"), "channel")
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum(exact_amount("amount")).alias("_amount"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "channel",
                "transactions", F.col("_amount").cast("double").alias("amount"))
    )
    return store.append_stream(windows, "gold", table, trigger, query_name="hourly_channel_windows")


def late_alert_stream(store: LayerStore, raw_stream: DataFrame, late_hours: float = 24.0,
                      trigger: dict = AVAILABLE_NOW, table: str = "gold_late_arrival_alerts") -> StreamingQuery:
    """Alert rows for transactions landing more than ``late_hours`` after their event."""
    alerts = quality.late_arrival_alerts(raw_stream, late_hours)
    return store.append_stream(alerts, "gold", table, trigger, query_name="late_alerts")


def customer_upsert_stream(store: LayerStore, raw_stream: DataFrame, settings: Settings = DEFAULT,
                           trigger: dict = AVAILABLE_NOW, table: str = "customer_current") -> StreamingQuery:
    """Merge each micro-batch of customer versions into the current-state table.

    The state table keeps the winning raw version per customer, bucketed by
    a hash of the id; each micro-batch rewrites only the buckets it touches.
    Merging is union-then-latest, so replaying a micro-batch or receiving an
    older version late changes nothing.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        from ledgerloom.plans.layers import merge_into_current

        merge_into_current(store, batch, "customers", table)

    return (
        raw_stream.writeStream.option("checkpointLocation", store.checkpoint_path("silver", f"{table}_merge"))
        .foreachBatch(merge).trigger(**trigger).queryName("customer_upsert").start()
    )


# Days per state partition of the velocity stream: coarse enough to keep
# files few, fine enough that a micro-batch reads little beyond its days.
SPAN_DAYS = 16


def velocity_window_stream(store: LayerStore, settings: Settings = DEFAULT, trigger: dict = AVAILABLE_NOW,
                           table: str = "gold_velocity_window_flags") -> StreamingQuery:
    """Trailing-window velocity flags on the transaction stream, late rows included.

    A late row can raise the trailing count of rows up to one window after
    it.  So each micro-batch stores its rows by spans of days, and works out the
    flags of every span anew that its rows can affect.  A replayed micro-batch
    changes nothing, and the final flags equal a batch run over all rows,
    whatever the order of arrival.
    """
    spark = store.spark
    rows_path = f"{store.root}/state/{table}/rows"
    window_days = -(-settings.velocity_window_seconds // 86400)
    source = silver_transaction_stream(store).where(
        F.col("customer_id_trans").isNotNull() & F.col("timestamp").isNotNull())

    def process(batch: DataFrame, epoch_id: int) -> None:
        keyed = batch.select(
            "customer_id_trans", "timestamp", "transaction_id",
            F.floor(F.unix_seconds("timestamp") / 86400).cast("long").alias("day"),
            F.lit(epoch_id).alias("epoch"),
        ).withColumn("span", F.floor(F.col("day") / SPAN_DAYS).cast("long"))
        (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("span", "epoch").parquet(rows_path))
        days = [r["day"] for r in keyed.select("day").distinct().collect()]
        if not days:
            return
        touched = sorted({(day + k) // SPAN_DAYS for day in days for k in range(window_days + 1)})
        context = sorted({span - k for span in touched for k in range(-(-window_days // SPAN_DAYS) + 1)})
        rows = spark.read.parquet(rows_path).where(F.col("span").isin(context))
        counts = fraud.trailing_counts(rows, "customer_id_trans", "timestamp",
                                       settings.velocity_window_seconds)
        busy = counts.where(F.col("window_count") > settings.velocity_threshold)
        flagged = rows.where(F.col("span").isin(touched)).join(
            busy.select("customer_id_trans", "timestamp"), ["customer_id_trans", "timestamp"], "left_semi")
        flags = flagged.select(
            F.lit(fraud.VELOCITY[0]).alias("flag_id"), "transaction_id",
            F.lit(fraud.VELOCITY[1]).alias("flag_type"),
            F.lit(float(fraud.VELOCITY[2])).alias("confidence_score"),
            F.lit(settings.run_ts).alias("timestamp"), "span",
        )
        # More rows only add flags, so a span that had some never ends up without.
        store.replace_partitions(flags, "gold", table, ["span"])

    return (
        source.writeStream.option("checkpointLocation", store.checkpoint_path("gold", table))
        .foreachBatch(process).trigger(**trigger).queryName("velocity_window").start()
    )


def velocity_window_flags(store: LayerStore, table: str = "gold_velocity_window_flags") -> DataFrame:
    """All flags the velocity stream has emitted so far (none yet: empty)."""
    if not store.exists("gold", table):
        return store.spark.createDataFrame([], fraud.flag_schema())
    return store.read("gold", table).select(*schemas.FLAG_COLUMNS)
