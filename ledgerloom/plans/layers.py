"""The bronze -> silver -> gold refresh over one storage root.

Layers run in order and each finishes before the next starts.  Streams use
``availableNow`` so a scheduled run takes what has landed and stops; batch
tables (branches and the four gold tables) are replaced, never appended,
so a rerun with no new files changes nothing.  Gold is built from silver
snapshots; the enriched table is written once and read back by the flag
and metric builders instead of re-running the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.operators import cleanse, enrich, fraud, metrics, quality, segments
from ledgerloom.schemas import BUSINESS_COLUMNS
from ledgerloom.session import state_on_disk
from ledgerloom.sources.tables import BRONZE_TABLES, COMPRESSION, GOLD_TABLES, SILVER_TABLES, LayerStore
from ledgerloom.streaming import jobs


def counts_frame(store: LayerStore, tables: list[tuple[str, str]]) -> DataFrame:
    """One row per (layer, table): table_name and its current row count."""
    rows = [(table, store.row_count(layer, table)) for layer, table in tables]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


BRONZE = [("bronze", t) for t in BRONZE_TABLES.values()]
SILVER = [("silver", t) for t in SILVER_TABLES.values()]
GOLD = [("gold", t) for t in GOLD_TABLES]


def load_bronze(store: LayerStore, ingest_ts: dt.datetime | None = None,
                csv_options: dict | None = None) -> None:
    """Setup, then customers stream, transactions stream (each to completion),
    then the branch batch overwrite."""
    store.create_layers_and_tables()
    jobs.finish(jobs.ingest_stream(store, "customers", ingest_ts, csv_options))
    jobs.finish(jobs.ingest_stream(store, "transactions", ingest_ts, csv_options))
    jobs.ingest_branches(store, ingest_ts, csv_options)


def load_silver(store: LayerStore, settings: Settings = DEFAULT) -> None:
    jobs.finish(jobs.refine_stream(store, "customers", settings))
    jobs.finish(jobs.refine_stream(store, "transactions", settings))
    jobs.refine_branches(store, settings)


def load_gold(store: LayerStore, watchlist: DataFrame, settings: Settings = DEFAULT,
              tables: list[str] = GOLD_TABLES) -> None:
    """Rebuild gold tables from silver snapshots and replace them as one set.

    The enriched table is written once; flags and metrics read it back.  With
    ``tables`` only those are replaced, and flags or metrics alone are built
    from the current enriched table.
    """
    enriched_table, segment_table, flag_table, metric_table = GOLD_TABLES
    built = {table: store.fresh_location("gold", table) for table in tables}
    tx = store.read("silver", SILVER_TABLES["transactions"])
    customers = store.read("silver", SILVER_TABLES["customers"])
    branches = store.read("silver", SILVER_TABLES["branches"])
    if enriched_table in built:
        enrich.enrich_transactions(tx, customers, branches, settings).write.parquet(built[enriched_table][0], **COMPRESSION)
    if segment_table in built:
        segments.customer_segments(tx, customers, settings).write.parquet(built[segment_table][0], **COMPRESSION)
    if flag_table in built or metric_table in built:
        path = built[enriched_table][0] if enriched_table in built else store.table_path("gold", enriched_table)
        enriched = store.spark.read.parquet(path)
        if flag_table in built:
            fraud.fraud_flags(enriched, watchlist, settings).write.parquet(built[flag_table][0], **COMPRESSION)
        if metric_table in built:
            metrics.comprehensive_metrics(enriched, settings).write.parquet(built[metric_table][0], **COMPRESSION)
    store.point_to("gold", built)


def refresh_all_layers(store: LayerStore, watchlist: DataFrame, settings: Settings = DEFAULT,
                       csv_options: dict | None = None) -> DataFrame:
    """Setup, bronze, silver, gold in order; row counts of all ten tables."""
    load_bronze(store, settings.ingest_ts, csv_options)
    load_silver(store, settings)
    load_gold(store, watchlist, settings)
    return counts_frame(store, BRONZE + SILVER + GOLD)


def rebuild_silver(store: LayerStore, settings: Settings = DEFAULT) -> None:
    """Backfill: rebuild all silver tables from the full bronze history.

    New tables and fresh checkpoints are written beside the current ones;
    only when all three are complete are the pointers moved, so readers see
    either the old set or the new one.  Later incremental runs continue from
    the new checkpoints, which already cover every bronze file.
    """
    built = {}
    for entity in ("customers", "transactions"):
        table = SILVER_TABLES[entity]
        path, ckpt = store.fresh_location("silver", table)
        source = jobs.bronze_stream(store, entity)
        refine = cleanse.refine_customers if entity == "customers" else cleanse.refine_transactions
        writer = (
            refine(source, settings).writeStream.format("parquet").options(**COMPRESSION).outputMode("append")
            .option("checkpointLocation", ckpt).option("path", path)
            .trigger(availableNow=True).queryName(f"rebuild_{table}")
        )
        with state_on_disk(store.spark):
            query = writer.start()
        jobs.finish(query)
        built[table] = (path, ckpt)
    table = SILVER_TABLES["branches"]
    path, ckpt = store.fresh_location("silver", table)
    cleanse.refine_branches(store.read("bronze", BRONZE_TABLES["branches"]), settings).write.mode(
        "overwrite").parquet(path, **COMPRESSION)
    built[table] = (path, ckpt)
    store.point_to("silver", built)


def export_partitioned(flags: DataFrame, path: str, partition: str = "flag_id") -> DataFrame:
    """Write rows to a folder partitioned by ``partition`` (replacing earlier
    content) and return them read back from the folder."""
    spark = flags.sparkSession
    # Large values are split over several tasks; small ones still get one file.
    flags.hint("rebalance", partition).write.mode("overwrite").partitionBy(partition).parquet(path)
    back = spark.read.parquet(path)
    return back.select(*flags.columns)


def read_partition(spark, path: str, value: str, partition: str = "flag_id") -> DataFrame:
    """Rows of one partition value; the scan touches only that sub-folder."""
    return spark.read.parquet(path).where(F.col(partition) == value)


QUARANTINE = {
    "customers": quality.quarantine_customers,
    "transactions": quality.quarantine_transactions,
    "branches": quality.quarantine_branches,
}


def load_with_quarantine(store: LayerStore, rows: DataFrame, entity: str, settings: Settings = DEFAULT) -> None:
    """Load raw rows into the bronze table of ``entity``, but for those that fail its checks.

    These go to ``bronze.quarantine_<entity>``, with every reason.  Both tables
    are replaced, so this is for roots that load ``entity`` in batch.
    """
    bad, good = QUARANTINE[entity](rows)
    store.overwrite(bad, "bronze", f"quarantine_{entity}")
    stamped = cleanse.stamp_ingest_time(good.select(*BUSINESS_COLUMNS[entity]), settings.ingest_ts)
    store.overwrite(stamped, "bronze", BRONZE_TABLES[entity])


def merge_into_current(store: LayerStore, incoming: DataFrame, entity: str, table: str,
                       layer: str = "silver", buckets: int = 64) -> None:
    """Upsert raw versions of ``entity`` into its current-state table.

    Each key keeps its winning version (newer replaces older; an older
    arrival never overwrites a newer one; unseen keys are inserted).  The
    state is partitioned into hash buckets of the key, so a merge reads and
    rewrites only the buckets its incoming rows touch, not the whole table.
    The new state of those buckets is first written to a staging folder of
    its own, then replaces them with a dynamic partition overwrite.  The
    merge is union-then-latest, so a replayed batch (for example after a
    failure between the two writes) gives the same table.
    """
    import uuid

    from ledgerloom.operators import versions

    key = "customer_id" if entity == "customers" else "transaction_id"
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    rows = incoming.where(F.col(key).isNotNull()).withColumn("bucket", bucket)
    touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    merged_input = rows.drop("bucket")
    if store.exists(layer, table):
        current = store.read(layer, table).where(F.col("bucket").isin(touched)).drop("bucket")
        merged_input = current.unionByName(merged_input)
    merged = versions.merge_latest(None, merged_input, entity).withColumn("bucket", bucket)
    staging = f"{store.root}/state/{layer}/{table}/staging-{uuid.uuid4().hex}"
    # One file per small bucket; large buckets are split over several tasks.
    merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(staging, **COMPRESSION)
    store.replace_partitions(store.spark.read.parquet(staging), layer, table, ["bucket"])
