"""Flags for transactions away from the customer's usual location, kept right on the stream.

A customer's usual location is the most frequent one, so later transactions can
change it, and with it the flags of earlier ones.  Each micro-batch stores its
rows and their totals by customer and location.  Totals of all batches add up,
which tells whose usual location has changed.  Only partitions that hold earlier
transactions of these customers are worked out anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import schemas
from ledgerloom.config import DEFAULT, Settings
from ledgerloom.operators import enrich, fraud
from ledgerloom.operators.totals import totals_by
from ledgerloom.sources.tables import SILVER_TABLES, LayerStore
from ledgerloom.streaming.jobs import AVAILABLE_NOW, silver_transaction_stream

TABLE = "gold_new_geolocation_flags"
BUCKETS = 64


def _usual(totals: DataFrame, name: str) -> DataFrame:
    return fraud.customer_profile(totals).select(
        F.col("customer_id_trans").alias("customer"), F.col("usual_location").alias(name))


def new_geolocation_stream(store: LayerStore, settings: Settings = DEFAULT, trigger: dict = AVAILABLE_NOW,
                           table: str = TABLE, buckets: int = BUCKETS,
                           source: DataFrame | None = None) -> StreamingQuery:
    """After every micro-batch, the flags equal the batch rule over all transactions so far.

    ``source`` is the stream of silver transactions, by default all of them.
    Silver customers and branches have to be complete before the stream starts.
    A micro-batch that is repeated after a stop replaces what it wrote before.
    Read the table with :func:`new_geolocation_flags`.
    """
    spark, state = store.spark, f"{store.root}/state/{table}"
    customers, branches = (store.read("silver", SILVER_TABLES[e]) for e in ("customers", "branches"))

    def keep(rows: DataFrame, name: str, *partition: str) -> DataFrame:
        path = f"{state}/{name}"
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def process(batch: DataFrame, epoch: int) -> None:
        joined = enrich.enrich_transactions(batch, customers, branches, settings).select(
            *fraud.RULE_INPUT, F.pmod(F.xxhash64("customer_id_trans"), F.lit(buckets)).cast("int").alias("bucket"),
            F.lit(epoch).cast("long").alias("epoch"))
        rows = keep(joined, "rows", "epoch", "bucket")
        new = rows.where(F.col("epoch") == epoch)
        if new.isEmpty():
            return
        totals = keep(totals_by(new, ["customer_id_trans", "location"]).withColumn("epoch", F.lit(epoch).cast("long")),
                      "totals", "epoch")
        met = totals.where(F.col("epoch") == epoch).select("customer_id_trans").distinct()
        own = totals.join(met, "customer_id_trans", "left_semi")
        moved = _usual(own.where(F.col("epoch") < epoch), "before").join(_usual(own, "after"), "customer").where(
            ~F.col("before").eqNullSafe(F.col("after")))
        stale = rows.where(F.col("epoch") < epoch).join(moved, F.col("customer_id_trans") == F.col("customer"), "left_semi")
        places = stale.select("epoch", "bucket").distinct().groupBy("epoch").agg(F.collect_set("bucket").alias("buckets")).collect()
        chosen = F.col("epoch") == epoch
        for place in places:
            chosen |= (F.col("epoch") == place["epoch"]) & F.col("bucket").isin(place["buckets"])
        again = rows.where(chosen)
        usual = _usual(totals, "usual")
        away = again.join(usual, again["customer_id_trans"] == usual["customer"]).where(
            ~F.col("location").eqNullSafe(F.col("usual")))
        flag_id, flag_type, confidence = fraud.NEW_GEOLOCATION
        flags = away.select(
            F.lit(flag_id).alias("flag_id"), "transaction_id", F.lit(flag_type).alias("flag_type"),
            F.lit(float(confidence)).alias("confidence_score"), F.lit(settings.run_ts).alias("timestamp"), "epoch", "bucket")
        # A partition without rows would not be replaced, so each has one that is no flag.
        blank = again.select("epoch", "bucket").distinct()
        store.replace_partitions(flags.unionByName(blank, allowMissingColumns=True), "gold", table, ["epoch", "bucket"])

    source = silver_transaction_stream(store) if source is None else source
    return (
        source.writeStream.option("checkpointLocation", store.checkpoint_path("gold", table))
        .foreachBatch(process).trigger(**trigger).queryName("new_geolocation").start()
    )


def new_geolocation_flags(store: LayerStore, table: str = TABLE) -> DataFrame:
    """The flags that hold after the last micro-batch (none yet: empty)."""
    if not store.exists("gold", table):
        return store.spark.createDataFrame([], fraud.flag_schema())
    return store.read("gold", table).where("flag_id is not null").select(*schemas.FLAG_COLUMNS)
