"""Spark session settings the jobs rely on, and the shared scratch folder.

Jobs are written against any session, but these settings are the intended
ones: UTC session time (event times are UTC instants), adaptive execution
with skew-join splitting (one customer can hold a large share of all
transactions), and Arrow for the few vectorized Python steps.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.scratch import Scratch

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_STATE = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot customer's join also where the next step could reuse its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Deduplicating streams remember every row; that state lives on disk.
    STATE_STORE: DISK_STATE,
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ledgerloom",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextlib.contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started in this context keep their state on disk, unless the session names a store.

    Spark's own default keeps it in memory.  A stream that has a checkpoint
    goes on with the store it began with.  Nor is the number of stored rows
    tracked, unless the session asks for it: that reads each key once more.
    """
    wanted = {STATE_STORE: DISK_STATE, COUNT_STATE: "false"}
    unset = [name for name in wanted if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, wanted[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the folder all executors share and read
    it back, so several consumers share one computation and a lost executor
    does not force a recomputation from the raw data."""
    return Scratch(df.sparkSession).result(df)
