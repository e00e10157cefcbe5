"""Intermediate tables that several steps of one job share.

A job that reads an expensive result more than once, or that iterates, writes
it as Parquet into the folder all executors share.  That cuts the lineage, and
a lost executor costs one read instead of a recomputation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir`` if set, else the session's checkpoint folder,
    else a folder in the warehouse, which every executor reaches as well."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (base or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


class Scratch:
    """Context that writes intermediate tables and removes them at its end.

    ``table`` writes a frame and returns it read back; ``result`` does the same
    for what outlives the context.  Only folders written by this object are
    removed.  Shuffle files of a finished write are released at once.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
        self.written: list[str] = []

    def __enter__(self) -> "Scratch":
        self.cleanup_before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        return self

    def __exit__(self, *_) -> None:
        for path in self.written:
            self._remove(path)
        if self.cleanup_before is None:
            self.spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            self.spark.conf.set(SHUFFLE_CLEANUP, self.cleanup_before)

    def _write(self, df: DataFrame) -> tuple[str, DataFrame]:
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def _remove(self, path: str) -> None:
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    def table(self, df: DataFrame) -> DataFrame:
        path, back = self._write(df)
        self.written.append(path)
        return back

    def result(self, df: DataFrame) -> DataFrame:
        return self._write(df)[1]

    def drop_last(self, keep: int) -> None:
        """Remove every table written so far but the newest ``keep``."""
        while len(self.written) > keep:
            self._remove(self.written.pop(0))
