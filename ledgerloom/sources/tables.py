"""Layer tables under one storage root.

``root`` holds everything a deployment needs::

    root/landing/<entity>/...          landing files
    root/tables/<layer>/<table>/       Parquet tables
    root/checkpoints/<layer>/<table>/  streaming progress, keyed by layer
    root/pointers/<layer>/             current locations after a rebuild

Each table has exactly one kind of writer: a streaming append (its
``_spark_metadata`` log is then authoritative) or a batch overwrite.  Tables
are also registered in the session catalog as ``<layer>.<table>`` with an
explicit location, so a new session re-attaches existing files.  Roots that
share a catalog need different prefixes, which go before the layer's name.

Tables that belong together are replaced as a set: each is written to a new
folder, and one record then makes all of them current.  The old folders stay.
"""

from __future__ import annotations

import dataclasses
import time
import uuid
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.session import state_on_disk

LAYERS = ("bronze", "silver", "gold")
COMPRESSION = {"compression": "zstd"}  # a third smaller than Spark's default
BRONZE_TABLES = {
    "customers": "bronze_customers",
    "transactions": "bronze_transactions",
    "branches": "bronze_branches",
}
SILVER_TABLES = {
    "customers": "silver_customers",
    "transactions": "silver_transactions",
    "branches": "silver_branches",
}
GOLD_TABLES = [
    "gold_joined_transactions_customers_branches",
    "gold_customer_segments",
    "gold_fraud_flags",
    "gold_comprehensive_aggregated",
]


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The frame that ``read`` returns, or None if its folder is missing or empty.

    Any other error is raised: taking a failed read for a missing table would
    let the next write replace the table's rows.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


@dataclasses.dataclass
class LayerStore:
    spark: SparkSession
    root: str
    catalog_prefix: str = ""

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self._pointers: dict = {}

    # Locations ------------------------------------------------------------
    def landing_path(self, entity: str) -> str:
        return f"{self.root}/landing/{entity}"

    def table_name(self, layer: str, table: str) -> str:
        """The table's name in the catalog."""
        return f"{self.catalog_prefix}{layer}.{table}"

    def _current(self, layer: str, table: str) -> tuple[str, str] | None:
        """(table path, checkpoint path) recorded by a rebuild, if any.

        A store reads a layer's records once, so it keeps to one set of tables
        while another store replaces them.
        """
        if layer not in self._pointers:
            self._pointers[layer] = self._read_pointers(layer)
        return self._pointers[layer].get(table)

    def _read_pointers(self, layer: str) -> dict[str, tuple[str, str]]:
        records = read_if_present(lambda: self.spark.read.json(f"{self.root}/pointers/{layer}"))
        if records is None:
            return {}
        latest = records.groupBy("name").agg(F.max_by(F.struct("location", "checkpoint"), "written").alias("now"))
        return {r["name"]: tuple(r["now"]) for r in latest.collect()}

    def table_path(self, layer: str, table: str) -> str:
        current = self._current(layer, table)
        return current[0] if current else f"{self.root}/tables/{layer}/{table}"

    def checkpoint_path(self, layer: str, table: str) -> str:
        current = self._current(layer, table)
        return current[1] if current else f"{self.root}/checkpoints/{layer}/{table}"

    def fresh_location(self, layer: str, table: str) -> tuple[str, str]:
        """New, unused table and checkpoint folders for a rebuild."""
        tag = uuid.uuid4().hex[:12]
        return (f"{self.root}/tables/{layer}/{table}__{tag}",
                f"{self.root}/checkpoints/{layer}/{table}__{tag}")

    def point_to(self, layer: str, built: dict[str, tuple[str, str]]) -> None:
        """Make rebuilt tables current together: ``built`` has the table and
        checkpoint folder by table name.  All records are one file, so readers
        see either every new table or none; the catalog entries follow."""
        self._current(layer, "")
        written = time.time_ns()
        records = self.spark.createDataFrame([(name, *places, written) for name, places in built.items()],
                                             "name string, location string, checkpoint string, written long")
        records.coalesce(1).write.mode("append").json(f"{self.root}/pointers/{layer}")
        self._pointers[layer].update(built)
        for name, (path, _) in built.items():
            self._register(layer, name, path, self.spark.read.parquet(path).schema)

    # Catalog ----------------------------------------------------------------
    def create_layers(self) -> None:
        for layer in LAYERS:
            self._create_layer(layer)

    def _create_layer(self, layer: str) -> None:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.catalog_prefix}{layer} LOCATION '{self.root}/tables/{layer}'")

    def _register(self, layer: str, table: str, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
        self._create_layer(layer)
        name = self.table_name(layer, table)
        known = self.spark.catalog.tableExists(name)
        if known and not self._same_partitions(name, path, partition_by or []):
            self.spark.sql(f"DROP TABLE {name}")
            known = False
        if known:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE {name}")
        else:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            parts = f"PARTITIONED BY ({', '.join(partition_by)}) " if partition_by else ""
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet {parts}LOCATION '{path}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(name)

    def _same_partitions(self, name: str, path: str, partition_by: list[str]) -> bool:
        """Whether the catalog entry can stay for a table at ``path`` with these partitions.

        An entry keeps its partition columns, and the folder of each partition,
        when its location changes.  Dropping it leaves the files in place; an
        entry that owns its files is never given up for another one.
        """
        held = [c.name for c in self.spark.catalog.listColumns(name) if c.isPartition]
        if not held and not partition_by:
            return True
        about = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if held == partition_by and urlsplit(about["Location"]).path == urlsplit(path).path:
            return True
        if about["Type"] != "EXTERNAL":
            raise ValueError(f"{name} owns its files, so it can't be registered anew for {path}")
        return False

    def create_table(self, layer: str, table: str, schema: StructType) -> None:
        self._register(layer, table, self.table_path(layer, table), schema)

    def create_layers_and_tables(self) -> None:
        """Layer namespaces plus the typed bronze tables (one per entity)."""
        self.create_layers()
        for entity, table in BRONZE_TABLES.items():
            self.create_table("bronze", table, schemas.bronze_schema(entity))

    # Reads and writes ----------------------------------------------------------
    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        return read_if_present(lambda: self.read(layer, table)) is not None

    def read_stream(self, layer: str, table: str, schema: StructType) -> DataFrame:
        return self.spark.readStream.schema(schema).parquet(self.table_path(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
        """Replace (or, with ``mode="append"``, extend) a batch table.

        Never used on stream-written tables: rows batch-appended there would
        be invisible to readers that trust the stream's metadata log.
        """
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unsupported write mode {mode!r}")
        path = self.table_path(layer, table)
        writer = df.write.mode(mode).options(**COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._register(layer, table, path, df.schema, partition_by)

    def replace_partitions(self, df: DataFrame, layer: str, table: str, partition_by: list[str] | dict[str, int]) -> None:
        """Replace those partitions of a batch table that ``df`` has rows for.

        If all rows are of one partition, ``partition_by`` may have its values
        by column, which ``df`` then lacks.  Such rows aren't sorted before they
        are written.
        """
        path = self.table_path(layer, table)
        if isinstance(partition_by, dict):
            folder = "/".join([path, *(f"{column}={value}" for column, value in partition_by.items())])
            df.write.mode("overwrite").options(**COMPRESSION).parquet(folder)
            df = df.withColumns({column: F.lit(value) for column, value in partition_by.items()})
        else:
            df.write.mode("overwrite").options(**COMPRESSION, partitionOverwriteMode="dynamic").partitionBy(*partition_by).parquet(path)
        self._register(layer, table, path, df.schema, list(partition_by))

    def append_stream(self, df: DataFrame, layer: str, table: str, trigger: dict,
                      query_name: str | None = None) -> StreamingQuery:
        """Start a checkpointed streaming append into a table."""
        path = self.table_path(layer, table)
        self._register(layer, table, path, df.schema)
        writer = (
            df.writeStream.format("parquet").options(**COMPRESSION).outputMode("append")
            .option("checkpointLocation", self.checkpoint_path(layer, table))
            .option("path", path)
            .trigger(**trigger)
        )
        if query_name:
            writer = writer.queryName(query_name)
        with state_on_disk(self.spark):
            return writer.start()

    def row_count(self, layer: str, table: str) -> int:
        return self.read(layer, table).count()
