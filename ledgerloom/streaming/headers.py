"""Ingest landing files whose columns moved, by the names in their headers.

The files of one entity can have their columns in any order, lack some and
have others besides.  A first stream reads the header of every new file into
the table ``bronze.<entity>_headers``, which also reports what is missing and
what is unknown.  A second one reads the rows and puts every value into the
column that its file's header names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.cleanse import stamp_ingest_time
from ledgerloom.schemas import BUSINESS_COLUMNS, RAW_SCHEMAS
from ledgerloom.sources.landing import CSV_DIALECT
from ledgerloom.sources.tables import BRONZE_TABLES, LayerStore
from ledgerloom.streaming.jobs import AVAILABLE_NOW

BYTE_ORDER_MARK = "\ufeff"


def headers_of(lines: DataFrame, entity: str) -> DataFrame:
    """(file, fields, missing, unknown) from the text lines of new files.

    ``lines`` has value, file and block_start.  The first line of a file is the
    first that is read from its first block.  ``fields`` are the header's names
    in lower case.
    """
    known = F.array(*map(F.lit, BUSINESS_COLUMNS[entity]))
    first = lines.where("block_start = 0").withColumn("place", F.monotonically_increasing_id()).groupBy("file").agg(
        F.min_by("value", "place").alias("header"))
    plain = F.translate("header", BYTE_ORDER_MARK + '"\r', "")
    return first.select("file", F.transform(F.split(plain, ","), lambda c: F.lower(F.trim(c))).alias("fields")).select(
        "file", "fields", F.array_except(known, "fields").alias("missing"), F.array_except("fields", known).alias("unknown"))


def read_headers(store: LayerStore, entity: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Add the headers of new landing files to ``bronze.<entity>_headers``."""
    table = f"{entity}_headers"
    lines = store.spark.readStream.option("recursiveFileLookup", "true").text(store.landing_path(entity)).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block_start"))

    def add(batch: DataFrame, epoch_id: int) -> None:
        store.replace_partitions(headers_of(batch, entity).withColumn("epoch", F.lit(epoch_id)), "bronze", table, ["epoch"])

    return (lines.writeStream.option("checkpointLocation", store.checkpoint_path("bronze", table))
            .foreachBatch(add).trigger(**trigger).queryName(table).start())


def ingest_by_header(store: LayerStore, entity: str, ingest_ts: dt.datetime | None = None,
                     csv_options: dict | None = None, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append new landing files to the bronze table of ``entity``, columns matched by name.

    Names match whatever their case.  A column that a file lacks is NULL in its
    rows, and unknown ones are not stored.  Run :func:`read_headers` first.  A
    file that landed since then stops the run, which takes it up again later.
    """
    spark, schema = store.spark, RAW_SCHEMAS[entity]
    headers = store.read("bronze", f"{entity}_headers").select(F.col("file").alias("own_file"), "fields")
    width = headers.agg(F.max(F.size("fields"))).first()[0]
    options = {**CSV_DIALECT, **(csv_options or {}), "header": "false"}
    cells = spark.readStream.schema(", ".join(f"_{i} string" for i in range(width))).options(**options).csv(
        store.landing_path(entity)).select(F.array(*(f"_{i}" for i in range(width))).alias("cells"),
                                           F.col("_metadata.file_path").alias("file"))
    rows = cells.join(headers, cells["file"] == headers["own_file"], "left").withColumn(
        "fields", F.coalesce("fields", F.raise_error(F.concat(F.lit("no header has been read of "), "file"))))
    names = F.transform(F.slice("cells", 1, F.size("fields")),
                        lambda c: F.lower(F.trim(F.translate(c, BYTE_ORDER_MARK, ""))))
    values = rows.where(~names.eqNullSafe(F.col("fields"))).select(*(
        F.get("cells", F.array_position("fields", f.name) - 1).try_cast(f.dataType).alias(f.name) for f in schema.fields))
    return store.append_stream(stamp_ingest_time(values, ingest_ts), "bronze", BRONZE_TABLES[entity], trigger,
                               query_name=f"ingest_{entity}_by_header")
