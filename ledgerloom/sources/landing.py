"""Headered CSV landing files, read with a fixed schema bound by position.

Nothing is inferred: the reader schema is what the files must follow, so a
file with an extra column or a renamed header still binds by position, and
unparsable fields become NULL instead of failing the run.  The same reader
serves batch loads (branches, read in full every run) and the incremental
file stream (customers and transactions, each file taken exactly once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import RAW_SCHEMAS

# CSV dialect of the landing files: RFC-4180 quoting, text kept exactly
# (no trimming).  ``nullValue`` can be overridden for files that mark NULLs
# explicitly.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    # Landing folders may hold dated sub-folders; take files at any depth
    # (and never read folder names as partition columns).
    "recursiveFileLookup": "true",
}


def _options(extra: dict | None) -> dict:
    opts = dict(CSV_DIALECT)
    opts.update(extra or {})
    return opts


def read_landing(spark: SparkSession, path: str, entity: str, options: dict | None = None) -> DataFrame:
    """All landing files of ``entity`` under ``path`` as a batch frame."""
    return spark.read.schema(RAW_SCHEMAS[entity]).options(**_options(options)).csv(path)


def stream_landing(spark: SparkSession, path: str, entity: str, options: dict | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New landing files of ``entity`` as a stream (each file exactly once).

    ``path`` may be a glob such as ``landing/transactions/*`` so that files
    landing in new sub-folders are picked up.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[entity]).options(**_options(options))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def stream_raw_rows(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw landing rows kept as Parquet (business columns plus ``source_file``
    and ``landed_at``) as a stream, for jobs that order by landing."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
