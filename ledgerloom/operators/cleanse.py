"""Bronze stamping and bronze-to-silver cleaning.

Every function here takes and returns a DataFrame and works the same on a
batch frame and on a streaming frame, so the incremental silver jobs and
full rebuilds share one definition of "clean".
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.records import address_parts, credit_band
from ledgerloom.functions.text import digits_only
from ledgerloom.functions.timeparse import shift_zone, strict_date, strict_timestamp
from ledgerloom.schemas import (
    BRANCH_COLUMNS,
    CUSTOMER_COLUMNS,
    INGEST_TIME,
    REPORT_TIME,
    SILVER_BRANCH_COLUMNS,
    SILVER_CUSTOMER_COLUMNS,
    SILVER_TRANSACTION_COLUMNS,
    TRANSACTION_COLUMNS,
)

UNKNOWN = "Unknown"
DIGEST = "_digest"


def stamp_ingest_time(df: DataFrame, ingest_ts: dt.datetime | Column | None = None,
                      column: str = INGEST_TIME) -> DataFrame:
    """Add the ingest stamp: a fixed clock value, or the query's current time.

    ``current_timestamp()`` is evaluated once per query (once per micro-batch
    on a stream), so every row of a run carries the same value.
    """
    if ingest_ts is None:
        value = F.current_timestamp()
    elif isinstance(ingest_ts, Column):
        value = ingest_ts
    else:
        value = F.lit(ingest_ts).cast("timestamp")
    return df.withColumn(column, value)


def row_digest(df: DataFrame, columns: Iterable[str]) -> Column:
    """SHA-256 of text and number columns; equal rows have equal digests.

    Each value goes in with its length, so values can't run into each other,
    and NULL differs from every text.  Zeros are equal whatever their sign.
    """
    def part(name: str) -> Column:
        value = F.col(name)
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
            value = value + F.lit(0.0)
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, columns)), 256))


def dedupe_rows(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows equal on ``subset`` (all columns by default).

    NULL equals NULL and NaN equals NaN.  On a stream what was seen is kept in
    the state store across micro-batches and restarts.  It keeps only a digest
    of each row, if the columns are text and numbers: this state grows with the
    whole history, and every run loads it again.
    """
    cols = list(subset) if subset is not None else df.columns
    if df.isStreaming and all(isinstance(df.schema[c].dataType, (StringType, NumericType)) for c in cols):
        return df.withColumn(DIGEST, row_digest(df, cols)).dropDuplicates([DIGEST]).drop(DIGEST)
    return df.dropDuplicates(cols)


def fill_nulls(df: DataFrame, columns: Iterable[str] | None = None, text: str = UNKNOWN,
               number: float = 0) -> DataFrame:
    """NULL text becomes ``text``; NULL or NaN numbers become ``number``.

    Dates and timestamps are left alone.
    """
    wanted = set(columns) if columns is not None else set(df.columns)
    fields = [f for f in df.schema.fields if f.name in wanted]
    text_cols = [f.name for f in fields if isinstance(f.dataType, StringType)]
    num_cols = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    out = df
    if text_cols:
        out = out.na.fill(text, subset=text_cols)
    if num_cols:
        out = out.na.fill(number, subset=num_cols)
    return out


def report_time(df: DataFrame, settings: Settings = DEFAULT, source: str = INGEST_TIME,
                target: str = REPORT_TIME) -> DataFrame:
    """Replace the UTC ingest stamp by its wall-clock time in the report zone."""
    return df.withColumn(target, shift_zone(source, settings.report_zone)).drop(source)


def clean_customer_columns(df: DataFrame) -> DataFrame:
    """Fill, split the address, parse dates, keep phone digits, band scores.

    Runs on deduplicated customer rows.  NULL text becomes ``Unknown`` before
    parsing, so a missing date parses to NULL and a missing phone to ``''``;
    a missing score becomes 0 and therefore ``very poor``.
    """
    filled = fill_nulls(df, CUSTOMER_COLUMNS)
    addr = address_parts("address")
    return (
        filled
        .withColumn("city", F.coalesce(addr["city"], F.lit(UNKNOWN)))
        .withColumn("state", F.coalesce(addr["state"], F.lit(UNKNOWN)))
        .withColumn("zip_code", F.coalesce(addr["zip_code"], F.lit(0)))
        .withColumn("join_date", strict_date("join_date"))
        .withColumn("last_update", strict_timestamp("last_update"))
        .withColumn("phone", digits_only("phone"))
        .withColumn("credit_score_category", credit_band("credit_score"))
    )


def refine_customers(bronze: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bronze customers -> silver customers (batch or stream).

    Rows equal in the eight business columns count once; versions of one
    customer stay separate rows.
    """
    deduped = dedupe_rows(bronze, CUSTOMER_COLUMNS)
    cleaned = clean_customer_columns(deduped)
    return report_time(cleaned, settings).select(*SILVER_CUSTOMER_COLUMNS)


def clean_transaction_columns(df: DataFrame) -> DataFrame:
    """Parse the event time strictly and lower-case the channel (untrimmed)."""
    return (
        df.withColumn("timestamp", strict_timestamp("timestamp"))
        .withColumn("channel", F.lower("channel"))
    )


def refine_transactions(bronze: DataFrame, settings: Settings = DEFAULT,
                        fill_missing: bool = False) -> DataFrame:
    """Bronze transactions -> silver transactions (batch or stream).

    Rows equal in the nine business columns count once, however often and
    whenever they were delivered; a pending and a later completed version
    stay two rows.  NULLs are kept unless ``fill_missing`` is set, in which
    case text becomes ``Unknown`` and amounts 0 *before* deduplication.
    """
    frame = fill_nulls(bronze, TRANSACTION_COLUMNS) if fill_missing else bronze
    deduped = dedupe_rows(frame, TRANSACTION_COLUMNS)
    cleaned = clean_transaction_columns(deduped)
    return report_time(cleaned, settings).select(*SILVER_TRANSACTION_COLUMNS)


def refine_branches(bronze: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Bronze branches -> silver branches: dedupe, then NULL text -> ``Unknown``."""
    deduped = dedupe_rows(bronze, BRANCH_COLUMNS)
    filled = fill_nulls(deduped, BRANCH_COLUMNS)
    return report_time(filled, settings).select(*SILVER_BRANCH_COLUMNS)
