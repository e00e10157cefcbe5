"""Raw landing tables stored as Parquet datasets under one folder.

A landing export holds one dataset per entity (``raw_customers``,
``raw_transactions``, ``raw_branches``) plus lookup tables
(``watchlist``, ``fraud_reviews``, ``exchange_rates``).  Each raw row carries the business
columns of its landing file plus ``source_file`` and ``landed_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import BUSINESS_COLUMNS

RAW_TABLES = {
    "customers": "raw_customers",
    "transactions": "raw_transactions",
    "branches": "raw_branches",
}


def read_dataset(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet dataset of a landing export folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Raw rows of ``customers``, ``transactions`` or ``branches``."""
    return read_dataset(spark, source_dir, RAW_TABLES[entity])


def business_view(raw: DataFrame, entity: str) -> DataFrame:
    """Only the business columns, in landing-file order."""
    return raw.select(*BUSINESS_COLUMNS[entity])


def read_watchlist(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "watchlist")


def read_exchange_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "exchange_rates")


def read_fraud_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_dataset(spark, source_dir, "fraud_reviews")
