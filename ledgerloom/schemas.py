"""Fixed schemas of the landing files and the layer tables.

Landing files are headered CSV whose columns bind by position, so the reader
schemas below are what the files must follow.  Silver and gold column orders
are kept here too so that writers and readers agree.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CUSTOMER_COLUMNS = [
    "customer_id", "name", "email", "phone", "address",
    "credit_score", "join_date", "last_update",
]
TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id_trans", "branch_id_trans", "channel",
    "transaction_type", "amount", "currency", "timestamp", "status",
]
BRANCH_COLUMNS = ["branch_id", "name", "location", "timezone"]

# Landing bookkeeping columns: the file a row came from and when it landed.
LANDING_COLUMNS = ["source_file", "landed_at"]

INGEST_TIME = "Extract_Time_UTC"
REPORT_TIME = "Extract_Time_IST"


def _strings(names):
    return [StructField(n, StringType(), True) for n in names]


CUSTOMER_SCHEMA = StructType(
    _strings(CUSTOMER_COLUMNS[:5])
    + [StructField("credit_score", IntegerType(), True)]
    + _strings(CUSTOMER_COLUMNS[6:])
)
TRANSACTION_SCHEMA = StructType(
    _strings(TRANSACTION_COLUMNS[:5])
    + [StructField("amount", DoubleType(), True)]
    + _strings(TRANSACTION_COLUMNS[6:])
)
BRANCH_SCHEMA = StructType(_strings(BRANCH_COLUMNS))

RAW_SCHEMAS = {
    "customers": CUSTOMER_SCHEMA,
    "transactions": TRANSACTION_SCHEMA,
    "branches": BRANCH_SCHEMA,
}
BUSINESS_COLUMNS = {
    "customers": CUSTOMER_COLUMNS,
    "transactions": TRANSACTION_COLUMNS,
    "branches": BRANCH_COLUMNS,
}


def bronze_schema(entity: str) -> StructType:
    """Reader schema plus the ingest stamp."""
    return StructType(
        list(RAW_SCHEMAS[entity].fields)
        + [StructField(INGEST_TIME, TimestampType(), True)]
    )


# Column order of the silver and gold tables.
SILVER_CUSTOMER_COLUMNS = CUSTOMER_COLUMNS + [
    "city", "state", "zip_code", "credit_score_category", REPORT_TIME,
]
SILVER_TRANSACTION_COLUMNS = TRANSACTION_COLUMNS + [REPORT_TIME]
SILVER_BRANCH_COLUMNS = BRANCH_COLUMNS + [REPORT_TIME]

ENRICHED_COLUMNS = TRANSACTION_COLUMNS + [
    "transaction_extract_time_IST",
    "customer_name", "email", "phone", "address", "city", "state", "zip_code",
    "credit_score_category", "customer_extract_time_IST",
    "branch_name", "location", "timezone", "branch_extract_time_IST",
]
SEGMENT_COLUMNS = ["customer_id", "segment_name", "segment_description", "last_update"]
FLAG_COLUMNS = ["flag_id", "transaction_id", "flag_type", "confidence_score", "timestamp"]
COMPREHENSIVE_COLUMNS = [
    "customer_id_trans", "customer_name", "total_spent", "average_transaction_value",
    "transaction_count", "CLTV", "branch_name", "total_branch_revenue",
    "total_branch_transactions", "channel", "total_channel_transactions",
    "total_channel_revenue",
]
