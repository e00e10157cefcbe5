"""Segment memberships over time; the customers are made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerloom.config import utc
from ledgerloom.operators import segments
from ledgerloom.schemas import CUSTOMER_COLUMNS, TRANSACTION_SCHEMA


def test_history_joins_touching_spans_without_a_row_per_date(spark):
    dates = [dt.date(2024, month, 1) for month in range(1, 7)]
    blank = {c: None for c in CUSTOMER_COLUMNS}
    customers = spark.createDataFrame(
        [tuple((blank | {"customer_id": "C1", "join_date": joined, "credit_score": 700}).values()) + (landed,)
         for joined, landed in (("15-12-2023", utc(2023, 12, 20)), ("20-01-2024", utc(2024, 1, 21)),
                                ("10-04-2024", utc(2024, 4, 11)))],
        ", ".join(f"{c} {'int' if c == 'credit_score' else 'string'}" for c in CUSTOMER_COLUMNS) + ", landed_at timestamp")
    transactions = spark.createDataFrame([], TRANSACTION_SCHEMA).selectExpr("*", "timestamp'2024-01-01' as landed_at")
    history = segments.membership_history(transactions, customers, dates)
    name = segments.NEW_USER[0]
    found = {tuple(r) for r in history.where(history.segment_name == name).collect()}
    assert found == {("C1", name, dates[0], dates[2]), ("C1", name, dates[4], dates[5])}
    assert "explode(sequence(" not in history._jdf.queryExecution().toString()
