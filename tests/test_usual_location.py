"""Flags on the stream follow each change of a customer's usual location.

The bank rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.operators import enrich, fraud
from ledgerloom.schemas import SILVER_BRANCH_COLUMNS, SILVER_CUSTOMER_COLUMNS
from ledgerloom.sources.tables import LayerStore
from ledgerloom.streaming import jobs, usual_location
from tests.compare import spark_rows

NOW = dt.datetime(2024, 5, 1)
# (customer, branch) of each transaction, by batch.  N has no location.
BATCHES = [
    ["1A", "1A", "1B", "2B", "3N"],
    ["1B", "1B", "2A"],  # 1 moves to B; 2 is tied and moves to A
    ["2B", "3A", "3A", "9A", "1X"],  # no customer 9, no branch X
    ["1A"],  # tied, back to A
    ["9B"],
    ["3N", "3N", "2B"],
]


def test_flags_equal_the_batch_rule_after_every_batch(spark, scratch, monkeypatch):
    store = LayerStore(spark, scratch, "usual_")
    people = spark.createDataFrame([(c, f"Name {c}") for c in "123"], "customer_id string, name string")
    places = spark.createDataFrame([("A", "a", "East"), ("B", "b", "West"), ("N", "n", None)],
                                   "branch_id string, name string, location string")

    def complete(rows, columns):
        kinds = {"join_date": "date", "last_update": "timestamp", "zip_code": "int", "credit_score": "int"}
        have = rows.columns
        return rows.selectExpr(*(c if c in have else f"cast(null as {kinds.get(c, 'timestamp' if 'Time' in c else 'string')}) {c}"
                                 for c in columns))

    store.overwrite(complete(people, SILVER_CUSTOMER_COLUMNS), "silver", "silver_customers")
    store.overwrite(complete(places, SILVER_BRANCH_COLUMNS), "silver", "silver_branches")
    schema = jobs._silver_transaction_schema()
    seen = set()
    for k, batch in enumerate(BATCHES):
        rows = [(f"T{k}{i}", c, b, "web", "debit", 1.0, "USD", NOW, "completed", NOW) for i, (c, b) in enumerate(batch)]
        store.overwrite(spark.createDataFrame(rows, schema), "silver", "silver_transactions", mode="append")
        if k in (1, 3):  # stopped after the flags were written, before the batch was recorded
            write = store.replace_partitions

            def stop(*args):
                write(*args)
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(store, "replace_partitions", stop)
                with pytest.raises(Exception, match="stopped"):
                    jobs.finish(usual_location.new_geolocation_stream(store, buckets=2))
        jobs.finish(usual_location.new_geolocation_stream(store, buckets=2))
        silver = [store.read("silver", f"silver_{e}") for e in ("transactions", "customers", "branches")]
        want = spark_rows(fraud.flag_new_geolocation(enrich.enrich_transactions(*silver)))
        assert spark_rows(usual_location.new_geolocation_flags(store)) == want
        seen.add(tuple(sorted(map(str, want))))
    assert len(seen) >= 4
