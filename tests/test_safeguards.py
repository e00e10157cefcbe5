"""Failed reads are errors, not missing tables; long chains of links are followed to their end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.timeparse import strict_timestamp
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.rings import connected_rings
from ledgerloom.sources.tables import LayerStore


def test_long_chain_of_contacts_is_one_ring(spark):
    # Made-up ids: each customer shares one contact with the next.
    edges = [(f"C{i:04d}", f"p:{k}") for i in range(300) for k in (i, i + 1)]
    rings = connected_rings(spark.createDataFrame(edges, "customer_id string, contact string")).collect()
    assert len(rings) == 300 and {(r.ring_id, r.ring_size) for r in rings} == {("C0000", 300)}


def test_components_ignore_loops_repeats_and_nulls(spark):
    edges = [(1, 1), (2, 3), (3, 2), (3, 4), (3, 4), (9, None), (7, 8)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {2: 2, 3: 2, 4: 2, 7: 7, 8: 7}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, scratch):
    store = LayerStore(spark, scratch)
    assert not store.exists("silver", "state")
    os.makedirs(f"{scratch}/tables/silver/state")
    # Deliberately broken: this is no Parquet file.
    with open(f"{scratch}/tables/silver/state/part-0.parquet", "w") as file:
        file.write("broken")
    with pytest.raises(Exception):
        store.exists("silver", "state")


def test_event_time_with_trailing_newline_is_rejected(spark):
    rows = spark.createDataFrame([("01-02-2024 10:00",), ("01-02-2024 10:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(strict_timestamp(F.col("t"))).collect()] == [False, True]
