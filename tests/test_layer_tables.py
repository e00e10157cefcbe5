"""Tables of a storage root: replaced as a set, found by name, loaded with a quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import batch, layers
from ledgerloom.sources import raw
from ledgerloom.sources.tables import GOLD_TABLES, SILVER_TABLES, LayerStore


def test_failed_rebuild_leaves_every_gold_table(spark, data_dir, scratch, monkeypatch):
    source = f"{data_dir}/sf0.001"
    store = LayerStore(spark, scratch, "set_")
    for entity, table in SILVER_TABLES.items():
        store.overwrite(getattr(batch, f"silver_{entity}")(spark, source), "silver", table)
    watchlist = raw.read_watchlist(spark, source)
    layers.load_gold(store, watchlist)
    before = {table: store.row_count("gold", table) for table in GOLD_TABLES}
    assert min(before.values()) > 0
    assert {t: spark.table(f"set_gold.{t}").count() for t in GOLD_TABLES} == before

    def fail(*_):
        raise RuntimeError("storage is gone")

    store.overwrite(batch.silver_transactions(spark, source).limit(10), "silver", SILVER_TABLES["transactions"])
    with monkeypatch.context() as patch:
        patch.setattr(layers.fraud, "fraud_flags", fail)
        with pytest.raises(RuntimeError, match="storage is gone"):
            layers.load_gold(store, watchlist)
    fresh = LayerStore(spark, scratch, "set_")
    assert {table: fresh.row_count("gold", table) for table in GOLD_TABLES} == before
    layers.load_gold(fresh, watchlist)
    assert fresh.row_count("gold", GOLD_TABLES[0]) < before[GOLD_TABLES[0]]


def test_two_roots_share_a_catalog(spark, tmp_path):
    for prefix, rows in (("north_", 3), ("south_", 5)):
        LayerStore(spark, str(tmp_path / prefix), prefix).overwrite(spark.range(rows), "silver", "numbers")
    assert spark.table("north_silver.numbers").count() == 3
    assert spark.table("south_silver.numbers").count() == 5


def test_a_name_follows_its_table_to_other_partitions(spark, tmp_path):
    """One catalog name, used for one root after the other."""
    rows = spark.range(6).selectExpr("id", "id % 2 as half", "id % 3 as third")
    for k, parts in enumerate([[], ["half"], ["half"], ["third"], []]):
        store = LayerStore(spark, str(tmp_path / str(k)), "moved_")
        for low in (0, 3):
            some = rows.where(f"id >= {k} and id between {low} and {low + 2}")
            if parts:
                store.replace_partitions(some.withColumn("low", F.lit(low)), "silver", "numbers", [*parts, "low"])
            else:
                store.overwrite(some, "silver", "numbers", mode="append")
        assert sorted(r["id"] for r in spark.table("moved_silver.numbers").select("id").collect()) == list(range(k, 6))
    assert LayerStore(spark, str(tmp_path / "1"), "moved_").row_count("silver", "numbers") == 5


def test_branches_with_unknown_zones_are_set_aside(spark, scratch):
    rows = spark.createDataFrame(
        [("B1", "a", None, "America/New_York", "f"), ("B2", None, "x", "UTC", "f"), (None, "c", "x", "EST", "f"),
         ("B4", "d", "x", "america/new_york", "f"), ("B5", "e", "x", None, "f"), ("B5", "e", "x", None, "f")],
        "branch_id string, name string, location string, timezone string, source_file string")
    store = LayerStore(spark, scratch, "zones_")
    for _ in range(2):
        layers.load_with_quarantine(store, rows, "branches")
    bad = store.read("bronze", "quarantine_branches").collect()
    assert sorted((r["branch_id"] or "", tuple(r["reasons"])) for r in bad) == [
        ("", ("missing_branch_id", "bad_timezone")), ("B4", ("bad_timezone",)),
        ("B5", ("bad_timezone",)), ("B5", ("bad_timezone",))]
    assert sorted(r["branch_id"] for r in store.read("bronze", "bronze_branches").collect()) == ["B1", "B2"]


def test_a_known_partition_is_replaced_without_a_sort(spark, scratch):
    store = LayerStore(spark, scratch, "known_")
    for step, n in ((1, 5), (2, 3), (1, 2)):
        store.replace_partitions(spark.range(n), "gold", "steps", {"step": step})
    assert sorted(map(tuple, spark.table(store.table_name("gold", "steps")).collect())) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 2)]
    store.replace_partitions(spark.range(0), "gold", "steps", {"step": 2})
    assert sorted(map(tuple, store.read("gold", "steps").collect())) == [(0, 1), (1, 1)]


def test_tables_are_written_compactly(spark, scratch):
    store = LayerStore(spark, scratch, "compact_")
    store.overwrite(spark.range(5), "gold", "numbers")
    store.replace_partitions(spark.range(5).withColumn("part", F.lit(1)), "gold", "parts", ["part"])
    for table in ("numbers", "parts"):
        files = store.read("gold", table).inputFiles()
        assert files and all(".zstd." in f for f in files)


def test_streams_do_not_count_their_state(spark):
    from ledgerloom.session import COUNT_STATE, state_on_disk

    with state_on_disk(spark):
        assert spark.conf.get(COUNT_STATE) == "false"
    assert spark.conf.get(COUNT_STATE, None) is None
