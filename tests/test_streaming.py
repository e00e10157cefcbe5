"""Incremental runs on a fresh storage root: rerun, new file, redelivery and
restart in a new session.  The landing files are small CSVs the test writes;
the rows are made up for the test."""

from __future__ import annotations

import os

from ledgerloom.config import Settings, utc
from ledgerloom.operators import cleanse
from ledgerloom.plans import layers
from ledgerloom.sources.tables import LayerStore
from ledgerloom.streaming import jobs

HEADER = "transaction_id,customer_id_trans,branch_id_trans,channel,transaction_type,amount,currency,timestamp,status\n"
FIRST = [
    "T01,C1,B1,ATM,deposit,10000.00,USD,01-06-2024 10:00,completed",
    "T01,C1,B1,ATM,deposit,10000.00,USD,01-06-2024 10:00,completed",
    "T02,C1,B1,atm,withdrawal,10.00,USD,01-06-2024 10:05,completed",
    "T03,C1,B1,Web,transfer,20.00,USD,01-06-2024 10:10,failed",
    "T04,C1,B1,WEB,transfer,30.00,EUR,01-06-2024 10:15,completed",
    "T05,C1,B2,web,suspicious,40.00,USD,01-06-2024 10:20,completed",
    "T06,C1,B1,,deposit,,USD,01-06-2024 10:25,completed",
    "T07,C2,B1,Mobile,deposit,10000.00,USD,29-03-2024 23:59,completed",
    "T08,C4,B2,Mobile,Suspicious,10000.01,USD,30-03-2024 00:00,completed",
    "T09,C9,B1,ATM,deposit,20000.00,USD,15-06-2024 08:00,completed",
    "T10,C3,B9,ATM,deposit,5.00,USD,n/a,completed",
]
SECOND = [
    "T01,C1,B1,ATM,deposit,10000.00,USD,01-06-2024 10:00,completed",
    "T11,C1,B1,POS,payment,12.50,USD,02-06-2024 11:00,completed",
]


def _land(root: str, name: str, lines: list[str]) -> None:
    folder = os.path.join(root, "landing", "transactions", name)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as handle:
        handle.write(HEADER + "\n".join(lines) + "\n")


def _run(store: LayerStore, settings: Settings) -> tuple[int, int]:
    jobs.finish(jobs.ingest_stream(store, "transactions", settings.ingest_ts))
    jobs.finish(jobs.refine_stream(store, "transactions", settings))
    return store.row_count("bronze", "bronze_transactions"), store.row_count("silver", "silver_transactions")


def test_incremental_runs_resume(spark, scratch):
    root = os.path.join(scratch, "root")
    settings = Settings(ingest_ts=utc(2024, 6, 30))
    _land(root, "2024-06-30", FIRST)
    store = LayerStore(spark, root)
    store.create_layers_and_tables()
    assert _run(store, settings) == (11, 10)
    assert _run(store, settings.with_(ingest_ts=utc(2024, 7, 1))) == (11, 10)
    _land(root, "2024-07-02", SECOND)
    assert _run(store, settings.with_(ingest_ts=utc(2024, 7, 2))) == (13, 11)
    fresh = LayerStore(spark.newSession(), root)
    assert _run(fresh, settings.with_(ingest_ts=utc(2024, 7, 3))) == (13, 11)
    stamps = {r[0] for r in fresh.read("bronze", "bronze_transactions").select("Extract_Time_UTC").collect()}
    assert len(stamps) == 2


def test_gold_rerun_replaces_tables(spark, scratch):
    root = os.path.join(scratch, "root")
    settings = Settings(as_of=utc(2024, 6, 30).date(), ingest_ts=utc(2024, 6, 30))
    _land(root, "2024-06-30", FIRST)
    for entity, header, rows in [
        ("customers", "customer_id,name,email,phone,address,credit_score,join_date,last_update\n",
         ['C1,Ada Park,ada@example.com,(555) 010-0001,"12 Main St, Springfield, IL 62704",800,30-05-2024,01-06-2024 09:30',
          'C4,Watchlisted Name 1,w@example.com,5550100004,"9 Oak Ave,Dover,DE 19901",600,02-07-2019,bad']),
        ("branches", "branch_id,name,location,timezone\n", ["B1,Central,Springfield,UTC", "B2,Harbor,,UTC"]),
    ]:
        folder = os.path.join(root, "landing", entity, "all")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as handle:
            handle.write(header + "\n".join(rows) + "\n")
    store = LayerStore(spark, root)
    watchlist = spark.createDataFrame([(1, "Watchlisted Name 1")], "entry_id long, listed_name string")
    first = {r[0]: r[1] for r in layers.refresh_all_layers(store, watchlist, settings).collect()}
    second = {r[0]: r[1] for r in layers.refresh_all_layers(store, watchlist, settings).collect()}
    assert first == second
    assert first["bronze_transactions"] == 11 and first["silver_transactions"] == 10
    assert first["gold_joined_transactions_customers_branches"] == 7


def test_velocity_stream_counts_late_rows(spark, scratch):
    """Rows of one customer arrive out of event-time order across three runs;
    the stream's flags must equal the batch rule over all rows."""
    from pyspark.sql import functions as F

    from ledgerloom.operators import fraud

    root = os.path.join(scratch, "root")
    settings = Settings(ingest_ts=utc(2024, 6, 30))

    def line(i, minute, customer="C1"):
        day, rest = divmod(minute, 24 * 60)
        hour, mins = divmod(rest, 60)
        return f"T{i:03d},{customer},B1,ATM,deposit,1.00,USD,{day + 1:02d}-06-2024 {hour:02d}:{mins:02d},completed"

    # Made-up arrival order: later events first, then the earlier ones.
    groups = [
        [line(i, 600 + 30 * i) for i in range(4)] + [line(50, 100, "C2")],
        [line(10 + i, 500 + 20 * i) for i in range(3)],
        [line(20 + i, 900 + 60 * i) for i in range(3)] + [line(30, 3000)],
        # Delivered again with the channel spelled differently: a row of its own.
        [line(20, 900).replace("ATM", "atm")],
    ]
    store = LayerStore(spark, root)
    store.create_layers_and_tables()
    for n, group in enumerate(groups):
        _land(root, f"g{n}", group)
        jobs.finish(jobs.ingest_stream(store, "transactions", settings.ingest_ts))
        jobs.finish(jobs.refine_stream(store, "transactions", settings))
        jobs.finish(jobs.velocity_window_stream(store, settings))
    got = sorted(r["transaction_id"] for r in jobs.velocity_window_flags(store).collect())
    silver = store.read("silver", "silver_transactions").where(F.col("customer_id_trans").isNotNull())
    want = sorted(r["transaction_id"] for r in fraud.velocity_window_flags(silver, settings).collect())
    assert got == want and len(want) > 0


def test_dedupe_state_keeps_digests_only(spark, scratch):
    root = os.path.join(scratch, "root")
    _land(root, "2024-06-30", FIRST)
    store = LayerStore(spark, root)
    assert _run(store, Settings(ingest_ts=utc(2024, 6, 30))) == (11, 10)
    state = spark.read.format("statestore").load(store.checkpoint_path("silver", "silver_transactions"))
    assert state.select("key.*").columns == ["_digest"]
    assert state.count() == 10


def test_digests_differ_where_rows_do(spark):
    rows = [("a", "1:b", 0.0), ("a1:b", "", 0.0), (None, "-", 0.0), ("-", None, 0.0), ("a", "1:b", 1.0), ("a", "1:b", None)]
    frame = spark.createDataFrame([*rows, ("a", "1:b", -0.0)], "x string, y string, z double")
    assert frame.select(cleanse.row_digest(frame, frame.columns)).distinct().count() == len(rows)
