"""Landing files matched by header name; the transactions are made up for the test."""

from __future__ import annotations

import pytest

from ledgerloom.sources.tables import LayerStore
from ledgerloom.streaming import headers, jobs


def land(folder, name, text):
    path = folder / "landing" / "transactions" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")


def test_columns_move_between_files(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path), "moved_")
    store.create_layers_and_tables()
    usual = "transaction_id,customer_id_trans,branch_id_trans,channel,transaction_type,amount,currency,timestamp,status\n"
    land(tmp_path, "a/1.csv", usual + 'T1,C1,B1,"a,b",x,1.5,USD,t,ok\nT2,,,,,,,,\n')
    land(tmp_path, "b/2.csv", '\ufeff"STATUS", Amount ,note,transaction_id\n new ,NaN,?,T3\nold,12x,?,T4\n')
    land(tmp_path, "b/3.csv", "transaction_id\n")

    def run():
        jobs.finish(headers.read_headers(store, "transactions"))
        jobs.finish(headers.ingest_by_header(store, "transactions"))
        return {r.transaction_id: r for r in store.read("bronze", "bronze_transactions").collect()}

    rows = run()
    assert sorted(rows) == ["T1", "T2", "T3", "T4"]
    assert (rows["T1"].channel, rows["T1"].amount, rows["T1"].status) == ("a,b", 1.5, "ok")
    assert (rows["T3"].status, str(rows["T3"].amount), rows["T3"].currency) == (" new ", "nan", None)
    assert rows["T4"].amount is None and rows["T2"].status is None
    report = {r.file[-5:]: r for r in store.read("bronze", "transactions_headers").collect()}
    assert report["1.csv"].missing == [] and report["1.csv"].unknown == []
    assert report["2.csv"].unknown == ["note"] and len(report["2.csv"].missing) == 6

    # A file without a known header stops the run, and the next one takes it up.
    land(tmp_path, "c/4.csv", "transaction_id,status\nT5,late\n")
    with pytest.raises(Exception, match="no header has been read"):
        jobs.finish(headers.ingest_by_header(store, "transactions"))
    assert run()["T5"].status == "late" and len(run()) == 5
