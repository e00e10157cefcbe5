"""Hand-written rows that pin rule boundaries and dirty input.

The rows below are made up for the test.  As-of date 2024-06-30, so the
cutoffs are: new from 2024-05-30, inactive before 2024-03-30 00:00, loyal
before 2019-07-02.
"""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.config import Settings, utc
from ledgerloom.operators import cleanse, enrich, fraud, metrics, segments
from ledgerloom.schemas import BRANCH_SCHEMA, CUSTOMER_SCHEMA, TRANSACTION_SCHEMA

SETTINGS = Settings(as_of=dt.date(2024, 6, 30), run_ts=utc(2024, 6, 30), ingest_ts=utc(2024, 6, 30))

CUSTOMERS = [
    ("C1", "Ada Park", "ada@example.com", "(555) 010-0001", "12 Main St, Springfield, IL 62704", 800, "30-05-2024", "01-06-2024 09:30"),
    ("C1", "Ada Park", "ada@example.com", "(555) 010-0001", "12 Main St, Springfield, IL 62704", 800, "30-05-2024", "01-06-2024 09:30"),
    ("C2", "Bo Reyes", "", None, "7 Elm Rd, Holtsville, NY 00501", 599, "01-07-2019", "01-06-2024 09:30"),
    ("C3", "Cy Novak", "cy@example.com", "+1 555 010 0003 x9", None, None, None, None),
    ("C4", "Watchlisted Name 1", "w@example.com", "5550100004", "9 Oak Ave,Dover,DE 19901", 600, "02-07-2019", "bad"),
    ("C5", "Di Shah", "di@example.com", "555.010.0005", "Apt 4, 3 Pine St, Austin, TX 73301", 700, "29-05-2024", "01-06-2024 09:30"),
]
TRANSACTIONS = [
    ("T01", "C1", "B1", "ATM", "deposit", 10000.00, "USD", "01-06-2024 10:00", "completed"),
    ("T01", "C1", "B1", "ATM", "deposit", 10000.00, "USD", "01-06-2024 10:00", "completed"),
    ("T02", "C1", "B1", "atm", "withdrawal", 10.00, "USD", "01-06-2024 10:05", "completed"),
    ("T03", "C1", "B1", "Web", "transfer", 20.00, "USD", "01-06-2024 10:10", "failed"),
    ("T04", "C1", "B1", "WEB", "transfer", 30.00, "EUR", "01-06-2024 10:15", "completed"),
    ("T05", "C1", "B2", "web", "suspicious", 40.00, "USD", "01-06-2024 10:20", "completed"),
    ("T06", "C1", "B1", None, "deposit", None, "USD", "01-06-2024 10:25", "completed"),
    ("T07", "C2", "B1", "Mobile", "deposit", 10000.00, "USD", "29-03-2024 23:59", "completed"),
    ("T08", "C4", "B2", "Mobile", "Suspicious", 10000.01, "USD", "30-03-2024 00:00", "completed"),
    ("T09", "C9", "B1", "ATM", "deposit", 20000.00, "USD", "15-06-2024 08:00", "completed"),
    ("T10", "C3", "B9", "ATM", "deposit", 5.00, "USD", "n/a", "completed"),
]
BRANCHES = [("B1", "Central", "Springfield", "UTC"), ("B1", "Central", "Springfield", "UTC"), ("B2", "Harbor", None, "UTC")]
# A made-up watchlist entry for the test.
WATCHLIST = [(1, "Watchlisted Name 1", "test", dt.date(2020, 1, 1))]


@pytest.fixture(scope="module")
def layers(spark):
    def bronze(rows, schema):
        return cleanse.stamp_ingest_time(spark.createDataFrame(rows, schema), SETTINGS.ingest_ts)

    cust = cleanse.refine_customers(bronze(CUSTOMERS, CUSTOMER_SCHEMA), SETTINGS)
    tx = cleanse.refine_transactions(bronze(TRANSACTIONS, TRANSACTION_SCHEMA), SETTINGS)
    br = cleanse.refine_branches(bronze(BRANCHES, BRANCH_SCHEMA), SETTINGS)
    watch = spark.createDataFrame(WATCHLIST, "entry_id long, listed_name string, list_source string, listed_on date")
    joined = enrich.enrich_transactions(tx, cust, br, SETTINGS)
    return {"customers": cust, "transactions": tx, "branches": br, "enriched": joined, "watchlist": watch}


def test_silver_customers(layers):
    rows = {r["customer_id"]: r for r in layers["customers"].collect()}
    assert len(layers["customers"].collect()) == 5
    expect = {
        "C1": ("5550100001", " Springfield", "IL", 62704, 800, "excellent", dt.date(2024, 5, 30)),
        "C2": ("", " Holtsville", "NY", 501, 599, "poor", dt.date(2019, 7, 1)),
        "C3": ("155501000039", "Unknown", "Unknown", 0, 0, "very poor", None),
        "C4": ("5550100004", "Dover", "19901", 0, 600, "fair", dt.date(2019, 7, 2)),
        "C5": ("5550100005", " 3 Pine St", "Austin", 0, 700, "good", dt.date(2024, 5, 29)),
    }
    for cid, (phone, city, state, zip_code, score, band, joined) in expect.items():
        r = rows[cid]
        assert (r["phone"], r["city"], r["state"], r["zip_code"], r["credit_score"],
                r["credit_score_category"], r["join_date"]) == (phone, city, state, zip_code, score, band, joined)
    assert rows["C4"]["last_update"] is None
    assert rows["C2"]["email"] == ""


def test_silver_transactions_keep_nulls(layers):
    rows = layers["transactions"].collect()
    assert len(rows) == 10
    t06 = [r for r in rows if r["transaction_id"] == "T06"][0]
    assert t06["channel"] is None and t06["amount"] is None
    t10 = [r for r in rows if r["transaction_id"] == "T10"][0]
    assert t10["timestamp"] is None
    assert {r["channel"] for r in rows} == {"atm", "web", "mobile", None}


def test_branches_and_join(layers):
    br = {r["branch_id"]: r for r in layers["branches"].collect()}
    assert len(br) == 2 and br["B2"]["location"] == "Unknown"
    ids = sorted(r["transaction_id"] for r in layers["enriched"].collect())
    assert ids == ["T01", "T02", "T03", "T04", "T05", "T06", "T07", "T08"]


def _ids(df, key, name_col=None, name=None):
    rows = df.collect()
    if name_col:
        rows = [r for r in rows if r[name_col] == name]
    return sorted(r[key] for r in rows)


def test_segments(layers):
    seg = segments.customer_segments(layers["transactions"], layers["customers"], SETTINGS)
    assert _ids(seg, "customer_id", "segment_name", "High_Value") == ["C1", "C4", "C9"]
    assert _ids(seg, "customer_id", "segment_name", "New_User") == ["C1"]
    assert _ids(seg, "customer_id", "segment_name", "Inactive") == ["C2"]
    assert _ids(seg, "customer_id", "segment_name", "Credit_Risk") == ["C2", "C3"]
    assert _ids(seg, "customer_id", "segment_name", "Loyal") == ["C2"]
    assert {r["last_update"] for r in seg.collect()} == {SETTINGS.run_ts.replace(tzinfo=None)}


def test_flags(layers):
    flags = fraud.fraud_flags(layers["enriched"], layers["watchlist"], SETTINGS)

    def by_rule(fid):
        return _ids(flags, "transaction_id", "flag_id", fid)

    assert by_rule("F1001") == ["T08"]
    assert by_rule("F1002") == ["T01"]
    assert by_rule("F1004") == ["T08"]
    assert by_rule("F1005") == ["T05"]
    # Usual location of C1 is Springfield (5 of 6 rows); T05 was at B2.
    assert by_rule("F1003") == ["T05"]
    constant = fraud.flag_new_geolocation(layers["enriched"], SETTINGS, usual_location="usual_location")
    assert len(constant.collect()) == 8


def test_metrics(layers):
    cm = {r["customer_id_trans"]: r for r in metrics.customer_metrics(layers["enriched"]).collect()}
    c1 = cm["C1"]
    assert (c1["total_spent"], c1["average_transaction_value"], c1["transaction_count"], c1["CLTV"]) == (
        10100.0, 2020.0, 6, 12120.0)
    bm = {r["branch_id_trans"]: r for r in metrics.branch_metrics(layers["enriched"]).collect()}
    assert (bm["B1"]["total_branch_revenue"], bm["B1"]["total_branch_transactions"]) == (20060.0, 6)
    assert (bm["B2"]["total_branch_revenue"], bm["B2"]["total_branch_transactions"]) == (10040.01, 2)
    ch = {r["channel"]: r for r in metrics.channel_metrics(layers["enriched"]).collect()}
    assert (ch["atm"]["total_channel_revenue"], ch["atm"]["total_channel_transactions"]) == (10010.0, 2)
    assert (ch["web"]["total_channel_revenue"], ch["web"]["total_channel_transactions"]) == (90.0, 3)
    assert (ch["mobile"]["total_channel_revenue"], ch["mobile"]["total_channel_transactions"]) == (20000.01, 2)
    assert (ch[None]["total_channel_revenue"], ch[None]["total_channel_transactions"]) == (None, 1)
    combined = metrics.comprehensive_metrics(layers["enriched"], SETTINGS).collect()
    assert len(combined) == 6


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsing_never_raises(spark, ansi):
    from ledgerloom.functions.timeparse import strict_date, strict_timestamp

    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        texts = ["01-06-2024 10:00", "30-02-2024 10:00", "01-06-2024 10:00:00", "2024-06-01 10:00",
                 "n/a", "", None, "１０-０６-２０２４ 10:00", "31-12-2025 23:59", "00-01-2024 00:00"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(strict_timestamp("t")).collect()]
        assert got[0] == dt.datetime(2024, 6, 1, 10, 0)
        assert got[8] == dt.datetime(2025, 12, 31, 23, 59)
        assert all(v is None for i, v in enumerate(got) if i not in (0, 8))
        dates = [r[0] for r in spark.createDataFrame([("29-02-2024",), ("29-02-2023",), ("1-1-2024",)], "t string")
                 .select(strict_date("t")).collect()]
        assert dates == [dt.date(2024, 2, 29), None, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
