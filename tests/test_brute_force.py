"""Queries without a SQL statement of their result, checked against plain
Python brute force on small rows the tests build, or against exact answers."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import unicodedata

import pytest
from hypothesis import given, settings as hsettings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.operators import activity, fraud, rings, screening
from ledgerloom.plans import batch


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def name_key(s: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", s).lower().split())


def test_fuzzy_screening_equals_all_pairs(spark):
    # Made-up names: exact, case and spacing variants, one to three edits,
    # full-width letters and a long name.
    listed = ["Anna Berg", "Olu Tamsi", "Jo Li", "Quentin Marlowe-Hayes"]
    names = ["anna  berg", "Ana Berg", "Anna Brg", "Anja Berx", "Anne Bergs", " OLU TAMSI ", "Olu Tams",
             "Jo Lu", "J Li", "Jo", "Ｊｏ Ｌｉ", "Quentin Marlowe Hayes", "Quentin Marlow-Hays", "x" * 300,
             "Unknown", "Olu Tamsiii"]
    customers = spark.createDataFrame([(f"C{i}", n) for i, n in enumerate(names)], "customer_id string, name string")
    watchlist = spark.createDataFrame([(100 + i, n) for i, n in enumerate(listed)], "entry_id long, listed_name string")
    got = {(r["customer_id"], r["entry_id"], r["distance"])
           for r in screening.screen_fuzzy(customers, watchlist, 2).collect()}
    want = set()
    for (i, n), (j, w) in itertools.product(enumerate(names), enumerate(listed)):
        d = levenshtein(name_key(n), name_key(w))
        if d <= 2:
            want.add((f"C{i}", 100 + j, d))
    assert got == want
    exact = {(r["customer_id"], r["entry_id"]) for r in screening.screen_normalized(customers, watchlist).collect()}
    assert exact == {(c, e) for c, e, d in want if d == 0}


def test_contact_rings_equal_union_find(spark):
    # Made-up contact details; C7 and C8 share only a short number.
    rows = [
        ("C1", "5550100001", "a@example.com"), ("C2", "5550100001", "b@example.com"),
        ("C3", "5550100003", " B@EXAMPLE.COM"), ("C4", "5550100004", "d@example.com"),
        ("C5", "5550100005", "d@example.com"), ("C6", "5550100005", "f@example.com"),
        ("C7", "12345", "g@example.com"), ("C8", "12345", "h@example.com"),
        ("C9", "5550100009", "no-at-sign"), ("C10", "5550100010", "no-at-sign"),
        ("C1", "5550199999", "a@example.com"), ("C11", "5550199999", None),
    ]
    customers = spark.createDataFrame(rows, "customer_id string, phone string, email string")
    got = {(r["customer_id"], r["ring_id"], r["ring_size"])
           for r in rings.connected_rings(rings.contact_edges(customers)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    owners = {}
    for cid, phone, email in rows:
        keys = []
        digits = "".join(ch for ch in phone if "0" <= ch <= "9")
        if len(digits) >= 7:
            keys.append("p" + digits)
        if email and "@" in email:
            keys.append("e" + email.strip().lower())
        for k in keys:
            owners.setdefault(k, set()).add(cid)
    for members in owners.values():
        members = sorted(members)
        for m in members[1:]:
            parent[find(m)] = find(members[0])
    groups = {}
    for cid in {c for members in owners.values() if len(members) > 1 for c in members}:
        groups.setdefault(find(cid), set()).add(cid)
    want = {(c, min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    assert got == want


@hsettings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.integers(0, 60 * 72)), max_size=40))
def test_trailing_counts_equal_brute_force(spark, events):
    base = dt.datetime(2024, 1, 1)
    rows = [(k, base + dt.timedelta(minutes=m), f"T{i}") for i, (k, m) in enumerate(events)]
    df = spark.createDataFrame(rows, "customer_id_trans string, timestamp timestamp, transaction_id string")
    got = sorted(r["transaction_id"] for r in fraud.velocity_window_flags(df, key="customer_id_trans").collect())
    want = []
    for k, t, txid in rows:
        if k is None:
            continue
        n = sum(1 for k2, t2, _ in rows if k2 == k and t - dt.timedelta(hours=24) <= t2 <= t)
        if n > 5:
            want.append(txid)
    assert got == sorted(want)


def test_burst_sessions_equal_brute_force(spark):
    minutes = [0, 10, 40, 70, 100, 130, 161, 300, 300, 320, 350, 380, 410, 440]
    base = dt.datetime(2024, 1, 1)
    rows = [("A", base + dt.timedelta(minutes=m), 1.0) for m in minutes] + [("B", base, 2.0)] * 7
    df = spark.createDataFrame(rows, "customer_id_trans string, timestamp timestamp, amount double")
    got = sorted((r["customer_id_trans"], r["session_start"], r["transactions"])
                 for r in activity.burst_sessions(df).collect())
    # A: 0..130 is one run (6 rows, gaps of 30 or less), 161 starts a new one;
    # 300..440 holds 7 rows; B: 7 rows at one instant.
    assert got == [("A", base, 6), ("A", base + dt.timedelta(minutes=300), 7), ("B", base, 7)]


def test_sketches_within_stated_error(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    silver = batch.silver_transactions(spark, source)
    approx = {r["branch_id_trans"]: r["customers"]
              for r in batch.approx_distinct_customers_per_branch(spark, source).collect()}
    exact = {r["branch_id_trans"]: r["n"] for r in silver.groupBy("branch_id_trans").agg(
        F.count_distinct("customer_id_trans").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)
    quant = batch.amount_quantiles_per_channel(spark, source).collect()
    for row in quant:
        amounts = sorted(r["amount"] for r in silver.where(
            F.col("channel").eqNullSafe(F.lit(row["channel"])) & F.col("amount").isNotNull()
            & ~F.isnan("amount")).select("amount").collect())
        assert row["n"] == len(amounts)
        for q, value in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * len(amounts))
            lo, hi = amounts.index(value) + 1, len(amounts) - amounts[::-1].index(value)
            slack = max(1, 0.01 * len(amounts))
            assert lo - slack <= target <= hi + slack
    top = batch.approx_top_customers(spark, source).collect()
    assert len(top) == 20 and top[0]["customer_id_trans"] == "C0000000042"


def test_fraud_scores_rank_holdout(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    scores = batch.fraud_model_scores(spark, source)
    reviews = spark.read.parquet(f"{source}/fraud_reviews.parquet")
    labels = reviews.groupBy("transaction_id").agg(
        F.max(F.struct("reviewed_at", "review_id", "is_fraud")).getField("is_fraud").alias("label"))
    holdout = labels.where(F.col("label").isNotNull() & F.substring("transaction_id", -1, 1).isin("0", "1"))
    scored = holdout.join(scores, "transaction_id").collect()
    positives = [r["fraud_score"] for r in scored if r["label"] == 1]
    negatives = [r["fraud_score"] for r in scored if r["label"] == 0]
    if len(positives) < 50:
        pytest.skip("holdout has fewer than 50 positive labels")
    wins = sum((p > n) + 0.5 * (p == n) for p in positives for n in negatives)
    auc = wins / (len(positives) * len(negatives))
    assert auc >= 0.65
    silver_ids = batch.silver_transactions(spark, source).where("transaction_id IS NOT NULL").select(
        "transaction_id").distinct().count()
    assert scores.count() == silver_ids
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_branch_local_hours_equal_zoneinfo(spark):
    import zoneinfo

    from ledgerloom.operators import metrics

    base = dt.datetime(2024, 3, 10, 6, 30)
    # Made-up enriched rows around a daylight-saving change, plus unknown zones.
    rows = [
        ("T1", "B1", "North", "America/New_York", base, 10.0),
        ("T2", "B1", "North", "America/New_York", base + dt.timedelta(hours=1), 5.5),
        ("T3", "B2", "South", "Asia/Kolkata", base, 1.25),
        ("T4", "B3", "West", "Unknown", base, 2.0),
        ("T5", "B4", "East", "EST", base, 3.0),
        ("T6", "B2", "South", "Asia/Kolkata", None, 4.0),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, branch_id_trans string, branch_name string, "
                                     "timezone string, timestamp timestamp, amount double")
    got = {(r["branch_id_trans"], r["local_hour"], r["transactions"], r["amount"])
           for r in metrics.branch_local_hour_activity(df).collect()}
    known = set(metrics.zone_names(spark))
    want = {}
    for txid, branch, _, zone, ts, amount in rows:
        if ts is None:
            continue
        hour = None
        if zone in known:
            hour = ts.replace(tzinfo=dt.timezone.utc).astimezone(zoneinfo.ZoneInfo(zone)).hour
        n, total = want.get((branch, hour), (0, 0.0))
        want[(branch, hour)] = (n + 1, total + amount)
    assert got == {(b, h, n, t) for (b, h), (n, t) in want.items()}
