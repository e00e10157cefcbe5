"""Properties of the cleaning operators over generated rows."""

from __future__ import annotations

from hypothesis import given, settings as hsettings
from hypothesis import strategies as st

from ledgerloom.operators import cleanse
from ledgerloom.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

text = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A ", "n/a", "01-06-2024 10:00", "30-02-2024 10:00"]))
amount = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, -1.5, 10000.0, 10000.01]))
row = st.tuples(text, text, text, text, text, amount, text, text, text)


@hsettings(max_examples=10, deadline=None)
@given(st.lists(row, max_size=25))
def test_dedupe_and_fill_are_idempotent(spark, rows):
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    once = cleanse.dedupe_rows(df, TRANSACTION_COLUMNS)
    twice = cleanse.dedupe_rows(once, TRANSACTION_COLUMNS)
    assert once.count() == twice.count() == df.distinct().count()
    filled = cleanse.fill_nulls(df, TRANSACTION_COLUMNS)
    assert sorted(map(tuple, cleanse.fill_nulls(filled, TRANSACTION_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, filled.collect()), key=repr)
    assert all(v is not None for r in filled.collect() for v in r)


@hsettings(max_examples=10, deadline=None)
@given(st.lists(row, max_size=25))
def test_refined_rows_never_fail_and_keep_distinct_count(spark, rows):
    df = cleanse.stamp_ingest_time(spark.createDataFrame(rows, TRANSACTION_SCHEMA))
    refined = cleanse.refine_transactions(df).collect()
    assert len(refined) == spark.createDataFrame(rows, TRANSACTION_SCHEMA).distinct().count()
    for r in refined:
        assert r["channel"] is None or r["channel"] == r["channel"].lower()
