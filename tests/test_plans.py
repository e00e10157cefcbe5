"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import batch


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = [
    "refine_transactions_silver", "build_enriched_transactions", "build_customer_segments",
    "build_fraud_flags", "build_comprehensive_metrics", "flag_velocity_windowed", "customer_360",
]


@pytest.mark.parametrize("job", CORE)
def test_no_python_and_no_cartesian(spark, data_dir, job):
    plan = plan_of(getattr(batch, job)(spark, f"{data_dir}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{job} plans {banned}"


def test_scans_read_only_needed_columns(spark, data_dir):
    df = batch.customer_lifetime_totals(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "ReadSchema: struct<transaction_id:string" in plan or "transaction_id" in plan
    # Landing bookkeeping columns are never read by silver jobs.
    assert "landed_at" not in plan and "source_file" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = plan_of(batch.duplicate_delivery_report(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan


def test_fixed_dimensions_are_broadcast(spark, data_dir):
    assert "BroadcastHashJoin" in plan_of(batch.flag_watchlist(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan_of(batch.build_enriched_transactions(spark, f"{data_dir}/sf0.001"))


def test_join_keys_filter_before_dedupe(spark, data_dir):
    # The inner joins drop NULL keys; Catalyst pushes that below the
    # deduplication into the Parquet scan, so those rows are never shuffled.
    plan = plan_of(batch.build_enriched_transactions(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(branch_id_trans), IsNotNull(customer_id_trans)]" in plan


def test_hot_key_split_equals_plain_join(spark, data_dir):
    from ledgerloom.config import Settings
    from tests.compare import spark_rows

    source = f"{data_dir}/sf0.01"
    plain = spark_rows(batch.build_enriched_transactions(spark, source))
    split = batch.build_enriched_transactions(spark, source, Settings(hot_key_share=0.05))
    assert spark_rows(split) == plain
    # The hot customer's rows meet its customer rows in a broadcast join.
    assert plan_of(split).count("BroadcastHashJoin") >= 3
    flags = spark_rows(batch.build_fraud_flags(spark, source))
    assert spark_rows(batch.build_fraud_flags(spark, source, Settings(hot_key_share=0.05))) == flags


def customer_groupings_above_a_join(df, facts: str) -> int:
    """Groupings by customer whose input comes from ``facts`` through a join, not added up before."""

    def reaches(node) -> bool:
        """Do the rows of ``facts`` get here without an aggregate on the way?"""
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Aggregate":
            return False
        return facts in node.toString() if not children else any(map(reaches, children))

    def joined(node) -> bool:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Aggregate":
            return False
        return node.nodeName() == "Join" and reaches(node) or any(map(joined, children))

    def count(node) -> int:
        children = [node.children().apply(i) for i in range(node.children().size())]
        own = node.nodeName() == "Aggregate" and "customer_id_trans" in node.groupingExpressions().toString()
        return (own and any(map(joined, children))) + sum(map(count, children))

    return count(df._jdf.queryExecution().optimizedPlan())


def test_totals_are_taken_before_customers_are_joined(spark, data_dir):
    from ledgerloom.config import DEFAULT
    from ledgerloom.operators import enrich, fraud, metrics, totals
    from ledgerloom.session import materialize

    source = f"{data_dir}/sf0.001"
    # A mark that only the transactions' scan shows in the plan.
    tx = materialize(batch.silver_transactions(spark, source).withColumnRenamed("currency", "currency_of_facts")).withColumn(
        "currency", F.col("currency_of_facts"))
    customers, branches = (materialize(f(spark, source)) for f in (batch.silver_customers, batch.silver_branches))
    enriched = enrich.enrich_transactions(tx, customers, branches)
    assert customer_groupings_above_a_join(metrics.customer_metrics(enriched), "currency_of_facts") == 1
    added = totals.joined_totals(tx, customers, branches)
    jobs = [metrics.customer_metrics(added), fraud.flag_velocity_lifetime(added),
            fraud.fraud_flags(enriched, spark.createDataFrame([("x",)], "listed_name string"), DEFAULT,
                              profile=fraud.customer_profile(added))]
    assert [customer_groupings_above_a_join(job, "currency_of_facts") for job in jobs] == [0, 0, 0]


def test_duplicate_report_shuffles_each_row_once(spark):
    from ledgerloom.operators import quality

    # Made-up deliveries: NULL and NaN are equal to themselves, and a version can be in several files.
    columns = ("transaction_id string, customer_id_trans string, branch_id_trans string, channel string, "
               "transaction_type string, amount double, currency string, timestamp string, status string, "
               "source_file string, landed_at timestamp_ntz")
    times = [dt.datetime(2024, 1, day) for day in range(1, 6)]

    def row(key, amount, status, file, day):
        return key, "C1", None, "ATM", "debit", amount, "USD", "01-01-2024 10:00", status, file, times[day]

    nan = float("nan")
    rows = [row("T1", nan, None, "a", 1), row("T1", nan, None, "b", 3), row("T1", nan, "done", "b", 2), row("T1", nan, "done", "b", 0),
            row("T2", 0.0, "done", "a", 4), row("T2", -0.0, "done", "a", 4), row("T3", 1.0, "done", "a", 1),
            row(None, 1.0, "done", "a", 1), row(None, 1.0, "done", "a", 1)]
    report = quality.duplicate_deliveries(spark.createDataFrame(rows, columns))
    assert plan_of(report).count("Exchange ") == 1
    assert sorted(map(tuple, report.collect())) == [("T1", 4, 2, 2, times[0], times[3]), ("T2", 2, 1, 1, times[4], times[4])]


def test_quantiles_hold_digests_instead_of_whole_rows(spark, data_dir):
    plan = plan_of(batch.amount_quantiles_per_channel(spark, f"{data_dir}/sf0.001"))
    keys = re.findall(r"HashAggregate\(keys=\[(.*?)\]", plan)
    assert any("digest" in k for k in keys) and not any("transaction_id" in k for k in keys)


def test_branch_columns_are_not_shuffled(spark, data_dir):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for customers that are too many to broadcast
    try:
        plan = plan_of(batch.build_enriched_transactions(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set(limit, before)
    assert 0 < plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")
