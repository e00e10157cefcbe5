"""The enriched table kept current step by step equals a full rebuild after each.

The bank rows are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.enrich import enrich_transactions
from ledgerloom.plans import batch, incremental
from ledgerloom.sources.tables import SILVER_TABLES, LayerStore
from tests.compare import spark_rows

OPEN = ["transaction_extract_time_IST", "customer_extract_time_IST", "branch_extract_time_IST"]


def silver_samples(spark, source):
    """Silver transactions of few customers and branches, some of which have no row or several."""
    picked = F.pmod(F.xxhash64("customer_id"), F.lit(5)) == 0
    customers = batch.silver_customers(spark, source).where(picked)
    return {"transactions": batch.silver_transactions(spark, source).limit(3_000), "customers": customers,
            "branches": batch.silver_branches(spark, source)}


def test_every_step_equals_a_rebuild(spark, data_dir, scratch, monkeypatch):
    rng = random.Random(8)
    rows = {e: df.collect() for e, df in silver_samples(spark, f"{data_dir}/sf0.001").items()}
    schemas = {e: df.schema for e, df in silver_samples(spark, f"{data_dir}/sf0.001").items()}
    for own in rows.values():
        rng.shuffle(own)
    store = LayerStore(spark, scratch, "steps_")
    # Shares of each table that have landed after each step.
    plan = [(0.4, 0.0, 0.3), (0.4, 0.5, 0.3), (0.4, 0.5, 1.0), (0.9, 0.5, 1.0), (1.0, 1.0, 1.0)]
    before, files = (0, 0, 0), {}
    for k, shares in enumerate(plan):
        for entity, old, new in zip(SILVER_TABLES, (before[1], before[0], before[2]), (shares[1], shares[0], shares[2])):
            own, table = rows[entity], SILVER_TABLES[entity]
            start = 0 if entity == "branches" else int(old * len(own))
            fresh = spark.createDataFrame(own[start:int(new * len(own))], schemas[entity])
            store.overwrite(fresh, "silver", table, mode="overwrite" if entity == "branches" else "append")
        before = shares
        if k in (1, 3):  # stopped after the rows were written, before the step was recorded
            write = store.replace_partitions

            def stop(*args):
                write(*args)
                raise RuntimeError("stopped")

            with monkeypatch.context() as patch:
                patch.setattr(store, "replace_partitions", stop)
                with pytest.raises(RuntimeError, match="stopped"):
                    incremental.update_enriched(store)
        step = incremental.update_enriched(store)
        assert incremental.update_enriched(store) == step  # nothing new
        silver = [store.read("silver", SILVER_TABLES[e]) for e in ("transactions", "customers", "branches")]
        want = spark_rows(enrich_transactions(*silver).drop(*OPEN))
        assert spark_rows(incremental.read_enriched(store).drop(*OPEN)) == want
        assert k == 0 or sum(want.values()) > 0
        if k:
            now = {f: p for f, p in spark.read.parquet(store.table_path("gold", incremental.TABLE)).select(
                "_metadata.file_name", "_metadata.file_modification_time").distinct().collect()}
            assert files.items() <= now.items()  # rows of earlier steps stay as they were written
            files = now
