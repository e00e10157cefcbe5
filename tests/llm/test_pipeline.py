"""The corpus pipeline from documents to token ids, with planted copies and test items."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_planted_documents(spark, data_dir, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    source, folder = f"{data_dir}/sf0.001", str(tmp_path)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    tests = spark.read.parquet(f"{source}/benchmark.parquet")
    tests.write.parquet(f"{folder}/benchmark.parquet")
    spark.read.parquet(f"{source}/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    item = tests.where("length(text) > 80").first().text
    # Made up for the test: a text, a copy of it on one line with a word replaced, one with a test item, and none at all.
    words = [f"plain{i}word" for i in range(120)]
    own = " ".join(words[:60]) + "\n" + " ".join(words[60:])
    copy = " ".join(words).replace("plain7word", "other")
    planted = [(1_000_001, own), (1_000_002, copy), (1_000_003, "Before it.\n" + item + "\nAfter it."), (1_000_004, None)]
    more = spark.createDataFrame(planted, "doc_id long, text string").select(
        "doc_id", "text", F.lit("en").alias("lang"), F.lit("a").alias("source"), F.length("text").cast("long").alias("n_chars"))
    docs.unionByName(more.select(*(F.col(f.name).cast(f.dataType) for f in docs.schema))).write.parquet(
        f"{folder}/documents.parquet")

    now = spark.read.parquet(f"{folder}/documents.parquet")
    columns = now.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in now.select("doc_id").collect()}
        now = spark.createDataFrame(stage(spark, now, folder).collect(), now.schema)
        after = {r.doc_id for r in now.select("doc_id").collect()}
        assert now.columns == columns and after <= before, name
    assert 1_000_001 in after and not after & {1_000_002, 1_000_003}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == after
