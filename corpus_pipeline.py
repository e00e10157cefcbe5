"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``docs`` has
the columns of the ``documents`` table; ``folder`` holds the tables ``labels``
and ``benchmark``.  All stages but the last return those columns again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import bpe, decontaminate, lines, near_duplicates, queries, toxicity
from ledgerloom.scratch import Scratch


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(docs, folder), queries.TOXIC_FROM)


def drop_duplicate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that an earlier line already says go, and documents with no other lines."""
    return lines.drop_duplicate_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a test item go."""
    return decontaminate.drop_contaminated(docs, queries.read(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining document."""
    return bpe.encode_texts(docs, bpe.Vocabulary.read(queries.tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_duplicate_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again."""
    docs = queries.read(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.table(stage(spark, docs, sf_dir))
            scratch.drop_last(1)
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))
