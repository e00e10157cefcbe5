"""The text operators applied to whole tables of a data folder.

Each function takes (spark, folder) and reads ``documents``, ``labels``,
``benchmark`` or ``pages`` from it as Parquet.  Tokenizer files come from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import (bpe, decontaminate, main_text, near_duplicates, passages, quality, secrets,
                            token_counts, toxicity, urls)

TOXIC_FROM = 0.7

URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: str = "doc_id"):
    """A third of all documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of copies and near copies of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_secrets(read(spark, folder, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram tokens of every document."""
    return token_counts.count_tokens(read(spark, folder, "documents"),
                                     token_counts.ranked_pieces(tokenizer_file("piece_bpe_32k.model")))


def toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    return toxicity.train_toxicity(docs, read(docs.sparkSession, folder, "labels").where(~held_out()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the third that training did not see marked."""
    docs = read(spark, folder, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item, with the item."""
    return decontaminate.find_test_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document, and whether it is worth keeping."""
    return quality.judge_quality(read(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    vocabulary = bpe.Vocabulary.read(tokenizer_file("word_bpe_49k.json"))
    return bpe.encode_texts(read(spark, folder, "documents"), vocabulary, keep_ids=False)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    cut = passages.cut_repeated_passages(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_text(read(spark, folder, "pages"))
