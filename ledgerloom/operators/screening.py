"""Watchlist screening of customer names, exact-normalized and fuzzy.

Fuzzy matching never compares every customer with every listed name.
Candidate pairs come from an equi-join on *deletion variants*: two strings
within edit distance k always share a string reachable from each by at most
k single-character deletions.  Joining on those variants (and on the
length band |len(a) - len(b)| <= k) finds every pair within distance k; the
built-in ``levenshtein`` then confirms each candidate, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.text import normalized_name
from ledgerloom.operators.joins import maybe_broadcast


def _names(customers: DataFrame) -> DataFrame:
    return (
        customers.select("customer_id", F.col("name").alias("customer_name"))
        .where(F.col("customer_name").isNotNull())
        .distinct()
        .withColumn("_key", normalized_name("customer_name"))
    )


def _listed(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("entry_id", "listed_name").withColumn("_lkey", normalized_name("listed_name"))


def screen_normalized(customers: DataFrame, watchlist: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(customer, name, entry) where the normalized names are equal."""
    listed = maybe_broadcast(_listed(watchlist), settings.broadcast_row_limit)
    names = _names(customers)
    return names.join(listed, names["_key"] == listed["_lkey"], "inner").select(
        "customer_id", "customer_name", "entry_id", "listed_name"
    )


def deletion_variants(text: Column, k: int) -> Column:
    """Distinct strings obtained from ``text`` by deleting at most ``k`` chars."""
    variants = F.array(text)
    for _ in range(k):
        more = F.flatten(F.transform(variants, lambda s: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))),
            lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))),
        )))
        variants = F.array_distinct(F.concat(variants, more))
    return variants


def screen_fuzzy(customers: DataFrame, watchlist: DataFrame, max_edits: int = 2,
                 settings: Settings = DEFAULT) -> DataFrame:
    """(customer, name, entry, distance) for normalized names within ``max_edits``."""
    listed = _listed(watchlist).withColumn("_llen", F.length("_lkey"))
    lengths = listed.select("_llen").distinct()
    names = _names(customers).withColumn("_len", F.length("_key"))
    # Only names whose length is within reach of some listed name can match.
    reachable = lengths.select(
        F.explode(F.sequence(F.col("_llen") - max_edits, F.col("_llen") + max_edits)).alias("_len")
    ).distinct()
    names = names.join(maybe_broadcast(reachable, settings.broadcast_row_limit), "_len", "left_semi")
    left = names.select("customer_id", "customer_name", "_key",
                        F.explode(deletion_variants(F.col("_key"), max_edits)).alias("_v"))
    right = listed.select("entry_id", "listed_name", "_lkey",
                          F.explode(deletion_variants(F.col("_lkey"), max_edits)).alias("_v"))
    right = maybe_broadcast(right, settings.broadcast_row_limit)
    pairs = left.join(right, "_v").select(
        "customer_id", "customer_name", "entry_id", "listed_name", "_key", "_lkey"
    ).distinct()
    scored = pairs.withColumn("distance", F.levenshtein("_key", "_lkey").cast("int"))
    return scored.where(F.col("distance") <= max_edits).select(
        "customer_id", "customer_name", "entry_id", "listed_name", "distance"
    )
