"""The five fraud rules over enriched transactions.

Row-level rules (unusual amount, new geolocation, watchlist, suspicious type)
are evaluated in one projection.  The per-customer facts they need (usual
location, lifetime count, earliest transaction) come from one two-level
aggregate: first by (customer, location), which map-side combining shrinks
even for a customer holding a large share of all rows, then by customer over
that small result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.timeparse import epoch_seconds
from ledgerloom.operators.joins import maybe_broadcast, split_hot_join
from ledgerloom.operators.rules import Rule, apply_rules
from ledgerloom.operators.totals import totals_by
from ledgerloom.schemas import FLAG_COLUMNS
from ledgerloom.session import materialize

# Rule id, flag type and confidence score of each fraud rule.
UNUSUAL_AMOUNT = ("F1001", "unusual_amount", 0.75)
VELOCITY = ("F1002", "velocity_check", 0.60)
NEW_GEOLOCATION = ("F1003", "new_geolocation", 0.80)
WATCHLIST = ("F1004", "watchlist_match", 0.95)
PATTERN_ANOMALY = ("F1005", "pattern_anomaly", 0.70)

ALL_RULES = [UNUSUAL_AMOUNT, VELOCITY, NEW_GEOLOCATION, WATCHLIST, PATTERN_ANOMALY]
SUSPICIOUS_TYPE = "suspicious"
LABELS = ["flag_id", "flag_type", "confidence_score", "timestamp"]


def _rule(flag, settings: Settings, predicate: Column) -> Rule:
    return Rule((flag[0], flag[1], float(flag[2]), settings.run_ts), predicate)


def _flag_rows(df: DataFrame, flag, settings: Settings, txid: Column) -> DataFrame:
    return df.select(
        F.lit(flag[0]).alias("flag_id"),
        txid.alias("transaction_id"),
        F.lit(flag[1]).alias("flag_type"),
        F.lit(float(flag[2])).alias("confidence_score"),
        F.lit(settings.run_ts).alias("timestamp"),
    )


def unusual_amount_predicate(settings: Settings) -> Column:
    # Spark orders NaN above every number, so NaN must be excluded explicitly.
    amount = F.col("amount")
    return (amount > F.lit(settings.unusual_amount_threshold)) & ~F.isnan(amount)


def pattern_predicate() -> Column:
    return F.col("transaction_type") == F.lit(SUSPICIOUS_TYPE)


def listed_names(watchlist: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Distinct listed names, broadcast when proven small."""
    names = watchlist.select(F.col("listed_name").alias("_listed")).distinct()
    return maybe_broadcast(names, settings.broadcast_row_limit)


def customer_profile(enriched: DataFrame) -> DataFrame:
    """Per customer: usual location, lifetime transaction count, earliest row.

    The usual location is the most frequent one, ties to the smallest value.
    The earliest row orders by event time then transaction id, NULLs last.
    ``enriched`` may be replaced by its totals, which spares a busy customer's
    rows a task of their own.
    """
    per_location = totals_by(enriched, ["customer_id_trans", "location"])
    return per_location.groupBy("customer_id_trans").agg(
        F.min(F.struct((-F.col("n_rows")).alias("neg_rows"), F.col("location").alias("loc")))
        .getField("loc").alias("usual_location"),
        F.sum("n_transactions").alias("tx_count"),
        F.min("first").getField("id").alias("first_transaction_id"),
    )


def velocity_lifetime_flags(profile: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One F1002 flag per customer with more than the threshold of transactions."""
    hot = profile.where(F.col("tx_count") > settings.velocity_threshold)
    return _flag_rows(hot, VELOCITY, settings, F.col("first_transaction_id"))


def row_level_flags(enriched: DataFrame, settings: Settings = DEFAULT, watchlist: DataFrame | None = None,
                    profile: DataFrame | None = None, usual_location: str | None = None,
                    which=(UNUSUAL_AMOUNT, NEW_GEOLOCATION, WATCHLIST, PATTERN_ANOMALY)) -> DataFrame:
    """Row-level flags in one pass.

    ``profile`` supplies each customer's usual location; pass a constant
    ``usual_location`` instead to compare every row with one fixed value.
    Without a ``watchlist`` table the watchlist rule matches nothing.
    """
    frame = enriched
    rules = []
    for flag in which:
        if flag == UNUSUAL_AMOUNT:
            rules.append(_rule(flag, settings, unusual_amount_predicate(settings)))
        elif flag == PATTERN_ANOMALY:
            rules.append(_rule(flag, settings, pattern_predicate()))
        elif flag == WATCHLIST:
            if watchlist is None:
                continue
            names = listed_names(watchlist, settings).withColumn("_on_list", F.lit(True))
            frame = frame.join(names, frame["customer_name"] == names["_listed"], "left")
            rules.append(_rule(flag, settings, F.col("_on_list").isNotNull()))
        elif flag == NEW_GEOLOCATION:
            if usual_location is not None:
                usual = F.lit(usual_location)
            else:
                if profile is None:
                    profile = customer_profile(enriched)
                usual_side = profile.select(
                    F.col("customer_id_trans").alias("_cust"), F.col("usual_location").alias("_usual")
                )
                if settings.hot_key_share and not frame.isStreaming:
                    # The profile comes from these same rows, so every
                    # customer has a profile row and an inner join keeps all
                    # rows; hot customers join map-side.
                    frame = split_hot_join(frame, usual_side, "customer_id_trans", "_cust",
                                           settings.hot_key_share, settings.broadcast_row_limit)
                else:
                    frame = frame.join(usual_side, frame["customer_id_trans"] == usual_side["_cust"], "left")
                usual = F.col("_usual")
            rules.append(_rule(flag, settings, ~F.col("location").eqNullSafe(usual)))
    if not rules:
        return enriched.sparkSession.createDataFrame([], flag_schema())
    return apply_rules(frame, {"transaction_id": F.col("transaction_id")}, rules, LABELS).select(
        *FLAG_COLUMNS
    )


def flag_schema():
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

    return StructType([
        StructField("flag_id", StringType()), StructField("transaction_id", StringType()),
        StructField("flag_type", StringType()), StructField("confidence_score", DoubleType()),
        StructField("timestamp", TimestampType()),
    ])


RULE_INPUT = ["transaction_id", "customer_id_trans", "customer_name", "transaction_type", "amount",
              "timestamp", "location"]


def fraud_flags(enriched: DataFrame, watchlist: DataFrame, settings: Settings = DEFAULT,
                share_input: bool = False, profile: DataFrame | None = None) -> DataFrame:
    """All five rules; a transaction can carry several flags.

    ``profile`` is that of :func:`customer_profile`, if it is known already.

    The rules read seven columns of the enriched rows twice (profile, then
    row rules).  Read from the written gold table that costs two column-pruned
    scans.  When ``enriched`` is an unmaterialized join, ``share_input``
    writes those seven columns once to the shared checkpoint folder instead
    of computing the join twice.
    """
    if share_input:
        enriched = materialize(enriched.select(*RULE_INPUT))
    if profile is None:
        profile = customer_profile(enriched)
    rows = row_level_flags(enriched, settings, watchlist=watchlist, profile=profile)
    return velocity_lifetime_flags(profile, settings).unionByName(rows)


def flag_unusual_amount(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return row_level_flags(enriched, settings, which=(UNUSUAL_AMOUNT,))


def flag_pattern_anomaly(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return row_level_flags(enriched, settings, which=(PATTERN_ANOMALY,))


def flag_watchlist(enriched: DataFrame, watchlist: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return row_level_flags(enriched, settings, watchlist=watchlist, which=(WATCHLIST,))


def flag_new_geolocation(enriched: DataFrame, settings: Settings = DEFAULT, usual_location: str | None = None,
                         profile: DataFrame | None = None) -> DataFrame:
    return row_level_flags(enriched, settings, usual_location=usual_location, profile=profile, which=(NEW_GEOLOCATION,))


def flag_velocity_lifetime(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return velocity_lifetime_flags(customer_profile(enriched), settings)


def trailing_counts(events: DataFrame, key: str, time_col: str, window_seconds: int,
                    weight: str | None = None) -> DataFrame:
    """For each distinct (key, time): rows of the key in [time - window, time].

    With ``weight``, an event counts as many times as that column says.

    Rows are first counted per (key, time), which bounds the work per key by
    the number of distinct instants rather than by the number of rows.  The
    range window is then partitioned by (key, day bucket): every count is
    also copied into the following buckets its window reaches, so each
    bucket sees all rows it needs and no partition holds more than a few
    days of one key's distinct instants, however hot the key.
    """
    per_instant = (
        events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_col).agg(F.sum(F.col(weight) if weight else F.lit(1)).alias("_n"))
        .withColumn("_sec", epoch_seconds(time_col))
    )
    bucket_seconds = 86400
    reach = -(-window_seconds // bucket_seconds)  # buckets a window can span back
    home = F.floor(F.col("_sec") / bucket_seconds).cast("long")
    copies = per_instant.withColumn(
        "_bucket", F.explode(F.sequence(home, home + F.lit(reach)))
    ).withColumn("_home", F.col("_bucket") == home)
    from pyspark.sql import Window

    w = (
        Window.partitionBy(key, "_bucket").orderBy("_sec")
        .rangeBetween(-window_seconds, 0)
    )
    counted = copies.withColumn("_in_window", F.sum("_n").over(w))
    return counted.where("_home").select(key, time_col, F.col("_in_window").alias("window_count"))


def joined_trailing_counts(transactions: DataFrame, customers: DataFrame, branches: DataFrame,
                           settings: Settings = DEFAULT) -> DataFrame:
    """:func:`trailing_counts` of the enriched rows by customer, without joining them to customers.

    A transaction counts once for each version of its branch; the sums are then
    multiplied by the number of versions of the customer.
    """
    branch = maybe_broadcast(branches.groupBy("branch_id").agg(F.count(F.lit(1)).alias("_copies")),
                             settings.broadcast_row_limit)
    events = transactions.join(branch, transactions["branch_id_trans"] == branch["branch_id"])
    counts = trailing_counts(events, "customer_id_trans", "timestamp", settings.velocity_window_seconds, "_copies")
    versions = customers.groupBy(F.col("customer_id").alias("customer_id_trans")).agg(F.count(F.lit(1)).alias("_versions"))
    return counts.join(versions, "customer_id_trans").select(
        "customer_id_trans", "timestamp", (F.col("window_count") * F.col("_versions")).alias("window_count"))


def velocity_window_flags(enriched: DataFrame, settings: Settings = DEFAULT, key: str = "customer_id_trans",
                          counts: DataFrame | None = None) -> DataFrame:
    """F1002 on every row whose key had more than the threshold of rows in the
    trailing window (both ends inclusive, the row itself counted).

    ``counts`` are the trailing counts of ``enriched``, if they are known already.
    """
    if counts is None:
        counts = trailing_counts(enriched, key, "timestamp", settings.velocity_window_seconds)
    busy = counts.where(F.col("window_count") > settings.velocity_threshold).select(
        F.col(key).alias("_k"), F.col("timestamp").alias("_t")
    )
    hit = enriched.join(
        busy, (enriched[key] == busy["_k"]) & (enriched["timestamp"] == busy["_t"]), "left_semi"
    )
    return _flag_rows(hit, VELOCITY, settings, F.col("transaction_id"))
