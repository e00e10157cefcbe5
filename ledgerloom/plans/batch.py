"""Batch jobs over a raw landing export folder.

Each job takes ``(spark, source_dir)`` where ``source_dir`` holds the raw
landing datasets (``raw_customers``, ``raw_transactions``, ``raw_branches``,
``watchlist``, ``fraud_reviews``) and returns a lazy DataFrame.  Layers are
derived exactly as the incremental refresh derives them, so a job's result
equals what the tables would hold after a full run over the same files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.money import counted_amount
from ledgerloom.functions.records import trimmed_address_parts
from ledgerloom.operators import (
    activity, cleanse, enrich, fraud, learn, metrics, quality, reconcile, rings, screening, segments, totals, versions,
)
from ledgerloom.schemas import BUSINESS_COLUMNS
from ledgerloom.session import materialize
from ledgerloom.sources import raw


def bronze(spark: SparkSession, source_dir: str, entity: str, settings: Settings = DEFAULT) -> DataFrame:
    """Raw rows as bronze: business columns plus the ingest stamp."""
    rows = raw.business_view(raw.read_raw(spark, source_dir, entity), entity)
    return cleanse.stamp_ingest_time(rows, settings.ingest_ts)


def silver_customers(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Silver customers derived from the raw export."""
    return cleanse.refine_customers(bronze(spark, source_dir, "customers", settings), settings)


def silver_transactions(spark, source_dir, settings: Settings = DEFAULT, fill_missing=False) -> DataFrame:
    """Silver transactions derived from the raw export."""
    return cleanse.refine_transactions(
        bronze(spark, source_dir, "transactions", settings), settings, fill_missing=fill_missing
    )


def silver_branches(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Silver branches derived from the raw export."""
    return cleanse.refine_branches(bronze(spark, source_dir, "branches", settings), settings)


def enriched(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Silver transactions joined to their silver customer and branch rows."""
    return enrich.enrich_transactions(
        silver_transactions(spark, source_dir, settings),
        silver_customers(spark, source_dir, settings),
        silver_branches(spark, source_dir, settings),
        settings,
    )


def enriched_totals(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Totals of the enriched rows by customer, branch and channel, added up before the joins."""
    return totals.joined_totals(
        silver_transactions(spark, source_dir, settings), silver_customers(spark, source_dir, settings),
        silver_branches(spark, source_dir, settings), settings)


# Silver layer -------------------------------------------------------------

def refine_customers_silver(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Cleaned, deduplicated customer versions."""
    return silver_customers(spark, source_dir, settings)


def refine_transactions_silver(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Deduplicated transactions with parsed event times; NULLs kept."""
    return silver_transactions(spark, source_dir, settings)


def refine_branches_silver(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Deduplicated branch versions with NULL text filled."""
    return silver_branches(spark, source_dir, settings)


def fill_transaction_nulls(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Silver transactions with NULL filling switched on before the dedupe."""
    return silver_transactions(spark, source_dir, settings, fill_missing=True)


# Gold layer ---------------------------------------------------------------

def build_enriched_transactions(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """The gold enriched-transaction table: every matching (transaction, customer version, branch version)."""
    return enriched(spark, source_dir, settings)


def build_customer_segments(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """All five rule-based segments in long form; a customer may be in several."""
    return segments.customer_segments(
        silver_transactions(spark, source_dir, settings),
        silver_customers(spark, source_dir, settings),
        settings,
    )


def build_fraud_flags(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """All five fraud rules over the enriched rows; a transaction may carry several flags."""
    return fraud.fraud_flags(
        enriched(spark, source_dir, settings), raw.read_watchlist(spark, source_dir), settings,
        profile=fraud.customer_profile(enriched_totals(spark, source_dir, settings)),
    )


def build_comprehensive_metrics(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer, branch and channel metrics side by side at the observed grain."""
    return metrics.comprehensive_metrics(enriched_totals(spark, source_dir, settings), settings)


# Segments -----------------------------------------------------------------

def segment_high_value(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer ids whose exact lifetime amount exceeds the high-value threshold."""
    return segments.segment_high_value(silver_transactions(spark, source_dir, settings), settings)


def segment_inactive(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer ids whose latest valid transaction is older than the inactivity cutoff."""
    return segments.segment_inactive(silver_transactions(spark, source_dir, settings), settings)


def segment_new_user(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer versions that joined within the last calendar month (future dates included)."""
    return segments.segment_new_user(silver_customers(spark, source_dir, settings), settings)


def segment_credit_risk(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer versions with a credit score below the risk threshold (missing counts as 0)."""
    return segments.segment_credit_risk(silver_customers(spark, source_dir, settings), settings)


def segment_loyal(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer versions that joined more than the loyalty period before the as-of date."""
    return segments.segment_loyal(silver_customers(spark, source_dir, settings), settings)


def segment_membership_matrix(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """One row per segmented customer with a yes/no column per segment."""
    return segments.membership_matrix(build_customer_segments(spark, source_dir, settings))


# Fraud flags ---------------------------------------------------------------

def flag_unusual_amount(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched rows whose amount is above the unusual-amount threshold."""
    return fraud.flag_unusual_amount(enriched(spark, source_dir, settings), settings)


def flag_velocity_lifetime(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """One flag per customer with more than five transactions, on the earliest one."""
    return fraud.flag_velocity_lifetime(enriched_totals(spark, source_dir, settings), settings)


def flag_velocity_windowed(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched rows whose customer had more than five rows in the trailing 24 hours."""
    counts = fraud.joined_trailing_counts(
        silver_transactions(spark, source_dir, settings), silver_customers(spark, source_dir, settings),
        silver_branches(spark, source_dir, settings), settings)
    return fraud.velocity_window_flags(enriched(spark, source_dir, settings), settings, counts=counts)


def flag_new_geolocation(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched rows at a location other than the customer's most frequent one."""
    return fraud.flag_new_geolocation(
        enriched(spark, source_dir, settings), settings,
        profile=fraud.customer_profile(enriched_totals(spark, source_dir, settings)))


def flag_watchlist(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched rows whose customer name is exactly on the watchlist."""
    return fraud.flag_watchlist(
        enriched(spark, source_dir, settings), raw.read_watchlist(spark, source_dir), settings
    )


def flag_pattern_anomaly(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched rows whose transaction type is exactly 'suspicious'."""
    return fraud.flag_pattern_anomaly(enriched(spark, source_dir, settings), settings)


def fraud_case_queue(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """One review case per flagged transaction."""
    flags = build_fraud_flags(spark, source_dir, settings)
    return flags.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.sort_array(F.collect_set("flag_id")).alias("flag_ids"),
        F.max("confidence_score").alias("max_confidence"),
        F.count(F.lit(1)).alias("flag_rows"),
    )


def fraud_flag_reconciliation(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Flags that a stream misses because a transaction landed before its customer or branch."""
    return reconcile.flags_lost_to_order(
        *(raw.read_raw(spark, source_dir, entity) for entity in ("transactions", "customers", "branches")),
        raw.read_watchlist(spark, source_dir), settings)


# Metrics ------------------------------------------------------------------

def customer_metrics(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Total, average, count and lifetime value per (customer id, name)."""
    return metrics.customer_metrics(enriched_totals(spark, source_dir, settings))


def branch_metrics(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue and transaction count per (branch id, branch name)."""
    return metrics.branch_metrics(enriched_totals(spark, source_dir, settings))


def channel_metrics(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Transaction count and revenue per channel, NULL its own channel."""
    return metrics.channel_metrics(enriched_totals(spark, source_dir, settings))


def branch_local_hour_activity(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Branch activity by hour of day in each branch's own time zone."""
    return metrics.branch_local_hour_activity(enriched(spark, source_dir, settings))


def customer_lifetime_totals(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Exact amount total per customer id over all silver transactions."""
    return metrics.customer_lifetime_totals(silver_transactions(spark, source_dir, settings))


def last_transaction_per_customer(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Latest valid event time per customer id."""
    return metrics.last_transaction_per_customer(silver_transactions(spark, source_dir, settings))


def branch_daily_revenue(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Revenue and transaction count per branch and UTC calendar day."""
    return metrics.branch_daily_revenue(enriched(spark, source_dir, settings))


def channel_monthly_volume(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Transaction count and amount per channel and UTC calendar month."""
    return metrics.channel_monthly_volume(silver_transactions(spark, source_dir, settings))


def revenue_by_currency_status(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Counts, amounts and missing amounts per (currency, status), as stored."""
    return metrics.revenue_by_currency_status(silver_transactions(spark, source_dir, settings))


def orphan_transactions_report(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Silver transactions the enrichment drops, with the missing side named."""
    return enrich.unmatched_transactions(
        silver_transactions(spark, source_dir, settings),
        silver_customers(spark, source_dir, settings),
        silver_branches(spark, source_dir, settings),
        settings,
    )


def count_rows_around_dedupe(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Rows of each raw entity before and after exact-duplicate removal."""
    frames = []
    for entity in ("customers", "transactions", "branches"):
        rows = raw.business_view(raw.read_raw(spark, source_dir, entity), entity)
        before = rows.groupBy().count().select(F.lit(entity).alias("table_name"),
                                              F.lit("before").alias("stage"),
                                              F.col("count").alias("row_count"))
        # Counting needs no values, so only digests are shuffled and held in memory.
        digests = rows.select(cleanse.row_digest(rows, BUSINESS_COLUMNS[entity]).alias("digest"))
        after = cleanse.dedupe_rows(digests, ["digest"]).groupBy().count().select(
            F.lit(entity).alias("table_name"), F.lit("after").alias("stage"),
            F.col("count").alias("row_count"))
        frames += [before, after]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Record versions ------------------------------------------------------------

def merge_customer_latest(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Current customer table: the latest version of each customer, cleaned."""
    state = versions.merge_latest(None, raw.read_raw(spark, source_dir, "customers"), "customers")
    return versions.clean_current_customers(state, settings)


def merge_transactions_latest_status(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Current transaction table: the most recently landed version of each id."""
    state = versions.merge_latest(None, raw.read_raw(spark, source_dir, "transactions"), "transactions")
    return versions.clean_current_transactions(state)


def customer_version_history(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Validity intervals of each customer record version."""
    return versions.customer_history(raw.read_raw(spark, source_dir, "customers"))


def enrich_with_latest_customer(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Enriched transactions joined to one (the latest) version per customer."""
    return enrich.enrich_transactions(
        silver_transactions(spark, source_dir, settings),
        merge_customer_latest(spark, source_dir, settings),
        silver_branches(spark, source_dir, settings),
        settings,
    )


def parse_addresses_trimmed(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Trimmed city, state and ZIP text for each distinct customer record."""
    rows = raw.business_view(raw.read_raw(spark, source_dir, "customers"), "customers")
    distinct = cleanse.dedupe_rows(rows, BUSINESS_COLUMNS["customers"])
    parts = trimmed_address_parts("address")
    return distinct.select("customer_id", "address", parts["city"].alias("city"),
                           parts["state"].alias("state"), parts["zip_code"].alias("zip_code"))


# Data quality -----------------------------------------------------------------

def quarantine_bad_transactions(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Raw transaction rows failing at least one check, with every failed check."""
    bad, _ = quality.quarantine_transactions(raw.read_raw(spark, source_dir, "transactions"))
    return bad


def quarantine_bad_customers(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Raw customer rows with unparseable dates or unsplittable addresses, with reasons."""
    bad, _ = quality.quarantine_customers(raw.read_raw(spark, source_dir, "customers"))
    return bad


def data_quality_profile(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Rows, NULLs, blanks and exact distinct values of every raw business column."""
    frames = [
        quality.column_profile(raw.read_raw(spark, source_dir, entity), raw.RAW_TABLES[entity],
                               BUSINESS_COLUMNS[entity])
        for entity in ("customers", "transactions", "branches")
    ]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def duplicate_delivery_report(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Transaction ids delivered on several rows: versions, files and landing span."""
    return quality.duplicate_deliveries(raw.read_raw(spark, source_dir, "transactions"))


def late_arrival_report(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Per landing day: rows, timed rows, rows landing over a day late, largest delay."""
    return quality.late_arrivals(raw.read_raw(spark, source_dir, "transactions"))


# Screening and links ----------------------------------------------------------

def screen_watchlist_normalized(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer names equal to a listed name after NFKC, case and spacing folding."""
    return screening.screen_normalized(
        silver_customers(spark, source_dir, settings), raw.read_watchlist(spark, source_dir), settings
    )


def screen_watchlist_fuzzy(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customer names within two edits of a listed name after normalization."""
    return screening.screen_fuzzy(
        silver_customers(spark, source_dir, settings), raw.read_watchlist(spark, source_dir),
        settings=settings,
    )


def shared_contact_rings(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Customers linked, directly or transitively, by a shared phone or email."""
    edges = rings.contact_edges(silver_customers(spark, source_dir, settings))
    return rings.connected_rings(edges)


# Activity ---------------------------------------------------------------------

def customer_burst_sessions(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Runs of over five transactions each within 30 minutes of the previous one."""
    return activity.burst_sessions(silver_transactions(spark, source_dir, settings))


def approx_distinct_customers_per_branch(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """HyperLogLog estimate of distinct customers per branch id."""
    est = activity.approx_distinct_per_group(
        silver_transactions(spark, source_dir, settings), "branch_id_trans", "customer_id_trans"
    )
    return est.select("branch_id_trans", F.col("estimate").alias("customers"))


def amount_quantiles_per_channel(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per channel."""
    rows = raw.business_view(raw.read_raw(spark, source_dir, "transactions"), "transactions")
    # Redeliveries are known by their digest, so whole rows are neither shuffled nor held in memory.
    amounts = rows.where(counted_amount("amount")).select(
        F.lower("channel").alias("channel"), "amount", cleanse.row_digest(rows, rows.columns).alias("digest"))
    return activity.amount_quantiles(cleanse.dedupe_rows(amounts), "channel")


def approx_top_customers(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """The 20 customer ids with the most silver transactions."""
    return activity.top_counts(silver_transactions(spark, source_dir, settings), "customer_id_trans", 20)


# Customer views -----------------------------------------------------------------

def customer_flag_links(flags: DataFrame, enriched_rows: DataFrame) -> DataFrame:
    """Flag rows attributed to each customer whose enriched rows carry the id."""
    owners = enriched_rows.select("transaction_id", "customer_id_trans").distinct()
    return flags.join(owners, "transaction_id").select(
        F.col("customer_id_trans").alias("customer_id"), "flag_id", "flag_type", "transaction_id"
    )


def customer_360(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Current record, lifetime activity, segments and flag count per customer."""
    current = merge_customer_latest(spark, source_dir, settings).select(
        "customer_id", "name", "city", "credit_score_category")
    tx = silver_transactions(spark, source_dir, settings)
    activity_ = tx.groupBy(F.col("customer_id_trans").alias("customer_id")).agg(
        F.count("transaction_id").alias("transaction_count"),
        F.sum(cleanse_amount()).cast("double").alias("total_amount"),
        F.max("timestamp").alias("last_transaction"),
    )
    segs = build_customer_segments(spark, source_dir, settings).groupBy("customer_id").agg(
        F.sort_array(F.collect_set("segment_name")).alias("segments"))
    enriched_rows = materialize(enriched(spark, source_dir, settings).select(*fraud.RULE_INPUT))
    flags = fraud.fraud_flags(enriched_rows, raw.read_watchlist(spark, source_dir), settings)
    flag_counts = customer_flag_links(flags, enriched_rows).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("flag_count"))
    return (
        current.join(activity_, "customer_id", "left")
        .join(segs, "customer_id", "left")
        .join(flag_counts, "customer_id", "left")
        .select(
            "customer_id", "name", "city", "credit_score_category",
            F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
            "total_amount", "last_transaction",
            F.coalesce("segments", F.array().cast("array<string>")).alias("segments"),
            F.coalesce("flag_count", F.lit(0)).alias("flag_count"),
        )
    )


def cleanse_amount():
    """The amount as an exact decimal (NULL for NULL and NaN)."""
    from ledgerloom.functions.money import exact_amount

    return exact_amount("amount")


def high_risk_customers(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Credit-risk customers that also carry fraud flags."""
    risky = segments.segment_credit_risk(silver_customers(spark, source_dir, settings), settings).select(
        "customer_id").distinct()
    enriched_rows = materialize(enriched(spark, source_dir, settings).select(*fraud.RULE_INPUT))
    flags = fraud.fraud_flags(enriched_rows, raw.read_watchlist(spark, source_dir), settings)
    linked = customer_flag_links(flags, enriched_rows).join(risky, "customer_id", "left_semi")
    return linked.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("flag_rows"),
        F.sort_array(F.collect_set("flag_type")).alias("flag_types"),
    )


def fraud_rule_precision(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Share of each rule's flagged transactions confirmed by analyst review."""
    flags = build_fraud_flags(spark, source_dir, settings)
    reviews = raw.read_fraud_reviews(spark, source_dir)
    latest = reviews.groupBy("transaction_id").agg(
        F.max(F.struct("reviewed_at", "review_id", "is_fraud")).getField("is_fraud").alias("label"))
    flagged = flags.where(F.col("transaction_id").isNotNull()).select("flag_id", "transaction_id").distinct()
    joined = flagged.join(latest, "transaction_id", "left")
    return joined.groupBy("flag_id").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.count("label").alias("labelled"),
        F.count(F.when(F.col("label") == 1, 1)).alias("confirmed"),
    ).withColumn(
        "precision",
        F.when(F.col("labelled") > 0, F.col("confirmed").cast("double") / F.col("labelled")),
    )


# Revenue, deliveries and changes over time ----------------------------------------

def currency_normalized_revenue(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Branch and channel revenue in US dollars, at each day's exchange rate."""
    return metrics.revenue_in_dollars(enriched(spark, source_dir, settings), raw.read_exchange_rates(spark, source_dir))


def landing_file_reconciliation(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Repeated, dropped and joined transaction rows of each landing file."""
    return quality.landing_reconciliation(
        raw.read_raw(spark, source_dir, "transactions"),
        silver_customers(spark, source_dir, settings), silver_branches(spark, source_dir, settings))


def credit_band_migration(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Business by the customers' credit band at the transaction and their band now."""
    return versions.credit_band_moves(
        silver_transactions(spark, source_dir, settings), customer_version_history(spark, source_dir, settings))


def segment_membership_history(spark, source_dir, settings: Settings = DEFAULT, as_of_dates=None) -> DataFrame:
    """Segment memberships as validity intervals; by default on each month's first day since February 2023."""
    months = range(2023 * 12 + 1, settings.as_of.year * 12 + settings.as_of.month)
    return segments.membership_history(
        raw.read_raw(spark, source_dir, "transactions"), raw.read_raw(spark, source_dir, "customers"),
        as_of_dates or [dt.date(m // 12, m % 12 + 1, 1) for m in months], settings)


def quarantine_bad_branches(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """Raw branch rows without an id or with an unknown time zone, with reasons."""
    bad, _ = quality.quarantine_branches(raw.read_raw(spark, source_dir, "branches"))
    return bad


# Learned ------------------------------------------------------------------------

def fraud_model_scores(spark, source_dir, settings: Settings = DEFAULT) -> DataFrame:
    """A learned fraud probability for every silver transaction id."""
    return learn.fraud_scores(
        silver_transactions(spark, source_dir, settings),
        silver_customers(spark, source_dir, settings),
        silver_branches(spark, source_dir, settings),
        raw.read_fraud_reviews(spark, source_dir),
        settings,
    )


def customer_clusters(spark, source_dir, settings: Settings = DEFAULT, k: int = 5) -> DataFrame:
    """K-means groups of customer ids by spending behaviour."""
    return learn.spending_clusters(silver_transactions(spark, source_dir, settings), k, settings)
