"""Revenue and activity metrics.

Money is summed exactly (as DECIMAL) and returned as DOUBLE; NULL and NaN
amounts do not count, and a sum over no counted amount is NULL.  Counts of
transactions count rows with a non-NULL ``transaction_id``.  All statuses,
types and currencies count, as in the reports these replace; filter first
to restrict them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, Settings
from ledgerloom.functions.money import counted_amount, decimal_total, money_sum
from ledgerloom.functions.timeparse import utc_date, utc_month
from ledgerloom.operators.totals import totals_by
from ledgerloom.schemas import COMPREHENSIVE_COLUMNS
from ledgerloom.session import materialize


def row_count(df: DataFrame) -> DataFrame:
    """One-row frame with the row count (works as a running count on a stream)."""
    return df.groupBy().count()


def _customer_values(total, n_amounts, n_tx):
    spent = total.cast("double")
    avg = spent / n_amounts.cast("double")
    return spent, avg, (avg * n_tx.cast("double"))


def customer_metrics(enriched: DataFrame) -> DataFrame:
    """Total, average, count and lifetime value per (customer id, name).

    Here and in the next two, ``enriched`` may be replaced by its totals (see
    :func:`ledgerloom.operators.totals.joined_totals`).
    """
    agg = totals_by(enriched, ["customer_id_trans", "customer_name"])
    spent, avg, cltv = _customer_values(F.col("sum_amount"), F.col("n_amounts"), F.col("n_transactions"))
    return agg.select(
        "customer_id_trans", "customer_name",
        spent.alias("total_spent"), avg.alias("average_transaction_value"),
        F.col("n_transactions").alias("transaction_count"), cltv.alias("CLTV"),
    )


def branch_metrics(enriched: DataFrame) -> DataFrame:
    """Revenue and transaction count per (branch id, branch name)."""
    return totals_by(enriched, ["branch_id_trans", "branch_name"]).select(
        "branch_id_trans", "branch_name", F.col("sum_amount").cast("double").alias("total_branch_revenue"),
        F.col("n_transactions").alias("total_branch_transactions"))


def channel_metrics(enriched: DataFrame) -> DataFrame:
    """Transaction count and revenue per channel; NULL is its own channel."""
    return totals_by(enriched, ["channel"]).select(
        "channel", F.col("n_transactions").alias("total_channel_transactions"),
        F.col("sum_amount").cast("double").alias("total_channel_revenue"))


def comprehensive_metrics(enriched: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Customer, branch and channel metrics side by side at the observed grain.

    The enriched table, or its totals, is aggregated once, to one row per observed
    (customer, name, branch, branch name, channel) with partial sums, and
    that grain is checkpointed so its three consumers share it.  The
    three metric sets are then derived from that much smaller grain: the
    customer set with a window over each customer's grain rows (a few
    hundred at most, since branches and channels are few), and the branch
    and channel sets by aggregates joined back.  Those two are tiny (one row
    per branch version or channel); adaptive execution sees their real size
    after the aggregate and broadcasts them, without a second pass over the
    data to prove it.  Totals repeat across rows and must not be summed again.
    """
    grain_keys = ["customer_id_trans", "customer_name", "branch_id_trans", "branch_name", "channel"]
    grain = totals_by(enriched, grain_keys).select(
        *grain_keys, F.col("sum_amount").alias("_total"), F.col("n_amounts").alias("_n_amounts"),
        F.col("n_transactions").alias("_n_tx"))
    # Three consumers read the grain; compute it once.
    grain = materialize(grain)
    per_customer = Window.partitionBy("customer_id_trans", "customer_name")
    cust_total = F.sum("_total").over(per_customer)
    cust_n_amounts = F.sum("_n_amounts").over(per_customer)
    cust_n_tx = F.sum("_n_tx").over(per_customer)
    spent, avg, cltv = _customer_values(cust_total, cust_n_amounts, cust_n_tx)
    with_customer = grain.select(
        *grain_keys, "_total", "_n_tx",
        spent.alias("total_spent"), avg.alias("average_transaction_value"),
        cust_n_tx.alias("transaction_count"), cltv.alias("CLTV"),
    )
    branches = grain.groupBy("branch_id_trans", "branch_name").agg(
        F.sum("_total").cast("double").alias("total_branch_revenue"),
        F.sum("_n_tx").alias("total_branch_transactions"),
    ).withColumnRenamed("branch_id_trans", "_b_id").withColumnRenamed("branch_name", "_b_name")
    channels = grain.groupBy("channel").agg(
        F.sum("_n_tx").alias("total_channel_transactions"),
        F.sum("_total").cast("double").alias("total_channel_revenue"),
    ).withColumnRenamed("channel", "_ch")
    out = (
        with_customer
        .join(branches, with_customer["branch_id_trans"].eqNullSafe(branches["_b_id"])
              & with_customer["branch_name"].eqNullSafe(branches["_b_name"]), "left")
        .join(channels, with_customer["channel"].eqNullSafe(channels["_ch"]), "left")
    )
    return out.select(*COMPREHENSIVE_COLUMNS)


def customer_lifetime_totals(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("customer_id_trans").agg(money_sum("amount").alias("total_amount"))


def last_transaction_per_customer(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("customer_id_trans").agg(F.max("timestamp").alias("last_transaction"))


def branch_daily_revenue(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("branch_id_trans", "branch_name", utc_date("timestamp").alias("day")).agg(
        money_sum("amount").alias("revenue"),
        F.count("transaction_id").alias("transactions"),
    )


def channel_monthly_volume(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("channel", utc_month("timestamp").alias("month")).agg(
        F.count("transaction_id").alias("transactions"),
        money_sum("amount").alias("amount"),
    )


def revenue_by_currency_status(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy("currency", "status").agg(
        F.count(F.lit(1)).alias("transactions"),
        money_sum("amount").alias("amount"),
        F.count(F.when(~counted_amount("amount"), 1)).alias("missing_amounts"),
    )


def revenue_in_dollars(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Revenue in US dollars per (branch id, branch name, channel).

    An amount is converted at its currency's latest rate on or before the UTC
    day of the transaction; of several rates for one day the last published
    counts, and rates that are no positive number count as never published.
    Dollar amounts need no rate.  Currency codes match whatever their case and
    surrounding spaces.

    Amounts are first summed per group, currency and day, which also takes a
    hot branch or customer apart; only the distinct days meet the rates.
    """
    keys = ["branch_id_trans", "branch_name", "channel"]
    daily = enriched.groupBy(*keys, F.upper(F.trim("currency")).alias("code"), utc_date("timestamp").alias("day")).agg(
        decimal_total("amount").alias("_total"), F.count(F.when(counted_amount("amount"), 1)).alias("_n"))
    usable = rates.where((F.col("usd_per_unit") > 0) & (F.col("usd_per_unit") < float("inf")))
    published = usable.groupBy(F.upper(F.trim("currency")).alias("code"), F.col("rate_date").alias("day")).agg(
        F.max(F.struct("published_at", "rate_id", "usd_per_unit"))["usd_per_unit"].alias("rate"))
    wanted = daily.select("code", "day", F.lit(None).cast("double").alias("rate"))
    by_day = published.union(wanted).where("code is not null and day is not null").groupBy("code", "day").agg(
        F.max("rate").alias("rate"))
    known = by_day.select("code", "day", F.last("rate", True).over(
        Window.partitionBy("code").orderBy("day")).alias("rate"))
    rate = F.when(F.col("code") == "USD", 1.0).otherwise(F.col("rate"))
    priced = daily.join(known, ["code", "day"], "left").withColumn("rate", rate)
    return priced.groupBy(*keys).agg(
        F.sum(F.col("_total").cast("double") * F.col("rate")).alias("revenue_usd"),
        F.coalesce(F.sum(F.when(F.col("rate").isNotNull(), F.col("_n"))), F.lit(0)).alias("converted_rows"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("_n"))), F.lit(0)).alias("unconverted_rows"),
    )


def zone_names(spark) -> list[str]:
    """Time zone names that both Python's and the JVM's tz database know."""
    import zoneinfo

    return sorted(zoneinfo.available_timezones() & set(spark._jvm.java.time.ZoneId.getAvailableZoneIds()))


def known_time_zones(spark) -> DataFrame:
    """:func:`zone_names`, one per row."""
    return spark.createDataFrame([(n,) for n in zone_names(spark)], "zone string")


def branch_local_hour_activity(enriched: DataFrame) -> DataFrame:
    """Transactions and exact amount per branch and local hour of day.

    The event time is shifted into the branch's own time zone.  Zones the tz
    database does not know (for example ``Unknown`` or bare abbreviations)
    give a NULL hour rather than a guess; rows without an event time are
    left out.  The zone list is fixed by the tz database, so it is broadcast.
    """
    zones = F.broadcast(known_time_zones(enriched.sparkSession).withColumn("_known", F.lit(True)))
    timed = enriched.where(F.col("timestamp").isNotNull())
    marked = timed.join(zones, timed["timezone"] == zones["zone"], "left")
    local = F.from_utc_timestamp(F.col("timestamp"), F.col("timezone"))
    micros = F.unix_micros(local)
    hour = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return marked.groupBy(
        "branch_id_trans", "branch_name", "timezone",
        F.when(F.col("_known"), hour).alias("local_hour"),
    ).agg(
        F.count("transaction_id").alias("transactions"),
        money_sum("amount").alias("amount"),
    )
