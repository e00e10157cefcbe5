"""Rule-based customer segments in long form.

Transaction rules (high value, inactive) read silver transactions grouped by
``customer_id_trans``, so ids without a customer row can qualify.  Customer
rules (new user, credit risk, loyal) read every silver customer version, so a
customer with several versions can match once per version.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT, UTC, Settings
from ledgerloom.functions.money import decimal_total
from ledgerloom.functions.timeparse import strict_date, strict_timestamp, utc_date
from ledgerloom.operators.rules import Rule, apply_rules
from ledgerloom.schemas import SEGMENT_COLUMNS, TRANSACTION_COLUMNS

# Segment names and the descriptions written with them.
HIGH_VALUE = ("High_Value", "Customers with high transaction volume")
NEW_USER = ("New_User", "Customers who joined in last 30 days")
INACTIVE = ("Inactive", "No transactions in last 90 days")
CREDIT_RISK = ("Credit_Risk", "Customers with low credit scores")
LOYAL = ("Loyal", "Consistent activity for over 5 years")

SEGMENT_ORDER = [HIGH_VALUE, NEW_USER, INACTIVE, CREDIT_RISK, LOYAL]
LABELS = SEGMENT_COLUMNS[1:]


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar-month arithmetic with the day clamped to the month's end."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def cutoffs(settings: Settings) -> dict:
    as_of = settings.as_of
    inactive_day = add_months(as_of, -settings.inactive_months)
    return {
        "new_user_from": add_months(as_of, -settings.new_user_months),
        "inactive_before": dt.datetime(inactive_day.year, inactive_day.month, inactive_day.day, tzinfo=UTC),
        "loyal_before": as_of - dt.timedelta(days=settings.loyal_days),
    }


def _labels(segment, settings: Settings) -> tuple:
    return (segment[0], segment[1], settings.run_ts)


def transaction_activity(transactions: DataFrame) -> DataFrame:
    """Exact lifetime total and latest valid event time per customer id.

    One aggregate serves both transaction rules; partial aggregation before
    the shuffle keeps a hot customer down to one row per map task.
    """
    return transactions.groupBy("customer_id_trans").agg(
        decimal_total("amount").alias("total_amount"),
        F.max("timestamp").alias("last_transaction"),
    )


def transaction_rules(settings: Settings, which=(HIGH_VALUE, INACTIVE)) -> list[Rule]:
    cut = cutoffs(settings)
    preds = {
        HIGH_VALUE: F.col("total_amount") > F.lit(settings.high_value_threshold).cast("decimal(20,2)"),
        INACTIVE: F.col("last_transaction") < F.lit(cut["inactive_before"]),
    }
    return [Rule(_labels(s, settings), preds[s]) for s in which]


def customer_rules(settings: Settings, which=(NEW_USER, CREDIT_RISK, LOYAL)) -> list[Rule]:
    cut = cutoffs(settings)
    preds = {
        NEW_USER: F.col("join_date") >= F.lit(cut["new_user_from"]),
        CREDIT_RISK: F.col("credit_score") < F.lit(settings.credit_risk_below),
        LOYAL: F.col("join_date") < F.lit(cut["loyal_before"]),
    }
    return [Rule(_labels(s, settings), preds[s]) for s in which]


def segment_transactions(transactions: DataFrame, settings: Settings = DEFAULT,
                         which=(HIGH_VALUE, INACTIVE)) -> DataFrame:
    activity = transaction_activity(transactions)
    return apply_rules(activity, {"customer_id": F.col("customer_id_trans")},
                       transaction_rules(settings, which), LABELS)


def segment_customers(customers: DataFrame, settings: Settings = DEFAULT,
                      which=(NEW_USER, CREDIT_RISK, LOYAL)) -> DataFrame:
    return apply_rules(customers, {"customer_id": F.col("customer_id")},
                       customer_rules(settings, which), LABELS)


def customer_segments(transactions: DataFrame, customers: DataFrame,
                      settings: Settings = DEFAULT) -> DataFrame:
    """All five segments: one transaction aggregate plus one customer scan."""
    return segment_transactions(transactions, settings).unionByName(
        segment_customers(customers, settings)
    ).select(*SEGMENT_COLUMNS)


def segment_high_value(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return segment_transactions(transactions, settings, (HIGH_VALUE,))


def segment_inactive(transactions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return segment_transactions(transactions, settings, (INACTIVE,))


def segment_new_user(customers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return segment_customers(customers, settings, (NEW_USER,))


def segment_credit_risk(customers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return segment_customers(customers, settings, (CREDIT_RISK,))


def segment_loyal(customers: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return segment_customers(customers, settings, (LOYAL,))


def membership_matrix(segments: DataFrame) -> DataFrame:
    """One row per customer id with a yes/no column per segment."""
    flags = [
        F.max(F.col("segment_name") == F.lit(name)).alias(name.lower())
        for name, _ in SEGMENT_ORDER
    ]
    wide = segments.groupBy("customer_id").agg(*flags)
    count = sum(F.col(name.lower()).cast("int") for name, _ in SEGMENT_ORDER)
    return wide.withColumn("segment_count", count.cast("int"))


def membership_history(raw_transactions: DataFrame, raw_customers: DataFrame, as_of_dates: list[dt.date],
                       settings: Settings = DEFAULT) -> DataFrame:
    """(customer_id, segment_name, valid_from, valid_to) over a series of as-of dates.

    A membership on a date follows from the rows that had landed before it.  An
    interval is an unbroken run of dates; ``valid_to`` is the first date after
    it, NULL if it lasts to the end of the series.  Transactions are read once:
    running totals per customer and date stand for one run of the rules per date.
    """
    n = len(as_of_dates)
    dates = F.array(*map(F.lit, sorted(as_of_dates)))
    # Number of the first as-of date that sees a row; n if none does.
    seen = F.size(F.filter(dates, lambda d: d <= utc_date("landed_at")))

    def members(rows: DataFrame, until: Column, rules: dict) -> DataFrame:
        """(customer_id, segment_name, a, b): each row's memberships from date number a to before b.

        Over a series of dates, each rule begins or ends to hold only once for the same row.
        """
        def span(name: str, rule) -> Column:
            held = F.filter(F.sequence("seen", until - 1), lambda i: rule(F.get(dates, i)))
            return F.when(F.size(held) > 0, F.struct(
                F.lit(name).alias("segment_name"), F.array_min(held).alias("a"), (F.array_max(held) + 1).alias("b")))

        spans = F.array_compact(F.array(*(span(segment[0], rule) for segment, rule in rules.items())))
        return rows.where(F.col("seen") < n).select("customer_id", F.explode(spans).alias("s")).select("customer_id", "s.*")

    deliveries = raw_transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.min("landed_at").alias("landed_at"))
    totals = deliveries.groupBy(F.col("customer_id_trans").alias("customer_id"), seen.alias("seen")).agg(
        decimal_total("amount").alias("total"), F.max(strict_timestamp("timestamp")).alias("latest"))
    so_far = Window.partitionBy("customer_id").orderBy("seen")
    running = totals.where(F.col("seen") < n).select(
        "customer_id", "seen", F.sum("total").over(so_far).alias("total"), F.max("latest").over(so_far).alias("latest"),
        F.lead("seen", 1, n).over(so_far).alias("until"))
    active = members(running, F.col("until"), {
        HIGH_VALUE: lambda day: F.col("total") > F.lit(settings.high_value_threshold).cast("decimal(20,2)"),
        INACTIVE: lambda day: utc_date("latest") < F.add_months(day, -settings.inactive_months),
    })
    versions = raw_customers.groupBy("customer_id", "credit_score", "join_date").agg(F.min("landed_at").alias("landed_at"))
    versions = versions.select("customer_id", strict_date("join_date").alias("joined"), seen.alias("seen"),
                               F.coalesce("credit_score", F.lit(0)).alias("score"))
    known = members(versions, F.lit(n), {
        NEW_USER: lambda day: F.col("joined") >= F.add_months(day, -settings.new_user_months),
        CREDIT_RISK: lambda day: F.col("score") < settings.credit_risk_below,
        LOYAL: lambda day: F.col("joined") < F.date_sub(day, settings.loyal_days),
    })
    # Spans that overlap or touch are one run; a run begins where all earlier spans have ended.
    ordered = Window.partitionBy("customer_id", "segment_name").orderBy("a", "b")
    ended = F.max("b").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = active.union(known).distinct().withColumn("begins", (ended.isNull() | (ended < F.col("a"))).cast("int"))
    runs = begins.withColumn("run", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("customer_id", "segment_name", "run").agg(F.min("a").alias("a"), F.max("b").alias("b")).select(
        "customer_id", "segment_name", F.get(dates, F.col("a")).alias("valid_from"),
        F.get(dates, F.col("b")).alias("valid_to"))
