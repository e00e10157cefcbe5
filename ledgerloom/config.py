"""Run settings: the clock, the as-of date, thresholds and zones.

Everything that the business rules read from "now" is a field here, so a run
is reproducible: the same inputs and the same ``Settings`` give the same
tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

UTC = dt.timezone.utc


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    """A timezone-aware UTC datetime, for run clocks and ingest times."""
    return dt.datetime(year, month, day, hour, minute, tzinfo=UTC)


@dataclasses.dataclass(frozen=True)
class Settings:
    """Parameters shared by the cleaning, segment and fraud rules.

    ``as_of`` replaces "today" in the segment rules, ``run_ts`` is the time
    written on segment and flag rows, and ``ingest_ts`` is the bronze
    ``Extract_Time_UTC`` stamp of a batch run.
    """

    as_of: dt.date = dt.date(2026, 7, 1)
    run_ts: dt.datetime = utc(2026, 7, 1)
    ingest_ts: dt.datetime = utc(2026, 7, 1)
    # Time zone that the silver extract time is shifted into.
    report_zone: str = "Asia/Kolkata"
    # Event-time text formats of the landing files.
    timestamp_format: str = "dd-MM-yyyy HH:mm"
    date_format: str = "dd-MM-yyyy"
    # Segment rules.
    high_value_threshold: float = 10000.0
    new_user_months: int = 1
    inactive_months: int = 3
    credit_risk_below: int = 600
    loyal_days: int = 5 * 365
    # Fraud rules.
    unusual_amount_threshold: float = 10000.0
    velocity_threshold: int = 5
    velocity_window_seconds: int = 24 * 3600
    # Rows above which a dimension is joined by shuffle instead of broadcast.
    broadcast_row_limit: int = 500_000
    # When set, customers holding at least this share of all transactions
    # are joined map-side against a broadcast of their own rows, and only
    # the rest is shuffled (see ``joins.split_hot_join``).  When unset,
    # adaptive execution splits skewed join partitions at run time.
    hot_key_share: float | None = None

    def with_(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)


DEFAULT = Settings()
