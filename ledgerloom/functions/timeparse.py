"""Strict parsing of the landing files' date and time text.

Event times are ``dd-MM-yyyy HH:mm`` and join dates ``dd-MM-yyyy``.  Anything
else (seconds, ISO form, 30 February, ``n/a``, empty, NULL) becomes NULL and
never raises, whether or not ANSI mode is on.  Times are UTC instants and do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}\z"
_DATE_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(text: Column | str) -> Column:
    """``dd-MM-yyyy HH:mm`` text as a UTC TIMESTAMP, else NULL."""
    t = _col(text)
    shaped = t.rlike(_TIMESTAMP_SHAPE)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    # try_make_timestamp yields NULL for impossible dates such as 30 February.
    value = F.try_make_timestamp(
        part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2),
        F.lit(0).cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when(shaped, value)


def strict_date(text: Column | str) -> Column:
    """``dd-MM-yyyy`` text as a DATE, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DATE_SHAPE), F.try_to_date(t, "dd-MM-yyyy"))


def shift_zone(instant: Column | str, zone: str) -> Column:
    """Render a UTC instant as wall-clock time in ``zone`` (still a TIMESTAMP)."""
    return F.from_utc_timestamp(_col(instant), zone)


_MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(instant: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(instant), "month")


def epoch_seconds(instant: Column | str) -> Column:
    """Whole seconds since the epoch, for range windows over time."""
    return F.unix_seconds(_col(instant))
