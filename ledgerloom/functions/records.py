"""Customer record helpers: address splitting and credit bands."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Credit-score bands: (upper bound exclusive, label), checked in order; any
# score at or above the last bound is "excellent".
CREDIT_BANDS: Sequence[tuple[int, str]] = (
    (300, "very poor"),
    (600, "poor"),
    (700, "fair"),
    (800, "good"),
)
TOP_BAND = "excellent"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def credit_band(score: Column | str, bands=CREDIT_BANDS, top=TOP_BAND, null_label=None) -> Column:
    """Band label for a credit score; NULL scores get ``null_label`` if given,
    else fall through to the top band like any failed comparison would."""
    s = _col(score)
    expr = None
    if null_label is not None:
        expr = F.when(s.isNull(), F.lit(null_label))
    for upper, label in bands:
        expr = F.when(s < upper, F.lit(label)) if expr is None else expr.when(s < upper, F.lit(label))
    return expr.otherwise(F.lit(top))


def address_parts(address: Column | str) -> dict[str, Column]:
    """Split ``street, city, ST zip`` the way the silver customer table does.

    The address is split at every comma; ``city`` is part 2 (1-based) kept
    untrimmed.  Part 3 is split at every single space, so with the usual
    leading space the state is element 2 and the ZIP element 3.  Missing
    pieces are NULL here; the caller decides on fill values.  The ZIP is a
    32-bit integer, NULL when it is missing or not a number.
    """
    parts = F.split(_col(address), ",", -1)
    tail = F.split(F.get(parts, 2), " ", -1)
    return {
        "city": F.get(parts, 1),
        "state": F.get(tail, 1),
        "zip_code": F.get(tail, 2).try_cast("int"),
    }


def trimmed_address_parts(address: Column | str) -> dict[str, Column]:
    """Split an address into trimmed city, state and ZIP text.

    Every comma-separated part is trimmed of white space; city is part 2,
    part 3 is split at runs of white space into state and ZIP (ZIP as text,
    leading zeros and ZIP+4 kept).  Missing pieces are NULL.
    """
    parts = F.transform(
        F.split(_col(address), ",", -1), lambda p: F.regexp_replace(p, r"^\s+|\s+$", "")
    )
    third = F.get(parts, 2)
    tokens = F.filter(F.split(third, r"\s+", -1), lambda t: t != "")
    return {
        "city": F.get(parts, 1),
        "state": F.get(tokens, 0),
        "zip_code": F.get(tokens, 1),
    }
