"""Column-level building blocks, all Spark SQL built-ins (no Python UDFs)."""

from ledgerloom.functions.money import counted_amount, exact_amount, money_sum
from ledgerloom.functions.text import digits_only, normalized_name
from ledgerloom.functions.timeparse import shift_zone, strict_date, strict_timestamp

__all__ = [
    "counted_amount",
    "digits_only",
    "exact_amount",
    "money_sum",
    "normalized_name",
    "shift_zone",
    "strict_date",
    "strict_timestamp",
]
