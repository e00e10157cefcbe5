"""Exact money arithmetic.

Amounts arrive as DOUBLE with two decimals.  Summing doubles makes the last
digits depend on row order, which differs between runs and between engines.
Summing them as DECIMAL keeps totals exact and order independent; the result
is returned as DOUBLE.  NaN and NULL amounts do not count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"


def exact_amount(amount: Column | str) -> Column:
    """The amount as DECIMAL(20,2); NULL for NULL, NaN and infinite values."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(~F.isnan(c), c).try_cast(MONEY)


def counted_amount(amount: Column | str) -> Column:
    """TRUE when the amount takes part in sums (neither NULL nor NaN)."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return c.isNotNull() & ~F.isnan(c)


def money_sum(amount: Column | str = "amount") -> Column:
    """Exact sum of amounts as DOUBLE; NULL when no amount counts."""
    return F.sum(exact_amount(amount)).cast("double")


def decimal_total(amount: Column | str = "amount") -> Column:
    """Exact DECIMAL sum, for totals that are summed again later."""
    return F.sum(exact_amount(amount))
