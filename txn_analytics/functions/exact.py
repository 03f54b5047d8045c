"""Exact decimal arithmetic for rates, averages and money.

Ratios are rounded half away from zero from the exact value, in integers, so
no double or intermediate decimal rounding can move a result by a cent.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integral_div(num: Column, den: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", num, den)


def round_div(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to an integer; null if den is 0.

    Both arguments are integral; ``den`` must not be negative.
    """
    num = num.cast("long")
    den = den.cast("long")
    q = integral_div(F.abs(num) * 2 + den, den * 2) * F.signum(num).cast("long")
    return F.when(den > 0, q)


def hundredths(value: Column, dtype: str) -> Column:
    """An integral count of hundredths as a decimal with two places."""
    return (value.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(dtype)


def cents(amount: Column) -> Column:
    """A money amount with two places as an integral number of cents."""
    return (amount * 100).cast("long")


def pct_2dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to two places, DECIMAL(5,2)."""
    return hundredths(round_div(part.cast("long") * 10000, whole), "decimal(5,2)")


def mean_money(total: Column, n: Column, dtype: str = "decimal(10,2)") -> Column:
    """Average of money, ``total / n`` rounded half up to the cent."""
    return hundredths(round_div(cents(total), n), dtype)


def money_sum(amount: Column, dtype: str = "decimal(14,2)") -> Column:
    """Exact sum of a decimal column, 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(amount), F.lit(Decimal("0.00"))).cast(dtype)
