"""Arithmetic with the warehouse's rules for nulls, zero divisors and rounding.

Monetary amounts stay decimal until the last step. Ties round away from zero (HALF_UP), and division by
zero returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 24 * HOUR
WEEK = 7 * DAY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def brl_total(amount: Column | str) -> Column:
    """Cast an amount to the decimal type used for all commerce totals, replacing null with 0."""
    return zero_if_null(amount).cast("decimal(38,2)")


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``; null if no rows match."""
    return F.sum(F.when(condition, _to_column(value)))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Apply integer floor division, which is exact even for negative and very large values."""
    value = _to_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def rounded_ratio(amount: Column | str, count: Column | str, scale: int) -> Column:
    """Divide an exact amount by a count, rounding in decimal arithmetic so that 2.01 / 2 gives 1.01."""
    quotient = F.try_divide(_to_column(amount).cast("decimal(38,18)"), count)
    return F.round(quotient, scale).cast("double")


def percentage(count: Column | str, total: Column | str, scale: int) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded to ``scale`` decimal places."""
    return rounded_ratio(_to_column(count) * 100, total, scale)


def round_float_sum(value: Column | str, scale: int = 2) -> Column:
    """Round a floating-point total.

    The low-order bits of the total depend on the order in which partitions are summed. Rounding to nine
    decimal places first keeps that error from changing how ties are rounded.
    """
    return F.round(F.round(value, 9), scale)
