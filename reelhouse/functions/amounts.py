"""Exact arithmetic for money and averages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used for totals in all reports."""
    return amount.cast(MONEY_TYPE)


def money_sum(amount: Column | str) -> Column:
    return to_money(F.sum(amount))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def safe_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the denominator is zero.

    Uses decimal division because 201 / 200 is slightly below 1.005 in binary floating point.
    """
    ratio = try_divide(
        numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)")
    )
    return F.round(ratio, scale).cast(f"decimal(18,{scale})")


def exact_mean(value: Column | str) -> Column:
    """Return the mean of a decimal column as a double, independent of row order."""
    return try_divide(F.sum(value).cast("double"), count(value))
