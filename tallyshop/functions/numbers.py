"""Sums, ratios and rounding that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    """Cast an expression or named column to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no values. Decimals stay exact regardless of row order."""
    return F.coalesce(F.sum(value), F.lit(0))


def with_precision_headroom(money_sum: Column) -> Column:
    """Reduce a monetary sum's precision, since Spark rounds further arithmetic at precision 38."""
    return money_sum.cast("decimal(35, 12)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer by a positive one, rounding up with integer arithmetic."""
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def is_finite(value: Column) -> Column:
    """Check whether a double is finite. This excludes NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, all in doubles, as NumPy does.

    Spark's ``round`` and ``bround`` use the decimal representation instead, so results differ for
    values such as 1.015, whose nearest double lies just below the midpoint.
    """
    scale = 10.0**decimals
    return F.rint(value * scale) / scale
