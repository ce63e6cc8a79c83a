"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone.

Built-ins such as ``timestamp_diff``, ``date_trunc`` and ``date_format`` convert these values through
the session time zone, which shifts them around daylight saving transitions. These functions do not.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def count_whole_periods(start: Column, end: Column, period: timedelta) -> Column:
    """Count the whole periods between two timestamps. Days are 24 hours, not calendar days."""
    return F.call_function("div", end - start, F.lit(period))


def elapsed_time(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the fractional time elapsed from ``start`` to ``end`` in the given unit."""
    return count_whole_periods(start, end, MICROSECOND) / (unit / MICROSECOND)


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return count_whole_periods(timestamp_literal(datetime.min), timestamp, width)


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(timestamp, "month")


def month_number(timestamp: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.make_date(F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1))


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
