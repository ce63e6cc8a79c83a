"""Lenient parsers that return null for malformed numbers and timestamps instead of failing.

Spark's casts are too permissive (``12d`` as a double, ``2023`` as a timestamp), so each parser
validates the format before casting. Leading and trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyshop.functions.numbers import is_finite

INTEGER_PATTERN = r"[+-]?\d++"
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = rf"[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?"
_OFFSET_PATTERN = rf"[+-]{_HOUR_MINUTE_PATTERN}"
# The single capture group holds the date and time. A time zone is only allowed after a time.
TIME_PATTERN = rf"\A *({_DATE_PATTERN}(?:{_TIME_OF_DAY_PATTERN}|(?= *\z)))(?:Z| UTC|{_OFFSET_PATTERN})? *\z"


def _extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed text if it fully matches ``pattern``, otherwise an empty string."""
    return F.regexp_extract(text, rf"\A *+({pattern}) *+\z", 1)


def parse_integer(text: Column, data_type: IntegralType = LongType()) -> Column:
    """Parse an optionally signed integer, returning null on overflow."""
    return _extract_full_match(text, INTEGER_PATTERN).try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse a finite number with an optional decimal point and exponent."""
    number = _extract_full_match(text, NUMBER_PATTERN).try_cast("double")
    return F.when(is_finite(number), number)


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a decimal rounded half up to the scale of ``data_type``, returning null on overflow."""
    number_text = _extract_full_match(text, NUMBER_PATTERN)
    # Check the magnitude of scientific notation first, as the cast would expand extreme exponents.
    magnitude = F.abs(number_text.try_cast("double"))
    return (
        F.when(~number_text.contains("e") & ~number_text.contains("E"), number_text)
        .when(magnitude < 10.0 ** -(data_type.scale + 1), "0")
        .when(
            magnitude < 10.0 ** (data_type.precision - data_type.scale + 1), number_text
        )
        .try_cast(data_type)
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and zone, and convert it to UTC."""
    local_ts = F.regexp_extract(text, TIME_PATTERN, 1).try_cast("timestamp_ntz")
    suffix = F.substring(F.rtrim(text), -6, 6)
    has_offset = suffix.rlike(_OFFSET_PATTERN) & ~suffix.endswith("00:00")
    utc_ts = local_ts - suffix.try_cast("interval hour to minute")
    return F.when(~has_offset, local_ts).when(F.year(utc_ts).between(1, 9999), utc_ts)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text with the lenient parser for ``data_type``."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, DoubleType):
        return parse_double(text)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return parse_time(text).cast(data_type)
    raise TypeError(f"There is no lenient parser for {data_type.simpleString()}.")
