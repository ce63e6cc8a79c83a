"""Cleaning transformations and filters that prepare sales and reports for analysis."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallyshop.functions.labels import matches_label
from tallyshop.functions.numbers import as_double, round_scaled
from tallyshop.functions.parsing import parse_as
from tallyshop.functions.times import month_start
from tallyshop.primitives.frames import column, to_long, global_aggregates
from tallyshop.primitives.quantiles import Distribution
from tallyshop.schemas import REAL, TEXT, TIME

# Default labels used to fill nulls, by sales column.
MISSING_LABELS = {
    "user_city": "Unknown",
    "product_brand": "Unbranded",
    "product_name": "unidentified",
}

# A percentage column is treated as fractions if more than this share of its rows are in [0, 1].
FRACTION_SHARE = 0.7

# Minimum number of items a group needs for its rates to be meaningful.
MIN_ITEMS = 200


def parse_columns(df: DataFrame, dtypes: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null; missing columns are skipped."""
    converted = {}
    for field in df.schema:
        if field.name in dtypes:
            value = column(field.name)
            dtype = dtypes[field.name]
            is_string = field.dataType == TEXT
            converted[field.name] = (
                parse_as(value, dtype) if is_string else value.try_cast(dtype)
            )
    return df.withColumns(converted)


def to_datetime(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse columns as UTC timestamps. Invalid values become null; missing columns are skipped."""
    return parse_columns(df, dict.fromkeys(columns, TIME))


def to_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse columns as doubles. Invalid values become null; missing columns are skipped."""
    return parse_columns(df, dict.fromkeys(columns, REAL))


def fill_missing(
    df: DataFrame, labels: Mapping[str, str] = MISSING_LABELS
) -> DataFrame:
    """Fill nulls with the given label for each column. Missing columns are skipped."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(label))
            for name, label in labels.items()
            if name in existing_cols
        }
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    return df.dropna(subset=list(columns))


def add_order_month(sales: DataFrame) -> DataFrame:
    """Add ``order_month``, the first day of the month in which the order was placed."""
    return sales.withColumn("order_month", month_start("order_created_at"))


def derive_is_returned(df: DataFrame) -> DataFrame:
    """Derive ``is_returned`` from ``status`` unless the flag already exists."""
    if "is_returned" in df.columns or "status" not in df.columns:
        return df
    return df.withColumn("is_returned", matches_label("status", "returned").cast("int"))


def in_date_range(date_col: str, start: date | None, end: date | None) -> Column:
    """Return an inclusive date range predicate. All rows match if either bound is ``None``."""
    if start is None or end is None:
        return F.lit(True)
    return column(date_col).between(start, end)


def filter_date(
    df: DataFrame, date_col: str, start: date | None, end: date | None
) -> DataFrame:
    """Filter rows with ``in_date_range``. Return ``df`` unchanged if the column is missing."""
    return (
        df.where(in_date_range(date_col, start, end)) if date_col in df.columns else df
    )


def filter_min_volume(report: DataFrame, min_items: int = MIN_ITEMS) -> DataFrame:
    """Keep report rows where ``total_items`` is at least ``min_items``."""
    return report.where(F.col("total_items") >= min_items)


def normalize_percentages(
    df: DataFrame, fallbacks: Mapping[str, str | None]
) -> DataFrame:
    """Normalize the given columns to a 0-100 scale, inferring the input scale once per column.

    A column is multiplied by 100 if more than ``FRACTION_SHARE`` of all rows, including nulls, are
    in [0, 1]. Values outside [0, 100] after scaling become null. A missing column is derived from
    its fallback, or is null if that is missing too. ``df`` is scanned twice, so materialize it
    first if it is expensive to compute.
    """
    existing_cols = set(df.columns)
    values = {}
    for name, fallback in fallbacks.items():
        source = name if name in existing_cols else fallback
        values[name] = as_double(
            column(source) if source in existing_cols else F.lit(None)
        )
    fraction_shares = global_aggregates(
        df,
        **{
            name: F.avg(F.when(v.between(0, 1), 1).otherwise(0))
            for name, v in values.items()
        },
    )
    normalized = {}
    for name, value in values.items():
        percent = value * F.when(fraction_shares[name] > FRACTION_SHARE, 100).otherwise(
            1
        )
        normalized[name] = F.when(percent.between(0, 100), percent)
    return df.withColumns(normalized)


def round_for_bi(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Round each given column to the specified number of decimal places."""
    return df.withColumns(
        {name: round_scaled(as_double(name), n) for name, n in decimals.items()}
    )


def cap_upper(
    df: DataFrame, columns: Sequence[str], probability: float = 0.99
) -> DataFrame:
    """Add ``<name>_cap`` for each column, with values capped at the column's exact quantile."""
    values = {name: as_double(column(name)) for name in columns}
    quantiles = Distribution(to_long(df, values), "value", ["column_name"]).quantiles(
        {"cap": probability}
    )
    upper_bounds = global_aggregates(
        quantiles,
        **{
            name: F.max(F.when(F.col("column_name") == name, F.col("cap")))
            for name in columns
        },
    )
    return df.withColumns(
        {
            f"{name}_cap": F.when(value.isNotNull(), F.least(value, upper_bounds[name]))
            for name, value in values.items()
        }
    )
