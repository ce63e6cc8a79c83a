"""Profiles of any flat table. The number of passes does not grow with the number of columns.

NaN counts as missing, and empty text counts as a value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyshop.functions.numbers import ratio, total
from tallyshop.operators.cleaning import MISSING_LABELS
from tallyshop.primitives.frames import (
    column,
    alias_columns,
    profile_to_rows,
    to_long,
    top_k,
    top_k_per_group,
    fill_missing_labels,
)
from tallyshop.primitives.skew import repeat_rows, with_group_aggregates
from tallyshop.workspace import materialize

_FLOATING_TYPES = (FloatType, DoubleType)
_TIMESTAMP_TYPES = (TimestampNTZType, TimestampType)


def get_type_category(data_type: DataType) -> str:
    """``number``, ``time`` or, for everything else, ``text``."""
    if isinstance(data_type, NumericType):
        return "number"
    return "time" if isinstance(data_type, (*_TIMESTAMP_TYPES, DateType)) else "text"


def select_by_type(df: DataFrame, *kinds: str) -> DataFrame:
    """The columns whose ``kind_of`` is one of ``kinds``."""
    return df.select(
        [column(f.name) for f in df.schema if get_type_category(f.dataType) in kinds]
    )


def nan_to_null(field: StructField) -> Column:
    """The column's value, with NaN turned into null."""
    value = column(field.name)
    return (
        F.when(~F.isnan(value), value)
        if isinstance(field.dataType, _FLOATING_TYPES)
        else value
    )


def _to_canonical_string(field: StructField, keep_nan: bool) -> Column:
    """Text that is equal just when the values are. Adding zero merges -0.0 with 0.0."""
    value = column(field.name) if keep_nan else nan_to_null(field)
    return (value + 0.0 if isinstance(field.dataType, _FLOATING_TYPES) else value).cast(
        "string"
    )


def _to_display_string(field: StructField) -> Column:
    """Text for people: numbers without exponents, and doubles rounded to six places."""
    value = nan_to_null(field)
    if isinstance(field.dataType, _FLOATING_TYPES):
        beyond_decimals = F.when(value.isNotNull(), F.format_string("%.6f", value))
        return F.coalesce(
            value.try_cast("decimal(38, 6)").try_cast("string"), beyond_decimals
        )
    return value.try_cast("string")


def _pad_microseconds(time_text: Column) -> Column:
    fraction = F.rpad(F.split_part(time_text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat_ws(".", F.substring_index(time_text, ".", 1), fraction)


def _schema_metadata_columns(df: DataFrame) -> list[Column]:
    """``column_no``, ``kind`` and ``data_type`` for a report that has a ``column_name``."""
    number = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    types = [field.dataType for field in df.schema]
    return alias_columns(
        column_no=number,
        kind=F.element_at(F.lit([get_type_category(kind) for kind in types]), number),
        data_type=F.element_at(F.lit([kind.simpleString() for kind in types]), number),
    )


def _missing_stats_columns() -> list[Column]:
    missing = F.col("total_rows") - F.col("non_null")
    return alias_columns(
        missing_count=missing, missing_pct=ratio(100 * missing, "total_rows")
    )


def table_overview(df: DataFrame) -> DataFrame:
    """One row per column: its number, kind and type, the table's rows and the non-null ones."""
    rows = F.count("*")
    counts = profile_to_rows(
        df,
        {
            f.name: alias_columns(total_rows=rows, non_null=F.count(nan_to_null(f)))
            for f in df.schema
        },
    )
    return counts.select(
        "column_name", *_schema_metadata_columns(df), "total_rows", "non_null"
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """One row per column: the count, percentage and fraction of its missing values."""
    counts = table_overview(df).select(
        "column_name", "total_rows", *_missing_stats_columns()
    )
    fraction = ratio("missing_count", "total_rows")
    return counts.withColumn("missing_fraction", fraction).drop("total_rows")


def top_missing_columns(
    profile: DataFrame, count: str = "missing_count", k: int = 10
) -> DataFrame:
    """The ``k`` columns of a profile with the highest ``count`` of missing values."""
    counts = profile.select("column_name", F.col(count).alias("missing_count"))
    return top_k(counts, k, F.desc("missing_count"), "column_name")


def preview(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the lowest key."""
    return df.orderBy(column(key).asc_nulls_last()).limit(k)


def _repeats(df: DataFrame) -> DataFrame:
    """Each different row with ``_repeats``, the number of its copies beyond the first."""
    return df.groupBy(*map(column, df.columns)).agg(
        (F.count("*") - 1).alias("_repeats")
    )


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """The number of rows that repeat an earlier one, nulls comparing equal."""
    return _repeats(df).agg(total("_repeats").alias("duplicate_rows"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """The rows that repeat an earlier one: n - 1 copies of a row that occurs n times."""
    return repeat_rows(_repeats(df), F.col("_repeats"), "_copy").drop(
        "_repeats", "_copy"
    )


def _build_distinct_profile(
    rows: DataFrame, schema: StructType, keep_nan: bool
) -> DataFrame:
    """The counts of each column of ``schema``. A row stands for itself and its ``_repeats``."""
    texts = {field.name: _to_canonical_string(field, keep_nan) for field in schema}
    values = (
        to_long(rows, texts, keep=["_repeats"])
        .groupBy("column_name", "value")
        .agg(
            F.sum(F.col("_repeats") + 1).alias("rows"),
            F.sum("_repeats").alias("repeats"),
        )
    )
    figures = dict(
        total_rows=F.sum("rows"),
        non_null=total(F.when(F.isnotnull("value"), F.col("rows"))),
        distinct_values=F.count("value"),
        duplicate_rows=F.sum("repeats"),
    )
    profile = values.groupBy("column_name").agg(*alias_columns(**figures))
    return fill_missing_labels(profile, "column_name", schema.names, list(figures))


def distinct_profile(df: DataFrame, keep_nan: bool = False) -> DataFrame:
    """One row per column: ``total_rows``, ``non_null`` and the exact ``distinct_values``."""
    rows = df.withColumn("_repeats", F.lit(0))
    return _build_distinct_profile(rows, df.schema, keep_nan).drop("duplicate_rows")


def profile_report(
    df: DataFrame, filled: Iterable[str] = tuple(MISSING_LABELS)
) -> DataFrame:
    """Each column's full profile, from one pass. ``filled`` names those that cleaning will fill."""
    counts = _build_distinct_profile(_repeats(df), df.schema, keep_nan=False)
    profile = counts.select(
        "*", *_schema_metadata_columns(df), *_missing_stats_columns()
    )
    ranked = top_k(profile, len(df.columns), F.desc("missing_count"), "column_name")
    is_filled = F.col("column_name").isin(list(filled))
    after_fill = F.when(is_filled, 0).otherwise(F.col("missing_count"))
    return ranked.select(
        "column_name",
        "column_no",
        "kind",
        "total_rows",
        "non_null",
        "missing_count",
        "missing_pct",
        "distinct_values",
        after_fill.alias("missing_after_fill"),
        F.col("place").alias("missing_place"),
        "duplicate_rows",
    )


def value_counts(df: DataFrame) -> DataFrame:
    """How often, ``n``, each non-null value of each column occurs, the value shown as text."""
    cells = to_long(df, {field.name: _to_display_string(field) for field in df.schema})
    counts = cells.where(F.isnotnull("value")).groupBy("column_name", "value").count()
    # Times are padded only now, once for each different one.
    times = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TIMESTAMP_TYPES)
    ]
    text = F.col("value").cast("string")
    shown = F.when(F.col("column_name").isin(times), _pad_microseconds(text)).otherwise(
        text
    )
    return counts.select(
        "column_name", *alias_columns(value_text=shown, n=F.col("count"))
    )


def top_values(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each text column, ties going to the smaller text."""
    counts = value_counts(select_by_type(df, "text"))
    best = top_k_per_group(counts, ["column_name"], k, F.desc("n"), "value_text")
    return best.select("column_name", "place", "value_text", "n")


def _most_frequent_value() -> Column:
    """An aggregate over ``value_counts``: the most frequent text, ties going to the smaller."""
    return F.min(F.struct(-F.col("n"), "value_text"))["value_text"]


def describe_categorical(df: DataFrame) -> DataFrame:
    """For each text column: its values, different values, and most frequent value."""
    texts = select_by_type(df, "text")
    figures = alias_columns(
        n=F.sum("n"),
        distinct_values=F.count("*"),
        top_value=_most_frequent_value(),
        top_count=F.max("n"),
    )
    summary = value_counts(texts).groupBy("column_name").agg(*figures)
    return fill_missing_labels(
        summary, "column_name", texts.columns, ["n", "distinct_values"]
    )


def label_variants(df: DataFrame) -> DataFrame:
    """Texts that differ only in case or outer spaces from a more frequent ``usual_text``."""
    counts = value_counts(select_by_type(df, "text"))
    spellings = materialize(counts.withColumn("label", F.lower(F.trim("value_text"))))
    compared = with_group_aggregates(
        spellings,
        ["column_name", "label"],
        usual_text=_most_frequent_value(),
        usual_n=F.max("n"),
    )
    return compared.where(F.col("value_text") != F.col("usual_text")).drop("label")
