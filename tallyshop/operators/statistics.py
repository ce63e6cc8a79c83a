"""Exact summary statistics of the numeric columns of a table of any size.

Each function processes every input column, so select the columns first. Nulls, NaN and infinities
are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from decimal import Decimal
from itertools import combinations
from typing import TypeVar

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, StructField

from tallyshop.functions.numbers import as_double, is_finite, ratio, total
from tallyshop.functions.times import (
    EPOCH,
    MICROSECOND,
    SECOND,
    elapsed_time,
    timestamp_literal,
    count_whole_periods,
)
from tallyshop.operators.profiling import get_type_category
from tallyshop.primitives.frames import (
    column,
    alias_columns,
    profile_to_rows,
    union_by_name,
    to_long,
    fill_missing_labels,
)
from tallyshop.primitives.quantiles import Distribution, tukey_fences
from tallyshop.primitives.skew import repeat_rows
from tallyshop.workspace import run_concurrently, materialize

Report = TypeVar("Report")

# Wide enough for any 64-bit integer, monetary amount or time in seconds, and for their quartiles.
EXACT_DECIMAL = DecimalType(31, 12)
_QUARTILE_DECIMAL = DecimalType(33, 14)

_BOX_PLOT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
FIVE_NUMBER_QUANTILES = {"min_value": 0, **_BOX_PLOT_QUANTILES, "max_value": 1}
NINE_NUMBER_QUANTILES = {
    "min_value": 0,
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "max_value": 1,
}


def numeric_cells(df: DataFrame) -> DataFrame:
    """Unpivot to ``(column_name, value)`` rows of finite doubles, with times as epoch seconds."""

    def to_double(field: StructField) -> Column:
        value = column(field.name)
        if get_type_category(field.dataType) == "time":
            return elapsed_time(
                timestamp_literal(EPOCH), value.cast("timestamp_ntz"), SECOND
            )
        return as_double(value)

    long_df = to_long(df, {field.name: to_double(field) for field in df.schema})
    return long_df.where(is_finite(F.col("value")))


def column_distribution(df: DataFrame) -> Distribution:
    """Build a distribution by ``column_name``. Values stay exact if all columns are decimals."""
    if all(isinstance(field.dataType, DecimalType) for field in df.schema):
        long_df = to_long(df, {name: column(name) for name in df.columns})
    else:
        long_df = numeric_cells(df)
    return Distribution(long_df, "value", ["column_name"])


def fits_exact_decimal(data_type: DataType) -> bool:
    """Return whether ``EXACT_DECIMAL`` can represent all values of a numeric or time type."""
    if isinstance(data_type, DecimalType):
        integer_digits = EXACT_DECIMAL.precision - EXACT_DECIMAL.scale
        return (
            data_type.scale <= EXACT_DECIMAL.scale
            and data_type.precision - data_type.scale <= integer_digits
        )
    return not isinstance(data_type, FractionalType)


def _unpivot_as_decimal(df: DataFrame) -> DataFrame:
    def to_decimal(field: StructField) -> Column:
        value = column(field.name)
        if get_type_category(field.dataType) == "time":
            microseconds = count_whole_periods(
                timestamp_literal(EPOCH), value.cast("timestamp_ntz"), MICROSECOND
            )
            value = microseconds * F.lit(Decimal("0.000001"))
        return value.cast(EXACT_DECIMAL)

    return to_long(df, {field.name: to_decimal(field) for field in df.schema})


def report_by_numeric_type(
    df: DataFrame, report_fn: Callable[[Distribution], Report], is_stored: bool = False
) -> list[Report]:
    """Build one report for columns that fit ``EXACT_DECIMAL`` and one for doubles, where present.

    Use this for reports that compare values against boundaries, where rounding matters.
    """
    cols_by_unpivot_fn = {
        unpivot_fn: cols
        for unpivot_fn, is_exact in (
            (_unpivot_as_decimal, True),
            (numeric_cells, False),
        )
        if (
            cols := [
                column(f.name)
                for f in df.schema
                if fits_exact_decimal(f.dataType) == is_exact
            ]
        )
    }
    source_df = materialize(df) if len(cols_by_unpivot_fn) > 1 and not is_stored else df

    def build_report(unpivot_fn: Callable[[DataFrame], DataFrame]) -> Report:
        return report_fn(
            Distribution(
                unpivot_fn(source_df.select(cols_by_unpivot_fn[unpivot_fn])),
                "value",
                ["column_name"],
            )
        )

    return list(
        run_concurrently(df.sparkSession, build_report, cols_by_unpivot_fn).values()
    )


def _compute_distributions_and_quantiles(
    df: DataFrame, probabilities: Mapping[str, float], is_stored: bool = False
) -> list[tuple[Distribution, DataFrame]]:
    """Return the unrounded distribution and materialized quantiles of each numeric type family."""
    return report_by_numeric_type(
        df, lambda dist: (dist, materialize(dist.quantiles(probabilities))), is_stored
    )


def _union_as_doubles(dfs: Iterable[DataFrame], *col_names: str) -> DataFrame:
    return union_by_name(
        df.withColumns({name: as_double(name) for name in col_names}) for df in dfs
    )


class ColumnDistributions:
    """Column distributions of a materialized table, counted and sorted once for reuse across plots.

    Pass this to the plots instead of the table. ``families`` and ``ranges`` are unrounded, for
    fences and bins. ``five_numbers``, ``counts`` and ``copies`` hold doubles; ``copies`` contains
    the cumulative counts with one row per occurrence of a value, numbered by ``copy``.
    """

    def __init__(self, table: DataFrame):
        self.table = table
        self.families = _compute_distributions_and_quantiles(
            table, FIVE_NUMBER_QUANTILES, is_stored=True
        )
        distributions, self._quantiles = zip(*self.families)
        self.five_numbers = _union_as_doubles(self._quantiles, *FIVE_NUMBER_QUANTILES)
        cumulative = _union_as_doubles(
            (dist.cumulative() for dist in distributions), "value"
        )
        self.copies = repeat_rows(
            cumulative, F.col("occurrences"), "copy", is_reused=True
        )
        # Unlike the sorted counts, these are evenly partitioned and need no cast.
        self.counts = self.copies.where("copy = 1").select(
            "column_name", "value", "occurrences"
        )

    def ranges(self) -> list[tuple]:
        """Return ``(min, max)`` for each column in order, or ``(None, None)`` if it has no values."""
        rows = [row for quantiles in self._quantiles for row in quantiles.collect()]
        ranges_by_col = {
            row["column_name"]: (row["min_value"], row["max_value"]) for row in rows
        }
        return [ranges_by_col.get(name, (None, None)) for name in self.table.columns]


def join_column_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Join ``stats`` on ``column_name``. It has only a few rows per column, so it is broadcast."""
    return df.join(F.broadcast(stats), "column_name")


def _group_with_column_stats(
    dist: Distribution | ColumnDistributions, stats: DataFrame
) -> GroupedData:
    """Group value counts by column, keeping that column's ``stats`` available as grouping keys."""
    return join_column_stats(dist.counts, stats).groupBy(stats.columns)


def _cast_to_doubles(*col_names: str) -> list[Column]:
    return [as_double(name).alias(name) for name in col_names]


def _sum_occurrences_where(condition: Column) -> Column:
    return total(F.when(condition, F.col("occurrences")))


def summarize(dist: Distribution | ColumnDistributions) -> DataFrame:
    """Compute count, mean, sample standard deviation and five-number summary per non-empty column.

    Deviations are summed around the median to avoid precision loss on large values such as ids.
    """
    is_precomputed = isinstance(dist, ColumnDistributions)
    five_numbers = (
        dist.five_numbers if is_precomputed else dist.quantiles(FIVE_NUMBER_QUANTILES)
    )
    deviation = as_double(F.col("value") - F.col("p50"))
    sum_dev, sum_sq_dev = (
        F.sum(F.col("occurrences") * deviation**power) for power in (1, 2)
    )
    variance = ratio(sum_sq_dev - sum_dev * sum_dev / F.col("n"), F.col("n") - 1)
    moments = alias_columns(
        mean_value=F.col("p50") + sum_dev / F.col("n"), std_dev=F.sqrt(variance)
    )
    summary = _group_with_column_stats(dist, five_numbers).agg(*moments)
    return summary.select(
        "column_name",
        "n",
        "mean_value",
        "std_dev",
        *_cast_to_doubles(*FIVE_NUMBER_QUANTILES),
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and quartiles of each column."""
    return fill_missing_labels(
        summarize(column_distribution(df)), "column_name", df.columns, ["n"]
    )


def quantile_table(df: DataFrame) -> DataFrame:
    """Compute the count and nine quantiles, from minimum to maximum, of each column."""
    quantiles = column_distribution(df).quantiles(NINE_NUMBER_QUANTILES)
    summary = quantiles.select(
        "column_name", "n", *_cast_to_doubles(*NINE_NUMBER_QUANTILES)
    )
    return fill_missing_labels(summary, "column_name", df.columns, ["n"])


def outlier_summary(df: DataFrame) -> DataFrame:
    """Extend ``quantile_table`` with Tukey's fences and the count of values strictly beyond each."""
    dist = column_distribution(df)
    bounds = tukey_fences("p25", "p75")
    low_count = _sum_occurrences_where(F.col("value") < F.col("lower_bound"))
    high_count = _sum_occurrences_where(F.col("value") > F.col("upper_bound"))
    outlier_metrics = dict(
        n_outlier_low=low_count,
        n_outlier_high=high_count,
        pct_outlier_total=ratio(100 * (low_count + high_count), "n"),
    )
    summary = (
        _group_with_column_stats(
            dist, dist.quantiles(NINE_NUMBER_QUANTILES).withColumns(bounds)
        )
        .agg(*alias_columns(**outlier_metrics))
        .select(
            "column_name",
            "n",
            *_cast_to_doubles(*NINE_NUMBER_QUANTILES, *bounds),
            *outlier_metrics,
        )
    )
    count_cols = ["n", "n_outlier_low", "n_outlier_high"]
    return fill_missing_labels(summary, "column_name", df.columns, count_cols)


def _compute_box_stats_and_outliers(
    dist: Distribution, quantiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    quartiles = {"q1": F.col("p25"), "q2": F.col("p50"), "q3": F.col("p75")}
    boxes = quantiles.select("column_name", *alias_columns(**quartiles))
    if dist.counts.schema["value"].dataType == EXACT_DECIMAL:
        # Leave spare decimal precision, or Spark would round the fences.
        boxes = boxes.withColumns(
            {name: F.col(name).cast(_QUARTILE_DECIMAL) for name in quartiles}
        )
    boxes = boxes.withColumns(tukey_fences())
    value = F.col("value")
    is_low_outlier = value < F.col("lower_bound")
    is_high_outlier = value > F.col("upper_bound")
    whisker_metrics = dict(
        whisker_low=as_double(F.min(F.when(~is_low_outlier, value))),
        whisker_high=as_double(F.max(F.when(~is_high_outlier, value))),
        points_below=_sum_occurrences_where(is_low_outlier),
        points_above=_sum_occurrences_where(is_high_outlier),
    )
    summary = _group_with_column_stats(dist, boxes).agg(
        *alias_columns(**whisker_metrics)
    )
    outliers = join_column_stats(dist.counts, boxes).where(
        is_low_outlier | is_high_outlier
    )
    return (
        summary.select("column_name", *_cast_to_doubles(*quartiles), *whisker_metrics),
        outliers.select("column_name", *_cast_to_doubles("value"), "occurrences"),
    )


def box_stats(df: DataFrame | ColumnDistributions) -> tuple[DataFrame, DataFrame]:
    """Return each column's box plot statistics and its outliers beyond Tukey's fences."""
    is_precomputed = isinstance(df, ColumnDistributions)
    type_families = (
        df.families
        if is_precomputed
        else _compute_distributions_and_quantiles(df, _BOX_PLOT_QUANTILES)
    )
    boxes, outliers = zip(
        *(_compute_box_stats_and_outliers(*family) for family in type_families)
    )
    return union_by_name(boxes), union_by_name(outliers)


def _centered_values_and_ranks(
    weighted_rows: DataFrame, col_names: list[str]
) -> DataFrame:
    """Return each column's distinct values with their mean-centered values and ranks."""
    long_df = to_long(
        weighted_rows, {name: F.col(name) for name in col_names}, keep=["weight"]
    )
    dist = Distribution(long_df, "value", ["column_name"], "weight")
    weight = F.col("occurrences")
    means = dist.counts.groupBy("column_name").agg(
        (F.sum(weight * F.col("value")) / F.sum(weight)).alias("mean")
    )
    return join_column_stats(dist.cumulative(), means).select(
        "column_name",
        "value",
        (F.col("value") - F.col("mean")).alias("by_value"),
        (F.col("below") + (weight - F.col("n")) / 2).alias("by_rank"),
    )


def correlations(df: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of columns, over complete rows.

    Duplicate rows are aggregated into weights first, so ranks are joined to distinct rows only.
    """
    alias_by_col = {name: f"x{i}" for i, name in enumerate(sorted(df.columns))}
    aliases = list(alias_by_col.values())
    numeric_df = df.select(
        [as_double(column(name)).alias(alias) for name, alias in alias_by_col.items()]
    )
    complete_rows = numeric_df.dropna().where(
        is_finite(F.greatest(*map(F.abs, aliases)))
    )
    weighted_rows = materialize(
        complete_rows.groupBy(aliases).agg(F.count("*").alias("weight"))
    )
    centered = materialize(_centered_values_and_ranks(weighted_rows, aliases))
    for alias in aliases:
        lookup = centered.where(F.col("column_name") == alias).drop("column_name")
        weighted_rows = weighted_rows.join(
            lookup.toDF(alias, f"{alias}_by_value", f"{alias}_by_rank"), alias
        )

    def sum_products(a: str, b: str, suffix: str) -> Column:
        return F.sum(F.col("weight") * F.col(f"{a}_{suffix}") * F.col(f"{b}_{suffix}"))

    def build_coefficients(a: str, b: str) -> list[Column]:
        pearson, spearman = (
            ratio(
                sum_products(a, b, suffix),
                F.sqrt(sum_products(a, a, suffix) * sum_products(b, b, suffix)),
            )
            for suffix in ("by_value", "by_rank")
        )
        # A constant column has centered ranks of exactly 0; centered values may have rounding error.
        return alias_columns(
            pearson=F.when(spearman.isNotNull(), pearson), spearman=spearman
        )

    pair_metrics = {
        f"{a} {b}": [
            *alias_columns(column_a=F.lit(a), column_b=F.lit(b), n=total("weight")),
            *build_coefficients(alias_by_col[a], alias_by_col[b]),
        ]
        for a, b in combinations(alias_by_col, 2)
    }
    return profile_to_rows(weighted_rows, pair_metrics, label="pair").drop("pair")
