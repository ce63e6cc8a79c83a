"""Data for distribution plots: histograms, density curves and normal Q-Q plots.

Each function processes every column of its input, so select the columns first. Nulls, NaN and
infinities are skipped, and a column with no values produces no rows. To build several plots from
one table, reuse the same ``ColumnDistributions``.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, LongType, StructField

from tallyshop.functions.numbers import as_double, is_finite, ratio
from tallyshop.operators.statistics import (
    FIVE_NUMBER_QUANTILES,
    ColumnDistributions,
    join_column_stats,
    fits_exact_decimal,
    numeric_cells,
    summarize,
    report_by_numeric_type,
)
from tallyshop.primitives.frames import (
    column,
    alias_columns,
    union_by_name,
    fill_missing_labels,
)
from tallyshop.primitives.normal import filliben_position, with_normal_quantile
from tallyshop.primitives.quantiles import Distribution
from tallyshop.primitives.skew import repeat_rows
from tallyshop.workspace import materialize

# Beyond this many bandwidths, a Gaussian kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39
# Points with at least this fraction of the maximum density tie, so rounding cannot decide the peak.
PEAK_SHARE = 0.999999


def _build_distribution(
    df: DataFrame | ColumnDistributions,
) -> Distribution | ColumnDistributions:
    if isinstance(df, ColumnDistributions):
        return df
    return Distribution(numeric_cells(df), "value", ["column_name"])


def _bin_number(
    value: Column, lo: Column, hi: Column, bins: Column, dtype: DataType
) -> Column:
    """Return the value's bin index over the range ``lo`` to ``hi``. The last bin includes ``hi``.

    Integers and decimals use integer division, so rounding cannot put a value in the wrong bin.
    """
    offset, span = value - lo, hi - lo
    bin_index = F.floor(ratio(bins * as_double(offset), span))
    if isinstance(dtype, DecimalType):
        offset, span = (
            (expr * 10**dtype.scale).cast("decimal(38, 0)") for expr in (offset, span)
        )
    if not isinstance(dtype, DoubleType):
        bin_index = F.coalesce(
            F.call_function("div", F.try_multiply(offset, bins), span), bin_index
        )
    return (
        F.when(value < hi, F.least(bin_index, bins - 1))
        .when(value > lo, bins - 1)
        .when(value == lo, F.shiftright(bins, 1))
    )


def _bin_edges() -> list[Column]:
    """Return the edges of ``bin_no``. A constant column's range is padded by 0.5 on each side."""
    lo = F.col("lo")
    hi = F.col("hi")
    bin_index = F.col("bin_no")
    padding = F.when(lo == hi, 0.5).otherwise(0.0)
    start = as_double(lo) - padding
    width = (as_double(hi - lo) + 2 * padding) / F.col("bins")
    return alias_columns(
        bin_start=start + bin_index * width, bin_end=start + (bin_index + 1) * width
    )


def _to_binnable(field: StructField) -> Column:
    """Convert the column to a type suitable for binning. Non-finite values become null."""
    value = column(field.name)
    if fits_exact_decimal(field.dataType):
        return value
    return F.when(is_finite(as_double(value)), as_double(value)).alias(field.name)


def _scale_for_binning(
    field: StructField, bounds: Sequence, bins: int
) -> tuple[DataType, Column, list]:
    """Return the cheapest type for exact binning, with the column and its bounds scaled to it."""
    value = column(field.name)
    if not fits_exact_decimal(field.dataType):
        return field.dataType, value, list(bounds)
    factor = 10 ** getattr(field.dataType, "scale", 0)
    lo, hi = (int(Fraction(bound) * factor) for bound in bounds)
    dtype = LongType() if max(-lo, hi, (hi - lo) * bins) < 2**63 else DecimalType(31)
    return dtype, (value * factor).cast(dtype), [lo, hi]


def _struct_array_literal(rows: Sequence[Mapping], fields: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")


def _assign_bins(
    table: DataFrame, dtype: DataType, column_specs: Sequence[tuple[Column, dict]]
) -> DataFrame:
    """Assign ``grid_no`` and ``bin_no`` to all values of one type, using each column's bin spec."""
    values, bin_specs = zip(*column_specs)
    fields = f"grid_no: int, bins: int, lo: {dtype.simpleString()}, hi: {dtype.simpleString()}"
    spec = _struct_array_literal(bin_specs, fields)[F.col("pos")]
    bin_index = _bin_number(F.col("col"), spec["lo"], spec["hi"], spec["bins"], dtype)
    exploded = table.select(F.posexplode(F.array(*values))).dropna()
    return exploded.select(
        *alias_columns(grid_no=spec["grid_no"], bin_no=bin_index.cast("int"))
    )


def _get_binnable_with_ranges(
    df: DataFrame | ColumnDistributions,
) -> tuple[DataFrame, Sequence]:
    """Return a DataFrame of binnable values and the min and max of each column."""
    if isinstance(df, ColumnDistributions):
        return (
            df.table.select([_to_binnable(field) for field in df.table.schema]),
            df.ranges(),
        )
    table = materialize(df.select([_to_binnable(field) for field in df.schema]))
    ranges = table.agg(
        *(F.array(F.min(c), F.max(c)) for c in map(column, df.columns))
    ).first()
    return table, ranges


def histogram(
    df: DataFrame | ColumnDistributions, bins: int | Mapping[str, Sequence[int]] = 30
) -> DataFrame:
    """Compute equal-width histograms, including empty bins, without shuffling the raw values.

    ``bins`` is either one bin count for all columns or a mapping from column name to bin counts.
    """
    table, ranges = _get_binnable_with_ranges(df)
    grids, specs_by_type = [], defaultdict(list)
    for field, bounds in zip(table.schema, ranges):
        start, end = (bound or 0 for bound in bounds)
        for num_bins in [bins] if isinstance(bins, int) else bins[field.name]:
            dtype, value, (lo, hi) = _scale_for_binning(field, (start, end), num_bins)
            specs_by_type[dtype].append(
                (value, dict(grid_no=len(grids), bins=num_bins, lo=lo, hi=hi))
            )
            grids.append(
                dict(
                    column_name=field.name,
                    bins=num_bins,
                    lo=float(start),
                    hi=float(end),
                )
            )
    binned = union_by_name(
        _assign_bins(table, *type_group) for type_group in specs_by_type.items()
    )
    counts = F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
        "counts"
    )
    grid = _struct_array_literal(
        grids, "column_name: string, bins: int, lo: double, hi: double"
    )
    count = F.coalesce(F.try_element_at("counts", "bin_no"), F.lit(0)).alias("n")
    return (
        binned.groupBy("grid_no", "bin_no")
        .count()
        .groupBy("grid_no")
        .agg(counts, grid[F.col("grid_no")].alias("grid"))
        .select("grid.*", "counts")
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)))
        .select("column_name", "bins", "bin_no", *_bin_edges(), count)
    )


def log_histogram(df: DataFrame, bins: int = 50) -> DataFrame:
    """Compute histograms of ln(1 + value) for skewed columns. Values <= -1 are excluded."""
    log_df = df.select(
        [F.log1p(as_double(column(name))).alias(name) for name in df.columns]
    )
    return histogram(log_df, bins).drop("bins")


def _compute_auto_bins(values: Distribution) -> DataFrame:
    count = F.col("n")
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    # The bit length of n - 1 gives ceil(log2(n)) without floating-point rounding error.
    sturges = F.length(F.bin(count - 1)) + 1
    iqr = as_double(F.col("p75") - F.col("p25"))
    freedman_diaconis = F.ceil(
        ratio(as_double(max_value - min_value) * F.cbrt(count), 2 * iqr)
    )
    bins = F.when(min_value == max_value, 1).otherwise(
        F.greatest(sturges, freedman_diaconis)
    )
    grids = values.quantiles(FIVE_NUMBER_QUANTILES).select(
        "column_name", *alias_columns(lo=min_value, hi=max_value, bins=bins)
    )
    dtype = values.counts.schema["value"].dataType
    bin_index = _bin_number(*map(F.col, ("value", "lo", "hi", "bins")), dtype)
    return (
        join_column_stats(values.counts, grids)
        .groupBy(*grids.columns, bin_index.alias("bin_no"))
        .agg(F.sum("occurrences").alias("n"))
        .select("column_name", "bins", "bin_no", *_bin_edges(), "n")
    )


def auto_histogram(df: DataFrame) -> DataFrame:
    """Return non-empty histogram bins by the finer of the Sturges and Freedman-Diaconis rules."""
    return union_by_name(report_by_numeric_type(df, _compute_auto_bins))


def density_curve(df: DataFrame | ColumnDistributions, points: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE with Scott's bandwidth on a uniform grid over each column's range.

    Each distinct value is processed once, and only for the grid points within its kernel cutoff.
    """
    distribution = _build_distribution(df)
    start = F.col("start")
    step = F.col("step")
    bandwidth = F.col("bandwidth")
    grids = materialize(
        summarize(distribution)
        .where(F.col("max_value") > F.col("min_value"))
        .select(
            "column_name",
            "n",
            # Use a numeric grouping key, since it is hashed for every value and grid point below.
            F.monotonically_increasing_id().alias("curve_no"),
            F.col("min_value").alias("start"),
            ((F.col("max_value") - F.col("min_value")) / (points - 1)).alias("step"),
            (F.col("std_dev") * F.pow("n", -0.2)).alias("bandwidth"),
        )
    )

    def nearest_grid_index(offset: Column) -> Column:
        index = F.rint((F.col("value") + offset - start) / step)
        return F.least(F.greatest(index, F.lit(0)), F.lit(points - 1)).cast("int")

    x = start + F.col("point_no") * step
    radius = KERNEL_CUTOFF * bandwidth
    kernel = F.exp(-F.pow((x - F.col("value")) / bandwidth, 2) / 2)
    contributions = (
        join_column_stats(distribution.counts, grids)
        .withColumn(
            "point_no",
            F.explode(
                F.sequence(nearest_grid_index(-radius), nearest_grid_index(radius))
            ),
        )
        .groupBy("curve_no", "point_no")
        .agg(F.sum(F.col("occurrences") * kernel).alias("mass"))
    )
    grid_points = grids.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))
    )
    density = F.col("mass") / (F.col("n") * bandwidth * math.sqrt(math.tau))
    return grid_points.join(contributions, ["curve_no", "point_no"], "left").select(
        "column_name",
        "point_no",
        x.alias("x"),
        F.when(density >= 1e-30, density).otherwise(0.0).alias("density"),
        "bandwidth",
    )


def _compute_qq_pairs(values: Distribution | ColumnDistributions) -> DataFrame:
    if isinstance(values, ColumnDistributions):
        observations = values.copies
    else:
        observations = repeat_rows(values.cumulative(), F.col("occurrences"), "copy")
    ranked = observations.withColumn("place", F.col("below") + F.col("copy"))
    plotting_position = filliben_position(F.col("place"), F.col("n"))
    pairs = with_normal_quantile(ranked, "theoretical", plotting_position)
    return pairs.select(
        "column_name", "place", F.col("value").alias("observed"), "theoretical"
    )


def _fit_qq_lines(pairs: DataFrame) -> DataFrame:
    cols = "observed", "theoretical"
    aggregates = alias_columns(
        n=F.count("*"),
        varies=F.max("observed") > F.min("observed"),
        slope=F.regr_slope(*cols),
        intercept=F.regr_intercept(*cols),
        correlation=ratio(
            F.regr_sxy(*cols), F.sqrt(F.regr_sxx(*cols) * F.regr_syy(*cols))
        ),
    )
    return pairs.groupBy("column_name").agg(*aggregates)


def qq_fits(df: DataFrame | ColumnDistributions) -> DataFrame:
    """Fit each column's Q-Q line, with its sample size, correlation and whether values vary."""
    return _fit_qq_lines(_compute_qq_pairs(_build_distribution(df)))


def normal_qq(
    df: DataFrame | ColumnDistributions, fits: DataFrame | None = None
) -> DataFrame:
    """Pair each sorted value with its normal quantile and its column's least-squares fit.

    If the ``qq_fits`` of ``df`` are already materialized, pass them as ``fits`` to reuse them.
    """
    pairs = _compute_qq_pairs(_build_distribution(df))
    fitted_lines = _fit_qq_lines(pairs) if fits is None else fits
    return join_column_stats(
        pairs, fitted_lines.select("column_name", "slope", "intercept")
    )


def plot_summary(
    columns: Sequence[str], curves: DataFrame, fits: DataFrame, boxplot_stats: DataFrame
) -> DataFrame:
    """Summarize ``density_curve``, ``qq_fits`` and box plot statistics in one row per column."""
    max_density = F.max("density").over(Window.partitionBy("column_name"))
    is_peak = F.col("density") >= PEAK_SHARE * F.col("peak_density")
    peaks = (
        curves.withColumn("peak_density", max_density)
        .where(is_peak)
        .groupBy("column_name")
    )
    peaks = peaks.agg(
        *alias_columns(
            bandwidth=F.max("bandwidth"),
            peak_x=F.min("x"),
            peak_density=F.max("peak_density"),
        )
    )
    fit_cols = [
        F.when(F.col("varies"), F.col(name)).alias(f"qq_{name}")
        for name in ("slope", "intercept", "correlation")
    ]
    outlier_count = (F.col("points_below") + F.col("points_above")).alias(
        "outlying_points"
    )
    summary = fits.join(peaks, "column_name", "left").join(boxplot_stats, "column_name")
    summary = summary.select(
        "column_name", "n", *peaks.columns[1:], *fit_cols, outlier_count
    )
    return fill_missing_labels(
        summary, "column_name", columns, ["n", "outlying_points"]
    )
