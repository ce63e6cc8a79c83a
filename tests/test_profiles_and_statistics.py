"""Tests for profiles and distributions of tables other than the sales view, and for the Q-Q plot."""

import math
from datetime import date
from decimal import Decimal
from itertools import cycle
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshop.operators import distributions, profiling, statistics
from tallyshop.plans.profiles import duplicate_rows, sales_profile_report
from tallyshop.plans.statistics import distribution_report, normal_qq
from tallyshop.primitives.normal import with_normal_quantile
from tallyshop.shop import Shop
from tests.support import assert_rows_equal, collect_dicts, collect_tuples


def make_double_df(spark, *values):
    return spark.createDataFrame(zip(values), "x double")


def test_profile_report_supports_any_flat_schema(spark):
    rows = [(0.0, None, date(2020, 1, 1))] * 2 + [
        (-0.0, True, None),
        (math.nan, True, None),
    ]
    df = spark.createDataFrame(rows, "`a.b` double, value boolean, count date")
    profile_df = profiling.profile_report(df, filled=["value"])
    assert_rows_equal(
        profile_df,
        [
            ("a.b", 1, "number", 4, 3, 1, 25.0, 1, 1, 3, 1),
            ("value", 2, "text", 4, 2, 2, 50.0, 1, 0, 2, 1),
            ("count", 3, "time", 4, 2, 2, 50.0, 1, 2, 1, 1),
        ],
    )


def test_duplicate_detection_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, None)], "a int, b int")
    assert_rows_equal(profiling.duplicate_row_count(df), [(2,)])
    assert_rows_equal(profiling.duplicate_rows(df), [(1, None)] * 2)


def test_top_values_is_empty_without_text_columns(spark):
    assert profiling.top_values(make_double_df(spark, 1.0)).isEmpty()


def test_profile_report_writes_preview_and_top_missing_columns(
    spark, odd_shop, tmp_path
):
    profile = collect_dicts(sales_profile_report(spark, odd_shop, str(tmp_path)))
    for report, count_col in (
        ("before_fill", "missing_count"),
        ("after_fill", "missing_after_fill"),
    ):
        top_missing = sorted(
            profile, key=lambda row: (-row[count_col], row["column_name"])
        )[:10]
        expected = [
            (n, row["column_name"], row[count_col])
            for n, row in enumerate(top_missing, start=1)
        ]
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/top_missing_{report}.parquet"), expected
        )
    lowest_ids = sorted(
        collect_tuples(Shop(spark, odd_shop).sales.select("order_item_id"))
    )[:5]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/preview.parquet").select("order_item_id"),
        lowest_ids,
    )


def test_duplicate_rows_job_writes_duplicate_count(spark, odd_shop, tmp_path):
    duplicate_count = duplicate_rows(spark, odd_shop, str(tmp_path)).count()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/duplicate_row_count.parquet"),
        [(duplicate_count,)],
    )


def test_outliers_lie_strictly_beyond_interpolated_fences(spark):
    df = make_double_df(spark, 1.0, 2.0, 3.0, 10.0, None, math.nan, math.inf)
    stat_cols = ("p25", "p50", "p75", "lower_bound", "upper_bound", "pct_outlier_total")
    summary_df = statistics.outlier_summary(df).select(*stat_cols)
    assert_rows_equal(summary_df, [(1.75, 2.5, 4.75, -2.75, 9.25, 25.0)])
    box_stats_df, outliers_df = statistics.box_stats(df)
    assert_rows_equal(box_stats_df, [("x", 1.75, 2.5, 4.75, 1.0, 3.0, 0, 1)])
    assert_rows_equal(outliers_df, [("x", 10.0, 1)])


def make_prices_df(spark, values):
    """Build a DataFrame with a decimal price column and a constant double column."""
    df = spark.createDataFrame(zip(map(Decimal, values)), "price decimal(28, 12)")
    return df.withColumn("other", F.lit(0.1))


def test_price_equal_to_tukey_fence_is_not_an_outlier(spark):
    df = make_prices_df(spark, ["9.99", "9.99", "14.99", "19.99", "34.99"])
    box_stats_df, outliers_df = statistics.box_stats(df)
    assert_rows_equal(
        box_stats_df.select("whisker_high", "points_above"), [(34.99, 0), (0.1, 0)]
    )
    assert outliers_df.isEmpty()
    assert_rows_equal(
        statistics.outlier_summary(df.select("price")).select("n_outlier_high"), [(0,)]
    )


def test_price_on_bin_edge_falls_in_upper_bin(spark):
    df = make_prices_df(spark, [f"{whole}.99" for whole in range(9, 40)])
    fixed_bins_df = distributions.histogram(df).where("column_name = 'price'")
    assert_rows_equal(fixed_bins_df.select("bin_no", "n"), enumerate([1] * 29 + [2]))
    df = make_prices_df(spark, [f"0.{tenths}" for tenths in range(1, 6)])
    auto_bins_df = distributions.auto_histogram(df).where("column_name = 'price'")
    assert_rows_equal(auto_bins_df.select("bin_no", "n"), enumerate([1, 1, 1, 2]))


def test_ids_beyond_double_precision_are_binned_exactly(spark):
    ids_df = spark.createDataFrame(zip([1 - 2**63, -1, 0, 2**63 - 1]), "id long")
    assert_rows_equal(
        distributions.histogram(ids_df, 2).select("bin_no", "n"), [(0, 2), (1, 2)]
    )


def test_stddev_is_numerically_stable_for_large_ids(spark):
    ids_df = spark.range(10**15, 10**15 + 3)
    assert_rows_equal(statistics.describe_numeric(ids_df).select("std_dev"), [(1.0,)])


def test_correlation_with_constant_column_is_null(spark):
    df = spark.createDataFrame(
        [(0.1, n, n**3) for n in range(3)], "a double, b int, c int"
    )
    pearson = np.corrcoef([0, 1, 2], [0, 1, 8])[0, 1].item()
    assert_rows_equal(
        statistics.correlations(df),
        [
            ("a", "b", 3, None, None),
            ("a", "c", 3, None, None),
            ("b", "c", 3, pearson, 1.0),
        ],
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 5.0, 10.0, math.inf], [(0.0, 5.0, 1), (5.0, 10.0, 2)]),
        (
            [1.0, 1.0, 1.0],
            [(0.5, 0.75, 0), (0.75, 1.0, 0), (1.0, 1.25, 3), (1.25, 1.5, 0)],
        ),
    ],
)
def test_histogram_includes_maximum_and_widens_range_for_constant_column(
    spark, values, expected
):
    bins_df = distributions.histogram(make_double_df(spark, *values), len(expected))
    assert_rows_equal(bins_df.select("bin_start", "bin_end", "n"), expected)


def test_normal_quantiles_are_accurate_in_extreme_tails(spark):
    probabilities = [
        1e-300,
        1e-15,
        1e-9,
        0.001,
        0.074,
        0.076,
        0.3,
        0.5,
        0.8,
        0.99,
        1 - 1e-13,
    ]
    quantiles_df = with_normal_quantile(
        make_double_df(spark, *probabilities), "z", F.col("x")
    )
    assert_rows_equal(
        quantiles_df, [(p, NormalDist().inv_cdf(p)) for p in probabilities]
    )


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop", "empty_shop"])
def test_qq_plot_matches_local_reference(request, wide_spark, shop):
    shop_dir = request.getfixturevalue(shop)
    sales = collect_dicts(Shop(wide_spark, shop_dir).sales)
    expected = []
    for name in (
        ("unit_price", "revenue", "unit_cost", "gross_margin", "user_age")
        if sales
        else ()
    ):
        observed = sorted(float(sale[name]) for sale in sales if sale[name] is not None)
        n = len(observed)
        inner_positions = [(rank - 0.3175) / (n + 0.365) for rank in range(2, n)]
        theoretical = [
            NormalDist().inv_cdf(p)
            for p in (1 - 0.5 ** (1 / n), *inner_positions, 0.5 ** (1 / n))
        ]
        fit = np.polyfit(theoretical, observed, 1).tolist()
        expected += [(name, k + 1, observed[k], theoretical[k], *fit) for k in range(n)]
    assert_rows_equal(normal_qq(wide_spark, shop_dir), expected)


def test_qq_plot_of_single_value_has_zero_quantile_and_no_fit_line(spark):
    assert collect_tuples(distributions.normal_qq(make_double_df(spark, 7.0))) == [
        ("x", 1, 7.0, 0.0, None, None)
    ]


def compute_expected_plot_stats(values):
    x = np.sort([float(v) for v in values if v is not None and math.isfinite(v)])
    if len(set(x)) < 2:
        return len(x), *[None] * 6, 0
    n, (q1, q3) = len(x), np.quantile(x, [0.25, 0.75])
    bandwidth = x.std(ddof=1) * n**-0.2
    grid = np.linspace(x[0], x[-1], 200)
    kernels = np.exp(-(((grid[:, None] - x) / bandwidth) ** 2) / 2)
    density = kernels.mean(1) / (bandwidth * math.sqrt(math.tau))
    positions = [
        1 - 0.5 ** (1 / n),
        *(np.arange(2, n) - 0.3175) / (n + 0.365),
        0.5 ** (1 / n),
    ]
    theoretical = [NormalDist().inv_cdf(p) for p in positions]
    peak = grid[density >= 0.999999 * density.max()][0], density.max()
    fit = *np.polyfit(theoretical, x, 1), np.corrcoef(theoretical, x)[0, 1]
    return (
        n,
        bandwidth,
        *peak,
        *fit,
        int(np.sum(abs(x - (q1 + q3) / 2) > 2 * (q3 - q1))),
    )


@pytest.mark.parametrize("shop", ["small_shop", "empty_shop"])
def test_distribution_report_matches_numpy_reference(request, spark, tmp_path, shop):
    shop_dir = request.getfixturevalue(shop)
    values_by_column = (
        profiling.select_by_type(Shop(spark, shop_dir).sales_view, "number")
        .toArrow()
        .to_pydict()
    )
    expected = [
        (name, *compute_expected_plot_stats(values))
        for name, values in values_by_column.items()
    ]
    assert_rows_equal(distribution_report(spark, shop_dir, str(tmp_path)), expected)
    assert len(list(tmp_path.glob("*.parquet"))) == 4


@pytest.mark.parametrize("names", ["id price x same none", "id", "x"])
def test_plots_from_shared_value_counts_match_standalone_plots(wide_spark, names):
    # Consecutive IDs of this magnitude round to the same double.
    ids = [None, 2**62, 2**62, 2**62 + 1, *range(0, 2**62, 2**57)]
    amounts = [None, *map(Decimal, ["9.99", "9.99", "14.99", "19.99", "34.99"])]
    doubles = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1.5, 2.5, 70.0]
    rows = list(zip(ids * 2, cycle(amounts), cycle(doubles), cycle([7]), cycle([None])))
    schema = "id long, price decimal(28, 12), x double, same int, none int"
    df = wide_spark.createDataFrame(rows, schema).select(names.split())
    column_distributions = statistics.ColumnDistributions(df)
    for plot_fn in (
        distributions.histogram,
        distributions.density_curve,
        distributions.normal_qq,
    ):
        shared_df = plot_fn(column_distributions)
        standalone_df = plot_fn(df)
        assert shared_df.dtypes == standalone_df.dtypes
        assert_rows_equal(shared_df, collect_tuples(standalone_df))
    for shared_df, standalone_df in zip(
        statistics.box_stats(column_distributions), statistics.box_stats(df)
    ):
        assert_rows_equal(shared_df, collect_tuples(standalone_df))


def test_distribution_report_writes_plots_for_edge_case_sales(
    spark, odd_shop, tmp_path
):
    df = profiling.select_by_type(Shop(spark, odd_shop).sales_view, "number")
    distribution_report(spark, odd_shop, str(tmp_path))
    plots = {
        "histogram": distributions.histogram(df),
        "density_curve": distributions.density_curve(df),
        "normal_qq": distributions.normal_qq(df),
        "box_stats": statistics.box_stats(df)[0],
    }
    for name, expected_df in plots.items():
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/{name}.parquet"),
            collect_tuples(expected_df),
        )
