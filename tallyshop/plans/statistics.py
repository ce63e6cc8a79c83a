"""Jobs that compute exact distribution statistics for the numeric columns of the sales view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import distributions, statistics
from tallyshop.operators.model import MONEY_COLUMNS
from tallyshop.operators.profiling import select_by_type
from tallyshop.shop import Shop
from tallyshop.sources.tables import store_table, write_tables
from tallyshop.workspace import run_concurrently, materialize, resolve_output_folder

MONEY_AND_AGE = ",".join([*MONEY_COLUMNS, "user_age"])


def _load_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Shop(spark, data_dir).sales.select(*MONEY_COLUMNS)


def _load_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_by_type(Shop(spark, data_dir).sales_view, "number")


def _load_selected_columns(
    spark: SparkSession, data_dir: str, columns: str
) -> DataFrame:
    """Load the comma-separated sales view ``columns``, joining centers only if needed."""
    shop = Shop(spark, data_dir)
    names = [name.strip() for name in columns.split(",")]
    return (
        shop.sales if set(names) <= set(shop.sales.columns) else shop.sales_view
    ).select(names)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and quartiles of each numeric column."""
    return statistics.describe_numeric(_load_numeric_columns(spark, data_dir))


def quantile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine quantiles of each money column to show the tails of its distribution."""
    return statistics.quantile_table(_load_money_columns(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the quantiles, IQR bounds and outliers of each money column."""
    return statistics.outlier_summary(_load_money_columns(spark, data_dir))


def box_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return box plot statistics for each numeric column and write the outliers to a table."""
    box_summary, outliers = statistics.box_stats(_load_numeric_columns(spark, data_dir))
    store_table(
        outliers,
        resolve_output_folder(spark, output_dir, "box_stats"),
        "outlying_values",
    )
    return box_summary


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms: 30 bins per numeric column, and also 50 for money columns."""
    numeric_df = _load_numeric_columns(spark, data_dir)
    bins = {
        name: [30, 50] if name in MONEY_COLUMNS else [30] for name in numeric_df.columns
    }
    return distributions.histogram(numeric_df, bins)


def log_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms with equal-width bins on a log scale, to suit the skewed money columns."""
    return distributions.log_histogram(_load_money_columns(spark, data_dir), bins)


def auto_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with automatic bin width for each numeric and timestamp column."""
    sales_view = Shop(spark, data_dir).sales_view
    return distributions.auto_histogram(select_by_type(sales_view, "number", "time"))


def density_curve(
    spark: SparkSession, data_dir: str, points: int = 200, columns: str = MONEY_AND_AGE
) -> DataFrame:
    """Estimate a density curve for each of ``columns`` (default: money columns and buyer age)."""
    return distributions.density_curve(
        _load_selected_columns(spark, data_dir, columns), points
    ).drop("bandwidth")


def normal_qq(
    spark: SparkSession, data_dir: str, columns: str = MONEY_AND_AGE
) -> DataFrame:
    """Compute normal Q-Q plot points for ``columns`` (default: money columns and buyer age)."""
    return distributions.normal_qq(_load_selected_columns(spark, data_dir, columns))


def distribution_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: str | None = None,
) -> DataFrame:
    """Write histogram, density, Q-Q and box plot data per numeric column and return a summary."""
    df = materialize(
        _load_selected_columns(spark, data_dir, columns)
        if columns
        else _load_numeric_columns(spark, data_dir)
    )
    column_distributions = statistics.ColumnDistributions(df)
    qq_fits = materialize(distributions.qq_fits(column_distributions))
    plot_builders = {
        "histogram": distributions.histogram,
        "density_curve": distributions.density_curve,
        "normal_qq": lambda data: distributions.normal_qq(data, qq_fits),
        "box_stats": lambda data: statistics.box_stats(data)[0],
    }
    plot_tables = run_concurrently(
        spark, lambda name: plot_builders[name](column_distributions), plot_builders
    )
    written_tables = write_tables(
        spark, plot_tables, resolve_output_folder(spark, output_dir, "distributions")
    )
    density_curves = written_tables["density_curve"]
    box_summary = written_tables["box_stats"]
    return distributions.plot_summary(df.columns, density_curves, qq_fits, box_summary)


def money_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of price, cost, margin, buyer age and returns."""
    variables = ("gross_margin", "is_returned", "unit_cost", "unit_price", "user_age")
    return statistics.correlations(Shop(spark, data_dir).sales.select(*variables))
