"""Jobs that parse and clean sales data and cap outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyshop.operators import cleaning, products, sales_csv
from tallyshop.shop import Shop
from tallyshop.sources.tables import write_tables
from tallyshop.workspace import materialize, resolve_output_folder


def sales_csv_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse and repair raw sales CSV lines, write clean rows and quarantine malformed lines."""
    folder = resolve_output_folder(spark, output_dir, "sales_csv")
    lines_df = sales_csv.classify_lines(Shop(spark, data_dir).csv_lines)
    outputs = {
        "clean_sales": sales_csv.clean_lines(lines_df).drop("file_name"),
        "rejected_lines": sales_csv.rejected_lines(lines_df),
    }
    return write_tables(spark, outputs, folder)["clean_sales"]


def sales_csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values nulled by permissive parsing or overwritten by repairs, per CSV column."""
    return sales_csv.build_load_report(
        sales_csv.classify_lines(Shop(spark, data_dir).csv_lines)
    )


def percent_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each sold product's return rate and margin to a 0-100 scale."""
    rates_df = materialize(products.product_rates(Shop(spark, data_dir).sales))
    fallbacks = {"return_rate_pct": "return_rate", "margin_pct": None}
    return cleaning.normalize_percentages(rates_df, fallbacks).select(
        "product_id", *fallbacks
    )


def cap_upper(
    spark: SparkSession, data_dir: str, probability: float = 0.99
) -> DataFrame:
    """Return each sale's price and margin, with capped copies so outliers do not skew means."""
    amount_columns = ["unit_price", "gross_margin"]
    sales_df = Shop(spark, data_dir).sales.select("order_item_id", *amount_columns)
    return cleaning.cap_upper(materialize(sales_df), amount_columns, probability)
