"""Logistics metrics: delivery times, shipping distances and inventory aging."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.geo import great_circle_km, position
from tallyshop.functions.numbers import as_double, ratio, total
from tallyshop.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    elapsed_time,
    month_from_number,
    month_number,
)
from tallyshop.operators.model import dim_products
from tallyshop.operators.revenue import filter_dated_sales
from tallyshop.primitives.frames import alias_columns
from tallyshop.primitives.nearest import nearest_site_km
from tallyshop.primitives.quantiles import Distribution
from tallyshop.workspace import materialize

# Another center counts as nearer only if it reduces the distance by more than this.
MIN_SAVING_KM = 1.0

STALE_AFTER = timedelta(days=90)


def center_fulfilment(sales: DataFrame, centers: DataFrame) -> DataFrame:
    """Compute fulfilment counts and exact delivery time quantiles by center and month.

    Delivery times only include items that were ordered, shipped and delivered in that order.
    """
    group_cols = ["distribution_center_id", "order_month"]
    ordered_at = F.col("order_created_at")
    delivered_at = F.col("item_delivered_at")
    is_chronological = F.col("item_shipped_at").between(ordered_at, delivered_at)
    hours = F.when(is_chronological, elapsed_time(ordered_at, delivered_at, HOUR))
    center_ids = centers.select(F.col("id").alias("distribution_center_id"))
    items = materialize(
        filter_dated_sales(sales)
        .join(center_ids, "distribution_center_id", "left_semi")
        .select(
            *group_cols,
            "is_shipped",
            "is_delivered",
            "is_returned",
            hours.alias("hours"),
        )
    )
    counts = items.groupBy(group_cols).agg(
        F.count("*").alias("total_items"),
        F.sum("is_shipped").alias("shipped_items"),
        F.sum("is_delivered").alias("delivered_items"),
        F.sum("is_returned").alias("returned_items"),
        F.count("hours").alias("timed_items"),
    )
    quantiles = Distribution(items, "hours", group_cols).quantiles(
        {"median_hours": 0.5, "p95_hours": 0.95}
    )
    return counts.join(quantiles.drop("n"), group_cols, "left")


def _select_locations(df: DataFrame, key_col: str, location_col: str) -> DataFrame:
    location = position(F.col("latitude"), F.col("longitude"))
    return df.where(location.isNotNull()).select(
        F.col("id").alias(key_col), location.alias(location_col)
    )


def shipping_distance(
    sales: DataFrame, users: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute shipping distances per center and count items for which another center is nearer."""
    center_locations = _select_locations(centers, "distribution_center_id", "site")
    user_locations = _select_locations(
        users.select("id", "latitude", "longitude").distinct(), "user_id", "home"
    )
    routes = (
        sales.groupBy("distribution_center_id", "user_id")
        .agg(F.count("*").alias("items"))
        .join(
            nearest_site_km(user_locations, "home", center_locations.select("site")),
            "user_id",
        )
        .join(center_locations, "distribution_center_id")
        .withColumn("km", great_circle_km(F.col("home"), F.col("site")))
    )
    items = F.col("items")
    km = F.col("km")
    nearest_km = F.col("nearest_km")
    return routes.groupBy("distribution_center_id").agg(
        F.sum(items).alias("total_items"),
        ratio(F.sum(items * km), F.sum(items)).alias("avg_km"),
        F.max(km).alias("max_km"),
        ratio(F.sum(items * nearest_km), F.sum(items)).alias("avg_nearest_km"),
        total(F.when(km - nearest_km > MIN_SAVING_KM, items)).alias("nearer_elsewhere"),
    )


def _next_snapshot_month(timestamp: Column) -> Column:
    """Return the month of the first snapshot (midnight on the 1st) at or after ``timestamp``."""
    return month_number(timestamp - MICROSECOND) + 1


def inventory_aging(
    inventory: DataFrame, products: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute inventory units, cost and age by category at the start of each month in a period.

    Units that enter and leave inventory in the same months are pre-aggregated, so only their
    totals are exploded into monthly snapshots.
    """
    stocked_at = F.col("created_at")
    sold_at = F.col("sold_at")
    units = inventory.where(stocked_at.isNotNull()).distinct()
    units = units.withColumns(
        {
            "first_month": F.greatest(
                _next_snapshot_month(stocked_at), month_number(F.lit(start))
            ),
            "last_month": F.least(
                _next_snapshot_month(sold_at) - 1, month_number(F.lit(end))
            ),
            "stale_month": month_number(stocked_at + STALE_AFTER) + 1,
        }
    ).where(F.col("first_month") <= F.col("last_month"))

    first_snapshot = month_from_number(F.col("first_month"))
    age_at_first_snapshot = elapsed_time(
        stocked_at, first_snapshot.cast("timestamp_ntz"), DAY
    )
    stock_intervals = (
        units.join(
            dim_products(products).where(F.isnotnull("product_category")), "product_id"
        )
        .groupBy("product_category", "first_month", "last_month", "stale_month")
        .agg(
            *alias_columns(
                units=F.count("*"),
                cost=total("product_cost"),
                days=F.sum(age_at_first_snapshot),
            )
        )
    )
    snapshots = stock_intervals.withColumn(
        "month", F.explode(F.sequence("first_month", "last_month"))
    )
    snapshots = snapshots.withColumn("stock_date", month_from_number(F.col("month")))
    days_in_stock = F.col("days") + F.col("units") * F.datediff(
        "stock_date", first_snapshot
    )
    is_stale = F.col("month") >= F.col("stale_month")
    return snapshots.groupBy("product_category", "stock_date").agg(
        F.sum("units").alias("units"),
        as_double(F.sum("cost")).alias("stock_cost"),
        ratio(F.sum(days_in_stock), F.sum("units")).alias("avg_age_days"),
        total(F.when(is_stale, F.col("units"))).alias("units_over_90_days"),
    )
