"""The seven data marts consumed by BI tools and the dashboard.

Each builder takes cleaned sales and returns unrounded marts keyed by name.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyshop.operators import model, returns, revenue, rfm
from tallyshop.primitives.portions import in_portions
from tallyshop.workspace import run_concurrently, materialize

_REQUIRED_COLUMNS = (
    "order_item_id",
    "order_id",
    "user_id",
    "order_created_at",
    "order_month",
    "product_category",
    "product_brand",
    "revenue",
    "is_returned",
)


def monthly_marts(
    sales: DataFrame, one_buyer_per_order: bool = True
) -> dict[str, DataFrame]:
    """Build the monthly revenue, growth and return rate marts in a single pass over sales."""
    monthly_totals = materialize(revenue.monthly_totals(sales, one_buyer_per_order))
    return {
        "revenue_by_month": revenue.revenue_by_month(monthly_totals),
        "mom_revenue_growth": revenue.mom_revenue_growth(monthly_totals),
        "return_rate_by_month": returns.return_rate_by_month(monthly_totals),
    }


def product_marts(sales: DataFrame) -> dict[str, DataFrame]:
    """Build the return rate marts by category and by brand."""
    return {
        "return_rate_by_category": returns.return_rate_by_category(sales),
        "return_rate_by_brand": returns.return_rate_by_brand(sales),
    }


def customer_marts(sales: DataFrame) -> dict[str, DataFrame]:
    """Build the customer segment and RFM code marts from the same RFM scores."""
    scored = rfm.score_customers(rfm.customer_totals(sales))
    return {
        "customer_segment_summary": rfm.customer_segment_summary(scored),
        "rfm_summary": rfm.rfm_summary(scored),
    }


def _build_from_shared_sales(
    sales: DataFrame, *builders: Callable[[DataFrame], dict[str, DataFrame]]
) -> dict[str, DataFrame]:
    """Run the builders on materialized ``sales``, so upstream joins and parsing run only once."""
    materialized = materialize(
        sales.select(*_REQUIRED_COLUMNS), rows_per_file=model.SALES_PER_TASK
    )
    with in_portions(materialized, model.SALES_PER_TASK) as partitioned:
        results = run_concurrently(
            sales.sparkSession, lambda build: build(partitioned), builders
        )
    return {name: mart for marts in results.values() for name, mart in marts.items()}


def leaderboard_marts(sales: DataFrame) -> dict[str, DataFrame]:
    """Build the four product and customer marts."""
    return _build_from_shared_sales(sales, product_marts, customer_marts)


def all_marts(
    sales: DataFrame, one_buyer_per_order: bool = True
) -> dict[str, DataFrame]:
    """Build all seven marts. See ``revenue.monthly_totals`` for ``one_buyer_per_order``."""
    monthly_builder = functools.partial(
        monthly_marts, one_buyer_per_order=one_buyer_per_order
    )
    return _build_from_shared_sales(
        sales, monthly_builder, product_marts, customer_marts
    )
