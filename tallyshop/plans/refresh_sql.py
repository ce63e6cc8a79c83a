"""DuckDB reference query for the run summary of an end-to-end refresh."""

from tallyshop.plans.audits_sql import RAW_DATA_AUDIT
from tallyshop.plans.modelling_sql import FACT_ORDER_ITEMS, SALES
from tallyshop.plans.publishing_sql import PUBLISHED_MARTS
from tallyshop.plans.saved_views_sql import SAVED_VIEW_KPIS

# (output name, stage number, revenue column)
_OUTPUTS = (
    ("audit", 1, "NULL"),
    ("fact_order_items", 2, "revenue"),
    ("sales_view", 2, "revenue"),
    ("revenue_by_month", 3, "revenue"),
    ("mom_revenue_growth", 3, "NULL"),
    ("return_rate_by_month", 3, "NULL"),
    ("return_rate_by_category", 3, "NULL"),
    ("return_rate_by_brand", 3, "revenue"),
    ("customer_segment_summary", 3, "total_revenue"),
    ("rfm_summary", 3, "total_revenue"),
    ("kpis", 4, "total_revenue"),
)

END_TO_END_REFRESH = f"""
WITH {SALES}, {PUBLISHED_MARTS},
audit AS ({RAW_DATA_AUDIT}), fact_order_items AS ({FACT_ORDER_ITEMS}), kpis AS ({SAVED_VIEW_KPIS})
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS output_name, {stage} AS stage_no, count(*) AS row_count,
           sum({revenue_column})::DOUBLE AS revenue
    FROM {name}
    """ for name, stage, revenue_column in _OUTPUTS
)

RESTART_DRILL = END_TO_END_REFRESH
