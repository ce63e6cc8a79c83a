"""DuckDB reference queries for the mart and dashboard jobs."""

from tallyshop.plans import customers_sql, returns_sql, revenue_sql
from tallyshop.plans.cleaning_sql import CSV_SALES, build_percent_repair_expr
from tallyshop.plans.modelling_sql import SALES
from tallyshop.plans.statistics_sql import SUMMARY_AGGREGATES
from tallyshop.sources.mart_files import LAYOUTS

# Mart name -> (query before rounding, ORDER BY clause).
_MARTS = {
    "revenue_by_month": (revenue_sql.MONTHLY_REVENUE_SELECT, "order_month"),
    "mom_revenue_growth": (revenue_sql.REVENUE_GROWTH_SELECT, "order_month"),
    "return_rate_by_month": (returns_sql.MONTHLY_RETURNS_SELECT, "order_month"),
    "return_rate_by_category": (
        returns_sql.CATEGORY_RETURNS_SELECT,
        "return_rate DESC, #1",
    ),
    "return_rate_by_brand": (returns_sql.BRAND_RETURNS_SELECT, "return_rate DESC, #1"),
    "customer_segment_summary": (
        customers_sql.SEGMENT_SUMMARY_SELECT,
        "total_revenue DESC, #1",
    ),
    "rfm_summary": (customers_sql.RFM_SUMMARY_SELECT, "total_revenue DESC, #1"),
}


def _build_round_expr(column: str) -> str:
    scale = (
        10_000
        if column.endswith("return_rate")
        else 10 if column == "avg_recency" else 100
    )
    return f"round_even({column} * {scale}, 0) / {scale} AS {column}"


# One CTE per mart, built from the `sales` table, with rounded values and a `row_no` column.
PUBLISHED_MARTS = ", ".join(f"""
    {name} AS (
        SELECT * REPLACE ({", ".join(map(_build_round_expr, LAYOUTS[name].fractions))})
        FROM (SELECT *, row_number() OVER (ORDER BY {order_by})::INT AS row_no FROM ({query}))
    )
    """ for name, (query, order_by) in _MARTS.items())

_UNPIVOTED_MARTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS mart, row_no, {layout.schema.names[0]}::TEXT AS row_key,
           '{measure}' AS measure, {measure}::DOUBLE AS amount
    FROM {name}
    """ for name, layout in LAYOUTS.items() for measure in layout.schema.names[1:])

BI_MARTS_EXPORT = f"WITH {SALES}, {PUBLISHED_MARTS} {_UNPIVOTED_MARTS}"

SALES_CSV_TO_MARTS = f"""
WITH {CSV_SALES}, sales AS (SELECT *, coalesce(revenue, 0) AS amount FROM clean), {PUBLISHED_MARTS}
{_UNPIVOTED_MARTS}
"""

_MONTHLY_SERIES_CTES = f"""
{SALES}, {PUBLISHED_MARTS},
lines AS (
    SELECT * FROM (SELECT order_month, revenue FROM revenue_by_month)
    LEFT JOIN (
        SELECT order_month, {build_percent_repair_expr("return_rate_pct")} AS return_rate_pct
        FROM return_rate_by_month
    ) USING (order_month)
    LEFT JOIN (
        SELECT order_month, {build_percent_repair_expr("mom_growth_pct")} AS mom_growth_pct,
               mom_revenue_growth.mom_growth_pct AS mom_growth_signed_pct
        FROM mom_revenue_growth
    ) USING (order_month)
)
"""


def build_kpis_query(extra_periods_sql: str) -> str:
    """Build the KPI query for all months, plus any periods added by the given UNION clause."""
    return f"""
    WITH {_MONTHLY_SERIES_CTES},
    periods(range_name, range_start, range_end) AS (
        SELECT 'all', min(order_month), max(order_month) FROM lines {extra_periods_sql}
    )
    SELECT periods.*, coalesce(sum(revenue), 0) AS total_revenue,
           avg(revenue) AS avg_monthly_revenue, avg(mom_growth_pct) AS avg_mom_growth,
           avg(mom_growth_signed_pct) AS avg_mom_growth_signed,
           avg(return_rate_pct) AS avg_return_rate
    FROM periods
    LEFT JOIN lines ON range_end IS NULL OR order_month BETWEEN range_start AND range_end
    GROUP BY ALL
    """


def build_checks_query(series_query: str) -> str:
    """Build a summary statistics query for each percentage column of ``series_query``."""
    return f"WITH shown AS ({series_query})" + " UNION ALL ".join(
        f"SELECT '{name}' AS series_name, {SUMMARY_AGGREGATES} FROM (SELECT {name} AS x FROM shown)"
        for name in ("return_rate_pct", "mom_growth_pct", "mom_growth_signed_pct")
    )


DASHBOARD_KPIS = build_kpis_query("")

DASHBOARD_SERIES = f"WITH {_MONTHLY_SERIES_CTES} SELECT * FROM lines"

DASHBOARD_CHECKS = build_checks_query(DASHBOARD_SERIES)

# (leaderboard name, source mart, rate column, ranking column, row limit)
_LEADERBOARDS = (
    ("category", "return_rate_by_category", "return_rate_pct", "repaired", 10),
    ("brand", "return_rate_by_brand", "return_rate_pct", "repaired", 10),
    (
        "segment",
        "customer_segment_summary",
        "avg_return_rate",
        "total_revenue",
        "place",
    ),
    ("rfm_code", "rfm_summary", "avg_return_rate", "total_revenue", 15),
)
_RANKINGS = " UNION ALL BY NAME ".join(f"""
    SELECT *, '{leaderboard}' AS board, row_number() OVER (ORDER BY {rank_by} DESC, label)::INT AS place
    FROM (SELECT *, #1 AS label, {build_percent_repair_expr(rate_column)} AS repaired FROM {mart})
    WHERE {rank_by} IS NOT NULL QUALIFY place <= {limit}
    """ for leaderboard, mart, rate_column, rank_by, limit in _LEADERBOARDS)

DASHBOARD_LEADERBOARDS = f"""
WITH {SALES}, {PUBLISHED_MARTS}
SELECT board, place, label, repaired AS return_rate_pct,
       coalesce(revenue, total_revenue) AS revenue,
       total_items, customers, avg_frequency, avg_recency
FROM ({_RANKINGS})
"""

# (panel name expression, row key column, other columns excluded from the unpivot, query)
_PANELS = (
    ("'kpis'", "range_name", ", range_start, range_end", DASHBOARD_KPIS),
    ("'series'", "order_month", "", DASHBOARD_SERIES),
    ("'checks'", "series_name", "", DASHBOARD_CHECKS),
    ("board", "label", ", board", DASHBOARD_LEADERBOARDS),
)

DASHBOARD_PAGE = " UNION ALL ".join(f"""
    SELECT {panel} AS panel, {key}::TEXT AS row_key, measure, amount::DOUBLE AS amount
    FROM ({query}) UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE ({key}{excluded}))))
    """ for panel, key, excluded, query in _PANELS)
