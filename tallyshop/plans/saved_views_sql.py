"""DuckDB reference queries for the saved dashboard views."""

from tallyshop.plans.publishing_sql import (
    DASHBOARD_SERIES,
    build_checks_query,
    build_kpis_query,
)

SAVED_VIEW_KPIS = build_kpis_query("""
    UNION ALL VALUES
        ('partial', DATE '2023-01-15', DATE '2023-12-01'),
        ('open', DATE '2023-01-15', NULL),
        ('empty', DATE '2023-03-02', DATE '2023-03-30')
    """)

SAVED_VIEW_SERIES = f"""
{DASHBOARD_SERIES} WHERE order_month BETWEEN DATE '2023-01-15' AND DATE '2024-06-01'
"""

SAVED_VIEW_CHECKS = build_checks_query(SAVED_VIEW_SERIES)
