"""DuckDB reference queries for the revenue jobs."""

from tallyshop.plans.modelling_sql import SALES

# Three-month moving average and month-over-month growth of the exact sum `earned` over window `w`.
_TREND_COLUMNS = """
(earned + lag(earned) OVER w + lag(earned, 2) OVER w)::DOUBLE / 3 AS revenue_ma3,
100 * (earned - lag(earned) OVER w)::DOUBLE / nullif(lag(earned) OVER w, 0) AS mom_growth_pct
"""

# The *_SELECT statements read from a `sales` table that the caller must define.
MONTHLY_REVENUE_SELECT = f"""
SELECT order_month, earned::DOUBLE AS revenue, orders, users, {_TREND_COLUMNS}
FROM (
    SELECT order_month, sum(amount) AS earned, count(DISTINCT order_id) AS orders,
           count(DISTINCT user_id) AS users
    FROM sales WHERE order_month IS NOT NULL GROUP BY order_month
)
WINDOW w AS (ORDER BY order_month)
"""

REVENUE_GROWTH_SELECT = f"""
SELECT order_month, mom_growth_pct FROM ({MONTHLY_REVENUE_SELECT}) ORDER BY order_month OFFSET 1
"""

REVENUE_BY_MONTH = f"WITH {SALES} {MONTHLY_REVENUE_SELECT}"

MOM_REVENUE_GROWTH = f"WITH {SALES} {REVENUE_GROWTH_SELECT}"

NET_REVENUE_BY_MONTH = f"""
WITH {SALES},
fated AS (
    SELECT *, CASE WHEN trim(status, ' ') = 'cancelled' THEN 'cancelled'
                   WHEN is_returned = 1 OR trim(status, ' ') = 'returned' THEN 'returned'
                   ELSE 'kept' END AS fate
    FROM sales WHERE order_month IS NOT NULL
)
SELECT order_month, sum(amount)::DOUBLE AS gross_revenue,
       sum(if(fate = 'cancelled', amount, 0))::DOUBLE AS cancelled_revenue,
       sum(if(fate = 'returned', amount, 0))::DOUBLE AS returned_revenue,
       sum(if(fate = 'kept', amount, 0))::DOUBLE AS net_revenue,
       coalesce(sum(gross_margin) FILTER (fate = 'kept'), 0)::DOUBLE AS net_margin,
       net_revenue / nullif(gross_revenue, 0) AS kept_share
FROM fated GROUP BY order_month
"""

PEAK_AND_LOW_MONTHS = " UNION ALL ".join(f"""
    SELECT '{kind}' AS kind,
           row_number() OVER (ORDER BY revenue {direction}, order_month)::INT AS place,
           order_month, revenue
    FROM ({REVENUE_BY_MONTH}) QUALIFY place <= 5
    """ for kind, direction in (("peak", "DESC"), ("low", "ASC")))

STATUS_DISTRIBUTION = f"""
WITH {SALES}
SELECT row_number() OVER (ORDER BY count(*) DESC, status)::INT AS place, status, count(*) AS items
FROM sales GROUP BY status
"""

TOP_CATEGORIES = f"""
WITH {SALES}
SELECT row_number() OVER (ORDER BY sum(unit_price) DESC, product_category)::INT AS place,
       product_category, sum(unit_price)::DOUBLE AS revenue
FROM sales GROUP BY product_category QUALIFY place <= 10
"""

TOP_ITEMS = f"WITH {SALES}" + " UNION ALL ".join(f"""
    SELECT '{rank_by}' AS ranked_by, row_number() OVER (ORDER BY {rank_by} DESC, order_item_id)::INT AS place,
           order_item_id, product_name, product_category, product_brand, unit_price, unit_cost,
           gross_margin, status
    FROM sales QUALIFY place <= 20
    """ for rank_by in ("unit_price", "gross_margin"))

BRAND_MONTH_TREND = f"""
WITH {SALES},
cells AS (
    SELECT product_brand, order_month, sum(amount) AS earned, count(DISTINCT order_id) AS orders,
           avg(is_returned) AS return_rate
    FROM sales WHERE order_month IS NOT NULL GROUP BY ALL
)
SELECT product_brand, order_month, earned::DOUBLE AS revenue, orders, return_rate,
       earned / nullif(sum(earned) OVER (PARTITION BY order_month), 0) AS revenue_share, {_TREND_COLUMNS}
FROM cells
WINDOW w AS (PARTITION BY product_brand ORDER BY order_month)
"""

CATEGORY_SEASONALITY = f"""
WITH {SALES},
sold AS (
    SELECT product_category, order_month, sum(amount) AS earned
    FROM sales WHERE order_month IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL
),
inner_months AS (
    SELECT DISTINCT product_category, unnest(generate_series(
        (SELECT min(order_month) FROM sold) + INTERVAL 6 MONTH,
        (SELECT max(order_month) FROM sold) - INTERVAL 6 MONTH,
        INTERVAL 1 MONTH
    )) AS middle
    FROM sold
),
around AS (
    SELECT *, abs(date_diff('month', middle, order_month)) AS apart
    FROM inner_months JOIN sold USING (product_category) WHERE apart <= 6
),
trends AS (
    SELECT product_category, middle, sum(if(apart = 0, earned, 0)) AS own,
           sum(if(apart = 6, earned, earned + earned)) / 24 AS trend
    FROM around GROUP BY ALL
)
SELECT product_category, month(middle)::INT AS month_of_year, count(*)::INT AS n_years,
       avg(own / trend) AS seasonal_index
FROM trends WHERE trend > 0 GROUP BY ALL
"""
