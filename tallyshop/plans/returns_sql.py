"""DuckDB reference queries for the fulfilment and returns jobs."""

from tallyshop.plans.customers_sql import build_rfm_scores_query
from tallyshop.plans.modelling_sql import SALES

# The *_SELECT statements read from a `sales` table that the caller must define.
MONTHLY_RETURNS_SELECT = """
SELECT order_month, avg(is_returned) AS return_rate, sum(is_returned)::BIGINT AS returned_items,
       count(*) AS total_items, 100 * return_rate AS return_rate_pct
FROM sales WHERE order_month IS NOT NULL GROUP BY order_month
"""

CATEGORY_RETURNS_SELECT = """
SELECT product_category, avg(is_returned) AS return_rate, count(*) AS total_items,
       100 * return_rate AS return_rate_pct
FROM sales WHERE product_category IS NOT NULL GROUP BY product_category HAVING total_items >= 200
"""

BRAND_RETURNS_SELECT = """
SELECT product_brand, avg(is_returned) AS return_rate, count(order_item_id) AS total_items,
       sum(amount)::DOUBLE AS revenue, 100 * return_rate AS return_rate_pct
FROM sales GROUP BY product_brand ORDER BY total_items DESC, product_brand LIMIT 10
"""

RETURN_RATE_BY_MONTH = f"WITH {SALES} {MONTHLY_RETURNS_SELECT}"

RETURN_RATE_BY_CATEGORY = f"WITH {SALES} {CATEGORY_RETURNS_SELECT}"

RETURN_RATE_BY_BRAND = f"WITH {SALES} {BRAND_RETURNS_SELECT}"

TOP_BRAND_RETURN_TREND = f"""
WITH {SALES}
SELECT product_brand, year(order_month)::INT AS order_year, count(*) AS total_items,
       count(item_returned_at) AS returned_items, avg(is_returned) AS return_rate,
       100 * return_rate AS return_rate_pct
FROM sales SEMI JOIN ({BRAND_RETURNS_SELECT}) USING (product_brand)
WHERE order_month IS NOT NULL GROUP BY product_brand, order_year
"""

RETURN_DELAY_BY_CATEGORY = f"""
WITH {SALES},
timed AS (
    SELECT *, (epoch_us(item_returned_at) - epoch_us(item_delivered_at)) / 864e8 AS delay
    FROM sales WHERE item_delivered_at <= item_returned_at AND product_category IS NOT NULL
)
SELECT product_category, count(*) AS timed_returns, median(delay) AS median_days,
       quantile_cont(delay, 0.9) AS p90_days, max(delay) AS max_days
FROM timed GROUP BY product_category
"""

FLAG_RATES = f"""
WITH {SALES}
SELECT count(*) AS total_items, avg(is_shipped) AS shipped_rate,
       avg(is_delivered) AS delivered_rate, avg(is_returned) AS returned_rate,
       100 * returned_rate AS overall_return_rate_pct
FROM sales
"""

FLAG_COMBINATIONS = f"""
WITH {SALES},
counts AS (SELECT is_shipped, is_delivered, is_returned, count(*) AS n FROM sales GROUP BY ALL)
SELECT row_number() OVER (ORDER BY n DESC, is_shipped, is_delivered, is_returned)::INT AS place, *
FROM counts QUALIFY place <= 5
"""

RETURNED_FROM_STATUS = f"""
WITH {SALES},
flagged AS (
    SELECT order_month, (status = 'returned') IS TRUE AS by_status, is_returned = 1 AS by_time
    FROM sales WHERE order_month IS NOT NULL
)
SELECT order_month, count(*) AS total_items, count(*) FILTER (by_status) AS returned_by_status,
       count(*) FILTER (by_time) AS returned_by_time,
       count(*) FILTER (by_status > by_time) AS status_only,
       count(*) FILTER (by_time > by_status) AS time_only,
       returned_by_status / total_items AS status_return_rate
FROM flagged GROUP BY order_month
"""

BRAND_CATEGORY_RETURNS = f"""
WITH {SALES}
SELECT product_brand, product_category, count(*) AS total_items, avg(is_returned) AS return_rate,
       sum(amount * is_returned)::DOUBLE AS returned_revenue,
       sum(sum(is_returned)) OVER rivals / sum(count(*)) OVER rivals AS others_return_rate,
       return_rate / nullif(others_return_rate, 0) AS rate_ratio
FROM sales WHERE product_category IS NOT NULL GROUP BY product_brand, product_category
WINDOW rivals AS (
    PARTITION BY product_category ORDER BY product_brand
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
"""

RETURN_DRIVERS = f"""
WITH {SALES},
segmented AS (
    FROM sales JOIN (SELECT user_id, segment, rfm_code FROM ({build_rfm_scores_query("sales")}))
    USING (user_id)
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, coalesce(sum(m), 0)::BIGINT AS n, count(*) AS levels,
           if(levels > 1, sum((r - m * p) ** 2 / nullif(m * p * (1 - p), 0)), NULL) AS chi_square,
           sqrt(chi_square / n) AS cramers_v,
           0 * chi_square + sqrt(greatest(0, chi_square / n - (levels - 1) / (n - 1))) AS adjusted_v
    FROM (
        SELECT count(*) AS m, sum(is_returned) AS r, sum(r) OVER () / sum(m) OVER () AS p
        FROM segmented WHERE {dimension} IS NOT NULL GROUP BY {dimension}
    )
    """
    for dimension in (
        "product_category",
        "product_brand",
        "order_month",
        "segment",
        "rfm_code",
    )
)
