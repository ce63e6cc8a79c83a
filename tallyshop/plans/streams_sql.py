"""DuckDB reference queries that compute the final results of the streaming jobs in batch."""

from tallyshop.plans.cleaning_sql import CSV_SALES
from tallyshop.plans.customers_sql import build_rfm_scores_query
from tallyshop.plans.incremental_sql import UPDATED_ITEMS
from tallyshop.plans.modelling_sql import FACT_ORDER_ITEMS, SALES
from tallyshop.plans.traffic_sql import IS_REGISTERED_USER

_DEDUPLICATED_SALES = "(SELECT DISTINCT * FROM sales)"

STREAM_SALES_CSV_INGEST = f"""
WITH {CSV_SALES}
SELECT lines.file_name, count(*) AS total_lines, count(clean.line_id) AS accepted_lines,
       count(rejected.line_id) AS rejected_lines,
       accepted_lines - count(order_month) AS undated_lines,
       count(item_returned_at) AS returned_items, coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM sales_csv_lines lines LEFT JOIN clean USING (line_id) LEFT JOIN rejected USING (line_id)
GROUP BY lines.file_name
"""

STREAM_REVENUE_BY_MONTH = f"""
WITH {SALES}
SELECT order_month, sum(amount)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS users, count(*) AS total_items,
       count(item_returned_at) AS returned_items, avg(is_returned) AS return_rate
FROM {_DEDUPLICATED_SALES} WHERE order_month IS NOT NULL GROUP BY order_month
"""

STREAM_FACT_JOIN = f"""
SELECT DISTINCT order_item_id, order_id, user_id, product_id, order_created_at, status, revenue,
       gross_margin, is_returned
FROM ({FACT_ORDER_ITEMS})
"""

STREAM_CATEGORY_RETURNS = f"""
WITH {UPDATED_ITEMS}, {SALES}
SELECT product_category, count(*) AS total_items, count(item_returned_at) AS returned_items,
       avg(is_returned) AS return_rate, 100 * return_rate AS return_rate_pct
FROM {_DEDUPLICATED_SALES} WHERE product_category IS NOT NULL
GROUP BY product_category HAVING total_items >= 200
"""

STREAM_CUSTOMER_RFM = f"""
WITH {SALES}
SELECT user_id, last_order_at, recency, frequency, monetary, total_items, return_items
FROM ({build_rfm_scores_query(_DEDUPLICATED_SALES)})
"""

STREAM_EVENT_TRAFFIC = f"""
SELECT date_trunc('hour', created_at) AS hour_start,
       if({IS_REGISTERED_USER}, 'registered', 'anonymous') AS user_type, count(*) AS n_events,
       count(*) FILTER (lower(event_type) = 'purchase') AS purchases,
       count(*) FILTER (received_at > created_at + INTERVAL 10 MINUTE) AS late_events
FROM (SELECT DISTINCT * FROM web_events) WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_USER_VISITS = """
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT * FROM web_events) WHERE user_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS visit
    FROM marked
)
SELECT user_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS n_events,
       count(*) FILTER (lower(event_type) = 'purchase') AS purchases
FROM numbered GROUP BY user_id, visit
"""
