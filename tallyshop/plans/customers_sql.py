"""DuckDB SQL reference queries for the customer jobs."""

from tallyshop.plans.modelling_sql import DIM_USERS, SALES


def build_rfm_scores_query(sales_table: str) -> str:
    """Build a query for each buyer's RFM metrics, ranks, scores and segment in ``sales_table``."""
    return f"""
    WITH buyers AS (
        SELECT user_id, max(order_created_at) AS last_order_at,
               ((epoch_us(snapshot) - epoch_us(last_order_at)) // 86400000000)::INT AS recency,
               count(DISTINCT order_id) AS frequency, sum(amount) AS spend,
               sum(is_returned)::BIGINT AS return_items, count(*) AS total_items
        FROM (SELECT *, max(order_created_at) OVER () + INTERVAL 24 HOUR AS snapshot FROM {sales_table})
        WHERE user_id IS NOT NULL GROUP BY user_id, snapshot
    ),
    ranked AS (
        SELECT *, spend::DOUBLE AS monetary, return_items / total_items AS return_rate,
               row_number() OVER (ORDER BY frequency, user_id) AS f_rank,
               row_number() OVER (ORDER BY spend, user_id) AS m_rank,
               greatest(count(*) OVER () - 1, 1) AS steps,
               (SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) FROM buyers) AS cuts
        FROM buyers
    )
    SELECT *,
           CASE WHEN recency <= cuts[1] THEN 4 WHEN recency <= cuts[2] THEN 3
                WHEN recency <= cuts[3] THEN 2 ELSE 1 END AS r_score,
           greatest(1, ceil(4 * (f_rank - 1) / steps))::INT AS f_score,
           greatest(1, ceil(4 * (m_rank - 1) / steps))::INT AS m_score,
           r_score + f_score + m_score AS rfm_score, concat(r_score, f_score, m_score) AS rfm_code,
           if(rfm_score < 7, 'Low', if(rfm_score < 10, 'Mid', 'High')) || ' Value' AS segment
    FROM ranked
    """


_CUSTOMER_AGGREGATES = """
sum(spend)::DOUBLE AS total_revenue, fsum(return_rate) / count(*) AS avg_return_rate,
avg(frequency) AS avg_frequency, avg(recency) AS avg_recency
"""

# The *_SELECT queries require the caller to define a `sales` table or CTE.
SEGMENT_SUMMARY_SELECT = f"""
SELECT segment, count(*) AS customers, sum(spend)::DOUBLE / count(*) AS avg_revenue_per_user,
       {_CUSTOMER_AGGREGATES}
FROM ({build_rfm_scores_query("sales")}) GROUP BY segment
"""

RFM_SUMMARY_SELECT = f"""
SELECT rfm_code, count(*) AS customers, {_CUSTOMER_AGGREGATES}
FROM ({build_rfm_scores_query("sales")}) GROUP BY rfm_code
"""

CUSTOMER_SEGMENT_SUMMARY = f"WITH {SALES} {SEGMENT_SUMMARY_SELECT}"

RFM_SUMMARY = f"WITH {SALES} {RFM_SUMMARY_SELECT}"

RFM_BASE = f"""
WITH {SALES}
SELECT user_id, recency, frequency, monetary, return_items, total_items, return_rate
FROM ({build_rfm_scores_query("sales")})
"""

RFM_SCORES = f"""
WITH {SALES}
SELECT user_id, f_rank, m_rank, r_score, f_score, m_score, rfm_score, rfm_code, segment
FROM ({build_rfm_scores_query("sales")})
"""

_YEARLY_SEGMENTS = " UNION ALL ".join(f"""
    SELECT {year} AS year, user_id, segment, spend
    FROM ({build_rfm_scores_query(f"(FROM sales WHERE year(order_created_at) < {year})")})
    """ for year in range(2020, 2026))

RFM_SEGMENT_MIGRATION = f"""
WITH {SALES}, yearly AS ({_YEARLY_SEGMENTS})
SELECT make_date(later.year, 1, 1) AS as_of, coalesce(earlier.segment, 'New') AS from_segment,
       later.segment AS to_segment, count(*) AS customers,
       sum(later.spend - coalesce(earlier.spend, 0))::DOUBLE AS revenue_in_year
FROM yearly later
LEFT JOIN yearly earlier ON earlier.user_id = later.user_id AND earlier.year = later.year - 1
WHERE later.year > 2020 GROUP BY ALL
"""

REACTIVATION_TARGETS = f"""
WITH {SALES}
SELECT user_id, (SELECT any_value(email) FROM shop_users WHERE id = user_id) AS email, rfm_code,
       recency, monetary, last_order_at,
       (
           SELECT product_category FROM sales
           WHERE sales.user_id = scored.user_id AND product_category IS NOT NULL
           GROUP BY product_category ORDER BY sum(amount) DESC, product_category LIMIT 1
       ) AS top_category
FROM ({build_rfm_scores_query("sales")}) scored WHERE rfm_code IN ('144', '134')
"""

ORDER_VALUE_BY_MONTH = f"""
WITH {SALES},
placed AS (
    SELECT order_month, sum(amount)::DOUBLE AS worth
    FROM sales WHERE order_month IS NOT NULL GROUP BY order_month, order_id
)
SELECT order_month, count(*) AS orders, avg(worth) AS mean_value, median(worth) AS median_value,
       quantile_cont(worth, 0.9) AS p90_value
FROM placed GROUP BY order_month
"""

COHORT_RETENTION = f"""
WITH {SALES},
placed AS (
    SELECT *, min(order_month) OVER (PARTITION BY user_id) AS cohort_month,
           date_diff('month', cohort_month, order_month)::INT AS months_since,
           date_diff('month', cohort_month, max(order_month) OVER ()) AS age
    FROM sales WHERE order_month IS NOT NULL
),
calendar AS (
    SELECT cohort_month, unnest(range(age + 1))::INT AS months_since,
           count(DISTINCT user_id) AS cohort_size
    FROM placed GROUP BY cohort_month, age
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention_rate, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM calendar LEFT JOIN placed USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
"""

NEW_VS_RETURNING = f"""
WITH {SALES},
placed AS (
    SELECT order_month, user_id, sum(amount) AS earned,
           (epoch_us(order_created_at) - epoch_us(lag(order_created_at) OVER w)) / 864e8 AS gap
    FROM sales WHERE order_month IS NOT NULL
    GROUP BY order_month, user_id, order_id, order_created_at
    WINDOW w AS (PARTITION BY user_id ORDER BY order_created_at, order_id)
)
SELECT order_month, count(*) - count(gap) AS first_orders, count(gap) AS repeat_orders,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS returning_users,
       sum(if(gap IS NULL, earned, 0))::DOUBLE AS first_revenue,
       sum(if(gap IS NULL, 0, earned))::DOUBLE AS repeat_revenue, median(gap) AS median_gap_days
FROM placed GROUP BY order_month
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
WITH {SALES},
ranked AS (
    SELECT year(order_month)::INT AS order_year, sum(amount) AS x,
           row_number() OVER (PARTITION BY order_year ORDER BY x) AS i,
           count(*) OVER (PARTITION BY order_year) AS n
    FROM sales WHERE order_month IS NOT NULL GROUP BY order_year, user_id
),
years AS (
    SELECT order_year, n AS customers, sum(x)::DOUBLE AS total_revenue,
           if(sum(x) > 0, sum(x), NULL) AS whole,
           sum(x) FILTER (i > n - ceil(n / 100)) / whole AS top_1_share,
           sum(x) FILTER (i > n - ceil(n / 10)) / whole AS top_10_share,
           sum(x) FILTER (i > n - ceil(n / 5)) / whole AS top_20_share,
           sum((2 * i - n - 1) * x::DOUBLE) / n / whole AS gini
    FROM ranked GROUP BY order_year, n
)
SELECT * EXCLUDE (whole) FROM years
"""

GEOGRAPHY_ROLLUP = f"""
WITH {SALES},
placed AS (
    SELECT *, coalesce(user_country, 'Unknown') AS country,
           coalesce(user_state, 'Unknown') AS state, user_city AS city
    FROM sales
)
SELECT (3 - grouping(country) - grouping(state) - grouping(city))::INT AS depth,
       country, state, city, count(*) AS total_items, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS users, sum(amount)::DOUBLE AS revenue,
       avg(is_returned) AS return_rate
FROM placed GROUP BY ROLLUP (country, state, city) HAVING total_items > 0
"""

CHANNEL_DEMOGRAPHICS = f"""
WITH {SALES},
people AS (
    SELECT DISTINCT user_id, coalesce(traffic_source, 'Unknown') AS traffic_source, gender,
           coalesce((floor(age / 10) * 10)::BIGINT::TEXT, 'Unknown') AS age_band
    FROM ({DIM_USERS})
)
SELECT traffic_source, gender, age_band, count(DISTINCT people.user_id) AS users,
       count(DISTINCT sales.user_id) AS buyers, buyers / users AS conversion_rate,
       coalesce(sum(amount), 0)::DOUBLE AS revenue, avg(is_returned) AS return_rate
FROM people LEFT JOIN sales ON sales.user_id = people.user_id
GROUP BY CUBE (traffic_source, gender, age_band) HAVING users > 0
"""
