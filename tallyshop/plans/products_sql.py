"""DuckDB reference queries for the product jobs."""

from tallyshop.plans.modelling_sql import SALES

PRODUCT_PARETO = f"""
WITH {SALES},
running AS (
    SELECT product_id, count(*) AS total_items, sum(amount) AS own, row_number() OVER w AS place,
           sum(own) OVER w AS so_far, sum(own) OVER () AS everything
    FROM sales GROUP BY product_id WINDOW w AS (ORDER BY own DESC, product_id)
)
SELECT product_id, total_items, own::DOUBLE AS revenue, place,
       if(everything > 0, so_far / everything, NULL) AS cumulative_share,
       if(everything > 0, 5 * (so_far - own) < 4 * everything, NULL) AS in_top_80
FROM running
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {SALES},
totals AS (
    SELECT product_category, year(order_month)::INT AS order_year, product_id, product_name,
           count(*) AS total_items, sum(amount) AS earned
    FROM sales WHERE order_month IS NOT NULL AND product_category IS NOT NULL GROUP BY ALL
)
SELECT product_category, order_year,
       row_number() OVER (w ORDER BY earned DESC, product_id)::INT AS place,
       product_id, product_name, total_items, earned::DOUBLE AS revenue,
       earned / nullif(sum(earned) OVER w, 0) AS revenue_share
FROM totals WINDOW w AS (PARTITION BY product_category, order_year) QUALIFY place <= 10
"""

# Price quartiles and IQR bounds over window `w`, with enough decimal scale to be exact.
_QUARTILES = """
quantile_cont(unit_price::DECIMAL(32, 14), 0.25) OVER w AS q1,
quantile_cont(unit_price::DECIMAL(32, 14), 0.75) OVER w AS q3,
q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
"""

CATEGORY_PRICE_OUTLIERS = f"""
WITH {SALES},
fenced AS (
    SELECT *, {_QUARTILES} FROM sales WHERE product_category IS NOT NULL
    WINDOW w AS (PARTITION BY product_category)
)
SELECT product_id, product_category, unit_price, low::DOUBLE AS lower_bound,
       high::DOUBLE AS upper_bound, if(unit_price < low, 'low', 'high') AS side,
       count(*) AS total_items
FROM fenced WHERE unit_price < low OR unit_price > high GROUP BY ALL
"""

PRICE_BAND_SUMMARY = f"""
WITH {SALES},
fenced AS (SELECT *, {_QUARTILES} FROM sales WHERE unit_price IS NOT NULL WINDOW w AS ())
SELECT product_category,
       if(unit_price <= q1, 'low', if(unit_price > high, 'premium', 'mid')) AS price_band,
       count(*) AS total_items, sum(amount)::DOUBLE AS revenue, avg(gross_margin) AS avg_margin,
       median(gross_margin::DOUBLE) AS median_margin, avg(is_returned) AS return_rate
FROM fenced WHERE product_category IS NOT NULL GROUP BY ALL
"""

CROSS_SELL_PAIRS = f"""
WITH {SALES},
lines AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM sales GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.baskets AS orders_a, b.baskets AS orders_b,
       orders_both / orders_a AS confidence_a_to_b, orders_both / orders_b AS confidence_b_to_a,
       (SELECT count(DISTINCT order_id) FROM sales) * orders_both / orders_a / orders_b AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b HAVING orders_both >= 3
"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE {SALES},
holders AS (
    SELECT product_category, list(DISTINCT order_id) AS baskets
    FROM sales WHERE product_category IS NOT NULL GROUP BY product_category
),
everything AS (SELECT count(DISTINCT order_id) FROM sales WHERE product_category IS NOT NULL),
grown(categories, baskets) AS (
    SELECT [product_category], baskets FROM holders
    UNION ALL
    SELECT list_append(categories, product_category), list_intersect(grown.baskets, holders.baskets)
    FROM grown JOIN holders ON product_category > categories[-1]
    WHERE len(grown.baskets) >= greatest(5, (FROM everything) / 500)
)
SELECT categories, len(categories)::INT AS set_size, len(baskets) AS orders,
       orders / (FROM everything) AS support
FROM grown WHERE orders >= greatest(5, (FROM everything) / 500)
"""
