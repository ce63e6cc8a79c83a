"""DuckDB SQL reference queries for the logistics jobs."""

from tallyshop.plans.modelling_sql import SALES

CENTER_FULFILMENT = f"""
WITH {SALES},
timed AS (
    SELECT *, if(
        order_created_at <= item_shipped_at AND item_shipped_at <= item_delivered_at,
        (epoch_us(item_delivered_at) - epoch_us(order_created_at)) / 36e8,
        NULL
    ) AS delivery_hours
    FROM sales
    WHERE order_month IS NOT NULL
      AND distribution_center_id IN (SELECT id FROM distribution_centers)
)
SELECT distribution_center_id, order_month, count(*) AS total_items,
       count(item_shipped_at) AS shipped_items, count(item_delivered_at) AS delivered_items,
       count(item_returned_at) AS returned_items, count(delivery_hours) AS timed_items,
       median(delivery_hours) AS median_hours, quantile_cont(delivery_hours, 0.95) AS p95_hours
FROM timed GROUP BY ALL
"""

_VALID_COORDINATES_TEMPLATE = """
SELECT DISTINCT id, radians(latitude) AS north, radians(longitude) AS east
FROM {} WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
"""

SHIPPING_DISTANCE = f"""
WITH {SALES},
distances AS (
    SELECT home.id AS user_id, site.id AS distribution_center_id,
           2 * 6371 * asin(least(1, sqrt(
               sin((site.north - home.north) / 2) ** 2
               + cos(home.north) * cos(site.north) * sin((site.east - home.east) / 2) ** 2
           ))) AS km,
           min(km) OVER (PARTITION BY home.id) AS nearest
    FROM ({_VALID_COORDINATES_TEMPLATE.format("shop_users")}) home, ({_VALID_COORDINATES_TEMPLATE.format("distribution_centers")}) site
)
SELECT distribution_center_id, count(*) AS total_items, avg(km) AS avg_km, max(km) AS max_km,
       avg(nearest) AS avg_nearest_km, count(*) FILTER (nearest < km - 1) AS nearer_elsewhere
FROM sales JOIN distances USING (user_id, distribution_center_id) GROUP BY ALL
"""

INVENTORY_AGING = """
WITH
months(taken) AS (FROM generate_series(DATE '2020-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
units AS MATERIALIZED (
    SELECT category, cost, created_at, sold_at
    FROM (SELECT DISTINCT * FROM inventory_items) JOIN products ON products.id = product_id
    WHERE category IS NOT NULL
),
stock AS (
    SELECT *, (epoch_us(taken) - epoch_us(created_at)) / 864e8 AS age
    FROM units JOIN months ON created_at <= taken AND taken < coalesce(sold_at, 'infinity')
)
SELECT category AS product_category, taken::DATE AS stock_date, count(*) AS units,
       coalesce(sum(cost), 0)::DOUBLE AS stock_cost, avg(age) AS avg_age_days,
       count(*) FILTER (age > 90) AS units_over_90_days
FROM stock GROUP BY ALL
"""
