"""DuckDB SQL reference queries for the modelling jobs. Other reference queries build on these."""

DIM_USERS = """
SELECT id AS user_id, first_name, last_name, email, age,
       coalesce(
           MAP {'m': 'Male', 'male': 'Male', 'f': 'Female', 'female': 'Female'}[lower(gender)],
           if(regexp_matches(gender, '[^ ]'), gender, 'Unknown')
       ) AS gender,
       city, state, country, postal_code, latitude, longitude, traffic_source,
       created_at AS user_created_at
FROM shop_users
"""

DIM_PRODUCTS = r"""
SELECT COLUMNS(* EXCLUDE (distribution_center_id)) AS "product_\0", distribution_center_id
FROM products
"""

FACT_ORDER_ITEMS = """
SELECT item.id AS order_item_id, order_id, header.user_id, product_id, inventory_item_id,
       header.created_at AS order_created_at, item.created_at AS item_created_at,
       item.shipped_at AS item_shipped_at, item.delivered_at AS item_delivered_at,
       item.returned_at AS item_returned_at,
       lower(header.status) AS order_status, lower(item.status) AS item_status,
       coalesce(item_status, order_status) AS status,
       1 AS quantity, retail_price AS unit_price, cost AS unit_cost,
       unit_price AS revenue, unit_cost AS cogs, (revenue - cogs)::DECIMAL(28, 12) AS gross_margin,
       (item_shipped_at IS NOT NULL)::INT AS is_shipped,
       (item_delivered_at IS NOT NULL)::INT AS is_delivered,
       (item_returned_at IS NOT NULL)::INT AS is_returned
FROM order_items item
JOIN shop_orders header USING (order_id)
JOIN products ON products.id = product_id
"""

STAR_SCHEMA_BUILD = f"""
SELECT order_item_id, order_id, user_id, product_id, inventory_item_id, order_created_at,
       item_created_at, item_shipped_at, item_delivered_at, item_returned_at, status,
       gender AS user_gender, age AS user_age, city AS user_city, state AS user_state,
       country AS user_country, traffic_source AS user_traffic_source, user_created_at,
       product.* EXCLUDE (product_id), center.name AS distribution_center_name,
       center.latitude AS dc_latitude, center.longitude AS dc_longitude,
       quantity, unit_price, unit_cost, revenue, cogs, gross_margin,
       is_shipped, is_delivered, is_returned
FROM ({FACT_ORDER_ITEMS})
JOIN ({DIM_USERS}) USING (user_id)
JOIN ({DIM_PRODUCTS}) product USING (product_id)
LEFT JOIN distribution_centers center ON center.id = distribution_center_id
"""

FILLED_LABELS = """
coalesce(user_city, 'Unknown') AS user_city,
coalesce(product_brand, 'Unbranded') AS product_brand,
coalesce(product_name, 'unidentified') AS product_name
"""

ORDER_MONTH = "date_trunc('month', order_created_at)::DATE AS order_month"

# CTEs for the unmodified `sales_view` and cleaned `sales`, where `amount` is revenue or 0 if null.
SALES = f"""
sales_view AS ({STAR_SCHEMA_BUILD}),
sales AS (
    SELECT * REPLACE ({FILLED_LABELS}), {ORDER_MONTH}, coalesce(revenue, 0) AS amount
    FROM sales_view
)
"""
