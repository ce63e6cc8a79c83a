"""DuckDB SQL reference queries for the audit jobs."""

from tallyshop.plans.modelling_sql import FACT_ORDER_ITEMS, SALES
from tallyshop.schemas import FOREIGN_KEYS, RAW_SCHEMAS

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n FROM {name}" for name in RAW_SCHEMAS
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) - count(DISTINCT #1) AS dup_pk FROM {name}"
    for name in RAW_SCHEMAS
)

_ORPHANS = {fk: f"""
    FROM {fk.child} child
    ANTI JOIN {fk.parent} parent
      ON child.{fk.column} = parent.{RAW_SCHEMAS[fk.parent].names[0]}
    """ for fk in FOREIGN_KEYS}

ORPHAN_COUNTS = " UNION ALL ".join(
    f"SELECT '{fk.child}.{fk.column}' AS foreign_key, count(*) AS orphans {from_clause}"
    for fk, from_clause in _ORPHANS.items()
)

ORPHAN_KEYS = " UNION ALL ".join(f"""
    SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column,
           {fk.column} AS missing_key, count(*) AS child_rows
    {from_clause} GROUP BY missing_key
    """ for fk, from_clause in _ORPHANS.items())

INVALID_TIME_ORDERS = """
SELECT order_id,
       (shipped_at < created_at) IS TRUE AS shipped_before_created,
       (delivered_at < shipped_at) IS TRUE AS delivered_before_shipped,
       (returned_at < created_at) IS TRUE AS returned_before_created,
       count(*) AS copies
FROM shop_orders
WHERE shipped_before_created OR delivered_before_shipped OR returned_before_created
GROUP BY ALL
"""

PRICE_VALIDITY = """
SELECT (SELECT count(*) FROM products WHERE cost < 0) AS negative_cost,
       (SELECT count(*) FROM products WHERE retail_price < 0) AS negative_retail_price,
       (SELECT count(*) FROM products WHERE retail_price = 0) AS zero_retail_price
"""

RAW_DATA_AUDIT = f"""
SELECT 'row_count' AS check_name, table_name AS subject, n FROM ({ROW_COUNTS})
UNION ALL SELECT 'duplicate_keys', * FROM ({DUPLICATE_KEYS})
UNION ALL SELECT 'orphans', * FROM ({ORPHAN_COUNTS})
UNION ALL SELECT 'invalid_time_logic', 'shop_orders', coalesce(sum(copies), 0)::BIGINT
          FROM ({INVALID_TIME_ORDERS})
UNION ALL SELECT name, 'products', value FROM (UNPIVOT ({PRICE_VALIDITY}) ON COLUMNS(*))
"""

SALES_SANITY_REPORT = f"""
WITH {SALES},
figures(metric, label, amount) AS (
    SELECT 'n_fact', NULL, count(*) FROM ({FACT_ORDER_ITEMS})
    UNION ALL SELECT 'n_sales_view', NULL, count(*) FROM sales
    UNION ALL SELECT 'total_revenue', NULL, sum(revenue) FROM sales
    UNION ALL SELECT 'total_gross_margin', NULL, sum(gross_margin) FROM sales
    UNION ALL SELECT 'status_items', status, count(*) FROM sales GROUP BY 2
    UNION ALL SELECT 'category_revenue', product_category, sum(revenue) FROM sales GROUP BY 2
)
SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY figures.amount DESC, label)::INT AS place,
       label, amount::DOUBLE AS amount
FROM figures
QUALIFY metric <> 'category_revenue' OR place <= 10
"""

SALES_JOIN_LOSSES = f"""
WITH {SALES},
fact AS ({FACT_ORDER_ITEMS}),
items AS (SELECT id, order_id, product_id, count(*) AS item_rows FROM order_items GROUP BY ALL),
counted AS (
    SELECT *,
           (SELECT count(*) FROM fact WHERE order_item_id = id) AS fact_rows,
           (SELECT count(*) FROM sales WHERE order_item_id = id) AS view_rows
    FROM items
)
SELECT id AS order_item_id, item_rows, fact_rows, view_rows,
       CASE WHEN (order_id IN (SELECT order_id FROM shop_orders)) IS NOT TRUE THEN 'no_order'
            WHEN fact_rows = 0 THEN 'no_product'
            WHEN view_rows = 0 THEN 'no_user'
            WHEN item_rows > 1 THEN 'repeated_item'
            WHEN fact_rows > 1 THEN 'repeated_order'
            ELSE 'repeated_user' END AS reason
FROM counted
WHERE view_rows <> 1
"""

ITEM_ORDER_CONFLICTS = """
SELECT DISTINCT id AS order_item_id,
       (item.user_id <> header.user_id) IS TRUE AS other_user,
       (date_diff('month', item.created_at, header.created_at) <> 0) IS TRUE AS other_month,
       (lower(item.status) <> lower(header.status)) IS TRUE AS other_status,
       inventory_item_id IS NOT NULL AND min(id) OVER unit < max(id) OVER unit AS shared_unit
FROM order_items item LEFT JOIN shop_orders header USING (order_id)
WINDOW unit AS (PARTITION BY inventory_item_id)
QUALIFY other_user OR other_month OR other_status OR shared_unit
"""

_USER_EXISTS = "user_id IN (SELECT id FROM shop_users)"
_PRODUCT_EXISTS = "product_id IN (SELECT id FROM products)"
_VALID_ORDER_EXISTS = (
    f"order_id IN (SELECT order_id FROM shop_orders WHERE {_USER_EXISTS})"
)
# Maps each repairable table to its valid-row predicate and the label columns to normalize.
_REPAIR_RULES = {
    "shop_users": ("true", ["city"]),
    "products": ("true", ["brand", "category"]),
    "shop_orders": (_USER_EXISTS, ["status"]),
    "order_items": (f"{_VALID_ORDER_EXISTS} AND {_PRODUCT_EXISTS}", ["status"]),
    "inventory_items": (_PRODUCT_EXISTS, []),
}


def _build_repair_summary_query(
    table: str, valid_predicate: str, label_columns: list[str]
) -> str:
    count_exprs = "".join(
        f", count(*) OVER (PARTITION BY {name}) AS n_{name}" for name in label_columns
    )
    change_predicates = "".join(f"""
        OR {name} <> first({name})
        OVER (PARTITION BY lower(trim({name}, ' ')) ORDER BY n_{name} DESC, {name})
        """ for name in label_columns)
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_in,
           (SELECT count(*) - count(DISTINCT #1) FROM {table}) AS repeats_removed,
           (SELECT count(DISTINCT #1) FROM {table}) - count(*) AS quarantined,
           count(*) AS rows_out, count(*) FILTER (is_changed) AS relabelled
    FROM (
        SELECT false {change_predicates} AS is_changed
        FROM (SELECT * {count_exprs} FROM (SELECT DISTINCT * FROM {table}) WHERE {valid_predicate})
    )
    """


RAW_TABLES_REPAIR = " UNION ALL ".join(
    _build_repair_summary_query(table, *_REPAIR_RULES.get(table, ("true", [])))
    for table in RAW_SCHEMAS
)
