"""DuckDB SQL reference queries that fully recompute the output of the incremental jobs."""

from tallyshop.plans.returns_sql import RETURN_RATE_BY_MONTH
from tallyshop.plans.revenue_sql import REVENUE_BY_MONTH
from tallyshop.schemas import RAW_SCHEMAS

_STATE_COLUMNS = ", ".join(RAW_SCHEMAS["order_items"].names[1:])

ORDER_ITEMS_UPSERT = """
SELECT * FROM order_items WHERE id NOT IN (SELECT item_id FROM order_item_updates)
UNION
SELECT * EXCLUDE (update_id, change_type, changed_at, received_at) FROM order_item_updates
QUALIFY rank() OVER (PARTITION BY item_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'
"""

# CTEs that shadow `order_items` with a version that has all changes applied.
UPDATED_ITEMS = f"updated AS ({ORDER_ITEMS_UPSERT}), order_items AS (FROM updated)"

INCREMENTAL_MART_REFRESH = f"""
WITH {UPDATED_ITEMS}
SELECT revenues.*, returned_items, total_items, return_rate
FROM ({REVENUE_BY_MONTH}) revenues JOIN ({RETURN_RATE_BY_MONTH}) USING (order_month)
"""

ORDER_ITEM_HISTORY = f"""
WITH timeline AS (
    SELECT DISTINCT id, NULL::TIMESTAMP AS valid_from, true AS is_live, {_STATE_COLUMNS} FROM order_items
    UNION ALL
    SELECT item_id, changed_at, change_type <> 'delete', {_STATE_COLUMNS} FROM order_item_updates
    QUALIFY row_number() OVER (PARTITION BY item_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    FROM (SELECT *, if(is_live, struct_pack({_STATE_COLUMNS}), NULL) AS state FROM timeline)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, (count(state) OVER life)::INT AS version_no, {_STATE_COLUMNS}, valid_from,
       lead(valid_from) OVER life AS valid_to
FROM turns WINDOW life AS (PARTITION BY id ORDER BY valid_from NULLS FIRST) QUALIFY is_live
"""
