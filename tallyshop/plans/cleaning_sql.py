"""DuckDB SQL reference queries for the cleaning jobs."""

from tallyshop.plans.modelling_sql import FILLED_LABELS, ORDER_MONTH, SALES
from tallyshop.schemas import ID, INTEGER, MONEY, REAL, SALES_SCHEMA, TEXT, TIME

_EXTRACT_INTEGER = r"regexp_extract(FIELD, '^ *([+-]?\d+) *$', 1)"
_EXTRACT_NUMBER = (
    r"regexp_extract(FIELD, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)"
)
_TIME_PATTERN = r"[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z| UTC|[+-]([01]\d|2[0-3]):[0-5]\d)?"

# SQL parsing expression for each data type. FIELD is a placeholder for the string column.
_FIELD_PARSERS = {
    TEXT: "FIELD",
    ID: f"try_cast({_EXTRACT_INTEGER} AS BIGINT)",
    INTEGER: f"try_cast({_EXTRACT_INTEGER} AS INT)",
    MONEY: f"try_cast({_EXTRACT_NUMBER} AS DECIMAL(28, 12))",
    REAL: f"if(isfinite(try_cast({_EXTRACT_NUMBER} AS DOUBLE)), try_cast({_EXTRACT_NUMBER} AS DOUBLE), NULL)",
    TIME: rf"""
        CASE WHEN regexp_full_match(FIELD, ' *\d\d\d\d-\d\d-\d\d({_TIME_PATTERN})? *') THEN
            try_cast(regexp_extract(FIELD, '[\d-]+([ T][\d:.]+)?') AS TIMESTAMP) - to_minutes(
                coalesce(
                    try_cast(regexp_extract(FIELD, '([+-]\d\d):\d\d *$', 1) AS INT) * 60
                    + try_cast(regexp_replace(FIELD, '.*([+-])\d\d:', '\1') AS INT),
                    0
                )
            )
        END""",
}

_UNQUOTE_TEMPLATE = (
    """nullif(if(CELL LIKE '"%', replace(CELL[2:-2], '""', '"'), CELL), '')"""
)
_UNQUOTED_COLUMNS = ", ".join(
    f"{_UNQUOTE_TEMPLATE.replace('CELL', f'cells[{index}]')} AS {name}"
    for index, name in enumerate(SALES_SCHEMA.names, start=1)
)
_PARSED_COLUMNS = ", ".join(
    f"{_FIELD_PARSERS[field.dataType].replace('FIELD', field.name)} AS {field.name}"
    for field in SALES_SCHEMA
)

# CTEs that parse raw CSV lines into `clean` sales and `rejected` lines.
CSV_SALES = f"""
split AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS cells,
           len(cells) = 38 AND array_to_string(cells, ',') = line_text AS is_whole
    FROM sales_csv_lines
    WHERE NOT starts_with(line_text, 'order_item_id,')
),
rejected AS (FROM split WHERE NOT is_whole),
fields AS (SELECT line_id, {_UNQUOTED_COLUMNS} FROM split WHERE is_whole),
parsed AS (SELECT line_id, {_PARSED_COLUMNS} FROM fields),
clean AS (
    SELECT * REPLACE (
               {FILLED_LABELS},
               (item_shipped_at IS NOT NULL)::INT AS is_shipped,
               (item_delivered_at IS NOT NULL)::INT AS is_delivered,
               (item_returned_at IS NOT NULL)::INT AS is_returned
           ),
           {ORDER_MONTH}
    FROM parsed
)
"""

SALES_CSV_CLEAN = f"WITH {CSV_SALES} SELECT * FROM clean"

SALES_CSV_LOAD_REPORT = f"WITH {CSV_SALES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (fields.{name} IS NULL) AS empty_values,
           count(fields.{name}) FILTER (parsed.{name} IS NULL) AS unreadable_values,
           count(parsed.{name}) AS read_values,
           count(*) FILTER (clean.{name} IS DISTINCT FROM parsed.{name}) AS overwritten_values,
           (SELECT count(*) FROM rejected) AS rejected_lines
    FROM fields JOIN parsed USING (line_id) JOIN clean USING (line_id)
    """ for name in SALES_SCHEMA.names)


def build_percent_repair_expr(column: str) -> str:
    """Build a window expression over all rows that normalizes a percentage column to 0-100."""
    fraction_share = f"avg((({column} BETWEEN 0 AND 1) IS TRUE)::INT) OVER ()"
    scaled = f"{column} * if({fraction_share} > 0.7, 100, 1)"
    return f"if({scaled} BETWEEN 0 AND 100, {scaled}, NULL)"


PERCENT_REPAIR = f"""
WITH {SALES},
report AS (
    SELECT product_id, avg(is_returned) AS returned,
           any_value(100 * (gross_margin / nullif(unit_price, 0))) AS margin
    FROM sales GROUP BY product_id
)
SELECT product_id, {build_percent_repair_expr("returned")} AS return_rate_pct,
       {build_percent_repair_expr("margin")} AS margin_pct
FROM report
"""

CAP_UPPER = f"""
WITH {SALES},
limits AS (
    SELECT *, quantile_cont(unit_price::DOUBLE, 0.99) OVER () AS top_price,
           quantile_cont(gross_margin::DOUBLE, 0.99) OVER () AS top_margin
    FROM sales
)
SELECT order_item_id, unit_price, gross_margin,
       if(unit_price > top_price, top_price, unit_price) AS unit_price_cap,
       if(gross_margin > top_margin, top_margin, gross_margin) AS gross_margin_cap
FROM limits
"""
