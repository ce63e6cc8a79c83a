"""DuckDB reference queries for the profiling jobs."""

from tallyshop.plans.modelling_sql import SALES
from tallyshop.schemas import REAL, SALES_SCHEMA, TEXT, TIME

_TYPE_CATEGORIES = {TEXT: "text", TIME: "time"}
_FORMATTERS = {
    TIME: "strftime({}, '%Y-%m-%d %H:%M:%S.%f')",
    REAL: "printf('%.6f', round({}, 6) + 0)",
}
_TEXT_COLUMNS = [field.name for field in SALES_SCHEMA if field.dataType == TEXT]
_VALUE_EXPRS = {
    field.name: f"nullif({field.name}, 'NaN')" if field.dataType == REAL else field.name
    for field in SALES_SCHEMA
}

_COLUMN_STATS = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no,
           '{_TYPE_CATEGORIES.get(field.dataType, "number")}' AS kind,
           '{field.dataType.simpleString()}' AS data_type,
           count(*) AS total_rows, count({_VALUE_EXPRS[field.name]}) AS non_null,
           count(DISTINCT {_VALUE_EXPRS[field.name]}) AS distinct_values,
           (SELECT count(*) FROM sales WHERE {_VALUE_EXPRS[field.name]} IS NULL) AS missing_after_fill
    FROM sales_view
    """ for position, field in enumerate(SALES_SCHEMA, start=1))

TABLE_OVERVIEW = f"""
WITH {SALES}
SELECT column_name, column_no, kind, data_type, total_rows, non_null FROM ({_COLUMN_STATS})
"""

MISSING_PROFILE = f"""
WITH {SALES}
SELECT column_name, missing_after_fill AS missing_count,
       100 * missing_count / nullif(total_rows, 0) AS missing_pct,
       missing_count / nullif(total_rows, 0) AS missing_fraction
FROM ({_COLUMN_STATS})
"""

DUPLICATE_ROWS = f"""
WITH {SALES}
SELECT * FROM sales_view EXCEPT ALL SELECT DISTINCT * FROM sales_view
"""

SALES_PROFILE_REPORT = f"""
WITH {SALES}
SELECT column_name, column_no, kind, total_rows, non_null, total_rows - non_null AS missing_count,
       100 * missing_count / nullif(total_rows, 0) AS missing_pct, distinct_values,
       missing_after_fill,
       row_number() OVER (ORDER BY non_null, column_name)::INT AS missing_place,
       (SELECT count(*) FROM ({DUPLICATE_ROWS})) AS duplicate_rows
FROM ({_COLUMN_STATS})
"""

VALUE_COUNTS = f"WITH {SALES}" + " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name,
           {_FORMATTERS.get(field.dataType, "{}::TEXT").format(field.name)} AS value_text,
           count(*) AS n
    FROM sales_view WHERE {_VALUE_EXPRS[field.name]} IS NOT NULL GROUP BY value_text
    """ for field in SALES_SCHEMA)

TOP_VALUES = f"""
WITH {SALES},
counts AS (
    SELECT name AS column_name, value AS value_text, count(*) AS n
    FROM (UNPIVOT sales ON {", ".join(_TEXT_COLUMNS)}) GROUP BY ALL
)
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value_text)::INT AS place,
       value_text, n
FROM counts QUALIFY place <= 10
"""

DESCRIBE_CATEGORICAL = f"WITH {SALES}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, coalesce(sum(times), 0)::BIGINT AS n,
           count(*) AS distinct_values, first({name} ORDER BY times DESC, {name}) AS top_value,
           max(times) AS top_count
    FROM (SELECT {name}, count(*) AS times FROM sales_view WHERE {name} IS NOT NULL GROUP BY 1)
    """ for name in _TEXT_COLUMNS)

LABEL_VARIANTS = f"""
SELECT *, first(value_text) OVER label AS usual_text, first(n) OVER label AS usual_n
FROM ({VALUE_COUNTS}) WHERE column_name IN {tuple(_TEXT_COLUMNS)}
WINDOW label AS (PARTITION BY column_name, lower(trim(value_text, ' ')) ORDER BY n DESC, value_text)
QUALIFY value_text <> usual_text
"""
