"""DuckDB reference queries for the statistics jobs."""

from collections.abc import Iterable
from itertools import combinations

from tallyshop.operators.model import MONEY_COLUMNS
from tallyshop.plans.modelling_sql import SALES
from tallyshop.schemas import REAL, SALES_SCHEMA, TEXT, TIME

_NUMERIC_AND_TIME_COLUMNS = [
    field.name for field in SALES_SCHEMA if field.dataType != TEXT
]
_NUMERIC_COLUMNS = [
    name for name in _NUMERIC_AND_TIME_COLUMNS if SALES_SCHEMA[name].dataType != TIME
]


def _build_fixed_point_expr(name: str) -> str:
    """Return SQL that converts a column to integer units of 1e-12, or NULL for a double column."""
    dtype = SALES_SCHEMA[name].dataType
    if dtype == TIME:
        return f"epoch_us({name})::HUGEINT * 1000000"
    return (
        "NULL"
        if dtype == REAL
        else f"replace({name}::DECIMAL(31, 12)::TEXT, '.', '')::HUGEINT"
    )


def _build_unpivot_ctes(columns: Iterable[str]) -> str:
    """Build CTEs that unpivot columns to ``cells(column_name, x, units)``; x is finite or null."""
    unpivot_sql = " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, {_build_fixed_point_expr(name)} AS units,
               {"epoch" if SALES_SCHEMA[name].dataType == TIME else ""}({name})::DOUBLE AS number
        FROM sales_view UNION ALL VALUES ('{name}', NULL, NULL)
        """ for name in columns)
    finite_sql = f"SELECT column_name, if(isfinite(number), number, NULL) AS x, units FROM ({unpivot_sql})"
    return f"{SALES}, cells AS ({finite_sql})"


def _ranges(table: str) -> str:
    """Build a query for the histogram bounds (``lo``, ``hi``) of each column in ``table``."""
    return f"""
    SELECT column_name, min(x) = max(x) AS is_constant,
           min(x) - if(is_constant, 0.5, 0) AS lo, max(x) + if(is_constant, 0.5, 0) AS hi,
           min(units) AS lo_units, nullif(max(units) - min(units), 0) AS span_units,
           count(x) AS m, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr
    FROM {table} GROUP BY column_name HAVING m > 0
    """


_BIN_INDEX_EXPR = """
least(
    coalesce(bins * (units - lo_units) // span_units, floor(bins * (x - lo) / (hi - lo))), bins - 1
)"""
_BIN_EDGES = """
lo + bin_no * (hi - lo) / bins AS bin_start, lo + (bin_no + 1) * (hi - lo) / bins AS bin_end
"""


def _build_bin_counts_query(table: str) -> str:
    """Build a query that counts the values of ``table`` in every bin of the ``grids`` CTE."""
    return f"""
    SELECT column_name, bins, bin_no, {_BIN_EDGES}, count(x) AS n
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM grids)
    LEFT JOIN (
        SELECT column_name, bins, {_BIN_INDEX_EXPR}::INT AS bin_no, x
        FROM {table} JOIN grids USING (column_name) WHERE x IS NOT NULL
    ) USING (column_name, bins, bin_no)
    GROUP BY ALL
    """


SUMMARY_AGGREGATES = """
count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_dev, min(x) AS min_value,
quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
max(x) AS max_value
"""

DESCRIBE_NUMERIC = f"""
WITH {_build_unpivot_ctes(_NUMERIC_COLUMNS)}
SELECT column_name, {SUMMARY_AGGREGATES} FROM cells GROUP BY column_name
"""

QUANTILE_TABLE = f"""
WITH {_build_unpivot_ctes(MONEY_COLUMNS)}
SELECT column_name, count(x) AS n, min(x) AS min_value,
       {", ".join(f"quantile_cont(x, {p / 100}) AS p{p:02}" for p in (1, 5, 25, 50, 75, 95, 99))},
       max(x) AS max_value
FROM cells GROUP BY column_name
"""

OUTLIER_REPORT = f"""
WITH {_build_unpivot_ctes(MONEY_COLUMNS)},
fenced AS (
    SELECT *, p75 - p25 AS iqr, p25 - 1.5 * iqr AS lower_bound, p75 + 1.5 * iqr AS upper_bound
    FROM ({QUANTILE_TABLE})
)
SELECT fenced.*, count(*) FILTER (x < lower_bound) AS n_outlier_low,
       count(*) FILTER (x > upper_bound) AS n_outlier_high,
       100 * avg((x NOT BETWEEN lower_bound AND upper_bound)::INT) AS pct_outlier_total
FROM fenced JOIN cells USING (column_name) GROUP BY ALL
"""

# First and third quartiles of the list `sorted`, scaled by 4 so that they are exact integers.
_SCALED_QUARTILES = ", ".join(f"""
    sorted[{k} * last // 4 + 1] * (4 - {k} * last % 4)
    + sorted[({k} * last + 3) // 4 + 1] * ({k} * last % 4) AS four_q{k}
    """ for k in (1, 3))

BOX_STATS = f"""
WITH {_build_unpivot_ctes(_NUMERIC_COLUMNS)},
boxes AS (
    SELECT column_name, q1, q2, q3, {_SCALED_QUARTILES}
    FROM (
        SELECT column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
               quantile_cont(x, 0.75) AS q3, list_sort(list(units)) AS sorted, count(*) - 1 AS last
        FROM cells WHERE x IS NOT NULL GROUP BY column_name
    )
),
sides AS (
    SELECT *, coalesce(8 * units < 5 * four_q1 - 3 * four_q3, x < q1 - 1.5 * (q3 - q1)) AS is_below,
           coalesce(8 * units > 5 * four_q3 - 3 * four_q1, x > q3 + 1.5 * (q3 - q1)) AS is_above
    FROM boxes JOIN cells USING (column_name)
)
SELECT column_name, q1, q2, q3,
       min(x) FILTER (NOT is_below) AS whisker_low, max(x) FILTER (NOT is_above) AS whisker_high,
       count(*) FILTER (is_below) AS points_below, count(*) FILTER (is_above) AS points_above
FROM sides GROUP BY ALL
"""

HISTOGRAM = f"""
WITH {_build_unpivot_ctes(_NUMERIC_COLUMNS)},
grids AS (
    SELECT *, unnest(if(column_name IN {MONEY_COLUMNS}, [30, 50], [30])) AS bins
    FROM ({_ranges("cells")})
)
{_build_bin_counts_query("cells")}
"""

LOG_HISTOGRAM = f"""
WITH {_build_unpivot_ctes(MONEY_COLUMNS)},
logarithms AS (SELECT column_name, ln(1 + if(x > -1, x, NULL)) AS x, NULL::INT AS units FROM cells),
grids AS (SELECT *, 50 AS bins FROM ({_ranges("logarithms")}))
SELECT * EXCLUDE (bins) FROM ({_build_bin_counts_query("logarithms")})
"""

AUTO_HISTOGRAM = f"""
WITH {_build_unpivot_ctes(_NUMERIC_AND_TIME_COLUMNS)},
grids AS (
    SELECT *, if(
        is_constant, 1, greatest(ceil(log2(m) + 1), ceil((hi - lo) * cbrt(m) / nullif(2 * iqr, 0)))
    )::BIGINT AS bins
    FROM ({_ranges("cells")})
),
placed AS (
    SELECT *, {_BIN_INDEX_EXPR}::BIGINT AS bin_no
    FROM cells JOIN grids USING (column_name) WHERE x IS NOT NULL
)
SELECT column_name, bins, bin_no, {_BIN_EDGES}, count(*) AS n FROM placed GROUP BY ALL
"""

DENSITY_CURVE = f"""
WITH {_build_unpivot_ctes([*MONEY_COLUMNS, "user_age"])},
spreads AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(x), -0.2) AS h
    FROM cells GROUP BY column_name HAVING lo < hi
),
points AS (SELECT *, unnest(range(200))::INT AS point_no FROM spreads),
curves AS (
    SELECT column_name, point_no, spot, avg(exp(-pow((spot - x) / h, 2) / 2) / h) / sqrt(2 * pi()) y
    FROM (SELECT *, lo + (hi - lo) * point_no / 199 AS spot FROM points)
    JOIN cells USING (column_name) GROUP BY ALL
)
SELECT column_name, point_no, spot AS x, if(y < 1e-30, 0, y) AS density FROM curves
"""

_VARIABLES = ("gross_margin", "is_returned", "unit_cost", "unit_price", "user_age")
_MEAN_RANKS = ", ".join(
    f"rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS {name}_rank"
    for name in _VARIABLES
)

MONEY_CORRELATION = f"""
WITH {SALES},
ranked AS (
    SELECT *, {_MEAN_RANKS} FROM (SELECT {", ".join(_VARIABLES)} FROM sales)
    WHERE COLUMNS(*) IS NOT NULL
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n,
           nullif(corr({a}, {b}), 'NaN') AS pearson,
           nullif(corr({a}_rank, {b}_rank), 'NaN') AS spearman
    FROM ranked
    """ for a, b in combinations(_VARIABLES, 2)
)
