"""Helpers for building small test tables and comparing results."""

import importlib.util
import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyshop.plans.catalog import JOBS
from tallyshop.primitives import ordering
from tallyshop.schemas import SCHEMAS
from tallyshop.session import apply_job_settings

at = datetime.fromisoformat


def force_multiple_partitions(spark, monkeypatch):
    """Return a session that shuffles small tables into multiple partitions to mimic a cluster."""
    monkeypatch.setattr(ordering, "FINE_SLICE_ROWS", 16)
    session = apply_job_settings(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def write_shop(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all shop tables as Parquet. Omitted tables are empty and omitted columns are null."""
    assert set(tables) <= set(SCHEMAS)
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, preserving order."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving order."""
    return [tuple(record.values()) for record in collect_dicts(result)]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has the expected rows in any order, with a tolerance for doubles."""
    actual, expected = sorted(collect_tuples(result), key=_sort_key), sorted(
        expected, key=_sort_key
    )
    differences = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if len(actual_row) != len(expected_row)
        or not all(map(_values_match, actual_row, expected_row))
    ]
    assert not differences, f"{len(differences)} rows differ, first {differences[0]}"
    assert len(actual) == len(expected)


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the shop tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def get_reference_sql(job_name: str) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_tuples(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def collect_task_metrics(spark, action: Callable[[], object]) -> list:
    """Run the action and return Spark's metrics for each of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_lists = [
        store.taskList(stage_id, 0, 10_000) for job in jobs for stage_id in job.stageIds
    ]
    tasks = [
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    ]
    return [task.taskMetrics().get() for task in tasks]


def max_task_shuffle_read_rows(spark, action: Callable[[], object]) -> int:
    """Run the action and return the maximum number of shuffle records read by a single task."""
    return max(
        task.shuffleReadMetrics().recordsRead()
        for task in collect_task_metrics(spark, action)
    )


def count_input_rows(spark, action: Callable[[], object]) -> int:
    """Run the action and return the total number of records (rows or lines) read from files."""
    return sum(
        task.inputMetrics().recordsRead()
        for task in collect_task_metrics(spark, action)
    )


def make_table_df(spark, table_name: str, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle files and cached blocks, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
