"""Shared fixtures. Set ``TEST_DATA_DIR`` to the folder containing the sample tables."""

import os
from pathlib import Path

import pytest

from tallyshop.session import build_session
from tests.odd_shop import generate_edge_case_tables
from tests.support import force_multiple_partitions, write_shop

# Tests run many short queries, which finish before the optimizing JIT compiler would pay off.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession in a time zone with daylight saving, to expose time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def wide_spark(spark, monkeypatch):
    return force_multiple_partitions(spark, monkeypatch)


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Edge-case tables with nulls, duplicates, ties and skewed keys."""
    return write_shop(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Empty tables."""
    return write_shop(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(data_root) -> str:
    """Sample tables with hundreds of sales."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_shop(data_root) -> str:
    """Sample tables with thousands of sales."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_root) -> str:
    """Sample tables with enough sales to evaluate model predictions."""
    return str(data_root / "sf0.1")
