"""Spark settings that the jobs rely on."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Split the hot keys of a join even when an aggregation on the same key follows it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and the rows of one hot key compress unusually well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streams accept arbitrarily late data, so their state must be kept on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state store's row count metric costs an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job compiles more classes than the default limit of 100, and later jobs reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Prevents a thread from saving another thread's override as the original value and restoring it.
_CONF_OVERRIDE_LOCK = threading.RLock()


def _set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def apply_job_settings(
    spark: SparkSession, settings: Mapping[str, str] = JOB_SETTINGS
) -> SparkSession:
    """Apply the settings to a running session without overriding explicitly set values."""
    for key, value in settings.items():
        _set_conf_if_unset(spark, key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings within a block. Other threads see them too, so use it only for tuning."""
    with _CONF_OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions.

    Pass it to ``repartition`` for small but compute-heavy data, or Spark coalesces the partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session for the jobs. If ``master`` is omitted, spark-submit provides it."""
    builder = SparkSession.builder.appName("tallyshop")
    if master:
        builder = builder.master(master)
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = builder.getOrCreate()
    context = spark.sparkContext
    if context.master.startswith("local"):
        # With the default of 200 partitions, a stream would create 200 state stores on one machine.
        _set_conf_if_unset(
            spark, "spark.sql.shuffle.partitions", str(context.defaultParallelism)
        )
    return apply_job_settings(spark)
