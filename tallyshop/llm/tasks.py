"""Helpers for processing text batches on Python workers and limiting shuffle disk usage."""

from __future__ import annotations

import functools
import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import tallyshop
from tallyshop.folders import Folder
from tallyshop.primitives.frames import column
from tallyshop.session import JOB_SETTINGS, apply_job_settings, get_shuffle_partitions
from tallyshop.workspace import new_scratch_path

# Takes a batch of texts and returns a mapping from output column name to one value per text.
TextKernel = Callable[[pa.Array], Mapping[str, Iterable]]

SETTINGS = JOB_SETTINGS | {
    # The default limit of 10,000 rows per batch does not bound memory usage for long texts.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# Kernels allocate arrays several times the size of their input, which should fit in the CPU cache.
KERNEL_BYTES = 1 << 20

_ARCHIVE_NAME = f"tallyshop-{tallyshop.__version__}.zip"
_UPLOAD_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _zip_package(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package.rglob("*.py")):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` to the session and ship this package to its executors once."""
    package = Path(tallyshop.__file__).parent
    sc = spark.sparkContext
    with _UPLOAD_LOCK:
        # If the package is not a directory, spark-submit has already shipped it as an archive.
        if package.is_dir() and not any(
            file.endswith(_ARCHIVE_NAME) for file in sc.listFiles
        ):
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.write_bytes(_ARCHIVE_NAME, _zip_package(package))
            sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
    return apply_job_settings(spark, SETTINGS)


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query built in this context as soon as it finishes.

    Use this for steps that materialize their results, so the shuffle files are never read again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count so AQE does not coalesce expensive groups."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def text_slices(texts: pa.Array, target_bytes: int = KERNEL_BYTES) -> list[slice]:
    """Split a batch at text boundaries into one or more slices of about ``target_bytes`` each."""
    end_offsets = np.cumsum(
        np.asarray(pc.binary_length(texts).fill_null(0)), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // target_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names.

    Unlike a projection, a generator is never inlined into a downstream filter, so the struct is
    evaluated only once.
    """
    replaced_names = {name.lower() for name in field_names}
    other_cols = [
        column(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*other_cols, F.inline(F.array(struct)))


def with_text_columns(
    docs: DataFrame, kernel: TextKernel, schema_ddl: str
) -> DataFrame:
    """Apply ``kernel`` to ``text`` and add the output columns described by ``schema_ddl``.

    Only the text column is sent to Python, and no shuffle is needed. Invalid UTF-8 bytes are
    passed to the kernel as replacement characters.
    """
    prepare_workers(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(kernel(texts[chunk]), arrow_schema)
            for chunk in text_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return with_struct_fields(
        docs, apply_kernel(F.make_valid_utf8("text")), schema.names
    )


def filter_by_derived_columns(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter ``docs`` on the columns added by ``annotate``, returning matching rows unchanged."""
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    return annotate(wrapped_df).where(condition).select("row.*")
