"""CSV exports that round-trip losslessly.

Nulls are written as empty fields and empty strings as ``""``. Quotes are doubled per RFC 4180.
Leading and trailing whitespace, line breaks, microseconds and full decimal precision are preserved.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from tallyshop.folders import Folder
from tallyshop.functions.csv_text import (
    is_valid_record,
    split_raw_fields,
    unquote_field,
)
from tallyshop.sources.csv_records import inspect_file_headers, read_records

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Most readers cannot split a file that may contain multiline values, so files are kept small.
MAX_ROWS_PER_FILE = 1_000_000


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer for the lossless dialect, with a header row."""
    return df.write.format("csv").options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat=TIME_FORMAT,
    )


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a lossless reader for small CSV files with a header. Each file is read by one task."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    null_sentinel = uuid.uuid4().hex
    # charToEscapeQuoteEscaping defaults to NUL, which the parser would then drop from the data.
    return spark.read.format("csv").options(
        header=True,
        escape='"',
        charToEscapeQuoteEscaping='"',
        multiLine=True,
        nullValue=null_sentinel,
    )


def export_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write ``df`` as the current version of the CSV export ``name``, and return its path."""
    plain_decimals = {
        field.name: df[field.name].try_cast("string")
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    writer = csv_writer(df.withColumns(plain_decimals))
    with Folder(df.sparkSession, folder).replacing() as staging_path:
        writer.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).save(
            f"{staging_path}/{name}"
        )
    return f"{folder}/{name}"


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``export_csv``, failing on a header mismatch or an invalid value."""
    return (
        csv_reader(spark)
        .options(enforceSchema=False, mode="FAILFAST")
        .schema(schema)
        .load(path)
    )


def _validate_or_raise(value: Column, is_valid: Column, error_prefix: str) -> Column:
    message = F.concat(F.lit(f"{error_prefix} in the CSV record: "), F.col("line_text"))
    return F.when(is_valid, value).otherwise(F.raise_error(message))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files of any size with strict validation, splitting large files across tasks.

    A header that does not match ``schema`` raises immediately. A malformed record or invalid value
    fails the action that reads it. Blank lines and repeated headers are skipped.
    """
    record = F.col("line_text")
    names_pattern = ",".join(f'"?{re.escape(name)}"?' for name in schema.names)
    header_pattern = rf"\A(?i){names_pattern}\z"
    flagged_files = inspect_file_headers(spark, path, header_pattern).where(
        "NOT is_header OR spanning"
    )
    first_flagged = flagged_files.orderBy("is_header").first()
    if first_flagged and not first_flagged["is_header"]:
        raise ValueError(
            f"The CSV header of {first_flagged['path']} is not {','.join(schema.names)}."
        )
    records = read_records(spark, path, spanning=first_flagged is not None)

    def parse_field(index: int, field: StructField) -> Column:
        raw = F.col("fields")[index]
        null_or_error = _validate_or_raise(
            F.lit(None), raw.isin("", '""'), f"Bad {field.name}"
        )
        return F.coalesce(
            unquote_field(raw).try_cast(field.dataType), null_or_error
        ).alias(field.name)

    fields = _validate_or_raise(
        split_raw_fields(record), is_valid_record(record, len(schema)), "Wrong fields"
    )
    rows = records.where(~record.rlike(header_pattern) & (record != "")).withColumn(
        "fields", fields
    )
    return rows.select(
        [parse_field(index, field) for index, field in enumerate(schema)]
    )
