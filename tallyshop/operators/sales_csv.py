"""Parse and clean sales from raw CSV lines. Malformed values and lines never fail the job.

Each line is classified as header, accepted or rejected. A line is accepted if it has exactly the
fields of the sales view, quoted per RFC 4180, and yields a row even if none of its values parse.
Call ``classify_lines`` first: the other functions that take ``lines`` expect its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.csv_text import (
    is_valid_record,
    split_raw_fields,
    unquote_field,
)
from tallyshop.operators.cleaning import (
    MISSING_LABELS,
    add_order_month,
    fill_missing,
    parse_columns,
)
from tallyshop.operators.model import FLAG_TIMES, with_fulfilment_flags
from tallyshop.primitives.frames import alias_columns, profile_to_rows
from tallyshop.schemas import SALES_SCHEMA

HEADER_PREFIX = f"{SALES_SCHEMA.names[0]},"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` for each ``line_text``: ``header``, ``accepted`` or ``rejected``."""
    text = F.col("line_text")
    verdict = (
        F.when(text.startswith(HEADER_PREFIX), "header")
        .when(is_valid_record(text, len(SALES_SCHEMA)), "accepted")
        .otherwise("rejected")
    )
    return lines.withColumn("verdict", verdict)


def _filter_by_verdict(lines: DataFrame, verdict: str) -> DataFrame:
    return lines.where(F.col("verdict") == verdict).drop("verdict")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, for quarantine."""
    return _filter_by_verdict(lines, "rejected")


def split_fields(lines: DataFrame) -> DataFrame:
    """Split the ``line_text`` of accepted lines into string columns. Empty fields become null."""
    fields = F.transform(
        split_raw_fields(F.col("line_text")),
        lambda f: F.when(f != '""', unquote_field(f)),
    )
    field_exprs = [
        f"_fields[{i}] AS {name}" for i, name in enumerate(SALES_SCHEMA.names)
    ]
    with_fields = _filter_by_verdict(lines, "accepted").withColumn("_fields", fields)
    return with_fields.selectExpr("*", *field_exprs).drop("line_text", "_fields")


def parse_fields(fields: DataFrame) -> DataFrame:
    """Leniently parse the string fields into the types of the sales schema."""
    return parse_columns(fields, {field.name: field.dataType for field in SALES_SCHEMA})


def repair_sales(parsed: DataFrame) -> DataFrame:
    """Recompute fulfilment flags from timestamps, fill missing labels and add the order month."""
    return add_order_month(fill_missing(with_fulfilment_flags(parsed)))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Return one cleaned sales row per accepted line, with passthrough columns first."""
    return repair_sales(parse_fields(split_fields(lines)))


def build_load_report(lines: DataFrame) -> DataFrame:
    """Count the values per field that were empty, unparseable, parsed or overwritten by repairs."""
    col_names = SALES_SCHEMA.names
    repairable_cols = [*FLAG_TIMES, *MISSING_LABELS]
    parsed = parse_fields(split_fields(lines).withColumn("_text", F.struct(*col_names)))
    repaired = repair_sales(parsed.withColumn("_read", F.struct(*col_names)))

    def build_metrics(name: str) -> list[Column]:
        raw_count = F.count(f"_text.{name}")
        parsed_count = F.count(f"_read.{name}")
        is_changed = (
            ~F.equal_null(name, f"_read.{name}")
            if name in repairable_cols
            else F.lit(False)
        )
        return alias_columns(
            empty_values=F.count("*") - raw_count,
            unreadable_values=raw_count - parsed_count,
            read_values=parsed_count,
            overwritten_values=F.count_if(is_changed),
        )

    rejected_count = rejected_lines(lines).agg(F.count("*")).scalar()
    report = profile_to_rows(
        repaired, {name: build_metrics(name) for name in col_names}
    )
    return report.withColumn("rejected_lines", rejected_count)
