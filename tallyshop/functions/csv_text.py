"""Column expressions for lossless parsing of CSV records (RFC 4180)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|[^,"]*+)'


def is_valid_record(text: Column, num_fields: int | None = None) -> Column:
    """Check whether the text is a correctly quoted record, with ``num_fields`` fields if given."""
    quantifier = "*+" if num_fields is None else f"{{{num_fields - 1}}}"
    return text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){quantifier}\z")


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a valid record prefix ending in an unterminated quoted field."""
    return text.contains('"') & text.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z"
    )


def split_raw_fields(record: Column) -> Column:
    """Split a valid record into fields, preserving their quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a raw field. An unquoted empty field becomes null, and ``""`` an empty string."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)
