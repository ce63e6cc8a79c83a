"""Tests for lenient parsing of values and whole CSV lines. The malformed inputs are synthetic."""

import csv
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyshop.functions.parsing import parse_as
from tallyshop.operators import sales_csv
from tallyshop.plans.cleaning import sales_csv_clean
from tallyshop.schemas import ID, INTEGER, MONEY, REAL, SALES_SCHEMA, TIME
from tallyshop.sources.csv_records import read_lines
from tests.support import (
    assert_rows_equal,
    at,
    collect_dicts,
    collect_tuples,
    write_shop,
)

VALID_INPUTS = {
    ID: {" +007 ": 7, "-9223372036854775808": -(2**63)},
    INTEGER: {"2147483647": 2**31 - 1},
    REAL: {" -1.5E+2 ": -150.0, ".5": 0.5, "5.": 5.0},
    MONEY: {
        "0.0000000000005": Decimal("1e-12"),
        "-0.0000000000005": Decimal("-1e-12"),
        "0.00000000000049": Decimal(0),
        "1.84e+1": Decimal("18.4"),
        "1e-999999999": Decimal(0),
        "0e999999999999": Decimal(0),
        "9999999999999999.999999999999": Decimal("9999999999999999.999999999999"),
    },
    TIME: {
        "2023-04-05": at("2023-04-05"),
        " 2023-03-12 02:30:00 ": at("2023-03-12 02:30"),
        "2023-04-05T06:07:08.123456Z": at("2023-04-05 06:07:08.123456"),
        "2023-04-05 06:07:08.5 UTC": at("2023-04-05 06:07:08.5"),
        "2023-04-01 00:00:00+05:30": at("2023-03-31 18:30"),
        "2023-04-01 00:00:00-00:30": at("2023-04-01 00:30"),
        "1582-10-10 00:00:00+00:00": at("1582-10-10"),
    },
}
INVALID_INPUTS = {
    ID: ["9223372036854775808", "1.0", "1e3", "1 2", "\t1", "1\n", "١"],
    INTEGER: ["2147483648", "adult"],
    REAL: ["NaN", "Infinity", "1e400", "12d", "0x1p3", "."],
    MONEY: [
        "$18.40",
        "18,40",
        "1e16",
        "1e999999999",
        "9999999999999999.9999999999995",
        "--",
    ],
    TIME: [
        "2023",
        "2023-02-29",
        "0000-01-01",
        "9999-12-31 23:00:00-05:00",
        "2023-04-05Z",
        "2023-04-05 06:07",
        "2023-04-05 24:00:00",
        "2023-04-05 06:07:60",
        "2023-04-05 06:07:08.1234567",
        "2023-04-05 06:07:08+0530",
        "2023-04-05 06:07:08+05:75",
        "x+05:30",
        "05/04/2023",
    ],
}


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def classify_texts(spark, texts):
    return sales_csv.classify_lines(
        spark.createDataFrame(zip(texts), "line_text string")
    )


@pytest.mark.parametrize(
    "kind", VALID_INPUTS, ids=lambda data_type: data_type.simpleString()
)
def test_parses_valid_values_and_returns_null_for_invalid(spark, kind):
    expected = VALID_INPUTS[kind] | dict.fromkeys(
        [*INVALID_INPUTS[kind], "", " ", None]
    )
    input_df = spark.createDataFrame(zip(expected), "text string")
    assert (
        dict(
            collect_tuples(input_df.withColumn("value", parse_as(F.col("text"), kind)))
        )
        == expected
    )


def test_lines_must_match_sales_view_field_count(spark):
    expected = {
        "order_item_id,anything": "header",
        "," * 37: "accepted",
        '"' + 'a,""' * 50_000 + '"' + "," * 37: "accepted",
        "": "rejected",
        "," * 36: "rejected",
        "," * 38: "rejected",
        '"a,b"' + "," * 36: "rejected",
        "," * 37 + '"cut': "rejected",
    }
    assert dict(collect_tuples(classify_texts(spark, expected))) == expected


FIELDS = st.lists(
    st.text(' ,"\\#\t\r\n\0\uffff\ufeffaé😀', max_size=5), min_size=38, max_size=38
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(FIELDS, min_size=1, max_size=8))
def test_arbitrary_text_round_trips_through_quoting_and_splitting(spark, rows):
    fields_df = sales_csv.split_fields(classify_texts(spark, map(csv_line, rows)))
    assert collect_tuples(fields_df) == [
        tuple(field or None for field in row) for row in rows
    ]


def test_flags_are_recomputed_from_parsed_timestamps(spark, tmp_path):
    sale = {
        "item_shipped_at": "2023-01-01",
        "item_delivered_at": "junk",
        "is_returned": "1",
    }
    lines = [",".join(SALES_SCHEMA.names), csv_line(map(sale.get, SALES_SCHEMA.names))]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    classified_df = sales_csv.classify_lines(read_lines(spark, str(tmp_path)))
    [row] = collect_dicts(sales_csv.clean_lines(classified_df))
    assert (row["is_shipped"], row["is_delivered"], row["is_returned"]) == (1, 0, 0)
    assert (row["file_name"], row["product_brand"]) == ("export.csv", "Unbranded")


def test_rejected_lines_are_quarantined(spark, tmp_path):
    texts = ["order_item_id,order_id", "," * 37, "cut,line"]
    lines = [
        {"line_id": n, "file_name": "a.csv", "line_text": t}
        for n, t in enumerate(texts)
    ]
    shop_dir = write_shop(tmp_path / "shop", sales_csv_lines=lines)
    assert sales_csv_clean(spark, shop_dir, str(tmp_path)).count() == 1
    quarantine_df = spark.read.parquet(f"{tmp_path}/rejected_lines.parquet")
    assert_rows_equal(quarantine_df, [(2, "a.csv", "cut,line")])
