"""Tests for reading CSV files across many input splits, using synthetic malformed lines."""

import csv
import io
import random

import pytest
from pyspark.sql.types import StructType

from tallyshop.plans.tools import load_sales_file
from tallyshop.schemas import SALES_SCHEMA
from tallyshop.sources import csv_records
from tallyshop.sources.csv_files import read_csv
from tallyshop.sources.csv_records import read_lines, read_records
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    max_task_shuffle_read_rows,
    count_input_rows,
    collect_tuples,
)

SCHEMA = StructType().add("id", "long").add("a", "string").add("b", "string")


@pytest.fixture
def splitting(wide_spark):
    wide_spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    return wide_spark


def write_csv_file(tmp_path, text):
    (tmp_path / "export.csv").write_bytes(text.encode())
    return str(tmp_path / "export.csv")


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=csv.QUOTE_STRINGS).writerows([SCHEMA.names, *rows])
    return buffer.getvalue()


def test_reads_single_file_into_multiple_partitions(splitting, tmp_path):
    rows = [(i, "a, b", None) for i in range(400)]
    df = read_csv(splitting, write_csv_file(tmp_path, to_csv_text(rows)), SCHEMA)
    assert len(set(collect_tuples(df.selectExpr("spark_partition_id()")))) > 10
    assert_rows_equal(df, rows)


def test_reads_multiline_fields_across_splits(splitting, tmp_path):
    rng = random.Random(1)

    def generate_text():
        return "".join(rng.choices('"""\n\n,,\r a\0\uffff', k=rng.randrange(9)))

    rows = [(i, generate_text(), generate_text()) for i in range(400)]
    rows.insert(200, (-1, "1,x,y\n" * 300, None))
    assert_rows_equal(
        read_csv(splitting, write_csv_file(tmp_path, to_csv_text(rows)), SCHEMA), rows
    )


def test_distributes_lines_of_large_split_across_tasks(wide_spark, tmp_path):
    num_repeats = 150_000
    path = write_csv_file(tmp_path, "1\n2\n3\n" * num_repeats + '4,"a\nb"\n')

    def read_and_verify():
        assert read_records(wide_spark, path).count() == 3 * num_repeats + 1

    assert max_task_shuffle_read_rows(wide_spark, read_and_verify) < 2 * num_repeats


def test_shuffle_task_count_scales_with_split_count(splitting, tmp_path):
    splitting.conf.set("spark.sql.shuffle.partitions", "1")
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1000")
    splitting.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    path = write_csv_file(tmp_path, "1,a,b\n" * 1000 + '2,"a\nb"\n')
    assert (
        max_task_shuffle_read_rows(splitting, lambda: read_records(splitting, path))
        < 700
    )


def test_reads_fields_spanning_blocks_within_and_across_splits(
    splitting, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 3)
    rows = [(i, '",\n' * (i % 5), "x\n" * (i % 8)) for i in range(100)]
    assert_rows_equal(
        read_csv(splitting, write_csv_file(tmp_path, to_csv_text(rows)), SCHEMA), rows
    )


def test_stray_or_unclosed_quote_does_not_corrupt_other_lines(
    splitting, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    oversized_record_lines = ['8,"open', *["9,plain"] * 20, 'closed",x']
    records = ['1,5" pipe', '2,"a\nb"', '3,"cut', "4,plain", '5,"c"', '6,"d\ne"']
    records += [*oversized_record_lines, '7,"cut', "z"]
    records_df = read_records(splitting, write_csv_file(tmp_path, "\n".join(records)))
    assert_rows_equal(records_df, [("export.csv", record) for record in records])


@pytest.mark.parametrize("line", ["x,a,b", "1,a", '1,a"b,c'])
def test_strict_read_fails_on_invalid_value_or_malformed_record(spark, tmp_path, line):
    with pytest.raises(Exception, match="in the CSV record"):
        read_csv(spark, write_csv_file(tmp_path, f"id,a,b\n{line}\n"), SCHEMA).collect()


def test_strict_read_scans_once_to_validate_and_once_to_parse(splitting, tmp_path):
    rows = [(i % 7 or None, "a, b", None if i % 2 else "") for i in range(400)]
    path = write_csv_file(tmp_path, to_csv_text(rows))

    def read_and_verify():
        assert_rows_equal(read_csv(splitting, path, SCHEMA), rows)

    assert count_input_rows(splitting, read_and_verify) == 2 * (len(rows) + 1)


def test_strict_read_casts_each_value_once(spark, tmp_path):
    df = read_csv(spark, write_csv_file(tmp_path, to_csv_text([(1, "a", "b")])), SCHEMA)
    assert get_executed_plan(df).count("try_cast(") == 1


def test_skips_blank_lines_empty_files_and_repeated_headers(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    (tmp_path / "plain.csv").write_bytes(
        b'\xef\xbb\xbfID,"a",b\r\n\n,,\n,,\nid,a,b\n"","",x\n'
    )
    (tmp_path / "spanning.csv").write_text('id,a,b\n1,"x\n\nid,a,b\n",y')
    expected = [(None, None, None)] * 2 + [(None, "", "x"), (1, "x\n\nid,a,b\n", "y")]
    assert_rows_equal(read_csv(spark, str(tmp_path), SCHEMA), expected)


@pytest.mark.parametrize("first", ["", "1,x,y", '1,"x\ny",z'])
def test_requires_header_on_first_line_of_every_file(splitting, tmp_path, first):
    (tmp_path / "a.csv").write_text('id,a,b\n1,"x\ny",z\n')
    (tmp_path / "late.csv").write_text(f"{first}\n" + "id,a,b\n" * 200)
    with pytest.raises(ValueError, match="CSV header of .*late.csv"):
        read_csv(splitting, str(tmp_path), SCHEMA)


def test_load_sales_file_quarantines_malformed_records(spark, tmp_path):
    sale = {
        "order_id": "7",
        "user_age": "adult",
        "product_name": '"two\nlines"',
        "user_city": '""',
    }
    sale |= {"product_sku": "x\uffffy", "revenue": "5"}
    malformed_lines = ["1,2,3", "," * 38]
    lines = [
        ",".join(SALES_SCHEMA.names),
        ",".join(sale.get(n, "") for n in SALES_SCHEMA.names),
    ]
    sales_df = load_sales_file(
        spark,
        write_csv_file(tmp_path, "\n".join(lines + malformed_lines)),
        str(tmp_path),
    )
    assert_rows_equal(
        sales_df.select(*sale), [(7, None, "two\nlines", "Unknown", "x\uffffy", 5)]
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/rejected_lines.parquet")
    assert_rows_equal(quarantine_df, [("export.csv", line) for line in malformed_lines])


def make_sale_line(**fields):
    return ",".join(str(fields.get(name, "")) for name in SALES_SCHEMA.names)


def test_load_sales_file_scans_materialized_lines_once(spark, tmp_path):
    lines = [make_sale_line(order_id=i, product_name='"a, b"') for i in range(2000)]
    lines[5:5] = [make_sale_line(product_name='"two\nlines"'), "1,2,3"]
    path = write_csv_file(tmp_path, "\n".join(lines))
    # One scan of the file and one of its materialized lines, plus the few lines that are
    # merged into multiline records.
    assert count_input_rows(
        spark, lambda: load_sales_file(spark, path, str(tmp_path))
    ) < 2.1 * len(lines)


def test_lines_inside_multiline_field_are_not_validated_separately(
    splitting, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 3)
    header = ",".join(SALES_SCHEMA.names)
    multiline_name = "\r\n".join(
        ["a", make_sale_line(order_id=9), header, "", make_sale_line(), "b"]
    )
    records = [
        header,
        make_sale_line(order_id=1, product_name=f'"{multiline_name}"'),
        make_sale_line(),
    ]
    records += [make_sale_line(order_id=1, product_name='"c, d"')]
    malformed_records = ["", '1,"too\nfew"', '2,"never closed']
    path = write_csv_file(
        tmp_path,
        "\r\n".join([*records * 3, *malformed_records, make_sale_line(order_id=2)]),
    )
    sales_df = load_sales_file(splitting, path, str(tmp_path))
    expected = [(1, multiline_name), (None, "unidentified"), (1, "c, d")] * 3 + [
        (2, "unidentified")
    ]
    assert sales_df.columns == ["file_name", *SALES_SCHEMA.names, "order_month"]
    assert_rows_equal(sales_df.select("order_id", "product_name"), expected)
    quarantine_df = splitting.read.parquet(f"{tmp_path}/rejected_lines.parquet")
    assert_rows_equal(
        quarantine_df, [("export.csv", record) for record in malformed_records]
    )


def test_line_ids_are_independent_of_splits_and_other_files(spark, splitting, tmp_path):
    single_file_rows = collect_tuples(
        read_lines(spark, write_csv_file(tmp_path, "same line\n" * 200))
    )
    (tmp_path / "another.csv").write_text("same line\n")
    all_files_df = read_lines(splitting, str(tmp_path))
    assert_rows_equal(all_files_df.where("file_name = 'export.csv'"), single_file_rows)
    assert all_files_df.select("line_id").distinct().count() == 201
