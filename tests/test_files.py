"""Tests for CSV exports, CSV dump loading and mart files."""

import math
from datetime import date
from decimal import Decimal

import pytest

from tallyshop.folders import ARCHIVE_DIR
from tallyshop.operators import dashboard
from tallyshop.operators.dashboard import DateRange
from tallyshop.plans.publishing import bi_marts_export, dashboard_kpis, dashboard_series
from tallyshop.plans.tools import load_dump
from tallyshop.schemas import RAW_SCHEMAS, SCHEMAS
from tallyshop.shop import Shop
from tallyshop.sources.csv_files import export_csv, read_csv, read_export
from tallyshop.sources.mart_files import LAYOUTS, read_mart, read_marts, write_mart
from tests.support import assert_rows_equal, at, collect_tuples, write_shop

# Synthetic strings that exercise CSV quoting and escaping edge cases.
WHITESPACE_TEXTS = [None, "", " a ", "a\nb", "a\r\nb", "\r"]
EDGE_CASE_TEXTS = [*WHITESPACE_TEXTS, '"', '""', "a,b", "a\\", '\\"', "#", "007"]
EDGE_CASE_TEXTS += ['x\0"y', '"\0\0"', "\0", "x\uffffy"]


def test_csv_export_round_trips(spark, tmp_path):
    rows = [
        (text, at("2023-03-12 02:30:00.000001"), Decimal("1e-12"), number, text)
        for text in EDGE_CASE_TEXTS
        for number in (0.1 + 0.2, math.nan, -math.inf)
    ] + [(None,) * 5, ("é😀", at("0001-01-01"), Decimal(0), 1e300, "null")]
    schema = "a string, time timestamp_ntz, amount decimal(28, 12), x double, z string"
    df = spark.createDataFrame(rows, schema)
    path = export_csv(df, str(tmp_path), "export")
    for reader in (read_export, read_csv):
        assert_rows_equal(reader(spark, path, df.schema), rows)


def test_load_dump_is_lossless_and_rerun_overwrites_tables(spark, odd_shop, tmp_path):
    tables = Shop(spark, odd_shop).raw_tables
    for name, df in tables.items():
        export_csv(df, f"{tmp_path}/dump", name)
    load_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/shop")
    summary_df = load_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/shop")
    row_counts = [(name, df.count()) for name, df in tables.items()]
    assert_rows_equal(
        summary_df.select("table_name", "row_count").distinct(), row_counts
    )
    for name, loaded_df in Shop(spark, f"{tmp_path}/shop").raw_tables.items():
        assert_rows_equal(loaded_df, collect_tuples(tables[name]))


@pytest.mark.parametrize(
    "broken", ["id,name\n", "id,name,latitude,longitude\n1,North,far,2"]
)
def test_failed_reload_leaves_all_tables_unchanged(spark, tmp_path, broken):
    shop_dir = write_shop(
        tmp_path / "shop", **{n: [{s.names[0]: 1}] for n, s in RAW_SCHEMAS.items()}
    )
    for name, schema in RAW_SCHEMAS.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "dump.csv").write_text(",".join(schema.names))
    # The malformed file is synthetic test data.
    (tmp_path / "distribution_centers" / "dump.csv").write_text(broken)
    with pytest.raises(Exception, match="CSV"):
        load_dump(spark, str(tmp_path), shop_dir)
    assert [df.count() for df in Shop(spark, shop_dir).raw_tables.values()] == [1] * 7


@pytest.mark.parametrize("header", ["id,name,longitude,latitude", "id,name,latitude"])
def test_read_csv_rejects_mismatched_header(spark, tmp_path, header):
    (tmp_path / "centers.csv").write_text(f"{header}\n1,North,1.5,2.5\n")
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), SCHEMAS["distribution_centers"]).collect()


def test_mart_is_sorted_before_rounding(spark, tmp_path):
    name = "return_rate_by_brand"
    rows = [("", 0.10001, 3, None, 10.001), (' B, "b"', 0.10002, 2, 1.015, -0.001)]
    write_mart(spark.createDataFrame(rows, LAYOUTS[name].schema), str(tmp_path), name)
    assert (tmp_path / f"{name}.csv").read_text().splitlines() == [
        "product_brand,return_rate,total_items,revenue,return_rate_pct",
        '" B, ""b""",0.1000,2,1.0100,0.0000',
        '"",0.1000,3,,10.0000',
    ]
    assert [
        row[0] for row in collect_tuples(read_mart(spark, str(tmp_path), name))
    ] == [' B, "b"', ""]


def test_published_mart_is_readable_after_manual_edit(spark, tmp_path):
    name = "mom_revenue_growth"
    month = date(2023, 1, 1)
    write_mart(
        spark.createDataFrame([(month, 1.0)], LAYOUTS[name].schema), str(tmp_path), name
    )
    mart_path = tmp_path / f"{name}.csv"
    mart_path.write_text(mart_path.read_text().replace("1.00", "2.5"))
    assert_rows_equal(read_mart(spark, str(tmp_path), name), [(month, 2.5)])


def test_rerun_overwrites_marts_and_empty_marts_keep_header(
    spark, small_shop, empty_shop, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    bi_marts_export(spark, small_shop, str(tmp_path))
    bi_marts_export(spark, empty_shop, str(tmp_path))
    files = {path.name: path.read_text() for path in tmp_path.glob("[!._]*")}
    headers = {
        f"{name}.csv": ",".join(LAYOUTS[name].schema.names) + "\n" for name in LAYOUTS
    }
    assert files == headers | {"notes.txt": "not ours"}
    assert [path.name for path in tmp_path.glob("_*")] == [ARCHIVE_DIR]
    [archived_path] = (tmp_path / ARCHIVE_DIR).glob("*/revenue_by_month.csv")
    assert len(archived_path.read_text().splitlines()) > 1


@pytest.fixture
def edited_marts(tmp_path):
    """Write monthly marts with synthetic invalid values to simulate manual edits."""
    revenue = "revenue,order_month\n10,2023-01-01\nn/a,2023-02-01\n30,2023-03-01\n5,May"
    growth = "order_month,mom_growth_pct\n2023-01-01,10\n2023-02-01,-20\n2023-03-01,40"
    returns = "order_month,return_rate,total_items\n2023-02-01,0.25,12.0"
    for name, text in zip(dashboard.MONTHLY_MARTS, (revenue, growth, returns)):
        (tmp_path / f"{name}.csv").write_text(text)
    return str(tmp_path)


def test_dashboard_cleans_invalid_mart_values(spark, edited_marts):
    start, end = date(2023, 3, 2), date(2023, 3, 30)
    assert_rows_equal(
        dashboard_kpis(spark, "unused", edited_marts, start, end),
        [
            ("all", date(2023, 1, 1), date(2023, 3, 1), 40.0, 20.0, 25.0, 10.0, 25.0),
            ("chosen", start, end, 0.0, None, None, None, None),
        ],
    )


def test_monthly_series_preserves_negative_growth(spark, edited_marts):
    marts = read_marts(spark, edited_marts, dashboard.MONTHLY_MARTS)
    series_df = dashboard.monthly_series(
        marts, DateRange(date(2023, 1, 15), date(2023, 2, 1))
    )
    assert collect_tuples(series_df) == [(date(2023, 2, 1), None, 25.0, None, -20.0)]


def test_dashboard_shows_all_months_unless_both_dates_are_set(spark, edited_marts):
    assert dashboard_series(spark, "unused", edited_marts).count() == 4
    assert (
        dashboard_series(spark, "unused", edited_marts, start=date(2023, 3, 1)).count()
        == 4
    )


def test_ranks_every_segment_of_edited_mart(spark):
    mart_df = spark.createDataFrame(
        zip("abcd", [1.0, 3.0, 3.0, 2.0]), ["segment", "total_revenue"]
    )
    assert_rows_equal(
        dashboard.rank_segments(mart_df).select("place", "segment"),
        enumerate("bcda", 1),
    )
