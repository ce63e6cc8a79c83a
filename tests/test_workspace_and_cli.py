"""Tests for workspace storage, session configuration and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyshop import cli
from tallyshop.plans.catalog import JOBS, TOOLS
from tallyshop.session import apply_job_settings
from tallyshop.shop import Shop
from tallyshop.sources.csv_files import export_csv
from tallyshop.workspace import (
    run_concurrently,
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from tests.support import assert_rows_equal, collect_tuples


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_short_lived_tables_are_deleted_on_context_exit(spark):
    with short_lived_tables(spark) as materialize_temp:
        files = [
            Path(urlparse(path).path)
            for path in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_apply_job_settings_preserves_user_overrides(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    session.conf.set(key, "9")
    assert apply_job_settings(session).conf.get(key) == "9"


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0, 2])


def test_every_job_is_listed_in_help_and_docs():
    help_text = cli.build_parser().format_help()
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(name in help_text and f"`{name}`" in documentation for name in JOBS)


def test_cli_options_are_parsed_as_job_parameter_types():
    arguments = ["revenue_forecast", "shop", "--cutoff", "2023-01-01", "--months", "3"]
    options = cli.build_parser().parse_args(arguments)
    assert (options.cutoff, options.months) == (date(2023, 1, 1), 3)


def test_cli_prints_and_saves_job_result(spark, small_shop, tmp_path, capsys):
    cli.main(["top_categories", small_shop, "--k", "2", "--save", str(tmp_path)])
    assert "product_category" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/top_categories.parquet").count() == 2


def test_sql_command_can_query_raw_tables_and_star_schema(spark, small_shop, capsys):
    statement = (
        "SELECT count(*) = (SELECT count(*) FROM shop_users) AS same FROM dim_users"
    )
    cli.main(["sql", small_shop, statement])
    assert "true" in capsys.readouterr().out


def test_whole_file_and_line_by_line_csv_reads_produce_same_marts(
    spark, small_shop, tmp_path
):
    sales_df = Shop(spark, small_shop).sales_view
    export_path = export_csv(
        sales_df.withColumn("product_name", sales_df.product_sku),
        str(tmp_path),
        "export",
    )
    TOOLS["load_sales_lines"](spark, export_path, str(tmp_path))
    line_by_line_df = JOBS["sales_csv_to_marts"](spark, str(tmp_path))
    whole_file_df = TOOLS["marts_from_export"](spark, export_path, f"{tmp_path}/marts")
    assert not whole_file_df.isEmpty()
    assert_rows_equal(whole_file_df, collect_tuples(line_by_line_df))
