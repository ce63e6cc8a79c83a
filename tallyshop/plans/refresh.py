"""Resumable four-stage pipeline from raw tables to dashboard KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshop.functions.numbers import as_double
from tallyshop.operators import cleaning, marts
from tallyshop.plans.audits import raw_data_audit
from tallyshop.plans.modelling import EXPORTED_TABLES, star_schema_build
from tallyshop.plans.saved_views import saved_view_kpis
from tallyshop.primitives.frames import union_with_label, alias_columns
from tallyshop.schemas import SALES_SCHEMA
from tallyshop.sources.csv_files import read_export
from tallyshop.sources.mart_files import export_marts, read_marts
from tallyshop.sources.tables import store_table, table_path
from tallyshop.sources.versioned import CommitLog
from tallyshop.workspace import resolve_output_folder


def _publish_marts(spark: SparkSession, data_dir: str, folder: str) -> None:
    sales_view = read_export(spark, f"{folder}/sales_view", SALES_SCHEMA)
    sales = cleaning.add_order_month(cleaning.fill_missing(sales_view))
    export_marts(spark, marts.all_marts(sales), f"{folder}/marts")


def _publish_kpis(spark: SparkSession, data_dir: str, folder: str) -> None:
    store_table(
        saved_view_kpis(spark, data_dir, marts_dir=f"{folder}/marts"), folder, "kpis"
    )


STAGES = (raw_data_audit, star_schema_build, _publish_marts, _publish_kpis)


class RefreshPipeline:
    """Runs ``STAGES`` on the tables in ``data_dir`` and writes the outputs to ``folder``.

    A stage is committed only after all its outputs are written, so an interrupted stage is rerun.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self._log = CommitLog(spark, f"{folder}/_stages")

    def finished_stages(self) -> int:
        """Return the number of stages the latest run completed, or 0 if its input differs."""
        record = self._log.last_record()
        return record["finished"] if record.get("input") == self.data_dir else 0

    def _record(self, finished: int) -> None:
        self._log.append({"input": self.data_dir, "finished": finished})

    def run(self, stop_after: int = len(STAGES)) -> None:
        """Resume an incomplete run, skipping its completed stages, or start a new run."""
        if self.finished_stages() in (0, len(STAGES)):
            self._record(0)
        for index in range(self.finished_stages(), stop_after):
            STAGES[index](self.spark, self.data_dir, self.folder)
            self._record(index + 1)

    def outputs(self) -> list[dict[str, DataFrame]]:
        """Read back the outputs of each stage of a completed run."""
        spark, folder = self.spark, self.folder
        exports = EXPORTED_TABLES.items()
        return [
            {"audit": spark.read.parquet(table_path(folder, "audit"))},
            {
                name: read_export(spark, f"{folder}/{name}", schema)
                for name, schema in exports
            },
            read_marts(spark, f"{folder}/marts"),
            {"kpis": spark.read.parquet(table_path(folder, "kpis"))},
        ]

    def receipt(self) -> DataFrame:
        """Return a run summary with each output's stage number, row count and total revenue."""

        def summarise_output(df: DataFrame, stage: int) -> DataFrame:
            df = df.withColumnRenamed("total_revenue", "revenue")
            revenue = as_double(
                F.sum("revenue") if "revenue" in df.columns else F.lit(None)
            )
            agg_exprs = alias_columns(
                stage_no=F.lit(stage), row_count=F.count("*"), revenue=revenue
            )
            return df.agg(*agg_exprs)

        summaries = {
            name: summarise_output(df, stage)
            for stage, outputs in enumerate(self.outputs(), start=1)
            for name, df in outputs.items()
        }
        return union_with_label(summaries, "output_name")


def end_to_end_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the audit, modelling, mart and KPI stages and return a summary of their outputs.

    If the previous run in ``output_dir`` was interrupted, its completed stages are skipped.
    """
    pipeline = RefreshPipeline(
        spark, data_dir, resolve_output_folder(spark, output_dir, "refresh")
    )
    pipeline.run()
    return pipeline.receipt()


def restart_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Interrupt and resume a refresh to verify recovery on a new file system."""
    folder = resolve_output_folder(spark, output_dir, "refresh")
    RefreshPipeline(spark, data_dir, folder).run(stop_after)
    return end_to_end_refresh(spark, data_dir, folder)
