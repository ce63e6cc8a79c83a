"""Test applying kernels to text columns and prefiltering sample candidates."""

from pyspark.sql import functions as F

from tallyshop.llm.lots import lot, prefilter_sample_candidates
from tallyshop.llm.tasks import with_text_columns
from tallyshop.primitives.frames import top_k_per_group
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples


def with_echo_column(docs):
    return with_text_columns(
        docs, lambda texts: {"echo": texts.to_pylist()}, "echo string"
    )


def test_preserves_special_column_names_and_replaces_invalid_utf8(spark):
    # The input is deliberately invalid UTF-8.
    docs = spark.sql("SELECT string(X'61FF') AS text, 1 AS `a.b`, 2 AS ECHO")
    assert_rows_equal(
        with_echo_column(docs).drop("text"), [(1, "a\N{REPLACEMENT CHARACTER}")]
    )


def test_filter_does_not_reevaluate_udf(spark):
    docs = spark.range(5).selectExpr("string(id) AS text")
    assert (
        get_executed_plan(with_echo_column(docs).where("echo > '2'")).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_prefilter_prunes_rows_and_keeps_lowest_sampling_keys_per_group(spark):
    df = spark.range(50_000).withColumn("is_rare", F.col("id") < 7)
    candidates_df = prefilter_sample_candidates(df, ["id"], 20, seed=3, by=["is_rare"])
    expected_df = top_k_per_group(df, ["is_rare"], 20, lot(["id"], seed=3)).select("id")
    assert_rows_equal(
        top_k_per_group(candidates_df, ["is_rare"], 20, "lot").select("id"),
        collect_tuples(expected_df),
    )
    assert candidates_df.count() < 150
