"""Test the built-in jobs and the pipeline on sample data, synthetic cases and empty tables."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyshop.llm import __main__ as command_line
from tallyshop.llm import jobs, jobs_sql
from tallyshop.llm.corpus import read_table
from tallyshop.workspace import run_concurrently, materialize
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, collect_dicts, collect_tuples

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}


def write_corpus(corpus_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_jobs_and_pipeline_return_no_rows_for_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    job_fns = [*command_line.COMMANDS.values(), corpus_pipeline.run]
    assert not any(
        run_concurrently(
            spark, lambda job: collect_dicts(job(spark, corpus_dir)), job_fns
        ).values()
    )


def test_document_jobs_return_one_row_per_edge_case_row(spark, tmp_path):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 40) for _ in range(20))]
    column_values = {"doc_id": [None, -(2**63), 2**63 - 1, *range(9)], "text": texts}
    column_values |= {"lang": [None, "", "aa"], "source": [None, "", "a"]}
    rows = [
        {name: rng.choice(values) for name, values in column_values.items()}
        for _ in range(80)
    ] * 2
    label_rows = zip(column_values["doc_id"], [None, 0, 1] * 4, [None, 0, 0, 1] * 3)
    labels = [
        dict(zip(SCHEMAS["labels"].names, label_row)) for label_row in label_rows
    ] * 2
    corpus_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    job_fns = [
        job
        for job in command_line.COMMANDS.values()
        if job is not jobs.nearest_neighbours
    ]
    results = run_concurrently(
        spark, lambda job: collect_dicts(job(spark, corpus_dir)), job_fns
    )
    expected_counts = Counter(row["doc_id"] for row in rows)
    for job, result in results.items():
        assert Counter(row["doc_id"] for row in result) == expected_counts, job.__name__


def test_source_mix_samples_duplicate_and_null_ids_at_their_source_rate(
    spark, tmp_path
):
    small_source = [
        {"doc_id": doc_id, "text": "one", "source": "a"} for doc_id in (1, 1, None)
    ]
    large_source = [
        {"doc_id": doc_id, "text": "word " * 30, "source": "b"} for doc_id in range(20)
    ]
    mixed_df = jobs.source_mix(
        spark, write_corpus(tmp_path, documents=small_source + large_source)
    )
    assert_rows_equal(
        mixed_df.where("size = 1").select("doc_id", "taken"),
        [(1, 3), (1, 3), (None, 3)],
    )
    assert set(collect_tuples(mixed_df.where("size = 30").select("taken"))) <= {
        (0,),
        (30,),
    }


def test_near_duplicates_match_reference_sql(spark, small_shop):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{small_shop}/documents.parquet'")
        expected = conn.sql(jobs_sql.NEAR_DUPLICATE_CLASSES).fetchall()
    assert_rows_equal(jobs.near_duplicate_classes(spark, small_shop), expected)


def test_language_predictions_are_accurate_on_held_out_documents(spark, medium_shop):
    predictions_df = jobs.language_predictions(spark, medium_shop).where("held_out")
    joined_df = predictions_df.join(
        read_table(spark, medium_shop, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98


def test_source_mix_approximates_target_sizes(spark, large_shop):
    mixed_df = jobs.source_mix(spark, large_shop)
    source_stats_df = mixed_df.groupBy("source_size", "target").agg(
        F.sum("taken"), F.max("copies")
    )
    sizes, targets, sampled_sizes, copies = zip(*collect_tuples(source_stats_df))
    assert sum(targets) == pytest.approx(sum(sizes)) and max(copies) <= 3
    assert sampled_sizes == pytest.approx(targets, rel=0.25)


def test_cli_runs_job(spark, small_shop, capsys):
    command_line.main(["license_findings", small_shop, "--show", "200"])
    assert "MIT" in capsys.readouterr().out


def test_each_pipeline_stage_drops_only_expected_rows(spark, tmp_path):
    rng, sources = random.Random(1), (None, "a", "b")
    rows = [
        {
            "doc_id": n,
            "text": generate_text(rng, 80, lang),
            "lang": lang,
            "source": sources[n % 3],
        }
        for n, lang in enumerate(rng.choices(list(SYLLABLES), k=300))
    ]
    toxic_ids = range(0, 300, 10)
    non_alpha_texts = {1: None, 2: "", 3: "12 34"}
    duplicate_of = {201: 4, 202: 4}
    for doc_id in toxic_ids:
        # "zorg" is a synthetic insult used only for testing.
        rows[doc_id]["text"] += " zorg"
    for doc_id, text in non_alpha_texts.items():
        rows[doc_id]["text"] = text
    for num_edits, (doc_id, original_id) in enumerate(duplicate_of.items()):
        rows[doc_id] = rows[original_id] | {"doc_id": doc_id}
        rows[doc_id]["text"] = replace_random_words(
            rng, rows[doc_id]["text"], num_edits
        )
    labels = [
        {"doc_id": n, "quality": 1, "toxic": int(n in toxic_ids)} for n in range(200)
    ]
    corpus_dir = write_corpus(tmp_path, documents=[*rows, rows[5]], labels=labels)

    conflicting_cols = dict.fromkeys(
        ["rejected", "lang_score", "kept", "rate", "row"], F.lit("own")
    )
    docs = read_table(spark, corpus_dir, "documents").withColumns(conflicting_cols)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs.append(collect_dicts(docs))
    ids = [
        {row["doc_id"] for row in stage_rows} for stage_rows in [rows, *stage_outputs]
    ]
    assert [a - b for a, b in zip(ids[:3], ids[1:])] == [
        set(toxic_ids),
        set(non_alpha_texts),
        set(duplicate_of),
    ]
    assert all(
        row == rows[row["doc_id"]] | dict.fromkeys(conflicting_cols, "own")
        for row in stage_outputs[3]
    )
    assert len(stage_outputs[2]) == len(ids[3]) and len(ids[4]) < len(
        stage_outputs[3]
    ) == len(stage_outputs[4])
    assert all(row["round_trip"] and row["token_ids"] for row in stage_outputs[4])
