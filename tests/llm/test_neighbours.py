"""Test nearest-neighbour search against a brute-force NumPy reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyshop.llm.kernels import dimension_scan
from tallyshop.llm.neighbours import IndexConfig, build_index, exact_search, search
from tests.support import assert_rows_equal, collect_tuples

SMALL_TASK_SETTINGS = IndexConfig(
    sample_rows=500, shard_rows=300, queries_per_block=40, sample_queries=60
)


def make_embedding_table(vectors: np.ndarray) -> pa.Table:
    return pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors.astype(np.float32))}
    )


def brute_force_neighbours(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    embeddings = vectors.astype(np.float32).astype(float)
    rows = []
    for query_id in query_ids:
        scores = (embeddings * embeddings[query_id]).cumsum(1)[:, -1]
        top_k_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ][:k]
        rows += [
            (query_id, rank, n, scores[n].item()) for rank, n in enumerate(top_k_ids, 1)
        ]
    return rows


@pytest.mark.parametrize(
    "kind", ["no structure", "clusters of uneven lengths and a hot vector"]
)
def test_recall_is_at_least_90_percent_and_scores_are_exact(wide_spark, kind):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2000, 50))
    if kind != "no structure":
        vectors += 2 * rng.normal(size=(20, 50))[rng.integers(20, size=2000)]
        vectors *= rng.lognormal(0, 0.5, (2000, 1))
        vectors[::3] = 2 * vectors[0]
    embeddings_df = wide_spark.createDataFrame(make_embedding_table(vectors))
    index = build_index(embeddings_df, SMALL_TASK_SETTINGS)
    queries_df = embeddings_df.where("vec_id % 20 = 0")
    assert (
        max(size for _, size in collect_tuples(index.rows.groupBy("shard").count()))
        < 400
    )
    expected = brute_force_neighbours(vectors, range(0, 2000, 20), 10)
    assert_rows_equal(exact_search(index, queries_df, 10), expected)
    actual = {
        (query_id, *hit)
        for query_id, _, *hit in collect_tuples(search(index, queries_df, 10))
    }
    assert len(actual) == len(expected)
    assert len(
        actual & {(query_id, *hit) for query_id, _, *hit in expected}
    ) >= 0.9 * len(expected)


def test_adaptive_scan_prunes_most_candidates_early():
    vectors = np.random.default_rng(2).normal(size=(5000, 128))
    pruning_tests = dimension_scan.Tests.random(128, 16, 0.005, seed=0)
    batches = (
        dimension_scan.VectorBatch(make_embedding_table(rows), pruning_tests)
        for rows in (vectors[:20], vectors)
    )
    scan = dimension_scan.TopKScan(*batches, 5)
    scan.adaptively(np.arange(20), np.arange(5000), pruning_tests)
    assert scan.blocks_read < 0.7 * 20 * 5000 * 8
    assert (
        sum(
            n in scan.rows[query_id]
            for query_id, _, n, _ in brute_force_neighbours(vectors, range(20), 5)
        )
        >= 97
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 1.0]),
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    embeddings_df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    embeddings_df = embeddings_df.selectExpr("*", "'own' AS list", "'own' AS score")
    result_df = search(
        build_index(embeddings_df),
        embeddings_df.where("vec_id = 0 OR vec_id >= 10"),
        20,
    )
    assert_rows_equal(result_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])
