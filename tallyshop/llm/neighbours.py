"""Approximate nearest neighbours by inner product, using an IVF index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid. Lists are packed into shards
of bounded size, so a large list spans several. Queries are routed in bounded blocks to the shards
of the lists they probe. The number of lists to probe is calibrated against brute-force search.

Inputs need ``vec_id`` and ``embedding`` columns; others are ignored. A row is excluded if its id is
null, or if its vector is null, zero, or has a null or non-finite component. Shorter vectors are
zero-padded. Rows that share an id are deduplicated to the one whose vector sorts first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.kernels.dimension_scan import (
    TopKScan,
    Tests,
    VectorBatch,
    to_dense_matrix,
    normalize_vectors,
    fit_centroids,
    find_nearest_centroids,
)
from tallyshop.llm.kernels.ragged import RaggedArray, lookup_indices
from tallyshop.llm.lots import prefilter_sample_candidates
from tallyshop.llm.tasks import prepare_workers, repartition_and_group
from tallyshop.primitives.frames import top_k_per_group
from tallyshop.workspace import materialize


@dataclass(frozen=True)
class IndexConfig:
    """Size limits for the index and its tasks, and accuracy targets for search.

    Centroids are fitted on ``sample_rows`` vectors, and recall is measured on ``sample_queries``
    queries against all vectors. Both are sampled by hash. ``list_recall`` is the fraction of true
    neighbours the probed lists must contain, and ``significance`` is the level of each pruning test.
    """

    sample_rows: int = 32_768
    max_lists: int = 4096
    shard_rows: int = 16_384
    queries_per_block: int = 1024
    dimensions_per_block: int = 16
    significance: float = 0.005
    sample_queries: int = 256
    list_recall: float = 0.97
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: ``(vec_id, embedding, list, shard)`` rows and the ``shards`` of each ``list``."""

    rows: DataFrame
    layout: DataFrame
    centroids: np.ndarray
    tests: Tests
    settings: IndexConfig


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min("embedding").alias("embedding")))


def _sample_vectors(vectors: DataFrame, sample_size: int, seed: int) -> DataFrame:
    candidates = prefilter_sample_candidates(vectors, ["vec_id"], sample_size, seed)
    return candidates.orderBy("lot", "vec_id").limit(sample_size).drop("lot")


def _rank_lists(
    embeddings: pa.Array, centroids: np.ndarray, n_lists: int
) -> np.ndarray:
    return find_nearest_centroids(
        normalize_vectors(to_dense_matrix(embeddings, centroids.shape[1])),
        centroids,
        n_lists,
    )


def _nearest_lists_column(centroids: np.ndarray, n_lists: int) -> Column:
    @F.arrow_udf("array<int>")
    def find_nearest_lists(embeddings: pa.Array) -> pa.Array:
        list_ids = _rank_lists(embeddings, centroids, n_lists)
        return RaggedArray(
            list_ids.ravel(), n_lists * np.arange(len(list_ids) + 1)
        ).to_arrow()

    return find_nearest_lists("embedding")


def _build_shard_layout(assigned: DataFrame, shard_rows: int) -> DataFrame:
    """Concatenate the inverted lists and split them into shards, returning one row per list."""
    sizes = assigned.groupBy("list").count().toArrow().sort_by("list")
    counts = sizes["count"].to_numpy()
    offsets = sizes.append_column("start", pa.array(np.cumsum(counts) - counts))
    shards_expr = (
        f"sequence(start div {shard_rows}, (start + count - 1) div {shard_rows})"
    )
    return assigned.sparkSession.createDataFrame(offsets).withColumn(
        "shards", F.expr(shards_expr)
    )


def build_index(
    vectors: DataFrame, settings: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Index the n valid vectors in about sqrt(n) inverted lists, up to ``max_lists``."""
    prepare_workers(vectors.sparkSession)
    valid_vectors = _clean_vectors(vectors)
    n_vectors, dimensions = valid_vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    centroids = np.ones((1, 1), np.float32)
    if n_vectors:
        sample = _sample_vectors(
            valid_vectors, settings.sample_rows, settings.seed
        ).toArrow()["embedding"]
        n_lists = min(math.isqrt(n_vectors), settings.max_lists)
        centroids = fit_centroids(
            normalize_vectors(to_dense_matrix(sample, dimensions)), n_lists
        )
    assigned = materialize(
        valid_vectors.withColumn("list", _nearest_lists_column(centroids, 1)[0])
    )
    layout = _build_shard_layout(assigned, settings.shard_rows)
    shard_expr = (
        f"(start + pmod(xxhash64(vec_id), count)) div {settings.shard_rows} AS shard"
    )
    rows = assigned.join(F.broadcast(layout), "list").selectExpr(
        *assigned.columns, shard_expr
    )
    pruning_tests = Tests.random(
        centroids.shape[1],
        settings.dimensions_per_block,
        settings.significance,
        settings.seed,
    )
    return VectorIndex(rows, layout, centroids, pruning_tests, settings)


def _route_queries(index: VectorIndex, queries: DataFrame, probes: int) -> DataFrame:
    """Return one row per query and shard, with the ``lists`` to probe there, nearest first."""
    nearest_lists = F.posexplode(_nearest_lists_column(index.centroids, probes)).alias(
        "place", "list"
    )
    query_lists = queries.select("vec_id", nearest_lists).join(
        F.broadcast(index.layout), "list"
    )
    list_ids = F.sort_array(F.collect_list(F.struct("place", "list")))["list"].alias(
        "lists"
    )
    return (
        query_lists.withColumn("shard", F.explode("shards"))
        .groupBy("vec_id", "shard")
        .agg(list_ids)
    )


def _scan_shards(
    index: VectorIndex, queries: DataFrame, k: int, probes: int | None
) -> DataFrame:
    """Find the top ``k`` per query in its nearest lists, or by brute force if ``probes`` is None."""
    pruning_tests = index.tests

    def scan_shard(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        vector_table = vector_table.sort_by("vec_id")
        scan = TopKScan(
            VectorBatch(query_table, pruning_tests),
            VectorBatch(vector_table, pruning_tests),
            k,
        )
        if probes:
            scan.probe(
                RaggedArray.from_arrow(query_table["lists"]),
                vector_table["list"].to_numpy(),
                pruning_tests,
            )
        elif len(vector_table):
            scan.exhaustively(np.arange(len(query_table)), np.arange(len(vector_table)))
        is_hit = scan.rows >= 0
        hits = vector_table.select(["vec_id", "list"]).take(scan.rows[is_hit])
        hits = hits.append_column(
            "query_id", query_table["vec_id"].take(np.nonzero(is_hit)[0])
        )
        return hits.append_column("score", pa.array(scan.scores[is_hit]))

    routed = materialize(_route_queries(index, queries, probes or len(index.centroids)))
    block_count = F.ceil(F.count("*") / index.settings.queries_per_block).alias(
        "blocks"
    )
    blocks = materialize(routed.groupBy("shard").agg(block_count))
    query_side = routed.join(queries, "vec_id").join(blocks, "shard")
    query_side = query_side.withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "shard"), "blocks")
    )
    index_side = index.rows.join(blocks, "shard")
    index_side = index_side.withColumn(
        "block", F.explode(F.expr("sequence(0L, blocks - 1)"))
    )
    sides = query_side.drop("blocks"), index_side.drop("blocks")
    query_side, index_side = (
        repartition_and_group(side, "shard", "block") for side in sides
    )
    schema = "vec_id long, list int, query_id long, score double"
    hits = query_side.cogroup(index_side).applyInArrow(scan_shard, schema)
    top_hits = top_k_per_group(hits, ["query_id"], k, F.desc("score"), "vec_id")
    return top_hits.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score", "list"
    )


def _estimate_probe_count(index: VectorIndex, queries: DataFrame, k: int) -> int:
    """Estimate how many lists to probe to reach ``list_recall``, using a sample of the queries."""
    settings = index.settings
    sample = materialize(
        _sample_vectors(queries, settings.sample_queries, settings.seed + 1)
    )
    ground_truth = _scan_shards(index, sample, k, probes=None).toArrow()
    query_table = sample.toArrow()
    if not len(ground_truth):
        return 1
    list_ranks = _rank_lists(
        query_table["embedding"], index.centroids, len(index.centroids)
    ).argsort(1)
    query_indices = lookup_indices(
        query_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    required_probes = list_ranks[query_indices, ground_truth["list"].to_numpy()] + 1
    return int(np.quantile(required_probes, settings.list_recall, method="higher"))


def search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query as ``(query_id, rank, vec_id, score)``.

    The score is the double-precision inner product of the original vectors, with ties broken by
    smallest id. A query never matches the row with its own id. Queries with fewer than ``k`` hits
    in their probed lists fall back to brute force, so they get ``k`` rows if the index has enough.
    """
    queries = _clean_vectors(queries)
    hits = materialize(
        _scan_shards(index, queries, k, _estimate_probe_count(index, queries, k))
    )
    complete_ids = hits.where(F.col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if not incomplete_queries.isEmpty():
        complete_hits = hits.join(complete_ids, "query_id", "left_semi")
        hits = complete_hits.unionByName(
            _scan_shards(index, incomplete_queries, k, probes=None)
        )
    return hits.drop("list")


def exact_search(index: VectorIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact nearest neighbours by brute force, in the same format as ``search``."""
    return _scan_shards(index, _clean_vectors(queries), k, probes=None).drop("list")
