"""Top-k inner product search that prunes candidates after a few dimensions (Gao and Long, 2023).

For unit vectors, the inner product is ``1 - distance**2 / 2``. A candidate can therefore beat a
query's k-th best score only if their unit vectors lie within a radius determined by their norms.
After a random rotation, the fraction of a squared distance in the first ``d`` of ``D`` dimensions
follows Beta(d / 2, (D - d) / 2). This gives a hypothesis test after each block of dimensions: a
pair is pruned if its partial distance is implausibly large for a pair within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from tallyshop.llm.kernels.ragged import RaggedArray

CANDIDATE_BATCH_SIZE = 256
# Limit on the number of pairs times dimensions compared in one batch.
MAX_BATCH_CELLS = 1 << 22
# Tolerance for float32 rounding error, so that ties are never pruned.
RADIUS_SLACK = 1e-4
_QUANTILE_DRAWS = 100_000


def _split_batches(rows: np.ndarray, batch_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def to_dense_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to float64 matrix rows, truncated or zero-padded to ``dimensions``."""
    rows = RaggedArray.from_arrow(embeddings)
    matrix = np.zeros((len(rows), rows.sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < rows.sizes[:, None]] = rows.values
    return matrix[:, :dimensions]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.hypot.reduce(vectors, axis=1, initial=0), np.finfo(float).tiny)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length and cast them to float32."""
    return (vectors / _lengths(vectors)[:, None]).astype(np.float32)


def find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, num_nearest: int
) -> np.ndarray:
    """Return the indices of each unit vector's ``num_nearest`` closest centroids, nearest first."""
    nearest = np.empty((len(unit_vectors), num_nearest), np.int32)
    for rows in _split_batches(
        np.arange(len(unit_vectors)), MAX_BATCH_CELLS // len(centroids)
    ):
        neg_scores = -(unit_vectors[rows] @ centroids.T)
        ranked = (
            neg_scores.argmin(1)[:, None]
            if num_nearest == 1
            else neg_scores.argsort(1, kind="stable")
        )
        nearest[rows] = ranked[:, :num_nearest]
    return nearest


def fit_centroids(
    unit_vectors: np.ndarray, max_centroids: int, iterations: int = 10
) -> np.ndarray:
    """Fit up to ``max_centroids`` centroids by spherical k-means. Expects randomly ordered input."""
    _, first_indices = np.unique(unit_vectors, axis=0, return_index=True)
    centroids = unit_vectors[np.sort(first_indices)[:max_centroids]]
    for _ in range(iterations):
        sums = centroids.astype(float)
        np.add.at(
            sums, find_nearest_centroids(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = normalize_vectors(sums)
    return centroids


@dataclass(frozen=True)
class Tests:
    """Pruning tests: a rotation, block boundaries and per-block squared-distance fraction limits."""

    rotation: np.ndarray
    borders: list[int]
    shares: list[float]

    @classmethod
    def random(
        cls, dimensions: int, block_size: int, significance: float, seed: int
    ) -> Tests:
        """Build tests that each prune a pair exactly on the radius with probability ``significance``."""
        rng = np.random.default_rng(seed)
        rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        boundaries = list(range(block_size, dimensions, block_size))
        draws = (
            rng.beta(end / 2, (dimensions - end) / 2, _QUANTILE_DRAWS)
            for end in boundaries
        )
        thresholds = [float(np.quantile(sample, 1 - significance)) for sample in draws]
        return cls(rotation.astype(np.float32), boundaries, [*thresholds, 1.0])


class VectorBatch:
    """A batch of ``(vec_id, embedding)`` rows, with their rotated unit vectors in column blocks."""

    def __init__(self, table: pa.Table, tests: Tests):
        self.ids = table["vec_id"].to_numpy()
        self.original = to_dense_matrix(table["embedding"], len(tests.rotation))
        self.lengths = _lengths(self.original)
        rotated = normalize_vectors(self.original) @ tests.rotation
        self.blocks = [block.copy() for block in np.hsplit(rotated, tests.borders)]


class TopKScan:
    """Tracks the running top ``k`` candidates for each query, excluding self-matches."""

    def __init__(self, queries: VectorBatch, candidates: VectorBatch, k: int):
        self._queries, self._members = queries, candidates
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.rows = np.full((len(queries.ids), k), -1)
        self.blocks_read = 0

    def _steps(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        cells_per_query = (
            min(len(candidate_rows), CANDIDATE_BATCH_SIZE)
            * self._members.original.shape[1]
        )
        query_batches = _split_batches(
            query_rows, MAX_BATCH_CELLS // cells_per_query + 1
        )
        return product(
            query_batches, _split_batches(candidate_rows, CANDIDATE_BATCH_SIZE)
        )

    def _offer(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        """Score pairs on the original vectors in a fixed summation order, and update the top k."""
        not_self = self._queries.ids[queries] != self._members.ids[candidates]
        queries = queries[not_self]
        candidates = candidates[not_self]
        k = self.rows.shape[1]
        scores = (
            self._queries.original[queries] * self._members.original[candidates]
        ).cumsum(1)[:, -1]
        unique_queries = np.unique(queries)
        queries = np.append(queries, unique_queries.repeat(k))
        candidates = np.append(candidates, self.rows[unique_queries])
        scores = np.append(scores, self.scores[unique_queries])
        order = np.lexsort((self._members.ids[candidates], -scores, queries))
        top_k = order[
            np.searchsorted(queries[order], unique_queries)[:, None] + np.arange(k)
        ]
        self.rows[unique_queries], self.scores[unique_queries] = (
            candidates[top_k],
            scores[top_k],
        )

    def _radii(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> np.ndarray:
        """Return the maximum squared unit-vector distance at which each pair reaches the k-th score."""
        min_scores = self.scores[query_rows, -1] / self._queries.lengths[query_rows]
        return (
            2
            + RADIUS_SLACK
            - np.outer(min_scores, 2 / self._members.lengths[candidate_rows])
        )

    def exhaustively(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> None:
        """Compare the queries with the candidates across all dimensions."""
        query_vectors = np.hstack(self._queries.blocks)
        candidate_vectors = np.hstack(self._members.blocks)
        for queries, candidates in self._steps(query_rows, candidate_rows):
            distances = 2 - 2 * query_vectors[queries] @ candidate_vectors[candidates].T
            left, right = np.nonzero(distances <= self._radii(queries, candidates))
            self._offer(queries[left], candidates[right])

    def adaptively(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray, tests: Tests
    ) -> None:
        """Compare the queries with the candidates block by block, pruning pairs that fail a test."""
        for queries, candidates in self._steps(query_rows, candidate_rows):
            blocks = zip(self._queries.blocks, self._members.blocks, tests.shares)
            # Every pair needs the first block, so use a single matrix multiplication.
            query_block, candidate_block, threshold = next(blocks)
            query_block = query_block[queries]
            candidate_block = candidate_block[candidates]
            partial_dist = (
                np.add.outer((query_block**2).sum(1), (candidate_block**2).sum(1))
                - 2 * query_block @ candidate_block.T
            )
            radius = self._radii(queries, candidates)
            active = partial_dist <= threshold * radius
            left, right = np.nonzero(active)
            pairs = [
                queries[left],
                candidates[right],
                partial_dist[active],
                radius[active],
            ]
            self.blocks_read += active.size
            for query_block, candidate_block, threshold in blocks:
                query_idx, candidate_idx, partial_dist, radius = pairs
                diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
                    candidate_idx, axis=0
                )
                partial_dist += np.einsum("ij,ij->i", diffs, diffs)
                active = np.flatnonzero(partial_dist <= threshold * radius)
                pairs = [column[active] for column in pairs]
                self.blocks_read += len(query_idx)
            self._offer(*pairs[:2])

    def probe(
        self, probe_lists: RaggedArray, candidate_lists: np.ndarray, tests: Tests
    ) -> None:
        """Scan each query's inverted lists, nearest first to set a tight radius for the rest."""
        local_probes = probe_lists.where(np.isin(probe_lists.values, candidate_lists))
        is_nearest = (
            np.arange(len(local_probes.values))
            == local_probes.offsets[local_probes.owners]
        )
        for probes in (local_probes.where(is_nearest), local_probes.where(~is_nearest)):
            for list_id in np.unique(probes.values):
                candidate_rows = np.flatnonzero(candidate_lists == list_id)
                self.adaptively(
                    probes.owners[probes.values == list_id], candidate_rows, tests
                )
