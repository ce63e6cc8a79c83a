"""Find connected components of similar documents without enumerating all similar pairs.

1. Deduplicate documents with identical sets, keeping one representative.
2. Index each representative by its rarest keys, using enough that any similar document shares a
   posting list with it (prefix filtering). Common passages sort last and fall outside the prefix.
3. Compare documents within blocks that share a pivot, the most central document in any of their
   posting lists. This merges most of a near-duplicate cluster, regardless of its size.
4. Prune documents whose full set overlaps too little with other components, and posting lists
   contained in one component. In the remaining lists, compare each document outside the largest
   component with all others, block by block, so no cross-component edge is missed.

Each task processes a tile of at most two blocks and returns only the edges needed to merge their
components.
"""

from __future__ import annotations

import functools
from abc import ABC, abstractmethod
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.kernels.ragged import RaggedArray
from tallyshop.llm.kernels.words import mix64
from tallyshop.llm.tasks import (
    discarding_shuffles,
    repartition_and_group,
    with_text_columns,
)
from tallyshop.primitives.graph import connected_components
from tallyshop.primitives.skew import skew_aware_join, with_group_aggregates
from tallyshop.workspace import materialize

# Approximate number of hashes per block. A document's weight is its set size plus a fixed
# overhead, which also bounds the number of documents in a block.
BLOCK_WEIGHT = 1 << 19
WEIGHT_PER_DOCUMENT = 512

_DIGEST = ["digest_high", "digest_low"]


class Matcher(Protocol):
    """Compares the sets within one task, identified by row index."""

    def candidates(self, row: int) -> np.ndarray:
        """Return the earlier rows that may be similar to ``row``, most likely first."""

    def confirm(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return the candidate rows that are similar to ``row``."""


class SetSimilarity(ABC):
    """Converts texts to sets and matches those with Jaccard similarity of at least ``percent``."""

    percent: int

    @abstractmethod
    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the set of hashes for each text. Empty sets never match."""

    @abstractmethod
    def shared_keys(self, size: Column) -> Column:
        """Return the minimum number of keys a set of this size shares with a similar set."""

    @abstractmethod
    def matcher(self, sets: RaggedArray) -> Matcher:
        """Create a matcher for the sets in one task."""

    def keys(self, sets: RaggedArray) -> RaggedArray:
        """Return the keys under which each set may be indexed."""
        return sets

    def lists(self, prefix: Column, size: Column) -> Column:
        """Return the posting lists for a set of this size, given its rarest keys."""
        return prefix


def _compute_set_digests(similarity: SetSimilarity, texts: pa.Array) -> dict:
    sets = similarity.sets(texts)
    return {
        "size": sets.sizes,
        "digest_high": sets.sums(np.uint64).view(np.int64),
        "digest_low": sets.holding(mix64(sets.values)).sums(np.uint64).view(np.int64),
        "keys": similarity.keys(sets).to_arrow(),
    }


def _summarise_documents(texts: DataFrame, similarity: SetSimilarity) -> DataFrame:
    schema = "size long, digest_high long, digest_low long, keys array<long>"
    return with_text_columns(
        texts, functools.partial(_compute_set_digests, similarity), schema
    ).drop("text")


def _sets(texts: DataFrame, members: DataFrame, similarity: SetSimilarity) -> DataFrame:
    """Compute the full ``set`` for members only, as all sets would take more space than the texts.

    Rows are deduplicated first, since duplicates would all land in the same block.
    """

    def compute_sets(batch: pa.Array) -> dict:
        return {"set": similarity.sets(batch).to_arrow()}

    member_texts = texts.join(
        members.select("doc_id").hint("shuffle_hash"), "doc_id"
    ).distinct()
    return with_text_columns(member_texts, compute_sets, "set array<long>").drop("text")


def _select_representatives(summaries: DataFrame) -> DataFrame:
    valid_docs = summaries.where("size > 0 AND doc_id IS NOT NULL")
    first_doc = F.min_by(F.struct("doc_id", "size", "keys"), "doc_id")
    return (
        valid_docs.groupBy(_DIGEST)
        .agg(first_doc.alias("first"))
        .select(*_DIGEST, "first.*")
    )


def _build_prefixes(representatives: DataFrame, similarity: SetSimilarity) -> DataFrame:
    """Compute ``lists`` and ``centrality`` for documents that share enough keys with others."""
    postings = representatives.select("doc_id", "size", F.explode("keys").alias("key"))
    frequencies = postings.groupBy("key").count().where("count > 1")
    shared_keys = skew_aware_join(postings, frequencies, "key").groupBy(
        "doc_id", "size"
    )
    shared_keys = shared_keys.agg(
        F.sort_array(F.collect_list(F.struct("count", "key")))["key"].alias(
            "rarest_first"
        ),
        F.sum("count").alias("centrality"),
    )
    prefix_len = (
        F.size("rarest_first") - similarity.shared_keys(F.col("size")) + 1
    ).cast("int")
    lists = similarity.lists(F.slice("rarest_first", 1, prefix_len), F.col("size"))
    return shared_keys.where(prefix_len > 0).select(
        "doc_id", "size", "centrality", lists.alias("lists")
    )


def _members(prefixes: DataFrame) -> DataFrame:
    """Return documents that share a posting list, with their shared ``lists`` and ``pivot``."""
    postings = prefixes.withColumn("list", F.explode("lists")).drop("lists")
    most_central = F.max(F.struct("centrality", "doc_id")).alias("pivot")
    pivots = postings.groupBy("list").agg(most_central, F.count("*").alias("length"))
    shared_postings = skew_aware_join(
        postings, pivots.where("length > 1").drop("length"), "list"
    )
    return shared_postings.groupBy("doc_id").agg(
        (F.max("size") + WEIGHT_PER_DOCUMENT).alias("weight"),
        F.max("pivot")["doc_id"].alias("pivot"),
        F.collect_list("list").alias("lists"),
    )


def _with_block(members: DataFrame, group_key: Column) -> DataFrame:
    """Hash-partition each group into blocks of roughly ``BLOCK_WEIGHT`` or less."""
    grouped = members.withColumn("group", group_key)
    with_weights = with_group_aggregates(
        grouped, ["group"], group_weight=F.sum("weight")
    )
    bucket = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("group_weight") / BLOCK_WEIGHT))
    return with_weights.select(
        *members.columns, F.xxhash64("group", bucket).alias("block")
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block of documents sharing a pivot, including the pivot in each tile."""
    blocks = _with_block(members.select("doc_id", "weight", "pivot"), F.col("pivot"))
    block_docs = blocks.select(
        "block", "pivot", F.explode(F.array("doc_id", "pivot")).alias("doc_id")
    )
    tile_exprs = [
        "block AS tile",
        "doc_id",
        "doc_id AS component",
        "doc_id != pivot AS probes",
    ]
    return block_docs.selectExpr(*tile_exprs).distinct()


def _filter_cross_class_candidates(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Keep members with at least ``percent`` of their set present in other components.

    This is a necessary condition for a cross-component edge.
    """
    member_sets = sets.join(
        members.select("doc_id", "component").hint("shuffle_hash"), "doc_id"
    )
    entries = member_sets.selectExpr(
        "doc_id", "component", "size(set) AS size", "explode(set) AS hash"
    )
    is_shared = (F.min("component") != F.max("component")).alias("crosses")
    shared_entries = skew_aware_join(
        entries, entries.groupBy("hash").agg(is_shared).where("crosses"), "hash"
    )
    candidates = (
        shared_entries.groupBy("doc_id", "size")
        .count()
        .where(f"100 * count >= {percent}L * size")
    )
    return members.join(candidates, "doc_id", "left_semi")


def _assign_cross_class_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per block pair where documents of different components share a posting list."""
    with_weights = with_group_aggregates(
        members, ["component"], class_weight=F.sum("weight")
    )
    # Give large components dedicated blocks, so the few documents near them span few blocks.
    large_component = F.when(F.col("class_weight") > BLOCK_WEIGHT, F.col("component"))
    group_key = F.xxhash64(
        F.coalesce(large_component, "pivot"), large_component.isNull()
    )
    blocks = materialize(_with_block(with_weights, group_key))
    sort_key = F.struct("class_weight", "component").alias("standing")
    postings = blocks.select(
        "doc_id", "component", "block", sort_key, F.explode("lists")
    )
    postings = postings.withColumnRenamed("col", "list")
    bounds = F.max("standing").alias("largest"), F.min("standing").alias("smallest")
    mixed_lists = postings.groupBy("list").agg(*bounds).where("largest != smallest")
    candidates = skew_aware_join(postings, mixed_lists, "list")
    candidates = materialize(
        candidates.selectExpr(
            "list", "doc_id", "component", "block", "standing != largest AS stray"
        )
    )

    def join_blocks(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        target_blocks = target_df.select(
            "list", F.col("block").alias("host")
        ).distinct()
        return skew_aware_join(source_df, target_blocks, "list")

    smaller_df = candidates.where("stray")
    largest_df = candidates.where("NOT stray")
    tile = F.xxhash64(F.least("block", "host"), F.greatest("block", "host")).alias(
        "tile"
    )
    assignments = join_blocks(smaller_df, candidates).unionByName(
        join_blocks(largest_df, smaller_df)
    )
    return assignments.groupBy(tile, "doc_id", "component").agg(
        F.max("stray").alias("probes")
    )


def _find_spanning_edges(similarity: SetSimilarity, tile: pa.Table) -> pa.Table:
    """Match probe rows against earlier rows in other components and return the merging edges."""
    tile = tile.sort_by([("probes", "ascending"), ("doc_id", "ascending")])
    matcher = similarity.matcher(RaggedArray.from_arrow(tile["set"], np.uint64))
    initial_labels = np.asarray(tile["component"])
    labels = initial_labels.copy()
    for row in np.flatnonzero(np.asarray(tile["probes"])):
        candidates = matcher.candidates(row)
        batch_size = 1
        while len(candidates := candidates[labels[candidates] != labels[row]]):
            for match in matcher.confirm(row, candidates[:batch_size]):
                labels[labels == labels[row]] = labels[match]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
    return pa.table({"a": initial_labels, "b": labels}).filter(initial_labels != labels)


def _merge_components(
    members: DataFrame,
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SetSimilarity,
) -> DataFrame:
    """Return ``members`` with ``component`` updated from the edges found in the tiles."""
    tiles = repartition_and_group(
        sets.join(assignments.hint("shuffle_hash"), "doc_id"), "tile"
    )
    edges = tiles.applyInArrow(
        lambda tile: _find_spanning_edges(similarity, tile), "a long, b long"
    )
    component_map = connected_components(edges).toDF("component", "merged")
    joined = members.join(component_map, "component", "left")
    component = F.coalesce("merged", "component")
    return materialize(joined.withColumn("component", component).drop("merged"))


def find_similarity_components(docs: DataFrame, similarity: SetSimilarity) -> DataFrame:
    """Return one ``(doc_id, size, component_id)`` row for each row of ``docs``.

    ``size`` is the size of the text's set, and ``component_id`` is the smallest id in its connected
    component. A row with an empty set or a null id has no edges and uses its own id as
    ``component_id``. Rows that share an id are treated as one document: if their texts differ, the
    edges of one may apply to the other.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with discarding_shuffles(docs.sparkSession):
        summaries = materialize(_summarise_documents(texts, similarity))
        representatives = materialize(_select_representatives(summaries))
        members = materialize(
            _members(materialize(_build_prefixes(representatives, similarity)))
        )
        sets = materialize(_sets(texts, members, similarity))
        members = members.withColumn("component", F.col("doc_id"))
        members = _merge_components(
            members, _assign_pivot_tiles(members), sets, similarity
        )
        candidates = materialize(
            _filter_cross_class_candidates(members, sets, similarity.percent)
        )
        if not candidates.isEmpty():
            members = _merge_components(
                members, _assign_cross_class_tiles(candidates), sets, similarity
            )

    components = members.select("doc_id", "component")
    with_min_id = with_group_aggregates(
        components, ["component"], smallest=F.min("doc_id")
    )
    by_digest = representatives.join(with_min_id, "doc_id", "left")
    by_digest = by_digest.select(
        *_DIGEST, F.coalesce("smallest", "doc_id").alias("smallest")
    )
    joined = summaries.join(by_digest, _DIGEST, "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    return joined.select("doc_id", "size", component_id.alias("component_id"))
