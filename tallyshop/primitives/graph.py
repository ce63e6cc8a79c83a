"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.primitives.skew import skew_aware_join
from tallyshop.workspace import materialize


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") != F.col("b")).distinct()


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each vertex to the vertex within two hops with the lowest hash, salted by ``step``."""

    def hash_vertex(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint, F.lit(step)).alias("lot"), F.col(endpoint).alias("id")
        )

    def min_over_neighbours(
        df: DataFrame, value_a: Column, value_b: Column
    ) -> DataFrame:
        endpoints = df.withColumn("vertex", F.explode(F.array("a", "b")))
        return endpoints.groupBy("vertex").agg(
            F.min(F.least(value_a, value_b)).alias("best")
        )

    one_hop_min = min_over_neighbours(edges, hash_vertex("a"), hash_vertex("b"))
    for endpoint in "ab":
        edges = skew_aware_join(
            edges, one_hop_min.toDF(endpoint, f"near_{endpoint}"), endpoint
        )
    two_hop_min = min_over_neighbours(edges, F.col("near_a"), F.col("near_b"))
    return two_hop_min.select("vertex", F.col("best.id").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, component)`` for each non-isolated vertex in a two-column edge list.

    Each component is identified by one of its vertices. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): vertices merge into their representatives until no edges remain. Each
    iteration removes a constant fraction of the vertices, so a path graph takes O(log n) iterations
    on shrinking tables. The neighbours of a high-degree vertex are aggregated, never collected.
    """
    edges = materialize(_simplify_edges(edges.toDF("a", "b")))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, step=len(mappings))
        )
        mappings.append(representatives)
        for endpoint in "ab":
            edges = edges.join(
                representatives.toDF(endpoint, f"leader_{endpoint}"), endpoint
            )
        edges = materialize(
            _simplify_edges(edges.select("leader_a", "leader_b").toDF("a", "b"))
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = joined.select(
            "vertex", F.coalesce("final", "component").alias("component")
        )
    return components
