"""Exact nearest-neighbour distances from geographic points to a set of sites.

3D space is recursively subdivided into cubes, avoiding special cases at the poles and antimeridian.
Each non-empty cube inherits its parent's candidate sites and prunes those that are farther than
another candidate throughout the bounding box of its points (Kanungo et al., 2002). The points are
then joined to the remaining candidates once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshop.functions.geo import great_circle_km
from tallyshop.primitives.skew import skew_aware_join, with_group_aggregates
from tallyshop.workspace import materialize

# Cubes are subdivided along each axis until none has more than MAX_LEAF_SITES candidates.
SPLITS_PER_AXIS = 4
MAX_LEAF_SITES = 16
# At this depth a cube is a few metres wide, so the remaining candidates are nearly equidistant.
MAX_DEPTH = 11

_AXES = "xyz"
_ROUNDING_TOLERANCE = 1e-14


def _unit_vector(location_col: str) -> Column:
    lat = F.radians(F.col(location_col)["latitude"])
    lon = F.radians(F.col(location_col)["longitude"])
    coords = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return F.struct(*(coord.alias(name) for name, coord in zip(_AXES, coords)))


def _cube(depth: int) -> Column:
    """Return the index of the cube containing ``_point``. At depth 0, one cube covers the globe."""
    return F.struct(
        *(
            F.floor((F.col("_point")[a] + 1) * SPLITS_PER_AXIS**depth / 4).alias(a)
            for a in _AXES
        )
    )


def _prune_candidates(
    points: DataFrame, candidates: DataFrame, depth: int
) -> DataFrame:
    """Return the ``(_cube, site, vector)`` candidates at ``depth`` by pruning the parent level."""
    bounds = [
        F.struct(*(agg_fn(F.col("_point")[axis]).alias(axis) for axis in _AXES)).alias(
            name
        )
        for name, agg_fn in (("low", F.min), ("high", F.max))
    ]
    child_cubes = points.groupBy(
        _cube(depth - 1).alias("_cube"), _cube(depth).alias("part")
    )
    inherited = materialize(child_cubes.agg(*bounds).join(candidates, "_cube"))
    low = F.col("low")
    high = F.col("high")
    vector = F.col("vector")
    # On the unit sphere, the nearer of two sites has the greater dot product with a point.
    central = F.max_by(
        vector, sum((low[axis] + high[axis]) * vector[axis] for axis in _AXES)
    )
    deltas = {axis: vector[axis] - F.col("central")[axis] for axis in _AXES}
    max_margin = sum(
        F.greatest(low[axis] * delta, high[axis] * delta)
        for axis, delta in deltas.items()
    )
    pruned = with_group_aggregates(inherited, ["part"], central=central).where(
        max_margin >= -_ROUNDING_TOLERANCE
    )
    return pruned.select(F.col("part").alias("_cube"), "site", "vector")


def nearest_site_km(
    points: DataFrame,
    location_col: str,
    sites: DataFrame,
    max_leaf_sites: int = MAX_LEAF_SITES,
) -> DataFrame:
    """Add ``nearest_km`` to ``points``, which must all have a non-null location.

    ``sites`` has a single location column. If it is empty, the distance is null.
    """
    point_vectors = points.withColumn("_point", _unit_vector(location_col))
    depth = 0
    sites = sites.toDF("site").distinct().withColumn("_point", _unit_vector("site"))
    candidates = sites.select(
        _cube(depth).alias("_cube"), "site", F.col("_point").alias("vector")
    )

    def is_within_leaf_limit(df: DataFrame) -> bool:
        return (
            df.groupBy("_cube").count().where(F.col("count") > max_leaf_sites).isEmpty()
        )

    while depth < MAX_DEPTH and not is_within_leaf_limit(candidates):
        depth += 1
        candidates = materialize(_prune_candidates(point_vectors, candidates, depth))
    cube_sites = candidates.groupBy("_cube").agg(F.collect_list("site").alias("_sites"))
    joined = skew_aware_join(
        point_vectors.withColumn("_cube", _cube(depth)), cube_sites, "_cube", "left"
    )
    distances = F.transform(
        "_sites", lambda site: great_circle_km(F.col(location_col), site)
    )
    return joined.select(*points.columns, F.array_min(distances).alias("nearest_km"))
