"""Compare nearest-site search, with and without spatial partitioning, against brute force."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tallyshop.functions.geo import EARTH_RADIUS_KM, position
from tallyshop.primitives.nearest import nearest_site_km
from tests.support import collect_tuples


def unit_vector(latitude, longitude):
    lat = math.radians(latitude)
    lon = math.radians(longitude)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def great_circle_km(a, b):
    return (
        2 * EARTH_RADIUS_KM * math.asin(math.dist(unit_vector(*a), unit_vector(*b)) / 2)
    )


@pytest.mark.parametrize("few_sites", [1000, 2])
def test_finds_nearest_site_across_poles_and_antimeridian(spark, few_sites):
    rng = random.Random(2)
    clustered_points = [(rng.gauss(48, 0.01), rng.gauss(11, 0.01)) for _ in range(40)]
    sites = [*clustered_points[:20], (0.0, 179.99), (89.99, 0.0), (89.99, 0.0)]
    global_points = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)]
    points = [*clustered_points[19:], (0.0, -179.99), (89.99, 180.0), *global_points]

    def make_positions_df(rows):
        df = spark.createDataFrame(rows, "north double, east double")
        return df.select(position(F.col("north"), F.col("east")).alias("place"))

    result_df = nearest_site_km(
        make_positions_df(points), "place", make_positions_df(sites), few_sites
    )
    distances = {
        row[:2]: row[2]
        for row in collect_tuples(result_df.select("place.*", "nearest_km"))
    }
    expected = {
        point: min(great_circle_km(point, site) for site in sites) for point in points
    }
    assert distances == pytest.approx(expected, abs=1e-6)
