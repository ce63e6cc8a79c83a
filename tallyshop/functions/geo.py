"""Geospatial expressions on latitude and longitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position(latitude: Column, longitude: Column) -> Column:
    """Return a ``(latitude, longitude)`` struct, or null if either is null or out of range."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.when(
        in_range, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two positions in kilometres."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
