"""Geometry on a spherical Earth. Points are longitude and latitude in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(longitude: Column | str, latitude: Column | str) -> Column:
    """Check that longitude and latitude are in range. NaN and infinite values are invalid."""
    return (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_km(longitude: Column | str, latitude: Column | str) -> list[Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z).

    Euclidean distance in these coordinates gives the same ordering as great-circle distance, and
    a grid over them has no discontinuity at the poles or the antimeridian.
    """
    lon = radians(longitude)
    lat = radians(latitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]
