"""Points, bounding boxes and distances on a spherical Earth. Angles are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

from gridglow.functions.columns import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_point(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Check that latitude and longitude are in range. Never true for null or NaN."""
    return as_column(lat).between(-90, 90) & as_column(lon).between(-180, 180)


def is_valid_bbox() -> Column:
    """Validate the box ``west, south, east, north``. ``west > east`` crosses the antimeridian."""
    corners_valid = is_valid_point("south", "west") & is_valid_point("north", "east")
    return corners_valid & (col("south") <= col("north"))


def bbox_contains(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Check whether the valid box ``west, south, east, north`` contains a point, edges included."""
    west = col("west")
    east = col("east")
    lon = as_column(lon)
    in_lon_range = when(west <= east, lon.between(west, east)).otherwise(
        (lon >= west) | (lon <= east)
    )
    return as_column(lat).between(col("south"), col("north")) & in_lon_range


def bbox_center() -> dict[str, Column]:
    """Return the center ``lat`` and ``lon`` of the bounding box ``west, south, east, north``."""
    mid_lon = (col("west") + col("east")) / 2
    antipodal_lon = when(mid_lon <= 0, mid_lon + 180).otherwise(mid_lon - 180)
    return {
        "lat": (col("south") + col("north")) / 2,
        "lon": when(col("west") > col("east"), antipodal_lon).otherwise(mid_lon),
    }


def distance_km(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def unit_vector(lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> dict[str, Column]:
    """Return unit-sphere ``x, y, z``, which are continuous across the poles and antimeridian."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def chord_length(km: float) -> float:
    """Convert a great-circle distance in km to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
