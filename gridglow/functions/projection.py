"""Mercator projection from latitude/longitude to pixel coordinates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    floor,
    least,
    lit,
    log,
    radians,
    signum,
    tan,
    when,
)

from gridglow.functions.columns import ColumnLike, as_column


@dataclass(frozen=True)
class Viewport:
    """A canvas centred on (0, 0), scaled so that the equator is ``equator`` pixels long."""

    width: int = 960
    height: int = 500
    equator: float = 961

    def __post_init__(self) -> None:
        if min(self.width, self.height, self.equator) <= 0:
            raise ValueError(f"a viewport needs positive dimensions, but got {self}")

    def project(
        self, lat: ColumnLike = "lat", lon: ColumnLike = "lon"
    ) -> dict[str, Column]:
        """Project a point to unclipped ``x`` and ``y`` pixel coordinates with a top-left origin.

        The poles project to infinity and return null. Longitudes past the antimeridian wrap once.
        """
        east, north = self.offsets(lat, lon).values()
        return {"x": self.width / 2 + east, "y": self.height / 2 - north}

    def offsets(
        self, lat: ColumnLike = "lat", lon: ColumnLike = "lon"
    ) -> dict[str, Column]:
        """Return pixel offsets ``east`` and ``north`` of the centre, independent of canvas size."""
        lat, lon = as_column(lat), as_column(lon)
        scale = self.equator / (2 * math.pi)
        wrapped_lon = when(F.abs(lon) > 180, lon - 360 * signum(lon)).otherwise(lon)
        northing = log(tan(math.pi / 4 + radians(lat) / 2))
        is_projectable = F.abs(lat) < 90
        return {
            "east": when(is_projectable, scale * radians(wrapped_lon)),
            "north": when(is_projectable, scale * northing),
        }

    def contains(self, x: ColumnLike = "x", y: ColumnLike = "y") -> Column:
        """Return whether a position is inside the viewport; false for null coordinates."""
        x, y = as_column(x), as_column(y)
        in_bounds = (x >= 0) & (x < self.width) & (y >= 0) & (y < self.height)
        return coalesce(in_bounds, lit(False))


WORLD_VIEW = Viewport()


def tile_map_pixel(
    size: int, lat: ColumnLike = "lat", lon: ColumnLike = "lon"
) -> dict[str, Column]:
    """Return a point's integer pixel ``x, y`` on a square tile map ``size`` pixels wide."""
    northing = asinh(tan(radians(lat)))
    return {
        "x": least(floor(size * (as_column(lon) + 180) / 360), lit(size - 1)),
        "y": floor(size * (0.5 - northing / (2 * math.pi))),
    }
