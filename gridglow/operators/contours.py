"""Contour polygons of smoothed activity: a lightweight vector alternative to a raster."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    pmod,
    posexplode,
    when,
)

from gridglow.distributed.components import connected_components
from gridglow.distributed.tasks import register_pickle_by_value
from gridglow.distributed.workspace import materialize
from gridglow.functions.grid import Grid
from gridglow.operators.activity import count_by_cell

CONTOUR_GRID = Grid(1)
# Activity spans orders of magnitude, so the levels are geometrically spaced fractions of the peak.
LEVELS = (0.001, 0.004, 0.016, 0.064, 0.256)
# (row, column) offsets for a cell's east, north, west and south sides, anticlockwise on the map.
SIDE_OFFSETS = ((0, 1), (-1, 0), (0, -1), (1, 0))

register_pickle_by_value(__name__)


def smooth_counts(counts: DataFrame, grid: Grid, sigma: float = 1.0) -> DataFrame:
    """Smooth ``post_count`` into per-cell ``heat`` with a Gaussian kernel of ``sigma`` cells."""
    radius = math.ceil(3 * sigma)
    weights = [
        math.exp(-0.5 * (offset / sigma) ** 2) for offset in range(-radius, radius + 1)
    ]
    kernel = posexplode(lit([weight / sum(weights) for weight in weights])).alias(
        "tap", "weight"
    )
    offset = col("tap") - radius
    horizontal_target = grid.cell_at(
        grid.row_of(), pmod(grid.column_of() + offset, lit(grid.columns))
    )
    vertical_target = col("cell_id") + offset * grid.columns

    cell_heat = counts.select("cell_id", col("post_count").alias("heat"))
    for target in (horizontal_target, vertical_target):
        cell_heat = (
            cell_heat.select("*", kernel)
            .groupBy(target.alias("cell_id"))
            .agg(F.sum(col("heat") * col("weight")).alias("heat"))
        )
    return cell_heat.where(grid.has_cell())


def compute_heat_contours(
    posts: DataFrame,
    grid: Grid = CONTOUR_GRID,
    levels: Sequence[float] = LEVELS,
    sigma: float = 1.0,
) -> DataFrame:
    """Compute contours of the smoothed post counts at ``levels``, as fractions of the peak."""
    return trace_contours(
        smooth_counts(count_by_cell(posts), grid, sigma), grid, levels
    )


def trace_contours(
    cell_heat: DataFrame, grid: Grid, levels: Sequence[float] = LEVELS
) -> DataFrame:
    """Return one polygon per level and connected component of cells whose ``heat`` reaches it.

    ``wkt`` holds the anticlockwise exterior ring and any holes, in degrees and split at the
    antimeridian. Vertices are interpolated between cell centres, as in marching squares. An
    outline has at most four vertices per grid cell, regardless of the number of posts.
    """
    cell_heat = materialize(cell_heat)
    nodes = _explode_levels(cell_heat, grid, levels)
    neighbour_heat = cell_heat.select(
        col("cell_id").alias("neighbour"), col("heat").alias("beyond")
    )
    sides = materialize(
        nodes.select("*", posexplode(_neighbours(grid)).alias("side", "neighbour"))
        .join(neighbour_heat, "neighbour", "left")
        .fillna(0.0, "beyond")
    )
    is_interior = col("beyond") >= col("threshold")
    neighbour_node = when(is_interior, col("node") - col("cell_id") + col("neighbour"))
    components = connected_components(
        sides.select("node", coalesce(neighbour_node, "node").alias("other"))
    )
    return (
        nodes.join(components, "node")
        .groupBy("component", "level", "threshold")
        .agg(
            F.min("cell_id").alias("area_id"),
            count("*").alias("cell_count"),
            F.sum(grid.area_km2()).alias("area_km2"),
            F.max("heat").alias("peak_heat"),
        )
        .join(
            _build_outlines(sides.where(~is_interior).join(components, "node"), grid),
            "component",
        )
        .select(
            "level",
            "area_id",
            "threshold",
            "cell_count",
            "area_km2",
            "peak_heat",
            "wkt",
        )
    )


def _explode_levels(
    cell_heat: DataFrame, grid: Grid, levels: Sequence[float]
) -> DataFrame:
    """Return one row per cell and level that it reaches, with a unique ``node`` ID."""
    peak = cell_heat.agg(F.max("heat")).first()[0] or 0.0
    exploded_levels = posexplode(lit([float(level) for level in levels])).alias(
        "layer", "level"
    )
    return (
        cell_heat.select("*", exploded_levels)
        .withColumn("threshold", col("level") * peak)
        .where(col("heat") >= col("threshold"))
        .withColumn("node", col("layer").cast("long") * grid.size + col("cell_id"))
    )


def _build_outlines(boundary_sides: DataFrame, grid: Grid) -> DataFrame:
    """Build the ``wkt`` polygon of each ``component`` from the cell sides on its boundary."""
    cell_size = float(grid.step)

    def build_outline(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "component": group["component"][:1],
                "wkt": [_build_polygon_wkt(group, cell_size)],
            }
        )

    # At the edge of the map there is no neighbour, so the outline follows the edge itself.
    fraction = (col("heat") - col("threshold")) / (col("heat") - col("beyond"))
    crossings = boundary_sides.select(
        "component",
        grid.row_of().alias("row"),
        grid.column_of().alias("column"),
        "side",
        when(isnull("neighbour"), 0.5).otherwise(fraction).alias("fraction"),
    )
    return crossings.groupBy("component").applyInArrow(
        build_outline, "component LONG, wkt STRING"
    )


def _neighbours(grid: Grid) -> Column:
    """Return an array of adjacent cell IDs in ``SIDE_OFFSETS`` order, null if out of bounds."""
    cells = []
    for d_row, d_col in SIDE_OFFSETS:
        row = grid.row_of() + d_row
        column = grid.column_of() + d_col
        in_bounds = row.between(0, grid.rows - 1) & column.between(0, grid.columns - 1)
        cells.append(when(in_bounds, grid.cell_at(row, column)))
    return array(*cells)


def _build_polygon_wkt(crossings: pa.Table, cell_size: float) -> str:
    """Trace a component's boundary sides into WKT rings, keeping the interior on the left."""
    rows, columns, sides, fractions = (
        crossings[name].to_pylist() for name in ("row", "column", "side", "fraction")
    )
    boundary = dict(zip(zip(rows, columns, sides), fractions))
    rings, visited = [], set()
    for position in sorted(boundary):
        ring = []
        while position not in visited:
            visited.add(position)
            row, column, side = position
            (d_row, d_col), heading = SIDE_OFFSETS[side], SIDE_OFFSETS[(side + 1) % 4]
            fraction = boundary[position]
            lon = (column + 0.5 + d_col * fraction) * cell_size - 180
            ring.append((lon, 90 - (row + 0.5 + d_row * fraction) * cell_size))
            next_row = row + heading[0]
            next_column = column + heading[1]
            left_straight_right = (
                (row, column, (side + 1) % 4),
                (next_row, next_column, side),
                (next_row + d_row, next_column + d_col, (side - 1) % 4),
            )
            position = next(
                candidate for candidate in left_straight_right if candidate in boundary
            )
        if ring:
            rings.append(ring + ring[:1])
    # Only the exterior ring runs anticlockwise, so it has the greatest signed area.
    rings.sort(key=_signed_area, reverse=True)
    formatted_rings = (
        ", ".join(f"{lon:.5f} {lat:.5f}" for lon, lat in ring) for ring in rings
    )
    return "POLYGON (" + ", ".join(f"({ring})" for ring in formatted_rings) + ")"


def _signed_area(ring: list[tuple[float, float]]) -> float:
    x, y = np.transpose(ring)
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
