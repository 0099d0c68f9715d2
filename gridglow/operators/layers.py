"""Map layers for client-side rendering: heat points, zoomable tiles and sampled dots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    xxhash64,
)

from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import divide_by_power_of_two, int_divide
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.heat import WORLD_STYLE, HeatStyle, heat_intensity
from gridglow.functions.projection import WORLD_VIEW, Viewport, tile_map_pixel

TILE_PIXELS = 256
MAX_TILE_LATITUDE = 85


def scale_by_peak(
    cells: DataFrame,
    frame_keys: Sequence[str] = (),
    value_column: str = "activity",
    style: HeatStyle = WORLD_STYLE,
) -> DataFrame:
    """Add the ``peak`` of each frame and each row's ``intensity`` relative to it.

    A frame has at most one row per grid cell. Without ``frame_keys``, all rows form a single frame
    of any size, and the input is scanned twice.
    """
    if frame_keys:
        peak = F.max(value_column).over(Window.partitionBy(*frame_keys))
    else:
        peak = cells.agg(F.max(value_column)).scalar()
    intensity = heat_intensity(value_column, "peak", style)
    return cells.withColumn("peak", peak).withColumn("intensity", intensity)


def heat_points(
    cells: DataFrame,
    frame_keys: Sequence[str] = (),
    grid: Grid = WORLD_GRID,
    view: Viewport = WORLD_VIEW,
    style: HeatStyle = WORLD_STYLE,
) -> DataFrame:
    """Convert the active cells of each frame to ``x, y`` points with an ``intensity``."""
    scaled = scale_by_peak(cells.where(col("activity") > 0), frame_keys, style=style)
    return scaled.withColumns(grid.center()).withColumns(
        view.project("center_lat", "center_lon")
    )


def build_tile_pyramid(points: DataFrame, max_zoom: int = 6) -> DataFrame:
    """Count points per map tile pixel at every zoom level, scaling each level by its own peak.

    Points are only aggregated at ``max_zoom``; lower zoom levels are rolled up from those counts.
    """
    pixel_coords = tile_map_pixel(TILE_PIXELS << max_zoom)
    scaled_coords = [
        divide_by_power_of_two(axis, max_zoom - col("zoom")).alias(axis)
        for axis in pixel_coords
    ]
    counts = (
        points.where(col("lat").between(-MAX_TILE_LATITUDE, MAX_TILE_LATITUDE))
        .withColumns(pixel_coords)
        .groupBy(*pixel_coords)
        .count()
        .withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .groupBy("zoom", *scaled_coords)
        .agg(F.sum("count").alias("post_count"))
    )
    peaks_by_zoom = counts.groupBy("zoom").agg(F.max("post_count").alias("peak"))
    return counts.join(broadcast(peaks_by_zoom), "zoom").select(
        "zoom",
        *[
            int_divide(axis, TILE_PIXELS).cast("int").alias(f"tile_{axis}")
            for axis in pixel_coords
        ],
        *[
            (col(axis) % TILE_PIXELS).cast("int").alias(f"p{axis}")
            for axis in pixel_coords
        ],
        "post_count",
        heat_intensity("post_count", "peak").alias("intensity"),
    )


def sample_dots(posts: DataFrame, max_per_cell: int = 20, seed: int = 0) -> DataFrame:
    """Sample each cell's distinct posts uniformly, with a ``weight`` that sums to the cell's total.

    The posts with the lowest seeded hashes are selected, so the sample is deterministic across
    reruns and task retries. Each task shuffles only its top ``max_per_cell`` candidates per cell.
    """
    dots = materialize(posts.select("post_id", "cell_id", "lat", "lon"))
    sample_window = Window.partitionBy("cell_id").orderBy(
        xxhash64("post_id", lit(seed)), "post_id"
    )
    sampled = dots.withColumn("draw", row_number().over(sample_window)).where(
        col("draw") <= max_per_cell
    )
    weight = count("*") / least(count("*"), lit(max_per_cell))
    weights = dots.groupBy("cell_id").agg(weight.alias("weight"))
    return sampled.join(weights, "cell_id").select(*dots.columns, "weight")
