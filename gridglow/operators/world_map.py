"""World heat map rendering: convert per-cell activity to coloured pixels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lit, sequence

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.tasks import get_shuffle_partitions
from gridglow.functions.columns import clamp
from gridglow.functions.geo import is_valid_point
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.heat import WORLD_STYLE, HeatStyle
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.operators.colors import colorize, colorize_canvases
from gridglow.operators.layers import heat_points, scale_by_peak
from gridglow.operators.raster import (
    canvas_intensity,
    get_drawable_canvases,
    render_heat_raster,
    with_world_map_settings,
)

# Spatial join bucket size in pixels, and maximum bucket index. The outermost buckets are unbounded.
SQUARE, OUTERMOST_SQUARE = 64, 8


def draw_cells(
    cells: DataFrame,
    frame: Sequence[str] = (),
    grid: Grid = WORLD_GRID,
    view: Viewport = WORLD_VIEW,
    style: HeatStyle = WORLD_STYLE,
) -> DataFrame:
    """Render each frame's active cells at their centres. Expects at most one row per frame and cell."""
    points_df = with_world_map_settings(
        heat_points(cells, frame, grid, view, style), view, style
    )
    return colorize(
        render_heat_raster(points_df, frame, points_per_task=None), style.gradient
    )


def build_active_cell_points(
    active_cells: DataFrame, view: Viewport = WORLD_VIEW, style: HeatStyle = WORLD_STYLE
) -> DataFrame:
    """Build heat points from the stored ``latitude`` and ``longitude`` of active cells.

    Cells with invalid coordinates are dropped, but still count towards the peak used for scaling.
    """
    valid_df = scale_by_peak(active_cells, style=style).where(
        is_valid_point("latitude", "longitude")
    )
    return valid_df.withColumns(view.project("latitude", "longitude"))


def render_active_cells(
    active_cells: DataFrame, view: Viewport = WORLD_VIEW, style: HeatStyle = WORLD_STYLE
) -> DataFrame:
    """Render active cells as a single frame."""
    points_df = with_world_map_settings(
        build_active_cell_points(active_cells, view, style), view, style
    )
    return colorize(render_heat_raster(points_df), style.gradient)


def resolve_viewer_canvases(
    canvases: DataFrame, active_cells: DataFrame, style: HeatStyle = WORLD_STYLE
) -> DataFrame:
    """Fill null canvas settings from ``style`` and return the drawable canvases."""
    peak_activity = active_cells.agg(F.max("activity")).first()[0] or 1
    defaults = {
        "radius": style.radius,
        "blur": style.blur,
        "max_value": style.saturation * peak_activity,
        "min_opacity": style.min_opacity,
    }
    resolved_settings = {
        name: coalesce(name, lit(default)) for name, default in defaults.items()
    }
    return get_drawable_canvases(canvases.withColumns(resolved_settings))


def draw_for_viewers(
    active_cells: DataFrame,
    canvases: DataFrame,
    style: HeatStyle = WORLD_STYLE,
    packed: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Render active cells on each canvas from :func:`resolve_viewer_canvases`, centred at a fixed scale.

    Each canvas is joined only to the points in the spatial buckets it overlaps.
    ``packed`` returns colorized tiles instead of one row per pixel, and ``whole`` keeps each
    canvas's tiles in a single partition.
    """

    def to_bucket(offset: Column) -> Column:
        return clamp(floor(offset / SQUARE), -OUTERMOST_SQUARE, OUTERMOST_SQUARE)

    size_col_by_axis = {"east": "width", "north": "height"}
    bucket_cols = {f"square_{axis}": to_bucket(col(axis)) for axis in size_col_by_axis}
    points_df = (
        active_cells.where(
            is_valid_point("latitude", "longitude") & (F.abs("latitude") < 90)
        )
        .withColumns(WORLD_VIEW.offsets("latitude", "longitude"))
        .select("activity", *size_col_by_axis)
        .withColumns(bucket_cols)
    )
    # Repartition for parallelism: the small canvas table has few partitions, but the join fans out.
    canvases = canvases.repartition(
        get_shuffle_partitions(canvases.sparkSession), "canvas_id"
    )
    canvas_buckets_df = canvases.drop("gradient")
    for axis, size_col in size_col_by_axis.items():
        max_offset = F.abs(col(size_col) / 2) + col("radius") + col("blur") + 1
        visible_buckets = explode(
            sequence(to_bucket(-max_offset), to_bucket(max_offset))
        )
        canvas_buckets_df = canvas_buckets_df.withColumn(
            f"square_{axis}", visible_buckets
        )
    point_cols = {
        "x": col("width") / 2 + col("east"),
        "y": col("height") / 2 - col("north"),
        "intensity": canvas_intensity(),
    }
    canvas_points_df = (
        LookupTable(points_df, list(bucket_cols))
        .join(canvas_buckets_df)
        .withColumns(point_cols)
    )
    raster_df = render_heat_raster(
        canvas_points_df, ["canvas_id"], packed=packed, whole=whole
    )
    return colorize_canvases(raster_df, canvases, style.gradient, whole)
