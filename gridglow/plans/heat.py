"""Queries that render activity as heat maps and other map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.distributed.workspace import materialize, new_scratch_path
from gridglow.jobs import render
from gridglow.operators import colors, contours, layers, raster, regions
from gridglow.operators.activity import compute_sliding_activity
from gridglow.plans.inputs import read_distinct_posts, read_gridded_posts
from gridglow.sources.tables import read_table


def heat_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the heat intensity of each active cell in the current-activity table."""
    current = regions.get_latest_per_cell(read_table(spark, data_dir, "region_writes"))
    scaled = layers.scale_by_peak(materialize(regions.active_cells(current)))
    return scaled.select("bbid", "activity", "peak", "intensity")


def activity_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one frame of heat points per tick, scaling each frame by its own peak."""
    points = layers.heat_points(
        compute_sliding_activity(read_gridded_posts(spark, data_dir)), ["as_of"]
    )
    return points.select("as_of", "cell_id", "activity", "peak", "x", "y", "intensity")


def spread_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each drawable point into one row per canvas tile within reach of its disc."""
    tile_points = raster.explode_points_to_tiles(
        _read_canvas_points(spark, data_dir), ["canvas_id"]
    )
    return tile_points.select("canvas_id", "tile_x", "tile_y", "x", "y", "intensity")


def heat_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the opacity of every non-transparent pixel on each canvas."""
    return raster.render_heat_raster(
        _read_canvas_points(spark, data_dir), ["canvas_id"]
    )


def color_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the color palette for each canvas."""
    return colors.build_color_scale(
        read_table(spark, data_dir, "canvases"), ["canvas_id"]
    )


def colorize_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one PNG image per canvas and return the colorized pixels."""
    points, canvases = (
        read_table(spark, data_dir, name) for name in ("heat_points", "canvases")
    )
    return render.render_canvases(points, canvases, new_scratch_path(spark, "canvases"))


def heat_map_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the current-activity table as a colorized world map."""
    writes = read_table(spark, data_dir, "region_writes")
    return render.render_heat_map(writes, new_scratch_path(spark, "heat-map"))


def viewer_heat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current world map for each viewer's canvas and return a summary per image."""
    writes, canvases = (
        read_table(spark, data_dir, name) for name in ("region_writes", "canvases")
    )
    return render.render_for_viewers(
        writes, canvases, new_scratch_path(spark, "viewers")
    )


def heat_map_timelapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one world map per minute and return a summary per frame."""
    posts = read_table(spark, data_dir, "posts")
    return render.render_timelapse(posts, new_scratch_path(spark, "timelapse"))


def heat_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render map tiles at zoom levels 0 to 6 and return their non-empty pixels."""
    return render.render_tiles(
        read_table(spark, data_dir, "posts"), new_scratch_path(spark, "tiles")
    )


def heat_contours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contour polygons of the smoothed activity."""
    return contours.compute_heat_contours(
        read_gridded_posts(spark, data_dir, contours.CONTOUR_GRID)
    )


def sampled_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 posts per cell, weighted to preserve the cell totals."""
    return layers.sample_dots(read_distinct_posts(spark, data_dir))


def _read_canvas_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points, canvases = (
        read_table(spark, data_dir, name) for name in ("heat_points", "canvases")
    )
    return raster.join_canvas_settings(points, canvases)
