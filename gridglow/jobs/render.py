"""Jobs that draw heat maps and store their pixels, tiles or images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_seconds

from gridglow.distributed.workspace import materialize, materialize_partitioned
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.heat import WORLD_STYLE, HeatStyle
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.operators.activity import count_by_minute
from gridglow.operators.colors import colorize_canvases
from gridglow.operators.images import encode_images, is_small_image
from gridglow.operators.layers import build_tile_pyramid
from gridglow.operators.posts import drop_unlocated, filter_to_grid
from gridglow.operators.raster import (
    POINTS_PER_TASK,
    render_heat_raster,
    join_canvas_settings,
)
from gridglow.operators.regions import active_cells, get_latest_per_cell
from gridglow.operators.tiles import summarize_tiles, unpack_tiles
from gridglow.operators.world_map import (
    render_active_cells,
    draw_cells,
    draw_for_viewers,
    resolve_viewer_canvases,
)
from gridglow.sources.tables import write_dataset


def render_heat_map(
    writes: DataFrame,
    output: str,
    view: Viewport = WORLD_VIEW,
    style: HeatStyle = WORLD_STYLE,
) -> DataFrame:
    """Draw the current state of a write log and store its coloured pixels as ``heat_map``."""
    # Drawing reads the cells several times; this way the log is read once.
    active = materialize(active_cells(get_latest_per_cell(writes)))
    return write_dataset(render_active_cells(active, view, style), output, "heat_map")


def render_for_viewers(
    writes: DataFrame, canvases: DataFrame, output: str, style: HeatStyle = WORLD_STYLE
) -> DataFrame:
    """Draw the current state of a write log on every viewer's canvas, with its own settings.

    ``viewer_images`` gets one row per drawable canvas with its RGBA ``png``, replacing earlier
    ones. The result has each image's number of lit pixels, channel sums and moments of opacity.

    A canvas stays in one partition from its points to its image, so no pixel is shuffled. Only one
    that is too large for a task, or may show too many points, is spread out by tile and by band.
    """
    active = materialize(active_cells(get_latest_per_cell(writes)))
    viewers = resolve_viewer_canvases(canvases, active, style)
    key = ["canvas_id"]

    def draw(some: DataFrame, whole: bool) -> tuple[DataFrame, DataFrame]:
        drawn = draw_for_viewers(active, some, style, packed=True, whole=whole)
        tiles = materialize_partitioned(drawn) if whole else materialize(drawn)
        return encode_images(tiles, some, key, whole), summarize_tiles(tiles, key)

    light = is_small_image() & lit(active.count() <= POINTS_PER_TASK)
    images, sums = draw(viewers.where(light), whole=True)
    heavy = viewers.where(~light)
    if not heavy.isEmpty():
        more_images, more_sums = draw(heavy, whole=False)
        images = images.unionByName(more_images)
        sums = sums.unionByName(more_sums)
    write_dataset(images, output, "viewer_images")
    return viewers.select(key).join(sums, key, "left").fillna(0)


def encode_world_map_png(pixels: DataFrame, view: Viewport = WORLD_VIEW) -> bytes:
    """One frame's coloured pixels as a PNG image, whose size is fixed by the viewport."""
    size = pixels.sparkSession.range(1).withColumns(
        {"width": lit(view.width), "height": lit(view.height)}
    )
    image = encode_images(pixels.withColumn("id", lit(0).cast("long")), size, ["id"])
    return bytes(image.first().png)


def render_timelapse(
    posts: DataFrame, output: str, grid: Grid = WORLD_GRID, view: Viewport = WORLD_VIEW
) -> DataFrame:
    """Draw a frame for every minute of arrivals, and return a summary of each.

    The pixels go to ``frames``, split by ``frame``: the minute's start in epoch seconds. Minutes
    drawn before are replaced if they are drawn again, and kept otherwise.
    """
    frame = unix_seconds("minute_start")
    counts = materialize(
        count_by_minute(filter_to_grid(posts, grid)).withColumn("frame", frame)
    )
    pixels = write_dataset(
        draw_cells(counts, ["frame"], grid, view),
        output,
        "frames",
        partition_by=["frame"],
        keep_other_partitions=True,
    )
    brightness = pixels.groupBy("frame").agg(
        count("*").alias("lit_pixels"),
        F.sum("alpha").alias("alpha_sum"),
        F.max("alpha").alias("alpha_max"),
    )
    peaks = counts.groupBy("frame", "minute_start").agg(F.max("activity").alias("peak"))
    return peaks.join(brightness, "frame", "left").drop("frame").fillna(0)


def render_tiles(posts: DataFrame, output: str, max_zoom: int = 6) -> DataFrame:
    """Store the pixels of zoomable map tiles as ``tiles``, split by zoom."""
    pyramid = build_tile_pyramid(drop_unlocated(posts), max_zoom)
    return write_dataset(pyramid, output, "tiles", partition_by=["zoom"])


def render_canvases(points: DataFrame, canvases: DataFrame, output: str) -> DataFrame:
    """Draw every canvas with its own settings and gradient, and return the coloured pixels.

    They are stored as ``pixels``, and ``images`` gets one row per canvas with its RGBA ``png``.
    """
    raster = render_heat_raster(
        join_canvas_settings(points, canvases), ["canvas_id"], packed=True
    )
    tiles = materialize(colorize_canvases(raster, canvases))
    pixels = write_dataset(unpack_tiles(tiles, ["canvas_id"]), output, "pixels")
    write_dataset(encode_images(tiles, canvases, ["canvas_id"]), output, "images")
    return pixels
