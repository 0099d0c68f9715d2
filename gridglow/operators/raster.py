"""Heat map rasterization: render weighted points as blurred discs with per-pixel opacity.

Discs are alpha-composited: a pixel's transparency is the product of the transparencies of the discs
covering it. Canvases are split into tiles and each point is replicated to the tiles its disc overlaps,
so Spark shuffles points rather than the thousands of pixels each one covers. Because the product
is associative, a skewed tile can be rendered by several tasks and the partial results merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    product,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.tasks import (
    register_pickle_by_value,
    get_shuffle_partitions,
    repartition_and_group,
)
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import clamp, round_half_up, int_divide
from gridglow.functions.heat import WORLD_STYLE, HeatStyle
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.operators.tiles import TILE_SIZE, pack_alphas

# Default values for null canvas settings.
CANVAS_DEFAULTS = {"radius": 25, "blur": 15, "max_value": 1.0, "min_opacity": 0.05}

POINTS_PER_TASK = 50_000
GEOMETRY_COLUMNS = ("width", "height", "radius", "blur")

register_pickle_by_value(__name__)


def get_drawable_canvases(canvases: DataFrame) -> DataFrame:
    """Fill null settings with defaults and filter out canvases with invalid settings."""
    canvases_df = canvases.withColumns(
        {
            name: coalesce(name, lit(default))
            for name, default in CANVAS_DEFAULTS.items()
        }
    )
    for name in CANVAS_DEFAULTS:
        canvases_df = canvases_df.where((col(name) >= 0) & (col(name) < math.inf))
    return canvases_df.where(col("max_value") > 0)


def canvas_intensity() -> Column:
    """Return ``activity / max_value``, clamped between the canvas's ``min_opacity`` and 1."""
    return clamp(col("activity") / col("max_value"), col("min_opacity"), 1.0)


def join_canvas_settings(points: DataFrame, canvases: DataFrame) -> DataFrame:
    """Join points to their canvas settings and add ``intensity``, dropping undrawable points."""
    settings_df = canvases.select("canvas_id", "width", "height", *CANVAS_DEFAULTS)
    joined_df = LookupTable(get_drawable_canvases(settings_df), ["canvas_id"]).join(
        points
    )
    return joined_df.where(isnotnull("activity")).withColumn(
        "intensity", canvas_intensity()
    )


def with_world_map_settings(
    points: DataFrame, view: Viewport = WORLD_VIEW, style: HeatStyle = WORLD_STYLE
) -> DataFrame:
    """Add the world map's ``width, height, radius, blur`` columns to projected points."""
    values = (view.width, view.height, style.radius, style.blur)
    return points.withColumns(
        {name: lit(value) for name, value in zip(GEOMETRY_COLUMNS, values)}
    )


def explode_points_to_tiles(
    points: DataFrame, image_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per point and tile its disc overlaps, with ``x, y`` rounded to pixels."""
    outer_radius = col("radius").cast("long") + col("blur")
    exploded_df = points.select(*image_keys, *GEOMETRY_COLUMNS, "x", "y", "intensity")
    for axis, size_col in (("x", "width"), ("y", "height")):
        coord, pixel, size = col(axis), round_half_up(axis), col(size_col)
        # Check bounds before rounding, as a large coordinate may overflow an integer. Also rejects NaN.
        in_bounds = (
            (coord + 0.5 >= -outer_radius)
            & (coord + 0.5 < size + outer_radius)
            & (size > 0)
        )
        tile_bounds = [
            int_divide(clamp(edge, 0, size - 1), TILE_SIZE)
            for edge in (pixel - outer_radius, pixel + outer_radius)
        ]
        tile_index = explode(when(in_bounds, sequence(*tile_bounds)))
        exploded_df = exploded_df.withColumn(f"tile_{axis}", tile_index).withColumn(
            axis, pixel
        )
    return exploded_df


def render_heat_raster(
    points: DataFrame,
    image_keys: Sequence[str] = (),
    points_per_task: int | None = POINTS_PER_TASK,
    packed: bool = False,
    whole: bool = False,
) -> DataFrame:
    """Composite points into an ``alpha`` from 1 to 255 per pixel ``px, py`` of each image.

    ``points`` must have ``x, y, intensity`` and the canvas's ``width, height, radius, blur``. The
    ``image_keys`` columns identify each image. Pass ``points_per_task=None`` to skip skew detection
    when the number of points per image is bounded, for example at one per grid cell.

    ``packed`` returns the same pixels as compressed tiles (:mod:`gridglow.operators.tiles`), which
    is more efficient for downstream joins or image encoding. For small images, also set
    ``whole`` to partition the tiles by image, so those steps can avoid a shuffle.
    """
    tile_keys = [*image_keys, "tile_x", "tile_y"]
    stamps = explode_points_to_tiles(points, image_keys)
    pack_partition_keys = (image_keys if whole else tile_keys) if packed else None
    if points_per_task is None:
        raster_df = _render_groups(
            stamps.withColumn("copies", lit(1)),
            image_keys,
            tile_keys,
            pack_partition_keys,
        )
    else:
        deduped_df = stamps.groupBy(*stamps.columns).agg(count("*").alias("copies"))
        raster_df = _render_skew_aware(
            materialize(deduped_df),
            image_keys,
            tile_keys,
            points_per_task,
            pack_partition_keys,
        )
    if packed:
        return raster_df
    alpha = round_half_up(255 * (1 - col("transparency"))).cast("int")
    return raster_df.select(*image_keys, "px", "py", alpha.alias("alpha")).where(
        col("alpha") > 0
    )


def compute_disc_weights(
    radius: int, blur: int, dx: np.ndarray, dy: np.ndarray
) -> np.ndarray:
    """Return a blurred disc's opacity at integer offsets from its centre, indexed ``[dy, dx]``.

    The disc is convolved with a Gaussian (sigma ``blur / 2``) and truncated at ``radius + blur``.
    """
    mask = dy[:, None] ** 2.0 + dx**2.0 <= (radius + blur) ** 2
    if blur == 0:
        return mask.astype(float)
    # The Gaussian is separable: sum it along each row of the disc, then convolve across rows.
    # Beyond ten standard deviations it is far below double precision.
    sigma, cutoff = blur / 2, 5 * blur

    def gaussian(offsets: np.ndarray) -> np.ndarray:
        return np.exp(-0.5 * (offsets / sigma) ** 2) / (sigma * math.sqrt(2 * math.pi))

    prefix_sums = np.concatenate(
        [[0.0], np.cumsum(gaussian(np.arange(-cutoff, cutoff + 1)))]
    )
    rows = np.arange(max(-radius, dy[0] - cutoff), min(radius, dy[-1] + cutoff) + 1)
    half_width = np.sqrt(radius**2 - rows**2).astype(np.int64)[:, None]
    row_sums = prefix_sums.take(
        dx + half_width + cutoff + 1, mode="clip"
    ) - prefix_sums.take(dx - half_width + cutoff, mode="clip")
    weights = gaussian(dy[:, None] - rows) @ row_sums
    # Snap to 1 so the centre of a wide disc is fully opaque despite floating-point error.
    return np.where(weights > 1 - 1e-13, 1.0, weights) * mask


def _render_skew_aware(
    stamps: DataFrame,
    image_keys: Sequence[str],
    tile_keys: list[str],
    points_per_task: int,
    pack_partition_keys: Sequence[str] | None,
) -> DataFrame:
    """Render skewed tiles in shards and multiply their transparencies; render the rest directly."""
    shard_counts_df = stamps.groupBy(*tile_keys).agg(
        ceil(count("*") / points_per_task).alias("shards")
    )
    skewed_tiles = LookupTable(shard_counts_df.where(col("shards") > 1), tile_keys)
    if skewed_tiles.is_empty:
        return _render_groups(stamps, image_keys, tile_keys, pack_partition_keys)
    shard = pmod(xxhash64("x", "y", "intensity"), col("shards"))
    partials_df = _render_groups(
        skewed_tiles.join(stamps).withColumn("shard", shard),
        image_keys,
        [*tile_keys, "shard"],
    )
    merged_df = partials_df.groupBy(*image_keys, "px", "py").agg(
        product("transparency").alias("transparency")
    )
    if pack_partition_keys is not None:
        tile_coords = {
            f"tile_{axis}": int_divide(f"p{axis}", TILE_SIZE) for axis in "xy"
        }
        merged_df = _pack_tiles(
            merged_df.withColumns(tile_coords),
            tile_keys,
            pack_partition_keys,
            lambda pixels: pixels,
        )
    return _render_groups(
        skewed_tiles.join(stamps, "anti"), image_keys, tile_keys, pack_partition_keys
    ).unionByName(merged_df)


def _render_groups(
    stamps: DataFrame,
    image_keys: Sequence[str],
    group_keys: list[str],
    pack_partition_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Render each group to per-pixel ``transparency``, or to a packed tile given ``pack_partition_keys``."""
    if pack_partition_keys is not None:
        return _pack_tiles(stamps, group_keys, pack_partition_keys, _render_tile)

    def render_group(group: pa.Table) -> pa.Table:
        pixels = _render_tile(group)
        key_columns = {
            name: pa.repeat(group[name][0], len(pixels["px"])) for name in image_keys
        }
        return pa.table(key_columns | pixels)

    schema = StructType([stamps.schema[name] for name in image_keys]).toNullable()
    schema.add("px", "integer").add("py", "integer").add("transparency", "double")
    return repartition_and_group(stamps, group_keys).applyInArrow(render_group, schema)


def _pack_tiles(
    df: DataFrame,
    tile_keys: list[str],
    partition_keys: Sequence[str],
    render_fn: Callable,
) -> DataFrame:
    """Pack each tile's ``px, py, transparency`` from ``render_fn``, dropping fully transparent tiles.

    The output is partitioned by ``partition_keys``. An aggregate UDF is used because Spark keeps
    track of the partitioning after it, but not after ``applyInArrow``.
    """
    column_names = df.columns

    def pack(*columns: pa.Array) -> bytes | None:
        pixels = render_fn(pa.table(columns, column_names))
        px, py, transparency = (
            np.asarray(pixels[name]) for name in ("px", "py", "transparency")
        )
        alpha = np.floor(255 * (1 - transparency) + 0.5)
        return pack_alphas(px, py, alpha) if alpha.any() else None

    alphas = arrow_udf(pack, "binary")(*column_names)
    partitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *partition_keys
    )
    return (
        partitioned_df.groupBy(*tile_keys)
        .agg(alphas.alias("alphas"))
        .where(isnotnull("alphas"))
    )


def _render_tile(stamps: pa.Table) -> dict[str, np.ndarray]:
    width, height, radius, blur = (stamps[name][0].as_py() for name in GEOMETRY_COLUMNS)
    left, top = (stamps[name][0].as_py() * TILE_SIZE for name in ("tile_x", "tile_y"))
    right = min(left + TILE_SIZE, width)
    bottom = min(top + TILE_SIZE, height)
    outer_radius = radius + blur
    # Precompute the kernel unless it is much larger than the tile; then evaluate only the overlap.
    offsets = (
        np.arange(-outer_radius, outer_radius + 1)
        if outer_radius <= 2 * TILE_SIZE
        else None
    )
    kernel = (
        None
        if offsets is None
        else compute_disc_weights(radius, blur, offsets, offsets)
    )

    transparency = np.ones((bottom - top, right - left))
    columns = (stamps[name].to_pylist() for name in ("x", "y", "intensity", "copies"))
    for x, y, intensity, copies in zip(*columns):
        x0 = max(left, x - outer_radius)
        x1 = min(right, x + outer_radius + 1)
        y0 = max(top, y - outer_radius)
        y1 = min(bottom, y + outer_radius + 1)
        if kernel is None:
            weights = compute_disc_weights(
                radius, blur, np.arange(x0, x1) - x, np.arange(y0, y1) - y
            )
        else:
            weights = kernel[
                y0 - y + outer_radius : y1 - y + outer_radius,
                x0 - x + outer_radius : x1 - x + outer_radius,
            ]
        overlap = transparency[y0 - top : y1 - top, x0 - left : x1 - left]
        overlap *= (1 - intensity * weights) ** copies

    py, px = np.nonzero(transparency < 1)
    return {
        "px": (px + left).astype(np.int32),
        "py": (py + top).astype(np.int32),
        "transparency": transparency[py, px],
    }
