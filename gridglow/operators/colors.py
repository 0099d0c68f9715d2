"""Build palettes that map opacity to colour and apply them to rasters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    ceil,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftleft,
    sort_array,
    transform,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize_partitioned
from gridglow.functions.columns import clamp
from gridglow.functions.heat import (
    DEFAULT_GRADIENT,
    WORLD_GRADIENT,
    Gradient,
    normalize_color_stops,
    gradient_literal,
    interpolate_color,
)
from gridglow.operators.tiles import CHANNEL_SHIFTS, is_packed

LEVELS = 256
CHANNELS = ("r", "g", "b")

# A live map re-renders with the same gradient every few seconds, so cache each sampled palette.
_palette_cache: dict[tuple, list[Row]] = {}


def build_color_scale(
    gradients: DataFrame, keys: Sequence[str] = (), default: Gradient = DEFAULT_GRADIENT
) -> DataFrame:
    """Sample each row's ``gradient`` at the midpoint of every ``alpha`` level from 0 to 255."""

    def first_level_from(stop: Column) -> Column:
        return clamp(ceil(stop * LEVELS - 0.5), 0, LEVELS).cast("int")

    # Pad with copies of the first and last stops so the colour is constant outside their range.
    stops = col("stops")
    lower_pad = element_at(stops, 1).withField("stop", lit(-1.0))
    upper_pad = element_at(stops, -1).withField("stop", lit(2.0))
    stop_pairs = arrays_zip(
        array_prepend(stops, lower_pad).alias("lower"),
        array_append(stops, upper_pad).alias("upper"),
    )
    lower, upper = col("lower"), col("upper")
    start = first_level_from(lower.stop)
    end = first_level_from(upper.stop)
    return (
        gradients.select(
            *keys, normalize_color_stops("gradient", default).alias("stops")
        )
        .select(*keys, inline(stop_pairs))
        .where(start < end)
        .withColumn("alpha", explode(sequence(start, end - 1)))
        .withColumns(interpolate_color(lower, upper, (col("alpha") + 0.5) / LEVELS))
        .select(*keys, "alpha", *CHANNELS)
    )


def colorize(raster: DataFrame, gradient: Gradient = WORLD_GRADIENT) -> DataFrame:
    """Add ``r, g, b`` to every pixel using a single gradient."""
    stops = tuple(map(tuple, gradient))
    if stops not in _palette_cache:
        single_row = raster.sparkSession.range(1, numPartitions=1)
        color_scale = build_color_scale(
            single_row.select(gradient_literal(stops).alias("gradient"))
        )
        _palette_cache[stops] = sorted(color_scale.collect())
    ramps = {
        name: ",".join(str(level[name]) for level in _palette_cache[stops])
        for name in CHANNELS
    }
    return raster.withColumns(
        {name: expr(f"array({ramps[name]})[alpha]") for name in CHANNELS}
    )


def colorize_canvases(
    raster: DataFrame,
    canvases: DataFrame,
    default: Gradient = DEFAULT_GRADIENT,
    partitioned_by_canvas: bool = False,
) -> DataFrame:
    """Add ``r, g, b`` to every pixel using its canvas's gradient, falling back to ``default``.

    Packed tiles stay packed and get a ``palette`` column instead. Set ``partitioned_by_canvas``
    if the tiles are partitioned that way, so each task holds only the palettes of its canvases.
    """
    color_scale = build_color_scale(canvases, ["canvas_id"], default)
    if is_packed(raster) and partitioned_by_canvas:
        palettes = materialize_partitioned(_pack_palettes(color_scale))
        return raster.join(palettes.hint("shuffle_hash"), "canvas_id")
    # Spark underestimates the size of the palettes by a factor of 256, so it has to be measured.
    if is_packed(raster):
        return LookupTable(_pack_palettes(color_scale), ["canvas_id"]).join(raster)
    return (
        LookupTable(color_scale, ["canvas_id", "alpha"])
        .join(raster)
        .select(*raster.columns, *CHANNELS)
    )


def _pack_palettes(color_scale: DataFrame) -> DataFrame:
    """Return one row per canvas with a ``palette`` array of ``0xRRGGBB`` indexed by alpha."""
    argb = shiftleft(col("alpha").cast("long"), 24)
    for name, shift in CHANNEL_SHIFTS.items():
        argb += shiftleft(name, shift)
    sorted_colors = sort_array(collect_set(argb))
    palette = transform(
        sorted_colors, lambda color: color.bitwiseAND(0xFFFFFF).cast("int")
    )
    return color_scale.groupBy("canvas_id").agg(palette.alias("palette"))
