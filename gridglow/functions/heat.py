"""Column expressions that map activity to opacity and opacity to colour."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    conv,
    lit,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from gridglow.functions.columns import ColumnLike, as_column, clamp, round_half_up

Gradient = Sequence[tuple[float, str]]

# Colour stops for the world map, and the fallback for canvases that do not specify a gradient.
WORLD_GRADIENT: Gradient = ((0.0, "#114B5F"), (0.5, "#E4FDE1"), (1.0, "#F45B69"))
DEFAULT_GRADIENT: Gradient = (
    (0.4, "#0000FF"),
    (0.6, "#00FFFF"),
    (0.7, "#00FF00"),
    (0.8, "#FFFF00"),
    (1.0, "#FF0000"),
)


@dataclass(frozen=True)
class HeatStyle:
    """World map rendering settings. Points are discs of ``radius`` with a ``blur``-pixel soft edge.

    ``saturation`` is the fraction of peak activity at which a point becomes fully opaque, and
    ``min_opacity`` is the lower bound on a point's opacity.
    """

    radius: int = 20
    blur: int = 20
    saturation: float = 0.75
    min_opacity: float = 0.0005
    gradient: Gradient = WORLD_GRADIENT

    def __post_init__(self) -> None:
        if min(self.radius, self.blur, self.min_opacity) < 0 or self.saturation <= 0:
            raise ValueError(
                f"a style needs a positive saturation and nothing negative: {self}"
            )


WORLD_STYLE = HeatStyle()


def heat_intensity(
    activity: ColumnLike, peak: ColumnLike, style: HeatStyle = WORLD_STYLE
) -> Column:
    """Scale ``activity`` to an opacity relative to ``peak``; null if the peak is zero or null."""
    ratio = try_divide(as_column(activity), style.saturation * as_column(peak))
    return when(ratio.isNotNull(), clamp(ratio, style.min_opacity, 1.0))


def gradient_literal(gradient: Gradient) -> Column:
    """Convert a gradient to a literal column of type ``array<struct<stop, color>>``."""
    entries = [
        struct(lit(float(stop)).alias("stop"), lit(color).alias("color"))
        for stop, color in gradient
    ]
    return array(*entries)


def normalize_color_stops(
    gradient: ColumnLike, default: Gradient = DEFAULT_GRADIENT
) -> Column:
    """Return a gradient's valid colour stops in ascending order, falling back to ``default``.

    The sort is stable: entries with equal stops keep their input order and produce a hard edge.
    """
    valid_entries = F.filter(
        gradient,
        lambda entry: entry.stop.between(0, 1)
        & entry.color.rlike(r"\A#[0-9A-Fa-f]{6}\z"),
    )
    entries = when(array_size(valid_entries) > 0, valid_entries).otherwise(
        gradient_literal(default)
    )
    indexed_entries = transform(
        entries,
        lambda entry, position: struct(
            entry.stop.alias("stop"),
            position.alias("position"),
            conv(substring(entry.color, 2, 6), 16, 10).cast("int").alias("rgb"),
        ),
    )
    return sort_array(indexed_entries)


def interpolate_color(lower: Column, upper: Column, value: Column) -> dict[str, Column]:
    """Linearly interpolate ``r, g, b`` between two stops from :func:`normalize_color_stops`."""
    fraction = (value - lower.stop) / (upper.stop - lower.stop)

    def interpolate_channel(shift: int) -> Column:
        start, end = (
            shiftright(entry.rgb, shift).bitwiseAND(255) for entry in (lower, upper)
        )
        return round_half_up(start + (end - start) * fraction).cast("int")

    return {
        "r": interpolate_channel(16),
        "g": interpolate_channel(8),
        "b": interpolate_channel(0),
    }
