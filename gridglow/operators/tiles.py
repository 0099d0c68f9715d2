"""Packed rasters: one row per non-empty image tile instead of one per lit (non-transparent) pixel.

Each tile has coordinates ``tile_x, tile_y`` and ``alphas``, the compressed opacity of its pixels.
Colorized tiles also have a ``palette`` that maps each opacity from 0 to 255 to a ``0xRRGGBB`` colour.
This format is cheap to shuffle and store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridglow.distributed.tasks import register_pickle_by_value

TILE_SIZE = 128
CHANNEL_SHIFTS = {"r": 16, "g": 8, "b": 0}
SUMMARY_COLUMNS = (
    "lit_pixels",
    "alpha_sum",
    "r_sum",
    "g_sum",
    "b_sum",
    "x_moment",
    "y_moment",
)

register_pickle_by_value(__name__)


def is_packed(raster: DataFrame) -> bool:
    return "alphas" in raster.columns


def pack_alphas(px: np.ndarray, py: np.ndarray, alpha: np.ndarray) -> bytes:
    """Compress pixel opacities into an ``alphas`` value. All pixels must be in the same tile."""
    alpha_grid = np.zeros((TILE_SIZE, TILE_SIZE), np.uint8)
    alpha_grid[py % TILE_SIZE, px % TILE_SIZE] = alpha
    return zlib.compress(alpha_grid, zlib.Z_BEST_SPEED)


def iter_tile_pixels(
    tiles: pa.Table | pa.RecordBatch,
) -> Iterator[dict[str, np.ndarray]]:
    """Yield ``px, py, alpha, r, g, b`` arrays for the lit pixels of each colorized tile."""
    columns = (tiles[name] for name in ("tile_x", "tile_y", "alphas", "palette"))
    for tile_x, tile_y, alphas, palette in zip(*columns):
        alpha_grid = np.frombuffer(zlib.decompress(alphas.as_py()), np.uint8).reshape(
            TILE_SIZE, TILE_SIZE
        )
        y, x = np.nonzero(alpha_grid)
        alpha = alpha_grid[y, x]
        rgb = palette.values.to_numpy()[alpha]
        coords = {
            "px": x + tile_x.as_py() * TILE_SIZE,
            "py": y + tile_y.as_py() * TILE_SIZE,
        }
        channels = {name: rgb >> shift & 255 for name, shift in CHANNEL_SHIFTS.items()}
        yield coords | {"alpha": alpha} | channels


def unpack_tiles(tiles: DataFrame, image_keys: Sequence[str]) -> DataFrame:
    """Unpack colorized tiles into one ``px, py, alpha, r, g, b`` row per lit pixel."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, pixels in enumerate(iter_tile_pixels(batch)):
                key_columns = {
                    name: pa.repeat(batch[name][row_idx], len(pixels["px"]))
                    for name in image_keys
                }
                values = {
                    name: column.astype(np.int32) for name, column in pixels.items()
                }
                yield pa.record_batch(key_columns | values)

    fields = ("px", "py", "alpha", *CHANNEL_SHIFTS)
    return tiles.mapInArrow(
        unpack, _build_output_schema(tiles, image_keys, fields, "integer")
    )


def summarize_tiles(tiles: DataFrame, image_keys: Sequence[str]) -> DataFrame:
    """Return the lit pixel count, channel sums and opacity moments of each non-empty image."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _summarize_pixels(pixels) for pixels in iter_tile_pixels(batch)
            ]
            values = {
                name: pa.array([row[name] for row in summaries], pa.int64())
                for name in SUMMARY_COLUMNS
            }
            yield pa.record_batch({name: batch[name] for name in image_keys} | values)

    tile_stats_df = tiles.mapInArrow(
        summarize, _build_output_schema(tiles, image_keys, SUMMARY_COLUMNS, "long")
    )
    return tile_stats_df.groupBy(*image_keys).agg(
        *[F.sum(name).alias(name) for name in SUMMARY_COLUMNS]
    )


def _summarize_pixels(pixels: dict[str, np.ndarray]) -> dict[str, int]:
    return {
        "lit_pixels": len(pixels["alpha"]),
        **{
            f"{name}_sum": int(pixels[name].sum())
            for name in ("alpha", *CHANNEL_SHIFTS)
        },
        **{
            f"{axis}_moment": int(pixels[f"p{axis}"] @ pixels["alpha"]) for axis in "xy"
        },
    }


def _build_output_schema(
    tiles: DataFrame, image_keys: Sequence[str], fields: Sequence[str], data_type: str
) -> StructType:
    schema = StructType([tiles.schema[name] for name in image_keys]).toNullable()
    for name in fields:
        schema.add(name, data_type)
    return schema
