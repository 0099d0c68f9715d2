"""Encode coloured pixels as RGBA PNG images.

Each band of rows is compressed in its own task. Deflate streams can be concatenated, so the task
that assembles an image only handles compressed bytes. For a small image a single task can do both
steps, producing an identical file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, coalesce, col, explode, least, lit, sequence
from pyspark.sql.types import StructType

from gridglow.distributed.tasks import register_pickle_by_value, repartition_and_group
from gridglow.functions.columns import int_divide
from gridglow.operators.tiles import TILE_SIZE, is_packed, iter_tile_pixels

BAND_ROWS = 2 * TILE_SIZE
# Maximum number of tiles in a small image, equivalent to 16 MiB of RGBA data.
SMALL_IMAGE_TILES = 256
PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_RGBA = 6
ZLIB_HEADER = b"\x78\x9c"
LAST_DEFLATE_BLOCK = b"\x03\x00"
ADLER_MODULUS = 65521

register_pickle_by_value(__name__)


def is_small_image() -> Column:
    """Return whether an image's ``width`` and ``height`` are small enough for one task. Never null."""
    tiles_x, tiles_y = (
        ceil(col(dimension) / TILE_SIZE) for dimension in ("width", "height")
    )
    return coalesce(tiles_x * tiles_y <= SMALL_IMAGE_TILES, lit(False))


def encode_images(
    pixels: DataFrame,
    sizes: DataFrame,
    image_keys: Sequence[str],
    single_task: bool = False,
) -> DataFrame:
    """Encode one ``png`` for each row of ``sizes`` with a positive ``width`` and ``height``.

    ``pixels`` has the columns ``px, py, r, g, b, alpha``; missing pixels are fully transparent. For
    many images, pass coloured tiles instead, which are only unpacked in their band's task.

    Use ``single_task`` for small images: each is encoded entirely in one task, and pixels that are
    already partitioned by image are not shuffled.
    """
    is_tiled = is_packed(pixels)
    metadata_columns = [*image_keys, "width", "height"]
    band_keys = [*image_keys, "band"]

    def build_output_schema(fields_ddl: str) -> StructType:
        metadata_schema = sizes.select(metadata_columns).schema.toNullable()
        return StructType([*metadata_schema, *StructType.fromDDL(fields_ddl)])

    def compress(band_spec: pa.Table, band_pixels: pa.Table) -> pa.Table:
        (row,) = band_spec.to_pylist()
        batches = iter_tile_pixels(band_pixels) if is_tiled else [band_pixels]
        compressed_band = _compress_band(
            row["width"], row["height"], row["band"] * BAND_ROWS, batches
        )
        return pa.table(
            {name: band_spec[name] for name in band_spec.column_names} | compressed_band
        )

    def assemble(bands: pa.Table) -> pa.Table:
        png = pa.array([_assemble_png(bands.sort_by("band").to_pylist())])
        return bands.select(metadata_columns).slice(0, 1).append_column("png", png)

    def encode(band_specs: pa.Table, image_pixels: pa.Table) -> pa.Table:
        band_filters = (
            pc.field("band") == band_index for band_index in band_specs["band"]
        )
        bands = [
            compress(band_specs.filter(in_band), image_pixels.filter(in_band))
            for in_band in band_filters
        ]
        return assemble(pa.concat_tables(bands))

    band_indices = explode(sequence(lit(0), int_divide(col("height") - 1, BAND_ROWS)))
    valid_sizes = sizes.where(least("width", "height") > 0)
    band_specs = valid_sizes.select(*metadata_columns, band_indices.alias("band"))
    top_row = col("tile_y") * TILE_SIZE if is_tiled else col("py")
    banded_pixels = pixels.withColumn("band", int_divide(top_row, BAND_ROWS))
    if single_task:
        cogrouped = repartition_and_group(band_specs, image_keys).cogroup(
            repartition_and_group(banded_pixels, image_keys)
        )
        return cogrouped.applyInArrow(encode, build_output_schema("png BINARY"))
    compressed = (
        repartition_and_group(band_specs, band_keys)
        .cogroup(repartition_and_group(banded_pixels, band_keys))
        .applyInArrow(
            compress,
            build_output_schema("band LONG, data BINARY, length LONG, checksum LONG"),
        )
    )
    return compressed.groupBy(*image_keys).applyInArrow(
        assemble, build_output_schema("png BINARY")
    )


def _compress_band(
    width: int, height: int, top_row: int, batches: Iterable
) -> dict[str, list]:
    # Every scanline starts with a PNG filter type byte, which is left at 0 (no filter).
    scanlines = np.zeros(
        (min(BAND_ROWS, height - top_row), 1 + 4 * width), dtype=np.uint8
    )
    for batch in batches:
        y = np.asarray(batch["py"]) - top_row
        x = np.asarray(batch["px"])
        for offset, channel in enumerate(("r", "g", "b", "alpha"), start=1):
            scanlines[y, 4 * x + offset] = np.asarray(batch[channel])
    compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    data = compressor.compress(scanlines) + compressor.flush(zlib.Z_FULL_FLUSH)
    return {
        "data": [data],
        "length": [scanlines.size],
        "checksum": [zlib.adler32(scanlines)],
    }


def _assemble_png(bands: list[dict]) -> bytes:
    adler_low, adler_high = 1, 0
    for band in bands:
        band_high, band_low = divmod(band["checksum"], 1 << 16)
        adler_high = (
            adler_high + band_high + (adler_low - 1) * band["length"]
        ) % ADLER_MODULUS
        adler_low = (adler_low + band_low - 1) % ADLER_MODULUS
    data = b"".join(band["data"] for band in bands)
    header = struct.pack(
        ">IIBBBBB", bands[0]["width"], bands[0]["height"], 8, PNG_RGBA, 0, 0, 0
    )
    stream = (
        ZLIB_HEADER
        + data
        + LAST_DEFLATE_BLOCK
        + struct.pack(">HH", adler_high, adler_low)
    )
    return (
        PNG_SIGNATURE
        + _encode_chunk(b"IHDR", header)
        + _encode_chunk(b"IDAT", stream)
        + _encode_chunk(b"IEND", b"")
    )


def _encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )
