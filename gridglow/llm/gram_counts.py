"""Compute corpus-wide n-gram counts and join them back to each block's n-grams.

The equivalent SQL, where ``grams`` has one row per block and distinct n-gram hash::

    SELECT block, gram, total
    FROM grams JOIN (SELECT gram, sum(n) AS total FROM grams GROUP BY gram) USING (gram)

The aggregation and the join are co-partitioned by hash range, so they share one shuffle. Each block
pre-aggregates its n-grams and emits each one once, which avoids hot keys. Rows are shuffled as
sorted, delta-encoded columns, and totals are returned in the same order, without their keys.

The partition count equals the block count, so one row per block and partition would grow
quadratically with corpus size. Each sender's fan-out is therefore capped. If the cap is below the
partition count, intermediate partitions compute partial sums and repartition them by finer hash
ranges, as in a tree aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from gridglow.llm.arrays import byte_lengths, sizes_to_offsets, find_runs
from gridglow.llm.blocks import TextBlocks

FAN_OUT_SETTING = "spark.gridglow.maxCountFanOut"
DEFAULT_FAN_OUT = 8192
GRAM_COUNTS_SCHEMA = (
    "partition BIGINT, sender BIGINT, low_gaps BINARY, high_gaps BINARY, counts BINARY"
)
TOTALS_SCHEMA = "address BIGINT, partition BIGINT, totals BINARY"


@dataclass(frozen=True)
class ShuffleStage:
    """A shuffle in which each sender splits its hashes into ``fan_out`` ranges of equal ``width``.

    The target partition id is the sender id, written in base ``fan_out``, with the digit at place
    value ``place`` replaced by the range index. Once every digit has been replaced, equal hashes
    are co-located in the same partition.
    """

    fan_out: int
    width: int
    place: int

    def partitions(self, sender: int, range_ids: np.ndarray) -> np.ndarray:
        digit = sender // self.place % self.fan_out
        return sender + (range_ids.astype(np.int64) - digit) * self.place


def plan_shuffle_stages(
    num_blocks: int, hash_bits: int, max_fan_out: int
) -> list[ShuffleStage]:
    """Plan the fewest stages of equal fan-out that co-locate equal hashes from all blocks."""
    if max_fan_out < 2:
        raise ValueError(f"{FAN_OUT_SETTING} must be at least 2")
    num_stages = 1
    while max_fan_out**num_stages < num_blocks:
        num_stages += 1
    fan_out = math.floor(num_blocks ** (1 / num_stages))
    while fan_out**num_stages < num_blocks:
        fan_out += 1
    place_values = [fan_out**stage for stage in range(num_stages)]
    return [
        ShuffleStage(fan_out, 2**hash_bits // (place * fan_out) + 1, place)
        for place in place_values
    ]


def join_corpus_counts(
    blocks: TextBlocks,
    hash_bits: int,
    count_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    finalize_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``finalize_fn(block, totals)`` to every block and return the combined rows.

    ``count_fn(block)`` returns the block's distinct ``hash_bits``-bit hashes in ascending order,
    and a count for each. ``totals`` holds those counts summed over all blocks, in the same order.
    """
    max_fan_out = int(
        blocks.parcels.sparkSession.conf.get(FAN_OUT_SETTING, str(DEFAULT_FAN_OUT))
    )
    first_stage, *remaining_stages = plan_shuffle_stages(
        blocks.count, hash_bits, max_fan_out
    )

    def emit_counts(block: pa.Table) -> pa.Table:
        return _partition_by_hash(
            block["block"][0].as_py(), *count_fn(block), first_stage
        )

    def finalize_block(block: pa.Table, totals_table: pa.Table) -> pa.Table:
        return finalize_fn(block, _concat_totals(totals_table))

    return blocks.map_with(
        _compute_global_totals(
            blocks, blocks.map(emit_counts, GRAM_COUNTS_SCHEMA), remaining_stages
        ),
        finalize_block,
        schema,
    )


def _compute_global_totals(
    blocks: TextBlocks, counts_df: DataFrame, remaining_stages: list[ShuffleStage]
) -> DataFrame:
    """Map each ``GRAM_COUNTS_SCHEMA`` row to a corpus-wide ``TOTALS_SCHEMA`` row keyed by sender."""

    def compute_totals(counts_table: pa.Table) -> pa.Table:
        _, counts, inverse = _aggregate_counts(counts_table)
        return _split_totals_by_sender(counts_table, counts[inverse])

    def forward_partial_counts(counts_table: pa.Table) -> pa.Table:
        distinct_hashes, counts, _ = _aggregate_counts(counts_table)
        return _partition_by_hash(
            counts_table["partition"][0].as_py(),
            distinct_hashes,
            counts,
            remaining_stages[0],
        )

    def propagate_totals(counts_table: pa.Table, totals_table: pa.Table) -> pa.Table:
        _, _, inverse = _aggregate_counts(counts_table)
        return _split_totals_by_sender(
            counts_table, _concat_totals(totals_table)[inverse]
        )

    partitions = blocks.spread(counts_df, "partition")
    if not remaining_stages:
        return partitions.applyInArrow(compute_totals, TOTALS_SCHEMA)
    totals_df = _compute_global_totals(
        blocks,
        partitions.applyInArrow(forward_partial_counts, GRAM_COUNTS_SCHEMA),
        remaining_stages[1:],
    )
    return partitions.cogroup(blocks.spread(totals_df)).applyInArrow(
        propagate_totals, TOTALS_SCHEMA
    )


def _partition_by_hash(
    sender: int, hashes: np.ndarray, counts: np.ndarray, stage: ShuffleStage
) -> pa.Table:
    width = np.uint64(stage.width)
    range_ids = hashes // width
    starts, _ = find_runs(range_ids)
    deltas = np.diff(hashes, prepend=np.uint64(0))
    deltas[starts] = hashes[starts] % width
    # The low 32 bits of each delta are effectively random, so only the high 32 bits are compressed.
    low, high, counts = (
        np.split(column, starts)[1:]
        for column in (deltas.astype("<u4"), deltas >> 32, counts)
    )
    return pa.table(
        {
            "partition": stage.partitions(sender, range_ids[starts]),
            "sender": np.full(len(starts), sender, np.int64),
            "low_gaps": pa.array([part.tobytes() for part in low], pa.binary()),
            "high_gaps": _compress_arrays(high),
            "counts": _compress_arrays(counts),
        }
    )


def _aggregate_counts(
    counts_table: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a partition's distinct hashes, their summed counts, and each input hash's index in them.

    Hashes are relative to the start of the partition's range.
    """
    hashes = [
        np.cumsum(high << 32 | np.frombuffer(low, "<u4"))
        for high, low in zip(
            _decompress_arrays(counts_table["high_gaps"]),
            counts_table["low_gaps"].to_pylist(),
        )
    ]
    distinct_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.bincount(
        inverse, np.concatenate(_decompress_arrays(counts_table["counts"]))
    ).astype(np.int64)
    return distinct_hashes.view(np.uint64), counts, inverse


def _split_totals_by_sender(counts_table: pa.Table, totals: np.ndarray) -> pa.Table:
    """Split the totals for all input hashes into one row per sender."""
    sizes = byte_lengths(counts_table["low_gaps"]) // np.dtype("<u4").itemsize
    compressed = _compress_arrays(np.split(totals, sizes_to_offsets(sizes)[1:-1]))
    return pa.table(
        {
            "address": counts_table["sender"],
            "partition": counts_table["partition"],
            "totals": compressed,
        }
    )


def _concat_totals(totals_table: pa.Table) -> np.ndarray:
    """Concatenate the totals returned to one sender, in the order of its hashes."""
    return np.concatenate(
        [
            np.empty(0, np.int64),
            *_decompress_arrays(totals_table.sort_by("partition")["totals"]),
        ]
    )


def _compress_arrays(arrays: list[np.ndarray]) -> pa.Array:
    """Compress arrays of small integers, split into byte planes so zero high bytes compress well."""
    compress = zstandard.ZstdCompressor(level=1).compress
    byte_planes = (
        array.astype("<i8").view(np.uint8).reshape(-1, 8).T for array in arrays
    )
    return pa.array(
        [compress(np.ascontiguousarray(planes)) for planes in byte_planes], pa.binary()
    )


def _decompress_arrays(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = (
        np.frombuffer(decompress(blob), np.uint8).reshape(8, -1)
        for blob in compressed.to_pylist()
    )
    return [
        np.ascontiguousarray(planes.T).view("<i8").ravel() for planes in byte_planes
    ]
