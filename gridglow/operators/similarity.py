"""Vocabulary similarity between grid cells.

Shared words are counted by multiplying the word-by-cell incidence matrix by its transpose. The
vocabulary is sharded across tasks, each of which emits one row of partial counts per cell, so a word
used in every cell never explodes into a row per pair of cells.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    pmod,
    size,
    xxhash64,
)

from gridglow.distributed.tasks import register_pickle_by_value
from gridglow.distributed.workspace import materialize
from gridglow.operators.words import explode_words

WORDS_PER_TASK = 200_000
MAX_MATRIX_ENTRIES = 1 << 23
MIN_SHARDS = 4
PARTIALS_PER_TASK = 256

register_pickle_by_value(__name__)


def find_similar_cells(
    posts: DataFrame,
    stop_words: DataFrame,
    top_n: int = 5,
    words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """Return each cell's ``top_n`` most similar cells by exact Jaccard similarity of their words."""
    incidence_df = materialize(
        explode_words(posts, stop_words)
        .select("word", "cell_id")
        .distinct()
        .groupBy("word")
        .agg(collect_list("cell_id").alias("cells"))
    )
    # Safe to collect: the lists above and this table have at most one entry per grid cell.
    vocab_counts = (
        incidence_df.select(explode("cells").alias("cell_id"))
        .groupBy("cell_id")
        .count()
    )
    vocab_counts = vocab_counts.toArrow().sort_by("cell_id")
    cell_ids = vocab_counts["cell_id"].to_numpy()
    vocab_sizes = vocab_counts["count"].to_numpy()

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_shared_words(
            pa.concat_arrays([batch["cells"] for batch in batches]), cell_ids
        )

    def rank_matches(partials: pa.Table) -> pa.Table:
        return _select_top_matches(partials, cell_ids, vocab_sizes, top_n)

    shared_words_df = incidence_df.where(size("cells") > 1)
    num_shards = max(shared_words_df.count() // words_per_task + 1, MIN_SHARDS)
    return (
        shared_words_df.select(
            "cells", pmod(xxhash64("word"), lit(num_shards)).cast("int").alias("shard")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(count_shared, "position LONG, shared BINARY")
        .groupBy(floor(col("position") / max(1, PARTIALS_PER_TASK // num_shards)))
        .applyInArrow(
            rank_matches,
            "cell_id LONG, match_rank INT, other_cell_id LONG, similarity DOUBLE",
        )
    )


def _count_shared_words(
    cell_lists: pa.ListArray, cell_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each cell's ``position`` and its ``shared`` word counts with every cell, for one shard.

    Rows are compressed and emitted in blocks, so a fine grid's full matrix is never held in memory.
    """
    block_size = max(1, MAX_MATRIX_ENTRIES // len(cell_ids))
    for cell_start in range(0, len(cell_ids), block_size):
        positions = np.arange(cell_start, min(cell_start + block_size, len(cell_ids)))
        counts = np.zeros((len(positions), len(cell_ids)), dtype=np.int32)
        for word_start in range(0, len(cell_lists), block_size):
            word_block = cell_lists.slice(word_start, block_size)
            matrix = np.zeros((len(word_block), len(cell_ids)), dtype=np.float32)
            word_indices = np.repeat(
                np.arange(len(word_block)), word_block.value_lengths()
            )
            matrix[word_indices, np.searchsorted(cell_ids, word_block.flatten())] = 1
            counts += (
                matrix[:, cell_start : cell_start + block_size].T @ matrix
            ).astype(np.int32)
        yield pa.record_batch(
            {"position": positions, "shared": [zlib.compress(row, 1) for row in counts]}
        )


def _select_top_matches(
    partials: pa.Table, cell_ids: np.ndarray, vocab_sizes: np.ndarray, top_n: int
) -> pa.Table:
    positions, row_indices = np.unique(partials["position"], return_inverse=True)
    shared_counts = np.zeros((len(positions), len(cell_ids)), dtype=np.int64)
    for row_idx, compressed_counts in zip(row_indices, partials["shared"]):
        shared_counts[row_idx] += np.frombuffer(
            zlib.decompress(compressed_counts.as_buffer()), dtype=np.int32
        )
    shared_counts[np.arange(len(positions)), positions] = 0

    similarity = shared_counts / (
        vocab_sizes[positions, None] + vocab_sizes - shared_counts
    )
    top_indices = np.argsort(-similarity, axis=1, kind="stable")[:, :top_n]
    row_idx, rank_idx = np.nonzero(
        np.take_along_axis(shared_counts, top_indices, axis=1)
    )
    match_idx = top_indices[row_idx, rank_idx]
    return pa.table(
        {
            "cell_id": cell_ids[positions[row_idx]],
            "match_rank": (rank_idx + 1).astype(np.int32),
            "other_cell_id": cell_ids[match_idx],
            "similarity": similarity[row_idx, match_idx],
        }
    )
