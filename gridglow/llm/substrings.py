"""Exact substring deduplication: remove long repeated passages using a partitioned suffix array.

A *window* is the first ``length`` bytes of a suffix. Repeated windows are adjacent in a suffix
array (Lee et al., "Deduplicating training data makes language models better", 2022). Only equal
windows need to be adjacent, so the array is partitioned into independently sorted buckets:

1. A window's *anchor* is its minimizer: the position in its first half whose eight bytes have the
   lowest hash. Equal windows have the anchor at the same offset, followed by the same half window.
   These half windows are counted across the corpus, and a window whose half window is unique
   cannot repeat. Texts are scanned for anchors only once.
2. The remaining windows are shuffled to their anchor's bucket. Consecutive windows usually share
   an anchor, so they are sent as one *segment* of text (the ``piece`` column). Identical segments
   are deduplicated and sent once, with a count.
3. Each bucket's suffixes are sorted (:mod:`gridglow.llm.suffix_sort`), and the repeated ones are
   sent back to the block that holds their document.

Hashes are only used for partitioning. Removal is decided by comparing bytes.

Word-level passages are found the same way, after encoding each word as a fixed-width code.
Positions and lengths are measured in *symbols*, which are either bytes or word codes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridglow.llm.arrays import (
    HASH_MULTIPLIER,
    byte_lengths,
    concat_bytes,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    word_hashes,
)
from gridglow.llm.blocks import MESSAGE_SCHEMA, TextBlocks, gather, pack_messages
from gridglow.llm.gram_counts import join_corpus_counts
from gridglow.llm.suffix_sort import WORD_BYTES, sort_suffixes, sliding_word_view

SPANS_SCHEMA = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
CLEANED_SCHEMA = f"doc_id BIGINT, n_bytes BIGINT, removed {SPANS_SCHEMA}, kept BINARY"
ANCHOR_BITS = 56
CODE_BYTES = 4
SCAN_BATCH_SIZE = 2**16
# To limit skew, each segment of a hot anchor holds only the windows that start within this many
# bytes, and is partitioned by a hash of all the text those windows share.
HOT_PIECE_BYTES = 4


@dataclass(frozen=True)
class _SearchConfig:
    """Settings for a search over windows of ``length`` symbols, each ``width`` bytes wide.

    ``spell`` encodes a table of texts, returning the symbols as bytes and each text's offset in
    symbols.
    """

    spell: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    length: int
    width: int


def remove_repeated_passages(
    docs: DataFrame,
    length: int = 400,
    hot_anchor: int = 5_000,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Texts are processed in full, as UTF-8. All occurrences are removed, both within and across
    documents. Occurrences may overlap but never cross document boundaries. To limit skew, the
    windows of an anchor that occurs more than ``hot_anchor`` times are spread over many buckets,
    which does not change the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges and
    the ``kept`` bytes, which may be split inside a multi-byte character. A null text is treated as
    empty, a null id is passed through, and duplicate rows count as repeats of each other. Other
    columns are ignored, and empty input gives empty output.

    A passage of many short words may be shorter than ``length`` bytes. If ``report_words`` is set,
    an extra ``repeated_words`` column lists the maximal zero-based word ranges covered by repeated
    passages of that many words. This does not affect what is removed. Words are split on ASCII
    whitespace and compared by 32-bit hash, with A to Z lowercased.
    """
    if length < 2 * WORD_BYTES:
        raise ValueError(f"passages must be at least {2 * WORD_BYTES} bytes long")
    if report_words is not None and report_words * CODE_BYTES < 2 * WORD_BYTES:
        raise ValueError(
            f"passages must be at least {2 * WORD_BYTES // CODE_BYTES} words long"
        )
    blocks = TextBlocks.deal(docs.select("doc_id", "text"))
    searches = [_SearchConfig(_text_bytes, length, 1)]
    if report_words is not None:
        searches.append(_SearchConfig(_word_codes, report_words, CODE_BYTES))
    anchors = blocks.derive(partial(_collect_anchors, searches))
    select_fn = partial(_select_shared_runs, hot_anchor)
    shared = join_corpus_counts(
        anchors, ANCHOR_BITS, _count_anchors, select_fn, MESSAGE_SCHEMA
    )
    repeats_by_search = [_find_repeats(blocks, shared, search) for search in searches]
    if report_words is None:
        return blocks.map_with(
            repeats_by_search[0],
            partial(_remove_repeated_spans, length),
            CLEANED_SCHEMA,
        )

    def remove_and_report(block: pa.Table, parcels: pa.Table) -> pa.Table:
        cleaned = _remove_repeated_spans(
            length, block, parcels.filter(pc.invert(parcels["coded"]))
        )
        spans = _word_spans(report_words, block, parcels.filter(parcels["coded"]))
        return cleaned.append_column("repeated_words", spans)

    byte_repeats, word_repeats = repeats_by_search
    repeats = byte_repeats.withColumn("coded", lit(False)).union(
        word_repeats.withColumn("coded", lit(True))
    )
    return blocks.map_with(
        repeats, remove_and_report, f"{CLEANED_SCHEMA}, repeated_words {SPANS_SCHEMA}"
    )


def _text_bytes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return concat_bytes(block["text"].combine_chunks())


def _word_codes(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, sizes = word_hashes(block["text"])
    return hashes.astype(f"<u{CODE_BYTES}").view(np.uint8), sizes_to_offsets(sizes)


def _find_repeats(
    blocks: TextBlocks, shared: DataFrame, search: _SearchConfig
) -> DataFrame:
    """Return messages for each block, listing its runs of windows that repeat in the corpus."""
    segments = blocks.map_with(
        shared, partial(_partition_segments, search, blocks.count), MESSAGE_SCHEMA
    )

    def find_bucket_repeats(parcels: pa.Table) -> pa.Table:
        repeats = _find_repeated_windows(gather(parcels), search)
        return pack_messages(repeats.drop_columns("block"), repeats["block"].to_numpy())

    return blocks.spread(segments).applyInArrow(find_bucket_repeats, MESSAGE_SCHEMA)


def _collect_anchors(searches: list[_SearchConfig], block: pa.Table) -> pa.Table:
    return pa.concat_tables(_find_anchored_runs(search, block) for search in searches)


def _find_anchored_runs(search: _SearchConfig, block: pa.Table) -> pa.Table:
    """Group the windows of each ``row`` in a block into ordered runs that share an anchor.

    ``windows`` is the run length, ``lead`` is the anchor's offset in the run in symbols, and
    ``key`` is the hash of the anchor's half window.
    """
    data, offsets = search.spell(block)
    length = search.length
    half_length = search.length // 2
    # For each text, the half-open range of start positions whose window fits inside the text.
    bounds = np.stack(
        [offsets[:-1], np.maximum(offsets[:-1], offsets[1:] - length + 1)], 1
    ).ravel()
    words = sliding_word_view(data, "<u8")[:: search.width]
    change_points, anchors = _find_minimizers(
        words, half_length, offsets[-1] - length + 1
    )
    splits = np.sort(np.concatenate([change_points, bounds]))
    row, in_bounds = np.divmod(np.searchsorted(bounds, splits[:-1], "right"), 2)
    is_valid = (in_bounds == 1) & (splits[:-1] < splits[1:])
    start = splits[:-1][is_valid]
    windows = np.diff(splits)[is_valid]
    anchor = anchors[np.searchsorted(change_points, start, "right") - 1]
    return pa.table(
        {
            "width": np.full(len(start), search.width, np.uint8),
            "row": row[is_valid].astype(np.int32),
            "windows": windows.astype(np.int32),
            "lead": (anchor - start).astype(np.int32),
            "key": _anchor_keys(search, data.tobytes(), anchor),
        }
    )


def _anchor_keys(search: _SearchConfig, data: bytes, anchors: np.ndarray) -> np.ndarray:
    return _hash_windows(
        data, anchors, search.length - search.length // 2 + 1, search.width
    )


def _hash_windows(
    data: bytes, starts: np.ndarray, num_symbols: int, width: int
) -> np.ndarray:
    hash_fn = xxhash.xxh3_64_intdigest
    size = num_symbols * width
    hashes = [
        hash_fn(data[start : start + size]) for start in (starts * width).tolist()
    ]
    return np.array(hashes, np.uint64) >> (64 - ANCHOR_BITS)


def _find_minimizers(
    words: np.ndarray, window_size: int, num_windows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts where the minimizer changes, and each new minimizer's position.

    The minimizer is the leftmost lowest hash among ``window_size`` consecutive positions.
    """
    positions = np.arange(SCAN_BATCH_SIZE + window_size, dtype=np.uint64)
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for batch_start in range(0, num_windows, SCAN_BATCH_SIZE):
        hashes = (
            words[
                batch_start : min(batch_start + SCAN_BATCH_SIZE, num_windows)
                + window_size
                - 1
            ]
            * HASH_MULTIPLIER
        )
        minima = hashes >> 32 << 32 | positions[: len(hashes)]
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        run_starts, _ = find_runs(minima)
        change_points.append(batch_start + run_starts)
        anchors.append(
            batch_start + minima[run_starts].astype(np.uint32).astype(np.int64)
        )
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)
    distinct_idx, _ = find_runs(anchors)
    return change_points[distinct_idx], anchors[distinct_idx]


def _count_anchors(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(anchors["key"].to_numpy(), return_counts=True)


def _select_shared_runs(
    hot_anchor: int, anchors: pa.Table, totals: np.ndarray
) -> pa.Table:
    """Pack a block's runs with non-unique keys into a message, adding their in-text ``start``."""
    width, row, windows, key = _columns_to_numpy(
        anchors, "width", "row", "windows", "key"
    )
    key_count = totals[np.unique(key, return_inverse=True)[1]]
    # A run starts where the previous one ends, unless it is the first for its search and text.
    run_offsets = sizes_to_offsets(windows)[:-1]
    is_first_run = (np.diff(row, prepend=0) != 0) | (np.diff(width, prepend=0) != 0)
    start = run_offsets - np.maximum.accumulate(np.where(is_first_run, run_offsets, 0))
    runs = anchors.append_column("start", pa.array(start))
    shared = runs.append_column("hot", pa.array(key_count > hot_anchor)).filter(
        key_count > 1
    )
    # Drop the keys: they would double the message size and can be recomputed from the text.
    return pack_messages(
        shared.drop_columns(["block", "key"]), shared["block"].to_numpy()
    )


def _partition_segments(
    search: _SearchConfig, buckets: int, block: pa.Table, parcels: pa.Table
) -> pa.Table:
    """Route the segments of a block's shared runs to buckets, encoding only the texts involved.

    A segment's ``start`` is its position in its text plus the byte length of all earlier texts in
    the block. No text has more symbols than bytes, so this identifies the text without re-encoding.
    """
    if not parcels.num_rows:
        return parcels
    shared = gather(parcels)
    block_id = block["block"][0].as_py()
    shared = shared.filter(pc.equal(shared["width"], search.width))
    row, start, windows, anchor_offset, is_hot = _columns_to_numpy(
        shared, "row", "start", "windows", "lead", "hot"
    )
    unique_rows, text_idx = np.unique(row, return_inverse=True)
    data, offsets = search.spell(block.take(unique_rows))
    start = start + offsets[text_idx]
    segments = _build_segments(
        search,
        data.tobytes(),
        np.stack([start, windows, start + anchor_offset]),
        is_hot,
        block_id,
    )

    start, key = _columns_to_numpy(segments, "start", "key")
    text_idx = np.searchsorted(offsets, start, "right") - 1
    start = (
        start
        - offsets[text_idx]
        + sizes_to_offsets(byte_lengths(block["text"]))[unique_rows[text_idx]]
    )
    segments = segments.drop_columns("start").append_column("start", pa.array(start))
    segments = segments.append_column(
        "block", pa.array(np.full(segments.num_rows, block_id))
    )
    return pack_messages(segments, key % buckets)


def _build_segments(
    search: _SearchConfig,
    data: bytes,
    runs: np.ndarray,
    is_hot: np.ndarray,
    block_id: int,
) -> pa.Table:
    """Build a block's deduplicated segments from each run's start, window count and anchor."""
    length, width = search.length, search.width
    start, windows, anchor = runs[:, ~is_hot]
    cold_runs = np.stack(
        [start, windows, anchor, _anchor_keys(search, data, anchor).astype(np.int64)]
    )
    split_runs = _split_hot_runs(search, data, runs[:, is_hot])
    start, windows, anchor, key = np.concatenate([cold_runs, split_runs], axis=1)

    segment_ids: dict[bytes, int] = {}
    byte_ranges = zip(
        (start * width).tolist(), ((start + windows + length - 1) * width).tolist()
    )
    segment_id = np.array(
        [segment_ids.setdefault(data[a:b], len(segment_ids)) for a, b in byte_ranges],
        int,
    )
    _, first_idx, copies = np.unique(segment_id, return_index=True, return_counts=True)
    segments = {
        "start": start[first_idx],
        "windows": windows[first_idx],
        "key": key[first_idx],
        "lead": (anchor - start)[first_idx],
        "copies": copies,
        "piece": pa.array(list(segment_ids), pa.binary()),
    }
    # Duplicates of a segment need no sorting, so route them away from its possibly skewed bucket.
    is_duplicate = first_idx[segment_id] != np.arange(len(segment_id))
    dup_start, dup_end = merge_spans(
        start[is_duplicate], (start + windows)[is_duplicate]
    )
    duplicates = {
        "start": dup_start,
        "windows": dup_end - dup_start,
        "key": np.full(len(dup_start), block_id),
    }
    return pa.concat_tables(
        [pa.table(segments), pa.table(duplicates)], promote_options="default"
    )


def _split_hot_runs(
    search: _SearchConfig, data: bytes, hot_runs: np.ndarray
) -> np.ndarray:
    """Split runs at fixed offsets from the anchor, keying each part by its windows' shared text."""
    start, windows, anchor = hot_runs
    end, stride = start + windows, HOT_PIECE_BYTES // search.width
    nearest_part = (anchor - end + 1) // stride
    num_parts = (anchor - start) // stride - nearest_part + 1
    start, end, anchor = (
        np.repeat(column, num_parts) for column in (start, end, anchor)
    )
    last_start = anchor - stride * concat_ranges(nearest_part, num_parts)
    start, end = np.maximum(start, last_start - stride + 1), np.minimum(
        end, last_start + 1
    )
    key = _hash_windows(
        data, last_start, search.length - stride + 1, search.width
    ).astype(np.int64)
    return np.stack([start, end - start, anchor, key])


def _find_repeated_windows(bucket: pa.Table, search: _SearchConfig) -> pa.Table:
    """Return a bucket's runs of repeated windows as ``block``, ``start`` and ``windows``."""
    known_repeats = bucket.filter(bucket["piece"].is_null()).select(
        ["block", "start", "windows"]
    )
    candidates = bucket.filter(bucket["piece"].is_valid())
    if not candidates.num_rows:
        return known_repeats
    segments = candidates["piece"].combine_chunks().dictionary_encode()
    segment_id = segments.indices.to_numpy()
    _, first_idx = np.unique(segment_id, return_index=True)
    windows, key, anchor_offset = (
        candidates[name].to_numpy()[first_idx] for name in ("windows", "key", "lead")
    )
    copies = np.bincount(segment_id, candidates["copies"].to_numpy()).astype(np.int64)

    data, offsets = concat_bytes(segments.dictionary)
    window_segment = np.repeat(np.arange(len(windows)), windows)
    window_offset = concat_ranges(0, windows)
    group_key = (key * search.length + anchor_offset)[window_segment] - window_offset
    suffixes = offsets[window_segment] + window_offset * search.width
    order, is_tied = sort_suffixes(
        data, suffixes, group_key, search.length * search.width
    )
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = (
        is_tied | np.roll(is_tied, -1) | (copies[window_segment[order]] > 1)
    )

    run_start, run_size = find_runs(2 * window_segment + is_repeated)
    run_start, run_size = (
        run_start[is_repeated[run_start]],
        run_size[is_repeated[run_start]],
    )
    runs_per_segment = np.bincount(window_segment[run_start], minlength=len(windows))
    run_idx = concat_ranges(
        sizes_to_offsets(runs_per_segment)[segment_id], runs_per_segment[segment_id]
    )
    block, start = (
        candidates[name].to_numpy().repeat(runs_per_segment[segment_id])
        for name in ("block", "start")
    )
    new_repeats = pa.table(
        {
            "block": block,
            "start": start + window_offset[run_start[run_idx]],
            "windows": run_size[run_idx],
        }
    )
    return pa.concat_tables([known_repeats, new_repeats])


def _remove_repeated_spans(length: int, block: pa.Table, parcels: pa.Table) -> pa.Table:
    data, offsets = _text_bytes(block)
    removed, start, size = _merge_spans_by_text(
        offsets, *_covered_ranges(length, parcels)
    )
    kept_bytes = np.delete(data, concat_ranges(start, size))
    kept_offsets = offsets - sizes_to_offsets(size)[removed.offsets.to_numpy()]
    buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": removed,
            "kept": pa.Array.from_buffers(pa.large_binary(), len(block), buffers).cast(
                pa.binary()
            ),
        }
    )


def _word_spans(num_words: int, block: pa.Table, parcels: pa.Table) -> pa.ListArray:
    return _merge_spans_by_text(
        sizes_to_offsets(byte_lengths(block["text"])),
        *_covered_ranges(num_words, parcels),
    )[0]


def _columns_to_numpy(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def _covered_ranges(length: int, parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each reported run of windows and the end of its last window."""
    start = windows = np.empty(0, np.int64)
    if parcels.num_rows:
        start, windows = (column.to_numpy() for column in gather(parcels).columns)
    return start, start + windows + length - 1


def _merge_spans_by_text(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Merge a block's spans, returning a list per text plus block-level starts and sizes."""
    # Insert a one-position gap between texts so that spans never merge across a text boundary.
    row = np.searchsorted(offsets, start, "right") - 1
    padded_offsets = offsets + np.arange(len(offsets))
    start, end = merge_spans(start + row, end + row)
    row = np.searchsorted(padded_offsets, start, "right") - 1
    list_offsets = np.searchsorted(row, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [start - padded_offsets[row], end - padded_offsets[row]], ["start", "end"]
    )
    return (
        pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans),
        start - row,
        end - start,
    )
