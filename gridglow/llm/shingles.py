"""Shingle sets sorted by ascending document frequency, and exact overlap between two sets.

A *token* encodes a shingle, with its log-scaled frequency in the top byte and 56 bits of its hash
below. Sorting tokens therefore puts rare shingles first, in the same order for every document.
"""

from __future__ import annotations

import hashlib
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridglow.llm.arrays import extend_hashes, sizes_to_offsets, word_hashes
from gridglow.llm.blocks import TextBlocks
from gridglow.llm.gram_counts import join_corpus_counts

SHINGLE_SETS_SCHEMA = (
    "digest BINARY, text_id BIGINT, copies BIGINT, size BIGINT, tokens ARRAY<BIGINT>"
)
# Hash collisions in these bits only overestimate a shingle's frequency, so no pair is missed.
FREQUENCY_BITS = 48
SUFFIX_FILTER_DEPTH = 2


def build_shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return one row per distinct text, with its SHA-256 ``digest``, ``copies`` and set ``size``.

    ``text_id`` is the smallest id among the duplicates. ``tokens`` lists the shingles shared with
    other texts, which form the suffix of the frequency-sorted set. It is null if there are too few
    of them to reach a similarity of ``percent``.
    """
    count_fn = partial(_count_shingle_frequencies, width)
    sort_fn = partial(_sort_tokens_by_frequency, width, percent)
    blocks = TextBlocks.deal(docs.select("doc_id", "text"), distinct=True)
    return join_corpus_counts(
        blocks, FREQUENCY_BITS, count_fn, sort_fn, SHINGLE_SETS_SCHEMA
    )


def overlap_if_at_least(
    left: np.ndarray, right: np.ndarray, min_overlap: int
) -> int | None:
    """Return the intersection size of two sorted arrays, or None if below ``min_overlap``."""
    if min(len(left), len(right)) < min_overlap:
        return None
    last_prefix_token = min(left[-min_overlap], right[-min_overlap])
    i, j = (tokens.searchsorted(last_prefix_token, "right") for tokens in (left, right))
    overlap = _intersection_size(left[:i], right[:j])
    if overlap + suffix_bound(left[i:], right[j:], SUFFIX_FILTER_DEPTH) < min_overlap:
        return None
    overlap += _intersection_size(left[i:], right[j:])
    return overlap if overlap >= min_overlap else None


def suffix_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap, using a few binary searches.

    Both arrays are split at the middle token of ``right``; tokens can only match on the same side
    of that pivot.
    """
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    middle = len(right) // 2
    split = left.searchsorted(right[middle])
    pivot_match = int(split < len(left) and left[split] == right[middle])
    bound_below = suffix_bound(left[:split], right[:middle], depth - 1)
    return (
        bound_below
        + pivot_match
        + suffix_bound(left[split + pivot_match :], right[middle + 1 :], depth - 1)
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))


def _distinct_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    words, lengths = word_hashes(block["text"])
    shingle_hashes = reduce(
        extend_hashes, (np.roll(words, -shift) for shift in range(width))
    )
    shingle_sets = []
    for start, length in zip(sizes_to_offsets(lengths).tolist(), lengths.tolist()):
        if length >= width:
            ordered = np.sort(shingle_hashes[start : start + length - width + 1])
            shingle_sets.append(
                np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
            )
        elif length:
            shingle_sets.append(
                reduce(extend_hashes, words[start : start + length, None])
            )
        else:
            shingle_sets.append(words[:0])
    return np.concatenate(shingle_sets), np.array(
        [len(shingles) for shingles in shingle_sets], np.int64
    )


def _count_shingle_frequencies(
    width: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _ = _distinct_shingles(block, width)
    return np.unique(shingles >> (64 - FREQUENCY_BITS), return_counts=True)


def _sort_tokens_by_frequency(
    width: int, percent: int, block: pa.Table, totals: np.ndarray
) -> pa.Table:
    shingles, sizes = _distinct_shingles(block, width)
    frequency = totals[
        np.unique(shingles >> (64 - FREQUENCY_BITS), return_inverse=True)[1]
    ]
    is_shared = frequency > 1
    log_frequency = np.minimum(4 * np.log2(frequency[is_shared]), 127).astype(np.int64)
    tokens = log_frequency << 56 | (shingles[is_shared] >> 8).astype(np.int64)
    tokens_by_text = np.split(
        tokens, sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)[1:-1]]
    )
    candidate_tokens = [
        (
            np.sort(text_tokens)
            if size and 100 * len(text_tokens) >= percent * size
            else None
        )
        for text_tokens, size in zip(tokens_by_text, sizes.tolist())
    ]
    digests = [hashlib.sha256(text.as_buffer()).digest() for text in block["text"]]
    return pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "text_id": block["doc_id"],
            "copies": block["copies"],
            "size": sizes,
            "tokens": pa.array(candidate_tokens, pa.list_(pa.int64())),
        }
    )
