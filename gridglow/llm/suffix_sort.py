"""Deep-shallow suffix sorting, vectorized across many buckets of suffixes.

Based on Manzini and Ferragina, "Engineering a lightweight suffix array construction algorithm",
2004: multikey quicksort orders suffixes by their leading bytes, and blind tries order the groups
that are still tied. Each step processes all unsorted groups at once using array operations.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridglow.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

WORD_BYTES = 8
SHALLOW_DEPTH = 16
COMPARE_BATCH_BYTES = 2**20


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes of ``data`` by bucket, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array, as indices into
    ``starts``, and a mask of the entries that match the previous entry in both bucket and all
    ``depth`` bytes.
    """
    order = np.argsort(buckets)
    tied = np.zeros(len(order), bool)
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % WORD_BYTES)
    groups = _multikey_quicksort(
        data, starts, order, *find_runs(buckets[order]), shallow_depth
    )
    _blind_trie_sort(data, starts, order, tied, *groups, depth)
    return order, tied


def sliding_word_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the 8-byte integer starting at ``data[i]``."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), dtype, data, strides=(1,))


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges of ``order`` in place by ``max_depth`` bytes and return the ranges still tied."""
    words = sliding_word_view(data, ">u8")
    rng = np.random.default_rng(0)
    depth, tied_groups = np.zeros_like(sizes), []
    while True:
        tied_groups.append(
            np.stack([offsets, sizes])[:, (sizes > 1) & (depth == max_depth)]
        )
        active = (sizes > 1) & (depth < max_depth)
        offsets = offsets[active]
        sizes = sizes[active]
        depth = depth[active]
        if not len(sizes):
            return tuple(np.concatenate(tied_groups, axis=1))
        indices = concat_ranges(offsets, sizes)
        group = np.repeat(np.arange(len(sizes)), sizes)
        suffix_ids = order[indices]
        key = words[starts[suffix_ids] + depth[group]].astype(np.uint64)
        pivot = key[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][group]
        partition = 3 * group + (key >= pivot) + (key > pivot)
        permutation = np.argsort(partition, kind="stable")
        order[indices] = suffix_ids[permutation]
        run_starts, sizes = find_runs(partition[permutation])
        parent, side = np.divmod(partition[permutation[run_starts]], 3)
        # Only suffixes equal to the pivot advance to their next word.
        offsets = indices[run_starts]
        depth = depth[parent] + WORD_BYTES * (side == 1)


def _blind_trie_sort(
    data: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    tied: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    depth: int,
) -> None:
    """Finish sorting the given ranges of ``order`` in place by building a blind trie for each.

    A blind trie stores only a depth per node and the first byte per edge, so inserting a suffix
    takes one full comparison with a leaf. Each pass picks one leaf per subtrie and attaches the
    other suffixes to that leaf's path, at the depth and byte where they diverge. Suffixes sharing
    an edge form a subtrie in the next pass. ``order`` stores the edges from left to right.
    """
    rng = np.random.default_rng(0)
    while len(sizes):
        indices = concat_ranges(offsets, sizes)
        trie = np.repeat(np.arange(len(sizes)), sizes)
        suffix_ids = order[indices]
        suffix = starts[suffix_ids]
        leaf = starts[order[offsets + rng.integers(sizes)]][trie]
        lcp = _common_prefix_lengths(data, suffix, leaf, depth)
        matches_leaf = lcp == depth
        branch_depth = np.minimum(lcp, depth - 1)
        byte = data[suffix + branch_depth]
        # Edges left of the path sort by increasing depth, edges right of it by decreasing depth.
        path_rank = np.where(byte > data[leaf + branch_depth], 2 * depth - lcp, lcp)
        edge_key = (trie * (2 * depth + 1) + path_rank) * 256 + byte
        permutation = np.argsort(edge_key, kind="stable")
        order[indices] = suffix_ids[permutation]
        run_starts, sizes = find_runs(edge_key[permutation])
        tied[indices] = matches_leaf[permutation]
        tied[indices[run_starts]] = False
        active = (sizes > 1) & ~matches_leaf[permutation[run_starts]]
        offsets = indices[run_starts[active]]
        sizes = sizes[active]


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    windows = sliding_window_view(data, depth)
    lengths = np.full(len(left), depth)
    pairs = np.flatnonzero(left != right)
    batch_size = COMPARE_BATCH_BYTES // depth + 1
    for start in range(0, len(pairs), batch_size):
        batch = pairs[start : start + batch_size]
        differs = windows[left[batch]] != windows[right[batch]]
        first_diff = differs.argmax(axis=1)
        lengths[batch] = np.where(
            differs[np.arange(len(batch)), first_diff], first_diff, depth
        )
    return lengths
