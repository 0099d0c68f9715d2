"""In-memory k-d tree range search that runs within a single task on a bounded number of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gridglow.distributed.tasks import register_pickle_by_value
from gridglow.functions.geo import AXES

LEAF_SIZE = 48

register_pickle_by_value(__name__)


def sum_weights_in_range(
    probes: pa.Table, sites: pa.Table, radius: float, lookback: int
) -> np.ndarray:
    """For each probe, sum the weights of the sites within ``radius`` and ``[t - lookback, t]``.

    All probes traverse a k-d tree in one vectorized pass. Each node's sites stay sorted by time, so
    a node that lies entirely within a probe's radius is summed with two binary searches.
    """
    sites = sites.sort_by("t")
    probe_coords, site_coords = (
        np.column_stack([table[axis] for axis in AXES]) for table in (probes, sites)
    )
    probe_times = probes["t"].to_numpy()
    site_times = sites["t"].to_numpy()
    site_weights = sites["weight"].to_numpy()
    totals = np.zeros(probes.num_rows, dtype=np.int64)

    stack = [(np.arange(sites.num_rows), np.arange(probes.num_rows))]
    while stack:
        site_idx, probe_idx = stack.pop()
        if not (len(site_idx) and len(probe_idx)):
            continue
        points = site_coords[site_idx]
        times = site_times[site_idx]
        weights = site_weights[site_idx]
        low, high = points.min(axis=0), points.max(axis=0)
        start = np.searchsorted(times, probe_times[probe_idx] - lookback, "left")
        end = np.searchsorted(times, probe_times[probe_idx], "right")
        low_gap = low - probe_coords[probe_idx]
        high_gap = probe_coords[probe_idx] - high
        min_dist_sq = np.square(np.maximum(np.maximum(low_gap, high_gap), 0)).sum(
            axis=1
        )
        max_dist_sq = np.square(np.minimum(low_gap, high_gap)).sum(axis=1)

        covered = max_dist_sq <= radius * radius
        prefix_sums = np.concatenate([[0], np.cumsum(weights)])
        totals[probe_idx[covered]] += (
            prefix_sums[end[covered]] - prefix_sums[start[covered]]
        )

        partial_overlap = ~covered & (min_dist_sq <= radius * radius) & (start < end)
        probe_idx = probe_idx[partial_overlap]
        start = start[partial_overlap]
        end = end[partial_overlap]
        if (end - start).max(initial=0) > LEAF_SIZE:
            axis = np.argmax(high - low)
            in_upper_half = points[:, axis] - low[axis] > (high[axis] - low[axis]) / 2
            stack += [
                (site_idx[in_upper_half], probe_idx),
                (site_idx[~in_upper_half], probe_idx),
            ]
            continue
        while len(probe_idx):
            in_radius = (
                np.square(probe_coords[probe_idx] - points[start]).sum(axis=1)
                <= radius * radius
            )
            totals[probe_idx] += in_radius * weights[start]
            has_next = start + 1 < end
            probe_idx = probe_idx[has_next]
            start = start[has_next] + 1
            end = end[has_next]
    return totals
