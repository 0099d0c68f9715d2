"""Exact fixed-radius neighbor search over unit vectors ``x, y, z``, at any point density.

Space is partitioned into voxels, and each *probe* (query point) is matched only to the buckets of
*sites* (data points) that overlap its radius. Sparse buckets are joined to their probes directly.
Dense buckets are never expanded into pairs: a probe that covers the bucket's bounding box uses the
pre-aggregated total, and one that misses the box is pruned. The remaining probes search the bucket
with a k-d tree if it fits in one task, or otherwise by splitting it into slices and recursing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from gridglow.distributed.kd_tree import sum_weights_in_range
from gridglow.distributed.lookups import LookupTable, join_skewed
from gridglow.distributed.tasks import repartition_and_group
from gridglow.distributed.workspace import materialize
from gridglow.functions.geo import AXES

DENSE_VOXEL_THRESHOLD = 256
NUM_SLICES = 8
AXIS_BITS = 21
DIMENSIONS = (*AXES, "t")


def voxel_id(voxel_size: float) -> Column:
    """Return the id of the voxel with edge length ``voxel_size`` containing the row's position."""
    return _encode_voxel_id(
        [floor(col(axis) / voxel_size) for axis in AXES], voxel_size
    )


def explode_neighbor_voxels(
    probes: DataFrame, voxel_size: float, radius: float
) -> DataFrame:
    """Return one row per probe and voxel (``cube``) that could contain a site within ``radius``."""
    index_cols = [f"cube_{axis}" for axis in AXES]
    for axis, index_col in zip(AXES, index_cols):
        first, last = (
            floor((col(axis) + offset) / voxel_size) for offset in (-radius, radius)
        )
        probes = probes.withColumn(index_col, explode(sequence(first, last)))
    encoded_id = _encode_voxel_id(
        [col(index_col) for index_col in index_cols], voxel_size
    )
    return probes.withColumn("cube", encoded_id).drop(*index_cols)


def is_within_radius(radius: float) -> Column:
    """Check whether the row's position is within ``radius`` of its ``site`` struct, inclusive."""
    return _is_norm_at_most([col(axis) - col("site")[axis] for axis in AXES], radius)


def bounding_box(dimensions: Sequence[str] = AXES) -> list[Column]:
    """Return aggregates for the ``low`` and ``high`` corner structs of a group's bounding box."""
    return [
        struct(*[agg_fn(name).alias(name) for name in dimensions]).alias(corner)
        for corner, agg_fn in (("low", F.min), ("high", F.max))
    ]


def boxes_within_radius(
    box: tuple[str, str], other_box: tuple[str, str], radius: float
) -> Column:
    """Check whether two boxes, given as (low, high) column names, are at most ``radius`` apart."""
    (low, high), (other_low, other_high) = map(col, box), map(col, other_box)
    gaps = [
        greatest(low[axis] - other_high[axis], other_low[axis] - high[axis], lit(0.0))
        for axis in AXES
    ]
    return _is_norm_at_most(gaps, radius)


def join_within_radius(probes: DataFrame, sites: DataFrame, radius: float) -> DataFrame:
    """Join each probe to every site within ``radius``, added as a ``site`` struct.

    The output size is linear in the input only if the number of probes per voxel is bounded. Voxels
    with too many sites are salted across tasks.
    """
    voxel_size = 4 * radius
    bucketed_sites = sites.select(
        voxel_id(voxel_size).alias("cube"), struct("*").alias("site")
    )
    candidates = join_skewed(
        explode_neighbor_voxels(probes, voxel_size, radius), bucketed_sites, ["cube"]
    )
    return candidates.where(is_within_radius(radius)).drop("cube")


@dataclass(frozen=True)
class RangeSearch:
    """Sums the weights of the sites within radius ``reach`` and ``[t - lookback, t]`` of a probe.

    Probes and sites have a position and an integer time ``t``; sites also have a ``weight``. Each
    task receives at most roughly ``task_size`` rows from either side.
    """

    reach: float
    lookback: int = 0
    task_size: int = 250_000

    def weights(
        self, probes: DataFrame, sites: DataFrame, bucket_cols: Sequence[str]
    ) -> DataFrame:
        """Return the probe columns and a partial ``weight`` from sites in the same bucket.

        The caller must sum the partial weights. Probes with no sites in range are omitted.
        """
        # Re-alias the columns to avoid an ambiguous self-join when both sides share a source.
        site_cols = [*bucket_cols, *DIMENSIONS, "weight"]
        sites = sites.select(*[col(name).alias(name) for name in site_cols])
        agg_exprs = [count("*").alias("site_count"), F.sum("weight").alias("total")]
        bucket_stats = sites.groupBy(*bucket_cols).agg(
            *agg_exprs, *bounding_box(DIMENSIONS)
        )
        dense_buckets = LookupTable(
            bucket_stats.where(col("site_count") > DENSE_VOXEL_THRESHOLD), bucket_cols
        )
        if dense_buckets.is_empty:
            return self._join(probes, sites, bucket_cols)

        dense_probes = dense_buckets.join(probes).withColumn("position", struct(*AXES))
        partial_overlaps = dense_probes.where(self._touches_box() & ~self._covers_box())
        num_shards = ceil(count("*") / self.task_size).alias("shards")
        buckets_to_search = materialize(
            partial_overlaps.groupBy(*bucket_stats.columns).agg(num_shards)
        )

        full_overlaps = dense_probes.where(self._covers_box()).select(
            *probes.columns, "total"
        )
        sparse_matches = self._join(
            dense_buckets.join(probes, "anti"),
            dense_buckets.join(sites, "anti"),
            bucket_cols,
        )
        result = sparse_matches.unionByName(
            full_overlaps.withColumnRenamed("total", "weight")
        )
        fits_in_task = col("site_count") <= self.task_size
        for condition, search_fn in (
            (fits_in_task, self._in_tasks),
            (~fits_in_task, self._in_slices),
        ):
            buckets = LookupTable(buckets_to_search.where(condition), bucket_cols)
            if not buckets.is_empty:
                matches = search_fn(
                    partial_overlaps.select(*probes.columns), sites, buckets
                )
                result = result.unionByName(matches)
        return result

    def _join(
        self, probes: DataFrame, sites: DataFrame, bucket_cols: Sequence[str]
    ) -> DataFrame:
        in_time_range = col("site.t").between(col("t") - self.lookback, col("t"))
        pairs = probes.join(
            sites.select(*bucket_cols, struct("*").alias("site")), list(bucket_cols)
        )
        return pairs.where(in_time_range & is_within_radius(self.reach)).select(
            *probes.columns, "site.weight"
        )

    def _in_tasks(
        self, probes: DataFrame, sites: DataFrame, buckets: LookupTable
    ) -> DataFrame:
        """Shard each bucket's probes, replicate its sites per shard and search with a k-d tree."""
        probe_cols = probes.columns
        radius = self.reach
        lookback = self.lookback

        def search_shard(probe_table: pa.Table, site_table: pa.Table) -> pa.Table:
            weights = sum_weights_in_range(probe_table, site_table, radius, lookback)
            result = probe_table.select(probe_cols).append_column(
                "weight", pa.array(weights)
            )
            return result.filter(pa.array(weights > 0))

        group_keys = [*buckets.on, "shard"]
        probe_shard = pmod(xxhash64(*DIMENSIONS), col("shards")).alias("shard")
        all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
        return (
            repartition_and_group(
                buckets.join(probes).select(*probe_cols, probe_shard), group_keys
            )
            .cogroup(
                repartition_and_group(
                    buckets.join(sites).select(*sites.columns, all_shards), group_keys
                )
            )
            .applyInArrow(
                search_shard, probes.schema.toNullable().add("weight", "long")
            )
        )

    def _in_slices(
        self, probes: DataFrame, sites: DataFrame, buckets: LookupTable
    ) -> DataFrame:
        """Split each bucket along its longest normalized dimension and recurse into the slices."""
        slice_col = f"slice_{len(buckets.on)}"
        max_index = NUM_SLICES - 1

        def split_along(dim: str) -> Column:
            low = col("low")[dim]
            extent = col("high")[dim] - col("low")[dim]
            index = least(
                floor(try_divide(col(dim) - low, extent) * NUM_SLICES), lit(max_index)
            )
            scale = max(self.lookback, 1) if dim == "t" else self.reach
            return struct((extent / scale).alias("length"), index.alias("index"))

        site_slice = greatest(*map(split_along, DIMENSIONS))["index"].alias(slice_col)
        sliced_sites = materialize(
            buckets.join(sites).select(*sites.columns, site_slice)
        )
        all_slices = explode(sequence(lit(0).cast("long"), lit(max_index)))
        replicated_probes = materialize(buckets.join(probes, "semi")).withColumn(
            slice_col, all_slices
        )
        return self.weights(
            replicated_probes, sliced_sites, [*buckets.on, slice_col]
        ).drop(slice_col)

    def _touches_box(self) -> Column:
        overlaps_time_range = (col("low.t") <= col("t")) & (
            col("high.t") >= col("t") - self.lookback
        )
        return overlaps_time_range & boxes_within_radius(
            ("position", "position"), ("low", "high"), self.reach
        )

    def _covers_box(self) -> Column:
        covers_time_range = (col("high.t") <= col("t")) & (
            col("low.t") >= col("t") - self.lookback
        )
        to_farthest_corner = [
            greatest(col(axis) - col("low")[axis], col("high")[axis] - col(axis))
            for axis in AXES
        ]
        return covers_time_range & _is_norm_at_most(to_farthest_corner, self.reach)


def _is_norm_at_most(vector: list[Column], max_norm: float) -> Column:
    x, y, z = vector
    return x * x + y * y + z * z <= max_norm * max_norm


def _encode_voxel_id(indices: list[Column], voxel_size: float) -> Column:
    if 2 / voxel_size + 4 >= 2**AXIS_BITS:
        raise ValueError(
            "the search distance is too small; the least supported is about 11 metres"
        )
    x, y, z = indices
    return (x * 2**AXIS_BITS + y) * 2**AXIS_BITS + z
