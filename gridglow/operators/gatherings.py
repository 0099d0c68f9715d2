"""Neighbour counts and density clustering based on distance rather than grid cells.

Inputs must be deduplicated posts with valid locations. Posts at the same point are aggregated into
one weighted site before any search, so skew towards a single point adds no search cost.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    nvl,
    pmod,
    struct,
    unix_micros,
    when,
)

from gridglow.distributed import proximity
from gridglow.distributed.components import connected_components
from gridglow.distributed.lookups import LookupTable, join_summary
from gridglow.distributed.workspace import materialize
from gridglow.functions.geo import AXES, chord_length, unit_vector
from gridglow.functions.ticks import DEFAULT_CADENCE, MICROS_PER_SECOND

SITE_BBOX_COLUMNS = ("site.low", "site.high")


def count_recent_nearby_posts(
    posts: DataFrame,
    radius_km: float = 0.25,
    window_seconds: int = DEFAULT_CADENCE.window,
) -> DataFrame:
    """For each post, count other posts within ``radius_km`` in the trailing ``window_seconds``."""
    chord_radius = chord_length(radius_km)
    lookback_micros = window_seconds * MICROS_PER_SECOND
    voxel_size = 8 * chord_radius
    site_keys = ["lat", "lon", "t"]
    arrivals = materialize(
        posts.select("post_id", "lat", "lon", unix_micros("received_at").alias("t"))
    )
    sites = materialize(arrivals.groupBy(*site_keys).agg(count("*").alias("weight")))
    sites = sites.withColumns(
        unit_vector() | {"period": col("t") - pmod("t", lit(lookback_micros))}
    )

    current_and_previous_period = explode(
        array("period", col("period") - lookback_micros)
    )
    probes = proximity.explode_neighbor_voxels(
        sites.withColumnRenamed("weight", "posts"), voxel_size, chord_radius
    )
    matches = proximity.RangeSearch(chord_radius, lookback_micros).weights(
        probes.withColumn("period", current_and_previous_period),
        sites.withColumn("cube", proximity.voxel_id(voxel_size)),
        ["cube", "period"],
    )
    site_counts = matches.groupBy(*site_keys, "posts").agg(
        (F.sum("weight") - 1).alias("nearby_count")
    )
    joined = join_summary(
        arrivals, materialize(site_counts), site_keys, row_count="posts"
    )
    return joined.select("post_id", "nearby_count")


def find_density_clusters(
    posts: DataFrame, radius_km: float = 1.0, min_neighbors: int = 4
) -> DataFrame:
    """Run exact DBSCAN, labelling each post ``core``, ``border`` or ``noise`` with its cluster id.

    A cluster's id is its smallest core post id, and a border post gets the smallest cluster id
    within the radius. Space is divided into voxels small enough that all posts in one are neighbours
    (Gan and Tao, "DBSCAN revisited", 2015). A *dense* voxel has enough posts to make them all core,
    and becomes a single node identified by its smallest post id. Every other post is its own node;
    there are few of those per voxel, so enumerating their neighbours takes linear time.
    """
    chord_radius = chord_length(radius_km)
    voxel = proximity.voxel_id(0.999 * chord_radius / math.sqrt(3)).alias("cube")
    points = materialize(
        posts.withColumns(unit_vector()).select("post_id", *AXES, voxel)
    )
    dense_voxels = materialize(
        _summarize_cubes(points).where(col("posts") > min_neighbors)
    )
    voxel_nodes = dense_voxels.select("cube", "node", "posts")
    sites = materialize(
        join_summary(points, voxel_nodes, ["cube"], row_count="posts", how="left")
        .withColumns({"dense": isnotnull("node"), "node": coalesce("node", "post_id")})
        .groupBy("node", "dense", *AXES)
        .agg(count("*").alias("weight"))
    )
    sparse_sites = sites.where(~col("dense"))

    edges = materialize(
        proximity.join_within_radius(sparse_sites, sites, chord_radius)
        .groupBy("node", col("site.node").alias("other"))
        .agg(F.sum("site.weight").alias("weight"))
    )
    neighbor_counts = edges.groupBy("node").agg(F.sum("weight").alias("weight"))
    core_nodes = (
        neighbor_counts.where(col("weight") > min_neighbors)
        .select("node")
        .union(dense_voxels.select("node"))
    )
    core_edges = edges.join(core_nodes, "node", "semi").join(
        core_nodes.toDF("other"), "other", "semi"
    )
    clusters = _link_core_nodes(
        core_edges, dense_voxels, sites.where("dense"), chord_radius
    )

    is_core = bool_or(col("node") == col("other"))
    point_kind = when(is_core, "core").otherwise("border").alias("point_kind")
    core_neighbors = edges.join(clusters.toDF("other", "component"), "other").groupBy(
        "node"
    )
    labels = core_neighbors.agg(point_kind, F.min("component").alias("cluster_id"))
    sparse_posts = (
        sparse_sites.select("node")
        .join(labels, "node", "left")
        .fillna("noise", "point_kind")
    )
    dense_posts = join_summary(
        points, voxel_nodes.join(clusters, "node"), ["cube"], "posts"
    )
    return sparse_posts.withColumnRenamed("node", "post_id").union(
        dense_posts.select("post_id", lit("core"), "component")
    )


def _summarize_cubes(points: DataFrame) -> DataFrame:
    """Return each voxel's post count, bounding box, and smallest post id with its position."""
    return points.groupBy("cube").agg(
        count("*").alias("posts"),
        F.min("post_id").alias("node"),
        *proximity.bounding_box(),
        *[min_by(axis, "post_id").alias(axis) for axis in AXES],
    )


def _link_core_nodes(
    sparse_edges: DataFrame,
    dense_voxels: DataFrame,
    dense_sites: DataFrame,
    chord_radius: float,
) -> DataFrame:
    """Return the ``component`` of every core ``node``, after adding edges between dense voxels.

    Most such edges are found from one sample post per voxel, or are implied by other edges. Only
    voxels that are still in different components but may be in range are compared site by site.
    """
    samples = dense_voxels.drop("cube", "posts")
    candidate_pairs = materialize(
        proximity.join_within_radius(samples, samples, 3 * chord_radius)
        .where(col("node") >= col("site.node"))
        .where(
            proximity.boxes_within_radius(
                ("low", "high"), SITE_BBOX_COLUMNS, chord_radius
            )
        )
        .select(
            "node", "site", proximity.is_within_radius(chord_radius).alias("linked")
        )
        .withColumn("other", col("site.node"))
    )
    edge_columns = ("node", "other")
    confirmed_edges = sparse_edges.select(*edge_columns).union(
        candidate_pairs.where("linked").select(*edge_columns)
    )
    initial_components = connected_components(confirmed_edges)

    cross_component_pairs = (
        candidate_pairs.join(initial_components, "node")
        .join(initial_components.toDF("other", "other_component"), "other")
        .where(col("component") != col("other_component"))
    )
    unresolved_pairs = LookupTable(cross_component_pairs, ["node"])
    if unresolved_pairs.is_empty:
        return initial_components
    merged = connected_components(
        _find_adjacent_components(unresolved_pairs, dense_sites, chord_radius).toDF(
            *edge_columns
        )
    )
    relabelled = initial_components.join(
        merged.toDF("component", "merged"), "component", "left"
    )
    return materialize(
        relabelled.select("node", nvl("merged", "component").alias("component"))
    )


def _find_adjacent_components(
    unresolved_pairs: LookupTable, dense_sites: DataFrame, chord_radius: float
) -> DataFrame:
    probes = (
        unresolved_pairs.join(
            dense_sites.select("node", struct(*AXES).alias("position"))
        )
        .where(
            proximity.boxes_within_radius(
                ("position", "position"), SITE_BBOX_COLUMNS, chord_radius
            )
        )
        .select(
            "other", "component", "other_component", "position.*", lit(0).alias("t")
        )
    )
    targets = dense_sites.withColumns({"other": col("node"), "t": lit(0)})
    matches = proximity.RangeSearch(chord_radius).weights(
        materialize(probes), targets, ["other"]
    )
    return matches.select("component", "other_component").distinct()
