"""Spatial clustering of grid cells: hot zones, their tracks over time, and peak basins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
)

from gridglow.distributed.components import connected_components
from gridglow.distributed.workspace import materialize
from gridglow.functions.grid import Grid
from gridglow.functions.ticks import MINUTE, period_index
from gridglow.operators.activity import count_by_cell, count_by_minute

FINE_GRID = Grid(0.25)
TRACK_GRID = Grid(1)


def label_connected_cells(
    cells: DataFrame, grid: Grid, layers_apart: int = 0
) -> DataFrame:
    """Add a connected ``component`` ID to rows with a ``cell_id`` and an integer ``layer``.

    Rows are connected if their cells are equal or adjacent and their layers differ by at most
    ``layers_apart``. The ID is the minimum ``layer * grid.size + cell_id`` in the component.
    """
    nodes_df = materialize(
        cells.withColumn("node", col("layer") * grid.size + col("cell_id"))
    )
    neighbour_node = (col("layer") - col("back")) * grid.size + col("neighbour")
    edges_df = (
        nodes_df.withColumn("neighbour", explode(grid.block()))
        .withColumn("back", explode(sequence(lit(0), lit(layers_apart))))
        .select("node", neighbour_node.alias("other"))
        .where(col("other") <= col("node"))
        .join(nodes_df.select(col("node").alias("other")), "other", "semi")
    )
    return nodes_df.join(connected_components(edges_df), "node").drop("node")


def find_hot_zones(
    posts: DataFrame, grid: Grid = FINE_GRID, min_posts: int = 2
) -> DataFrame:
    """Cluster adjacent cells with at least ``min_posts`` into zones, keyed by their lowest cell ID."""
    hot_cells_df = count_by_cell(posts).where(col("post_count") >= min_posts)
    cells_df = label_connected_cells(
        hot_cells_df.withColumn("layer", lit(0)), grid
    ).select("cell_id", "post_count", col("component").alias("zone_id"))
    zones_df = cells_df.groupBy("zone_id").agg(
        count("*").alias("zone_cells"), F.sum("post_count").alias("zone_posts")
    )
    return cells_df.join(zones_df, "zone_id").select(
        *cells_df.columns, "zone_cells", "zone_posts"
    )


def track_hot_zones(
    posts: DataFrame, grid: Grid = TRACK_GRID, min_posts: int = 2
) -> DataFrame:
    """Track hot zones across consecutive minutes, merging zones that ever connect into one track."""
    hot_cells_df = count_by_minute(posts).where(col("activity") >= min_posts)
    layered_df = hot_cells_df.withColumn("layer", period_index("minute_start", MINUTE))
    labelled_df = label_connected_cells(layered_df, grid, layers_apart=1)
    track_stats_df = (
        labelled_df.groupBy("component", "minute_start")
        .agg(F.sum("activity").alias("activity"))
        .groupBy("component")
        .agg(
            F.min("minute_start").alias("first_minute"),
            F.max("minute_start").alias("last_minute"),
            F.sum("activity").alias("post_count"),
            F.max("activity").alias("peak_posts"),
        )
    )
    cell_counts_df = labelled_df.groupBy("component").agg(
        count_distinct("cell_id").alias("cell_count")
    )
    origin_cell_id = pmod("component", lit(grid.size)).alias("origin_cell_id")
    return track_stats_df.join(cell_counts_df, "component").select(
        "first_minute",
        origin_cell_id,
        "last_minute",
        "cell_count",
        "post_count",
        "peak_posts",
    )


def assign_peak_basins(posts: DataFrame, grid: Grid = FINE_GRID) -> DataFrame:
    """Assign each non-empty cell to a local peak by hill climbing to the neighbour with most posts.

    Ties are broken by lowest cell ID. ``hops`` is the number of steps to the peak.
    """
    counts_df = materialize(count_by_cell(posts))
    neighbours_df = counts_df.select(
        explode(grid.block()).alias("cell_id"),
        col("cell_id").alias("target"),
        col("post_count").alias("height"),
    )
    pointers_df = (
        counts_df.join(neighbours_df, "cell_id")
        .groupBy("cell_id", "post_count")
        .agg(min_by("target", struct(-col("height"), "target")).alias("target"))
        .withColumn("at_peak", col("target") == col("cell_id"))
        .withColumn("hops", when(col("at_peak"), 0).otherwise(1))
    )
    cells_df = _resolve_peak_pointers(pointers_df).select(
        "cell_id", "post_count", col("target").alias("peak_cell_id"), "hops"
    )
    basins_df = cells_df.groupBy("peak_cell_id").agg(
        F.sum("post_count").alias("basin_posts")
    )
    return cells_df.join(basins_df, "peak_cell_id").select(
        *cells_df.columns, "basin_posts"
    )


def _resolve_peak_pointers(pointers: DataFrame) -> DataFrame:
    """Apply pointer jumping, doubling the distance each iteration, until every target is a peak."""
    pointers = materialize(pointers)
    while not pointers.where(~col("at_peak")).isEmpty():
        next_hop_df = pointers.select(
            col("cell_id").alias("target"),
            struct("target", "hops", "at_peak").alias("onward"),
        )
        pointers = materialize(
            pointers.join(next_hop_df, "target").select(
                "cell_id",
                "post_count",
                "onward.target",
                "onward.at_peak",
                (col("hops") + col("onward.hops")).alias("hops"),
            )
        )
    return pointers
