"""Queries that count stored posts per cell, over time and at multiple grid resolutions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridglow.distributed.workspace import new_scratch_path
from gridglow.jobs.archive import backfill_history
from gridglow.jobs.loads import CreationCounts
from gridglow.operators import activity, grids
from gridglow.operators.posts import with_cell_id
from gridglow.plans.inputs import read_gridded_posts, read_located_posts
from gridglow.sources.tables import read_table, get_table_source

SNAPSHOT_TIME = datetime(2024, 1, 1, 0, 10)


def activity_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Which cells were active in the minute before one moment, and how active."""
    return activity.activity_snapshot(read_gridded_posts(spark, data_dir), as_of)


def join_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the full grid at ``as_of``, with inactive cells zero-filled."""
    snapshot_df = activity_snapshot(spark, data_dir, as_of)
    return activity.join_grid(snapshot_df.select("cell_id", "activity"))


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a zero-filled grid snapshot for every minute in which posts were received."""
    return activity.build_zero_filled_snapshots(
        with_cell_id(read_table(spark, data_dir, "posts"))
    )


def peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active cell and the global totals at each tick."""
    return activity.compute_peak_activity(
        with_cell_id(read_table(spark, data_dir, "posts"))
    )


def trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing one-minute cell count for each delivery, including the delivery itself."""
    return activity.compute_trailing_count(read_gridded_posts(spark, data_dir))


def hottest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active cells at each tick, with their rank at the previous tick."""
    return activity.rank_top_cells(read_gridded_posts(spark, data_dir))


def frame_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between ticks, so viewers can update without fetching the full grid."""
    return activity.compute_frame_deltas(read_gridded_posts(spark, data_dir))


def cell_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's post volume, active time and peak activity."""
    return activity.profile_cell_activity(read_gridded_posts(spark, data_dir))


def activity_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the activity history by creation time from deduplicated posts, and return it."""
    posts_source = get_table_source(data_dir, "posts")
    return backfill_history(
        spark, posts_source, new_scratch_path(spark, "history")
    ).drop("date")


def late_arrival_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load posts in ten-minute batches by arrival time and return counts by creation minute."""
    counts_table = CreationCounts(spark, new_scratch_path(spark, "creation-counts"))
    counts_table.apply_all(read_table(spark, data_dir, "posts"))
    return counts_table.read()


def grid_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts at five grid resolutions, from 90 to 0.25 degrees, for a zoomable map."""
    return grids.build_grid_pyramid(read_located_posts(spark, data_dir))


def adaptive_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a grid subdivided until no cell contains more than 0.1% of the posts."""
    return grids.build_adaptive_grid(read_located_posts(spark, data_dir))


def activity_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity per square kilometre and its location within the cell, per cell and minute."""
    return grids.compute_activity_density(read_gridded_posts(spark, data_dir))


def hot_spot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cell's neighbourhood activity against the global mean for each minute."""
    return grids.compute_hot_spot_scores(read_gridded_posts(spark, data_dir))
