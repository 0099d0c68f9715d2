"""Compute a trailing-window count for each incoming post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import DEFAULT_CADENCE, MICROS_PER_SECOND, Cadence
from gridglow.operators.activity import compute_trailing_count
from gridglow.operators.posts import filter_to_grid
from gridglow.sources.stores import BatchLog
from gridglow.sources.timed_log import TimeIndexedLog, in_time_ranges
from gridglow.streaming.runtime import Job, Target

COUNTS_SCHEMA = """
    cell_id BIGINT, received_at TIMESTAMP, center_lat DOUBLE, center_lon DOUBLE, activity BIGINT
"""
ARRIVALS_SCHEMA = "post_id BIGINT, cell_id BIGINT, received_at TIMESTAMP"
TOTALS_SCHEMA = "cell_id BIGINT, arrivals BIGINT"


def record_trailing_counts(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
) -> Job:
    """For each post, write its cell's post count over the trailing window, including that post.

    The output is append-only, so a batch that is out of ``received_at`` order fails the job.

    The state is one total per cell and a log of recent arrivals. Each micro-batch sorts only its
    own posts and the arrivals that expire during it. This avoids the skew of keyed state, which
    would send every post in the busiest cell through a single task.
    """
    run = target.open(posts.sparkSession, grid, cadence)
    counts_log = BatchLog(run.spark, run.path("counts"), COUNTS_SCHEMA)
    arrivals_log = TimeIndexedLog(
        run.spark, run.path("arrivals"), ARRIVALS_SCHEMA, "received_at"
    )
    totals_table = run.snapshot_table("totals", TOTALS_SCHEMA)
    window_us = cadence.window * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Skip replayed batches. Totals are written last, so any batch they cover is fully committed.
        if batch_id <= totals_table.last_batch():
            return
        prev_max_ts = arrivals_log.extent(batch_id - 1).newest
        extent = arrivals_log.append(batch_df, batch_id)
        if any(start_ts < prev_max_ts for start_ts, _ in extent.stretches):
            raise ValueError(
                f"batch {batch_id} has posts from before those of an earlier batch"
            )
        arrivals_df = arrivals_log.read_batch(batch_id)
        expiring_df = arrivals_log.read(
            [(prev_max_ts - window_us, extent.newest - window_us - 1)], batch_id - 1
        )
        # Unexpired arrivals count toward the whole batch, so treat them as arriving just before it.
        unexpired_totals_df = _add(totals_table.read(), expiring_df, -1)
        history_df = unexpired_totals_df.withColumn(
            "received_at", timestamp_micros(lit(prev_max_ts))
        ).unionByName(
            expiring_df.select("cell_id", "received_at", lit(1).alias("arrivals"))
        )
        counts_df = compute_trailing_count(arrivals_df, cadence.window, history_df)
        counts_log.append(counts_df.withColumns(grid.center()), batch_id)

        in_window_df = arrivals_df.where(
            in_time_ranges("received_at", [(extent.newest - window_us, extent.newest)])
        )
        totals_table.replace(_add(unexpired_totals_df, in_window_df, 1), batch_id)
        arrivals_log.forget_before(extent.newest - window_us)

    grid_posts_df = filter_to_grid(posts, grid).select(
        "post_id", "cell_id", "received_at"
    )
    return Job(
        [run.for_each_batch(grid_posts_df, process_batch)],
        counts_log.read,
        tables=[totals_table],
    )


def _add(totals_df: DataFrame, posts: DataFrame, delta: int) -> DataFrame:
    by_cell = totals_df.union(posts.select("cell_id", lit(delta))).groupBy("cell_id")
    return by_cell.agg(F.sum("arrivals").alias("arrivals")).where(col("arrivals") > 0)
