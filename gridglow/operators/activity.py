"""Sliding-window activity: the number of posts per cell in the window ending at each tick.

Input posts must already have a ``cell_id``. Posts are pre-aggregated per pane before any shuffle,
so the size of every later stage depends on the grid and the time range, not on the post volume.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    min_by,
    row_number,
    sequence,
    stack,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from gridglow.distributed.ordered import OrderedRows
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import ColumnLike
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import (
    DEFAULT_CADENCE,
    Cadence,
    arrival_minute,
    timestamp_literal,
    shift_time,
)


def build_grid_cells(spark: SparkSession, grid: Grid = WORLD_GRID) -> DataFrame:
    """Return one row per grid cell with its centre coordinates."""
    return spark.range(grid.size).toDF("cell_id").withColumns(grid.center())


def join_grid(counts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Left-join per-cell counts onto the full grid, filling missing ``activity`` with 0."""
    cells = build_grid_cells(counts.sparkSession, grid)
    return cells.join(counts, "cell_id", "left").fillna(0, "activity")


def count_by_cell(posts: DataFrame) -> DataFrame:
    """Return the ``post_count`` of each non-empty cell."""
    return posts.groupBy("cell_id").agg(count("*").alias("post_count"))


def count_by_minute(posts: DataFrame) -> DataFrame:
    """Return ``activity`` per non-empty cell and arrival minute (``minute_start``)."""
    return posts.groupBy(arrival_minute(), "cell_id").agg(count("*").alias("activity"))


def count_by_pane(
    posts: DataFrame, cadence: Cadence = DEFAULT_CADENCE, time: str = "received_at"
) -> DataFrame:
    """Count ``arrivals`` per cell and pane, keying each pane by the ``tick`` at which it ends."""
    tick = cadence.next_tick(time).alias("tick")
    return posts.groupBy("cell_id", tick).agg(count("*").alias("arrivals"))


def get_max_time(df: DataFrame, time: ColumnLike) -> Column:
    """Eagerly compute the maximum ``time`` and return it as a literal, or null if there is none."""
    micros = df.agg(F.max(unix_micros(time))).first()[0]
    return timestamp_micros(lit(micros).cast("long"))


def activity_snapshot(
    posts: DataFrame,
    as_of: datetime,
    window: int = DEFAULT_CADENCE.window,
    grid: Grid = WORLD_GRID,
) -> DataFrame:
    """Count the posts of each active cell in the ``window`` seconds before ``as_of``."""
    window_end = timestamp_literal(as_of)
    received_at = col("received_at")
    return (
        posts.where(
            (received_at >= shift_time(window_end, -window))
            & (received_at < window_end)
        )
        .groupBy("cell_id")
        .agg(count("*").alias("activity"))
        .withColumns(grid.center())
    )


def compute_sliding_activity(
    posts: DataFrame, cadence: Cadence = DEFAULT_CADENCE, time: str = "received_at"
) -> DataFrame:
    """Return ``activity`` per cell and tick (``as_of``), omitting rows where it is zero."""
    activity = compute_lagged_activity(
        count_by_pane(posts, cadence, time), cadence, {"activity": 0}
    )
    return activity.select("cell_id", "as_of", "activity")


def compute_lagged_activity(
    panes: DataFrame, cadence: Cadence, lags: Mapping[str, int]
) -> DataFrame:
    """Sum panes into lagged activity columns; ``lags`` maps each column name to a lag in ticks.

    A cell has a row at every tick ``as_of`` from its first pane until the longest lag has passed.
    """

    def activity_at_lag(lag: int) -> Column:
        in_window = col("age").between(lag, lag + cadence.panes - 1)
        return F.sum(when(in_window, col("arrivals")).otherwise(0))

    return (
        explode_panes(panes, cadence, cadence.panes + max(lags.values()))
        .groupBy("as_of", "cell_id")
        .agg(*[activity_at_lag(lag).alias(name) for name, lag in lags.items()])
    )


def build_zero_filled_snapshots(
    posts: DataFrame, grid: Grid = WORLD_GRID, period: int = 60
) -> DataFrame:
    """Build a full-grid snapshot at the end of every period with at least one arrival.

    A post with a null ``cell_id`` is not counted in any cell, but still triggers a snapshot
    because it shows that the feed was up.
    """
    panes = count_by_pane(posts, Cadence(period, period))
    counts = materialize(
        panes.withColumnsRenamed({"tick": "as_of", "arrivals": "activity"})
    )
    return (
        counts.select("as_of")
        .distinct()
        .withColumn("cell_id", explode(grid.all_cells()))
        .withColumns(grid.center())
        .join(counts, ["as_of", "cell_id"], "left")
        .fillna(0, "activity")
    )


def compute_peak_activity(
    posts: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Return each tick's global totals and its busiest cell, which sets the heat scale.

    Ticks whose window contains only posts with a null ``cell_id`` report zero activity.
    """
    activity = when(isnotnull("cell_id"), col("activity")).otherwise(0)
    return (
        compute_sliding_activity(posts, cadence)
        .groupBy("as_of")
        .agg(
            F.max(activity).alias("peak"),
            min_by("cell_id", struct(-activity, "cell_id")).alias("peak_cell_id"),
            count("cell_id").alias("active_cells"),
            F.sum(activity).alias("total_activity"),
        )
    )


def rank_top_cells(
    posts: DataFrame, top_n: int = 10, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Return the ``top_n`` most active cells per tick, with their rank at the previous tick."""

    def rank_by(count_col: str) -> Column:
        rank_window = Window.partitionBy("as_of").orderBy(desc(count_col), "cell_id")
        return when(col(count_col) > 0, row_number().over(rank_window))

    ranked = _with_previous_tick(posts, cadence).select(
        "as_of",
        rank_by("activity").alias("cell_rank"),
        "cell_id",
        "activity",
        rank_by("previous").alias("previous_rank"),
    )
    return ranked.where(col("cell_rank") <= top_n)


def compute_frame_deltas(
    posts: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Return cells whose activity changed since the previous tick, with the delta and its kind."""
    activity = col("activity")
    previous = col("previous")
    change_kind = (
        when(previous == 0, "appeared")
        .when(activity == 0, "vanished")
        .otherwise("changed")
    )
    return (
        _with_previous_tick(posts, cadence)
        .where(activity != previous)
        .withColumns({"delta": activity - previous, "change_kind": change_kind})
        .drop("previous")
    )


def profile_cell_activity(
    posts: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Summarize each cell's post count, arrival time range, active ticks and peak activity."""
    panes = posts.groupBy("cell_id", cadence.next_tick().alias("tick")).agg(
        count("*").alias("arrivals"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    time_range_aggs = [
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    ]
    new_arrivals = F.sum(when(col("age") == 0, col("arrivals")))
    return (
        explode_panes(panes, cadence, cadence.panes)
        .groupBy("cell_id", "as_of")
        .agg(
            F.sum("arrivals").alias("activity"),
            new_arrivals.alias("fresh"),
            *time_range_aggs,
        )
        .groupBy("cell_id")
        .agg(
            F.sum("fresh").alias("post_count"),
            *time_range_aggs,
            count("*").alias("active_ticks"),
            F.max("activity").alias("peak_activity"),
            min_by("as_of", struct(-col("activity"), "as_of")).alias("peak_as_of"),
        )
    )


def compute_trailing_count(
    posts: DataFrame,
    window: int = DEFAULT_CADENCE.window,
    prior_arrivals: DataFrame | None = None,
) -> DataFrame:
    """For each post, count its cell's posts in the ``window`` seconds up to and including it.

    Timestamp ties are broken by ``post_id``, and a post that is exactly ``window`` seconds old is
    still counted. ``prior_arrivals`` optionally provides ``arrivals`` per ``cell_id`` and
    ``received_at`` that are included in the counts but produce no output rows.

    Each arrival increments a running total and decrements it by the same amount on expiry. A
    cell's events sum to zero, so one running total can span all cells and be partitioned anywhere.
    """
    prior_phase, arrival_phase, expiry_phase = range(3)
    entries = posts.select(
        "post_id", "cell_id", "received_at", lit(1).alias("arrivals")
    ).withColumn("phase", lit(arrival_phase))
    if prior_arrivals is not None:
        prior_entries = prior_arrivals.select(
            "cell_id", "received_at", "arrivals", lit(prior_phase).alias("phase")
        )
        entries = entries.unionByName(prior_entries, allowMissingColumns=True)

    arrival = (col("received_at"), col("phase"), col("arrivals"))
    expiry = (shift_time("received_at", window), lit(expiry_phase), -col("arrivals"))
    stacked_events = stack(lit(2), *arrival, *expiry).alias(
        "received_at", "phase", "change"
    )
    events = entries.select("post_id", "cell_id", stacked_events)
    return (
        OrderedRows.sort(events, "cell_id", "received_at", "phase", "post_id")
        .with_running_total("activity", col("change"))
        .rows.where(col("phase") == arrival_phase)
        .select("post_id", "received_at", "cell_id", "activity")
    )


def explode_panes(panes: DataFrame, cadence: Cadence, num_ticks: int) -> DataFrame:
    """Explode each pane over ``num_ticks`` ticks from its own; ``age`` is the 0-based offset."""
    exploded = panes.withColumn("age", explode(sequence(lit(0), lit(num_ticks - 1))))
    return exploded.withColumn(
        "as_of", shift_time("tick", col("age") * cadence.refresh)
    )


def _with_previous_tick(posts: DataFrame, cadence: Cadence) -> DataFrame:
    return compute_lagged_activity(
        count_by_pane(posts, cadence), cadence, {"activity": 0, "previous": 1}
    )
