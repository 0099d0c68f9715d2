"""Jobs that aggregate the stream of posts into history tables.

Results are independent of batch boundaries, arrival order and restarts; see
:mod:`gridglow.streaming.recording`. Pass a ``clock`` to keep writing ticks while the feed is idle.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import (
    DEFAULT_CADENCE,
    MINUTE,
    Cadence,
    seconds_between,
    shift_time,
)
from gridglow.operators.boxes import match_filters
from gridglow.operators.delivery import ALLOWED_DELAY
from gridglow.operators.posts import drop_unlocated, filter_to_grid
from gridglow.operators.words import explode_words
from gridglow.streaming import windows
from gridglow.streaming.clock import with_heartbeats
from gridglow.streaming.recording import record_history
from gridglow.streaming.runtime import Job, Target

QUARANTINE_TABLE = "set_aside"


def record_tumbling_activity(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Record each cell's post count per refresh interval."""
    run = target.open(posts.sparkSession, grid, cadence)
    located_posts = with_heartbeats(filter_to_grid(posts, grid), clock)
    label_by_start = partial(_label_by_period_start, "batch_start", cadence.refresh)
    return record_history(
        run, located_posts, windows.tumbling_activity(cadence), label_by_start
    )


def record_sliding_activity(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Record each active cell's sliding-window activity at every tick."""
    run = target.open(posts.sparkSession, grid, cadence)
    located_posts = with_heartbeats(filter_to_grid(posts, grid), clock)
    return record_history(run, located_posts, windows.sliding_activity(cadence))


def record_idle_decay(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Record each cell's activity at every tick, emitting a zero when the cell becomes idle."""
    run = target.open(posts.sparkSession, grid, cadence)
    return record_history(
        run,
        with_heartbeats(filter_to_grid(posts, grid), clock),
        windows.idle_decay(cadence),
    )


def record_sliding_authors(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Record each cell's approximate distinct author count at every tick."""
    run = target.open(posts.sparkSession, grid, cadence)
    located_posts = with_heartbeats(filter_to_grid(posts, grid), clock)
    return record_history(run, located_posts, windows.sliding_authors(cadence))


def record_active_spells(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Record each cell's activity sessions; a session ends after a full window of inactivity.

    Partial sessions are stored and merged on read, because a late post can bridge two sessions.
    """
    run = target.open(posts.sparkSession, grid, cadence)
    located_posts = with_heartbeats(filter_to_grid(posts, grid), clock)
    merge_sessions = partial(windows.join_spell_pieces, quiet=cadence.window)
    return record_history(
        run, located_posts, windows.partial_sessions(cadence.window), merge_sessions
    )


def record_filter_activity(
    posts: DataFrame,
    target: Target,
    boxes: DataFrame,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Record the activity within each location filter at every tick."""
    run = target.open(posts.sparkSession, cadence)
    matches = match_filters(
        drop_unlocated(posts).select("received_at", "lat", "lon"), boxes
    )
    filter_agg = windows.sliding_activity(cadence, "filter_id")
    return record_history(run, with_heartbeats(matches, clock), filter_agg)


def record_event_time_activity(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
    allowed_delay: int = ALLOWED_DELAY,
) -> Job:
    """Record activity by event time, counting the posts that arrive within ``allowed_delay``.

    Lateness is computed from each post's ``ts`` and ``received_at``, so it is independent of batch
    boundaries. Other located posts are quarantined in the ``set_aside`` table with a ``reason``.
    """
    delay = seconds_between("ts", "received_at")
    rejection_reason = (
        when(isnull("ts"), "undated")
        .when(delay < 0, "future_dated")
        .when(delay > allowed_delay, "late")
    )
    located_posts = filter_to_grid(posts, grid).withColumn("reason", rejection_reason)
    on_time_posts = located_posts.where(isnull("reason")).withColumn(
        "received_at", col("ts")
    )
    rejected_posts = located_posts.where(isnotnull("reason"))

    run = target.open(posts.sparkSession, grid, cadence)
    sliding_agg = windows.sliding_activity(cadence)
    job = record_history(
        run, with_heartbeats(on_time_posts, clock), sliding_agg, hold=allowed_delay
    )
    return replace(
        job, queries=[*job.queries, run.append(rejected_posts, QUARANTINE_TABLE)]
    )


def record_top_words(
    posts: DataFrame,
    target: Target,
    stop_words: DataFrame,
    grid: Grid = WORLD_GRID,
    top: int = 5,
    clock: DataFrame | None = None,
) -> Job:
    """Record each cell's ``top`` words per minute, re-ranking any minute that gets a late post."""
    run = target.open(posts.sparkSession, grid)
    words = with_heartbeats(
        explode_words(filter_to_grid(posts, grid), stop_words), clock
    )
    label_by_start = partial(_label_by_period_start, "minute_start", MINUTE)
    return record_history(run, words, windows.top_words(top), label_by_start)


def _label_by_period_start(name: str, seconds: int, periods: DataFrame) -> DataFrame:
    shifted_df = periods.withColumn("as_of", shift_time("as_of", -seconds))
    return shifted_df.withColumnRenamed("as_of", name)
