"""Jobs that maintain additional current-state tables. Results are independent of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by

from gridglow.distributed.workspace import cached
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.functions.ticks import (
    DEFAULT_CADENCE,
    MICROS_PER_SECOND,
    Cadence,
    seconds_between,
    shift_time,
)
from gridglow.operators.activity import get_max_time
from gridglow.operators.posts import extract_location, with_cell_id
from gridglow.operators.regions import get_latest_per_cell
from gridglow.sources import schemas
from gridglow.sources.timed_log import TimeRange, TimeIndexedLog
from gridglow.streaming.clock import with_heartbeats
from gridglow.streaming.runtime import Job, Target

DOTS_SCHEMA = (
    "post_id BIGINT, received_at TIMESTAMP, lat DOUBLE, lon DOUBLE, x DOUBLE, y DOUBLE"
)
HEAT_SCHEMA = "cell_id BIGINT, heat DOUBLE, last_received TIMESTAMP, as_of TIMESTAMP"


def keep_latest_writes(writes: DataFrame, target: Target) -> Job:
    """Upsert a stream of writes into a table keyed by ``bbid``, keeping the latest per key."""
    run = target.open(writes.sparkSession)
    table = run.snapshot_table("regions", schemas.REGION_WRITES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(get_latest_per_cell(table.read().unionByName(batch_df)), batch_id)

    def read() -> DataFrame:
        return (
            table.read().drop("write_id").withColumn("bbid", col("bbid").cast("long"))
        )

    return Job([run.for_each_batch(writes, process_batch)], read, tables=[table])


def keep_recent_points(
    posts: DataFrame,
    target: Target,
    cadence: Cadence = DEFAULT_CADENCE,
    view: Viewport = WORLD_VIEW,
    clock: DataFrame | None = None,
) -> Job:
    """Maintain one point per post delivered in the current window, using its latest delivery.

    Each batch appends its points and deletes batches that have expired from the window. Reads
    filter to the points still inside the window.
    """
    run = target.open(posts.sparkSession, cadence)
    point_log = TimeIndexedLog(run.spark, run.path("dots"), DOTS_SCHEMA, "received_at")
    value_cols = ("received_at", "lat", "lon", "x", "y")

    def get_window_bounds(max_time: int) -> TimeRange:
        as_of = (
            (max_time // (cadence.refresh * MICROS_PER_SECOND) + 1)
            * cadence.refresh
            * MICROS_PER_SECOND
        )
        return as_of - cadence.window * MICROS_PER_SECOND, as_of

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            max_time = get_max_time(batch_df, "received_at")
            is_recent = col("received_at") >= shift_time(max_time, -cadence.window)
            projected_df = batch_df.where(is_recent & (F.abs("lat") < 90)).withColumns(
                view.project()
            )
            bounds = point_log.append(
                _with_sentinel_row(projected_df, "received_at", max_time), batch_id
            )
        point_log.forget_before(get_window_bounds(bounds.newest)[0])

    def read() -> DataFrame:
        last_batch_id = point_log.last_batch()
        return (
            point_log.read(
                [get_window_bounds(point_log.extent(last_batch_id).newest)],
                last_batch_id,
            )
            .where(isnotnull("post_id"))
            .groupBy("post_id")
            .agg(*[max_by(name, "received_at").alias(name) for name in value_cols])
        )

    points = with_heartbeats(
        extract_location(posts).select("post_id", *value_cols[:3]), clock
    )
    return Job([run.for_each_batch(points, process_batch)], read)


def keep_decayed_heat(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    clock: DataFrame | None = None,
) -> Job:
    """Maintain a decaying ``heat`` per cell. Each post adds 1, and the half-life is one window."""
    run = target.open(posts.sparkSession, grid, cadence)
    table = run.snapshot_table("heat", HEAT_SCHEMA)

    def apply_decay(heat_df: DataFrame, until: Column) -> DataFrame:
        decayed_heat = col("heat") * F.pow(
            0.5, seconds_between("as_of", until) / cadence.window
        )
        return (
            heat_df.withColumns({"heat": decayed_heat, "as_of": until})
            .groupBy("cell_id", "as_of")
            .agg(
                F.sum("heat").alias("heat"),
                F.max("last_received").alias("last_received"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        received_at = col("received_at")
        increments = batch_df.withColumns(
            {"heat": lit(1.0), "last_received": received_at, "as_of": received_at}
        )
        with cached(
            table.read().unionByName(apply_decay(increments, cadence.next_tick()))
        ) as heat_df:
            as_of = get_max_time(heat_df, "as_of")
            current_df = apply_decay(heat_df.where(isnotnull("cell_id")), as_of)
            table.replace(_with_sentinel_row(current_df, "as_of", as_of), batch_id)

    def read() -> DataFrame:
        return table.read().where(isnotnull("cell_id"))

    arrivals = with_heartbeats(
        with_cell_id(posts, grid).select("cell_id", "received_at"), clock
    )
    return Job([run.for_each_batch(arrivals, process_batch)], read, tables=[table])


def _with_sentinel_row(df: DataFrame, time_col: str, timestamp: Column) -> DataFrame:
    """Add a row with a null key, so ``timestamp`` is persisted even if no other row has it."""
    sentinel_df = df.sparkSession.range(1, numPartitions=1).select(
        timestamp.alias(time_col)
    )
    return df.unionByName(sentinel_df, allowMissingColumns=True)
