"""The live map: a table of current activity per cell, and the views published from it.

Each row stores the counts of the panes still inside its window. The table therefore holds all of
the job's state, its size is fixed by the grid, and one atomic write per batch updates both state
and output. Posts older than the window have no effect, so posts may arrive in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, inline, lit, struct, when

from gridglow.distributed.workspace import cached
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.heat import WORLD_STYLE, HeatStyle
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.functions.ticks import DEFAULT_CADENCE, Cadence, shift_time
from gridglow.operators.activity import join_grid, get_max_time, count_by_pane
from gridglow.operators.boxes import WHOLE_WORLD, BoundingBox
from gridglow.operators.feed import parse_feed_locations
from gridglow.operators.posts import with_cell_id
from gridglow.operators.regions import active_cells
from gridglow.operators.world_map import draw_cells
from gridglow.sources import schemas
from gridglow.sources.feed import feed_lines
from gridglow.sources.stores import SnapshotTable
from gridglow.sources.tables import Source
from gridglow.streaming.clock import with_heartbeats
from gridglow.streaming.runtime import (
    BatchHandler,
    Job,
    JobRun,
    Target,
    get_current_generation_path,
)

ACTIVITY_TABLE = "activity"
LIST_TABLE = "active_cells"
FRAME_TABLE = "frame"
ACTIVITY_SCHEMA = """
    cell_id BIGINT, center_lat DOUBLE, center_lon DOUBLE, activity BIGINT, as_of TIMESTAMP,
    panes ARRAY<STRUCT<tick: TIMESTAMP, arrivals: BIGINT>>, changed BOOLEAN
"""
ACTIVE_CELLS_SCHEMA = "bbid BIGINT, activity BIGINT, latitude DOUBLE, longitude DOUBLE"
TIMESTAMPED_ACTIVE_CELLS_SCHEMA = f"{ACTIVE_CELLS_SCHEMA}, as_of TIMESTAMP"
FRAME_SCHEMA = "px INT, py INT, alpha INT, r INT, g INT, b INT"


def maintain_live_map(
    streams: Sequence[DataFrame],
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    *,
    area: BoundingBox = WHOLE_WORLD,
    clock: DataFrame | None = None,
    view: Viewport = WORLD_VIEW,
    style: HeatStyle = WORLD_STYLE,
    on_change: BatchHandler | None = None,
) -> Job:
    """Count activity across ``streams`` and publish the active cells and frame after each batch.

    Streams may have any source and rate, but each needs ``geo`` and ``received_at`` columns.
    Read the outputs with :func:`scan_active_cells` and :func:`scan_frame`.

    ``on_change(cells, batch_id)`` receives the activity table rows whose activity changed in the
    batch, including those that dropped to zero, for upserting into an external store. Delivery is
    at-least-once: the same rows may be sent again after a failure.
    """
    run = target.open(streams[0].sparkSession, grid, cadence)
    arrivals = reduce(
        DataFrame.union, (_build_arrivals(posts, grid, area, None) for posts in streams)
    )
    active_cells_table = run.snapshot_table(
        LIST_TABLE, TIMESTAMPED_ACTIVE_CELLS_SCHEMA, format="json"
    )
    frame_table = run.snapshot_table(FRAME_TABLE, FRAME_SCHEMA)
    views = {
        active_cells_table: lambda activity: list_active_cells(activity, "as_of"),
        frame_table: partial(draw_cells, grid=grid, view=view, style=style),
    }
    job = _start(run, with_heartbeats(arrivals, clock), grid, cadence, views, on_change)
    return replace(job, read=active_cells_table.read)


def keep_activity(
    spark: SparkSession,
    source: Source | DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    *,
    area: BoundingBox = WHOLE_WORLD,
    clock: DataFrame | None = None,
    on_change: BatchHandler | None = None,
) -> Job:
    """Maintain one row of current activity per grid cell, from files or any stream of posts.

    Time advances with post timestamps. Pass a ``clock`` to let the map fade while the feed is idle.
    See :func:`maintain_live_map` for ``on_change``.
    """
    run = target.open(spark, grid, cadence)
    arrivals = _build_arrivals(_resolve_post_stream(spark, source), grid, area, clock)
    return _start(run, arrivals, grid, cadence, {}, on_change)


def publish_active_cells(
    spark: SparkSession,
    source: Source | DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    *,
    area: BoundingBox = WHOLE_WORLD,
    clock: DataFrame | None = None,
    on_change: BatchHandler | None = None,
) -> Job:
    """Maintain the activity table from raw feed lines and publish its active cells as JSON."""
    run = target.open(spark, grid, cadence)
    lines = feed_lines(spark, source) if isinstance(source, Source) else source
    arrivals = _build_arrivals(parse_feed_locations(lines), grid, area, clock)
    active_cells_table = run.snapshot_table(
        LIST_TABLE, ACTIVE_CELLS_SCHEMA, format="json"
    )
    job = _start(
        run, arrivals, grid, cadence, {active_cells_table: list_active_cells}, on_change
    )
    return replace(job, read=active_cells_table.read)


def keep_heat_map(
    spark: SparkSession,
    source: Source | DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
    *,
    area: BoundingBox = WHOLE_WORLD,
    clock: DataFrame | None = None,
    view: Viewport = WORLD_VIEW,
    style: HeatStyle = WORLD_STYLE,
    on_change: BatchHandler | None = None,
) -> Job:
    """Maintain the activity table from a post stream and render the heat map after each batch."""
    run = target.open(spark, grid, cadence)
    arrivals = _build_arrivals(_resolve_post_stream(spark, source), grid, area, clock)
    frame_table = run.snapshot_table(FRAME_TABLE, FRAME_SCHEMA)
    render = partial(draw_cells, grid=grid, view=view, style=style)
    return replace(
        _start(run, arrivals, grid, cadence, {frame_table: render}, on_change),
        read=frame_table.read,
    )


def init_activity_table(run: JobRun) -> SnapshotTable:
    """Return the run's activity table, creating an empty one if it is missing or was reset."""
    return run.snapshot_table(ACTIVITY_TABLE, ACTIVITY_SCHEMA)


def scan_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current activity snapshot that any job in this module wrote to ``table_path``."""
    return _read_snapshot(spark, table_path, ACTIVITY_TABLE, ACTIVITY_SCHEMA).drop(
        "panes", "changed"
    )


def scan_active_cells(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the active cells last published to ``table_path``; ``as_of`` is null if not written."""
    return _read_snapshot(
        spark, table_path, LIST_TABLE, TIMESTAMPED_ACTIVE_CELLS_SCHEMA, format="json"
    )


def scan_frame(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the pixels of the frame last rendered to ``table_path``."""
    return _read_snapshot(spark, table_path, FRAME_TABLE, FRAME_SCHEMA)


def list_active_cells(activity: DataFrame, *also: str) -> DataFrame:
    """Return the activity table's active cells, with the column names that map clients expect."""
    column_mapping = {
        "cell_id": "bbid",
        "center_lat": "latitude",
        "center_lon": "longitude",
    }
    return active_cells(activity.withColumnsRenamed(column_mapping), *also)


def upsert_activity(
    table: SnapshotTable,
    arrivals: DataFrame,
    batch_id: int,
    grid: Grid,
    cadence: Cadence,
) -> None:
    """Upsert a batch and advance the table to the first tick after the latest arrival so far.

    Replaying a batch is a no-op. Arrivals with a null ``cell_id`` are not counted in any cell, but
    still advance time.
    """
    if batch_id <= table.last_batch():
        return
    existing_df = table.read()
    existing_panes = existing_df.select("cell_id", inline("panes")).withColumn(
        "before", col("arrivals")
    )
    last_tick_df = existing_df.select(col("as_of").alias("tick"))
    panes = (
        existing_panes.unionByName(
            count_by_pane(arrivals, cadence), allowMissingColumns=True
        )
        .unionByName(last_tick_df, allowMissingColumns=True)
        .groupBy("cell_id", "tick")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("before").alias("before"))
    )
    with cached(panes):
        as_of = get_max_time(panes, "tick")
        in_window = col("tick") > shift_time(as_of, -cadence.window)
        activity = F.sum(when(in_window, col("arrivals")).otherwise(0))
        counts = panes.groupBy("cell_id").agg(
            activity.alias("activity"),
            collect_list(when(in_window, struct("tick", "arrivals"))).alias("panes"),
            (activity != coalesce(F.sum("before"), lit(0))).alias("changed"),
        )
        snapshot_df = join_grid(counts, grid).withColumn("as_of", as_of)
        table.replace(snapshot_df.hint("rebalance"), batch_id)


def _build_arrivals(
    posts: DataFrame, grid: Grid, area: BoundingBox, clock: DataFrame | None
) -> DataFrame:
    cell_id_in_area = when(area.holds_post(), col("cell_id")).alias("cell_id")
    return with_heartbeats(
        with_cell_id(posts, grid).select(cell_id_in_area, "received_at"), clock
    )


def _resolve_post_stream(spark: SparkSession, source: Source | DataFrame) -> DataFrame:
    return source.stream(spark, schemas.POSTS) if isinstance(source, Source) else source


def _read_snapshot(
    spark: SparkSession,
    table_path: str,
    name: str,
    schema: str,
    format: str = "parquet",
) -> DataFrame:
    return SnapshotTable(
        spark,
        f"{get_current_generation_path(spark, table_path)}/{name}",
        schema,
        format,
    ).read()


def _start(
    run: JobRun,
    arrivals: DataFrame,
    grid: Grid,
    cadence: Cadence,
    views: Mapping[SnapshotTable, Callable[[DataFrame], DataFrame]],
    on_change: BatchHandler | None,
) -> Job:
    """Start a query that upserts each batch into the activity table, then refreshes ``views``."""
    table = init_activity_table(run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_activity(table, batch_df, batch_id, grid, cadence)
        if on_change:
            on_change(table.read().where("changed").drop("panes", "changed"), batch_id)
        for view_table, transform in views.items():
            view_table.replace(transform(table.read()), batch_id)

    query = run.for_each_batch(arrivals, process_batch)
    return Job(
        [query], lambda: table.read().drop("panes", "changed"), tables=[table, *views]
    )
