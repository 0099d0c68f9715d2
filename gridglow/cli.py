"""Run the library's jobs and named queries from the command line."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.heat import WORLD_STYLE, HeatStyle
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.functions.ticks import DEFAULT_CADENCE, Cadence
from gridglow.jobs.archive import backfill_history
from gridglow.jobs.loads import CreationCounts
from gridglow.jobs.regions import export_active_regions
from gridglow.jobs.render import render_heat_map, render_timelapse, encode_world_map_png
from gridglow.operators.boxes import BoundingBox
from gridglow.plans.catalog import discover_queries
from gridglow.session import build_session
from gridglow.sources import schemas
from gridglow.sources.feed import feed_lines
from gridglow.sources.tables import Source, write_dataset
from gridglow.streaming import alerts, current, history, ingest, live, redelivery
from gridglow.streaming.clock import wall_clock
from gridglow.streaming.runtime import Target

HISTORY_RECORDERS = {
    "tumbling": history.record_tumbling_activity,
    "sliding": history.record_sliding_activity,
    "idle-decay": history.record_idle_decay,
    "event-time": history.record_event_time_activity,
    "authors": history.record_sliding_authors,
    "spells": history.record_active_spells,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridglow").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__}")
    else:
        options.run(SparkSession.getActiveSession() or build_session(), options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gridglow", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        added.set_defaults(run=run)
        for add_options in option_groups:
            add_options(added)
        return added

    counting = (_source_options, _target_options, _grid_options, _cadence_options)
    command(live_activity, *counting, _live_options)
    command(live_cells, *counting, _live_options)
    command(live_heat_map, *counting, _live_options, _view_options, _style_options)

    recording = command(record, *counting)
    recording.add_argument("history", choices=HISTORY_RECORDERS)
    recording.add_argument(
        "--wall-clock", type=int, metavar="LAG", help="go on during a silence"
    )
    recording.add_argument(
        "--output", help="when the job ends, export the whole history here"
    )
    command(burst_alerts, *counting)

    ingesting = command(ingest_feed, _source_options, _target_options)
    ingesting.add_argument(
        "--batch", action="store_true", help="load an archive in one batch"
    )
    command(live_posts, _source_options, _target_options)
    command(upsert_regions, _source_options, _target_options)

    command(export_regions, _source_options, _output_options)
    drawing = command(
        heat_map, _source_options, _output_options, _view_options, _style_options
    )
    drawing.add_argument(
        "--png", type=Path, help="also save a picture to this local file"
    )
    command(timelapse, _source_options, _output_options, _grid_options, _view_options)
    command(merge_loads, _source_options, _output_options, _grid_options)
    refill = command(
        backfill, _source_options, _output_options, _grid_options, _cadence_options
    )
    refill.add_argument(
        "--dates", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
    )

    commands.add_parser("list", help="List the named queries.")
    querying = command(query)
    querying.add_argument("name", choices=discover_queries(), metavar="NAME")
    querying.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    querying.add_argument(
        "--output", help="store the result here instead of showing a few rows"
    )
    return parser


def live_activity(spark: SparkSession, options: Namespace) -> None:
    """Keep every cell's current activity from a stream of posts."""
    live.keep_activity(spark, **_build_streaming_kwargs(spark, options)).wait()


def live_cells(spark: SparkSession, options: Namespace) -> None:
    """Publish the active cells as JSON from a stream of raw feed lines."""
    live.publish_active_cells(spark, **_build_streaming_kwargs(spark, options)).wait()


def live_heat_map(spark: SparkSession, options: Namespace) -> None:
    """Keep redrawing the heat map from a stream of posts."""
    drawing = {"view": _build_viewport(options), "style": _build_style(options)}
    live.keep_heat_map(
        spark, **_build_streaming_kwargs(spark, options), **drawing
    ).wait()


def record(spark: SparkSession, options: Namespace) -> None:
    """Keep a history from a stream of posts."""
    posts = _build_source(options).stream(spark, schemas.POSTS)
    start = HISTORY_RECORDERS[options.history]
    clock = _build_clock_stream(spark, options)
    job = start(
        posts,
        _build_target(options),
        Grid(options.step),
        _build_cadence(options),
        clock,
    )
    recorded = job.wait()
    if options.output:
        write_dataset(recorded, options.output, options.history)


def burst_alerts(spark: SparkSession, options: Namespace) -> None:
    """Append an alert whenever a cell's share of the world's activity jumps."""
    posts = _build_source(options).stream(spark, schemas.POSTS)
    grid = Grid(options.step)
    alerts.record_burst_alerts(
        posts, _build_target(options), grid, _build_cadence(options)
    ).wait()


def ingest_feed(spark: SparkSession, options: Namespace) -> None:
    """Sort raw feed lines into posts, notices and a quarantine."""
    ingest.ingest_feed(
        spark, _build_source(options), _build_target(options), stream=not options.batch
    ).wait()


def live_posts(spark: SparkSession, options: Namespace) -> None:
    """Keep the posts of a raw feed that no notice has withdrawn."""
    redelivery.keep_live_posts(
        feed_lines(spark, _build_source(options)), _build_target(options)
    ).wait()


def upsert_regions(spark: SparkSession, options: Namespace) -> None:
    """Apply a stream of writes to a table keyed by cell."""
    writes = _build_source(options).stream(spark, schemas.REGION_WRITES)
    current.keep_latest_writes(writes, _build_target(options)).wait()


def export_regions(spark: SparkSession, options: Namespace) -> None:
    """Export the active cells of a write log as JSON."""
    export_active_regions(
        _build_source(options).read(spark, schemas.REGION_WRITES), options.output
    )


def heat_map(spark: SparkSession, options: Namespace) -> None:
    """Draw the heat map of a write log."""
    writes = _build_source(options).read(spark, schemas.REGION_WRITES)
    pixels = render_heat_map(
        writes, options.output, _build_viewport(options), _build_style(options)
    )
    if options.png:
        options.png.write_bytes(encode_world_map_png(pixels, _build_viewport(options)))


def timelapse(spark: SparkSession, options: Namespace) -> None:
    """Draw a heat map for every minute of archived posts."""
    posts = _build_source(options).read(spark, schemas.POSTS)
    render_timelapse(
        posts, options.output, Grid(options.step), _build_viewport(options)
    )


def merge_loads(spark: SparkSession, options: Namespace) -> None:
    """Merge whole ten-minute loads of posts into stored counts by creation minute."""
    table = CreationCounts(spark, options.output, Grid(options.step))
    table.apply_all(_build_source(options).read(spark, schemas.POSTS))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the activity history from archived posts."""
    grid = Grid(options.step)
    cadence = _build_cadence(options)
    backfill_history(
        spark, _build_source(options), options.output, options.dates, grid, cadence
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a data folder."""
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        write_dataset(result, options.output, options.name)
    else:
        result.show(truncate=60)


def _source_options(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help="input file or folder")
    parser.add_argument(
        "--format", default="parquet", help="its format (default: %(default)s)"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to store the result in")


def _target_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="folder of the job's tables")
    parser.add_argument(
        "--checkpoint", required=True, help="folder of the job's saved state"
    )
    parser.add_argument(
        "--once", action="store_true", help="process what is there, then end"
    )
    parser.add_argument(
        "--reset", action="store_true", help="start with empty tables and state"
    )
    parser.add_argument(
        "--partitions", type=int, help="of the saved state; fixed once started"
    )
    parser.set_defaults(refresh=DEFAULT_CADENCE.refresh)


def _grid_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--step", type=float, default=WORLD_GRID.step, help="cell size in degrees"
    )


def _cadence_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--window", type=int, default=DEFAULT_CADENCE.window, help="in seconds"
    )
    parser.add_argument(
        "--refresh", type=int, default=DEFAULT_CADENCE.refresh, help="in seconds"
    )


def _view_options(parser: ArgumentParser) -> None:
    parser.add_argument("--width", type=int, default=WORLD_VIEW.width, help="in pixels")
    parser.add_argument(
        "--height", type=int, default=WORLD_VIEW.height, help="in pixels"
    )
    parser.add_argument(
        "--equator", type=float, default=WORLD_VIEW.equator, help="in pixels"
    )


def _style_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--radius", type=int, default=WORLD_STYLE.radius, help="in pixels"
    )
    parser.add_argument("--blur", type=int, default=WORLD_STYLE.blur, help="in pixels")
    opaque = "share of the peak that is fully opaque"
    parser.add_argument(
        "--saturation", type=float, default=WORLD_STYLE.saturation, help=opaque
    )


def _live_options(parser: ArgumentParser) -> None:
    edges = ("WEST", "SOUTH", "EAST", "NORTH")
    parser.add_argument("--area", nargs=4, type=float, metavar=edges, default=())
    parser.add_argument(
        "--wall-clock",
        type=int,
        metavar="LAG",
        help="let the map fade when the feed is silent",
    )


def _build_source(options: Namespace) -> Source:
    return Source(options.source, options.format)


def _build_target(options: Namespace) -> Target:
    every = None if options.once else options.refresh
    return Target(
        options.table, options.checkpoint, every, options.reset, options.partitions
    )


def _build_cadence(options: Namespace) -> Cadence:
    return Cadence(options.window, options.refresh)


def _build_viewport(options: Namespace) -> Viewport:
    return Viewport(options.width, options.height, options.equator)


def _build_style(options: Namespace) -> HeatStyle:
    return HeatStyle(options.radius, options.blur, options.saturation)


def _build_clock_stream(spark: SparkSession, options: Namespace) -> DataFrame | None:
    return None if options.wall_clock is None else wall_clock(spark, options.wall_clock)


def _build_streaming_kwargs(spark: SparkSession, options: Namespace) -> dict:
    return {
        "source": _build_source(options),
        "target": _build_target(options),
        "grid": Grid(options.step),
        "cadence": _build_cadence(options),
        "area": BoundingBox(*options.area),
        "clock": _build_clock_stream(spark, options),
    }
