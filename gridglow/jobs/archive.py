"""Batch jobs over the post archive: validation, history backfill and author sketches."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gridglow.distributed.workspace import cached
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import (
    DEFAULT_CADENCE,
    Cadence,
    timestamp_literal,
    shift_time,
    utc_date,
)
from gridglow.operators.activity import compute_sliding_activity
from gridglow.operators.authors import build_author_sketches
from gridglow.operators.posts import extract_location, deduplicate_posts, filter_to_grid
from gridglow.sources import schemas
from gridglow.sources.folders import Folder
from gridglow.sources.tables import Source, write_dataset

HISTORY_TABLE = "activity_history"


def write_locations_by_status(posts: DataFrame, output: str) -> DataFrame:
    """Write each delivery's location to ``locations`` in one pass, partitioned by ``status``.

    Mappable rows go to ``status=located``. Rows in ``status=incomplete`` and ``status=invalid``
    are quarantined and keep their original coordinates in ``rejected_geo``.
    """
    rejected_geo = when(col("status").isin("incomplete", "invalid"), col("geo"))
    locations = extract_location(posts).select(
        "post_id",
        "received_at",
        "status",
        "lat",
        "lon",
        rejected_geo.alias("rejected_geo"),
    )
    return write_dataset(locations, output, "locations", partition_by=["status"])


def write_author_sketches(
    posts: DataFrame, output: str, grid: Grid = WORLD_GRID
) -> DataFrame:
    """Write ``author_sketches`` for estimating distinct authors without rescanning the posts."""
    return write_dataset(
        build_author_sketches(filter_to_grid(posts, grid)), output, "author_sketches"
    )


def backfill_history(
    spark: SparkSession,
    archive: Source,
    output: str,
    dates: tuple[date, date] | None = None,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
) -> DataFrame:
    """Rebuild ``activity_history`` from deduplicated posts by event time, and read it back.

    The table is partitioned by each tick's UTC ``date``. Given an inclusive ``dates`` range, only
    those partitions are overwritten; their earliest windows still include the previous day's posts.
    """
    # Deduplicate the full archive before filtering, since a redelivery may have a different date.
    posts = filter_to_grid(
        deduplicate_posts(archive.read(spark, schemas.POSTS)), grid
    ).dropna(subset="ts")
    if dates:
        start, end = (
            timestamp_literal(datetime.combine(day, time()))
            for day in _to_half_open_range(dates)
        )
        posts = posts.where(col("ts").between(shift_time(start, -cadence.window), end))

    history = (
        compute_sliding_activity(posts, cadence, time="ts")
        .withColumns(grid.center() | {"date": utc_date("as_of")})
        .select("cell_id", "as_of", "center_lat", "center_lon", "activity", "date")
        .hint("rebalance", "date")
    )
    if not dates:
        return write_dataset(history, output, HISTORY_TABLE, partition_by=["date"])
    return _overwrite_date_partitions(
        history.where(col("date").between(*dates)), output, dates
    )


def _to_half_open_range(dates: tuple[date, date]) -> tuple[date, date]:
    first, last = dates
    if first > last:
        raise ValueError(f"the first day {first} is after the last day {last}")
    return first, last + timedelta(days=1)


def _overwrite_date_partitions(
    history: DataFrame, output: str, dates: tuple[date, date]
) -> DataFrame:
    with cached(history):
        # Dynamic partition overwrite skips dates with no rows, so clear those partitions explicitly.
        dates_with_rows = {
            row.date for row in history.select("date").distinct().collect()
        }
        table_dir = Folder(history.sparkSession, f"{output}/{HISTORY_TABLE}")
        start, end = _to_half_open_range(dates)
        for day in (
            start + timedelta(days=offset) for offset in range((end - start).days)
        ):
            if day not in dates_with_rows and (table_dir / f"date={day}").exists():
                write_dataset(
                    history.drop("date").limit(0), table_dir.path, f"date={day}"
                )
        return write_dataset(
            history,
            output,
            HISTORY_TABLE,
            partition_by=["date"],
            keep_other_partitions=True,
        )
