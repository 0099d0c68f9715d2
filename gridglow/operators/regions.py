"""Operators on the write log of a current-activity table keyed by ``bbid``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from gridglow.distributed.ordered import OrderedRows
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import is_finite
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import MINUTE, floor_time, shift_time
from gridglow.operators.activity import get_max_time


def get_latest_per_cell(writes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest write per ``bbid`` and ``extra_keys``, by ``written_at`` then ``write_id``."""
    keys = ["bbid", *extra_keys]
    value_cols = [name for name in writes.columns if name not in keys]
    latest_write = max_by(struct(*value_cols), struct("written_at", "write_id"))
    return (
        writes.groupBy(*keys).agg(latest_write.alias("write")).select(*keys, "write.*")
    )


def active_cells(latest_writes: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the cells with positive activity from a table with one row per cell.

    Apply this after :func:`get_latest_per_cell`; filtering first would keep stale positive writes.
    NaN and infinite coordinates become null because JSON cannot represent them.
    """
    return latest_writes.where(col("activity") > 0).select(
        col("bbid").cast("long"),
        "activity",
        *[
            when(is_finite(name), col(name)).alias(name)
            for name in ("latitude", "longitude")
        ],
        *extra_cols,
    )


def validate_centers(writes: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Deduplicate writes, then add the expected cell centre and a ``status`` for the stored position.

    The status is ``ok``, ``misplaced``, ``missing`` or ``no_such_cell``.
    """
    lat, lon = col("latitude"), col("longitude")
    status = (
        when(~grid.has_cell("bbid"), "no_such_cell")
        .when(lat.isNull() | lon.isNull(), "missing")
        .when((lat == col("center_lat")) & (lon == col("center_lon")), "ok")
        .otherwise("misplaced")
    )
    deduped_df = writes.dropDuplicates(["write_id"])
    return deduped_df.withColumns(grid.center("bbid")).withColumn("status", status)


def build_periodic_snapshots(writes: DataFrame, period: int = MINUTE) -> DataFrame:
    """Return a snapshot of the active cells at the end of each period that contains a write.

    A cell's last write in a period is forward-filled until its next one. Periods are numbered
    densely, so long gaps in the log add no cost.
    """
    period_end = shift_time(floor_time("written_at", period), period)
    latest_df = materialize(
        get_latest_per_cell(writes.withColumn("as_of", period_end), "as_of")
    )
    periods_df = materialize(
        OrderedRows.sort(latest_df.select("as_of").distinct(), "as_of")
        .with_running_total("number", lit(1))
        .rows
    )
    next_write_period = when(col("next.bbid") == col("bbid"), col("next.number"))
    valid_periods = sequence(
        "number", coalesce(next_write_period - 1, lit(periods_df.count()))
    )
    return (
        OrderedRows.sort(
            latest_df.join(periods_df, "as_of").drop("as_of"), "bbid", "number"
        )
        .with_next("next", "bbid", "number")
        .rows.where(col("activity") > 0)
        .withColumn("number", explode(valid_periods))
        .join(periods_df, "number")
        .select("as_of", "bbid", "activity", "latitude", "longitude", "written_at")
    )


def apply_retention(writes: DataFrame, retention_seconds: int) -> DataFrame:
    """Return the deduplicated writes visible to reads in the log's last ``retention_seconds``.

    Keeps every write in the retention window, plus each cell's latest write before the cutoff.
    """
    is_recent = col("written_at") >= shift_time(
        get_max_time(writes, "written_at"), -retention_seconds
    )
    latest_before_cutoff_df = get_latest_per_cell(writes.where(~is_recent))
    return (
        writes.where(is_recent)
        .dropDuplicates(["write_id"])
        .unionByName(latest_before_cutoff_df)
    )


def compact_log(writes: DataFrame) -> DataFrame:
    """Compact the log into one row per interval of unchanged cell activity (SCD Type 2).

    ``valid_to`` is null for a cell's current value. For writes to a cell with the same timestamp,
    only the highest ``write_id`` is kept.
    """
    deduped_df = writes.groupBy("bbid", "written_at").agg(
        max_by("activity", "write_id").alias("activity")
    )
    sorted_log = OrderedRows.sort(deduped_df, "bbid", "written_at")
    end_position = lit(sorted_log.count() + 1)
    run_starts = (
        sorted_log.with_running_total("position", lit(1))
        .with_previous("previous", "bbid", "activity")
        .where(~struct("bbid", "activity").eqNullSafe(col("previous")))
        .with_next("next", "bbid", "written_at", "position")
    )
    return run_starts.rows.select(
        "bbid",
        col("written_at").alias("valid_from"),
        when(col("next.bbid") == col("bbid"), col("next.written_at")).alias("valid_to"),
        "activity",
        (coalesce("next.position", end_position) - col("position")).alias(
            "write_count"
        ),
    )
