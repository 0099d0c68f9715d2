"""Jobs on the write log of the current-activity table: export, repair and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridglow.distributed.workspace import materialize
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.operators.regions import (
    active_cells,
    validate_centers,
    compact_log,
    get_latest_per_cell,
)
from gridglow.sources.tables import write_dataset


def export_active_regions(writes: DataFrame, output: str) -> DataFrame:
    """Write the cells that are active now to ``active_regions``, one JSON object per line."""
    active = active_cells(get_latest_per_cell(writes))
    return write_dataset(active, output, "active_regions", format="json")


def repair_centers(
    writes: DataFrame, output: str, grid: Grid = WORLD_GRID
) -> DataFrame:
    """Write a copy of the log with every write at its cell's true centre, as ``repaired``.

    Writes to an id that is no cell go to ``quarantine`` unchanged. Returns both, with each write's
    ``status`` before the repair.
    """
    is_cell = col("status") != "no_such_cell"
    true_position = {"latitude": col("center_lat"), "longitude": col("center_lon")}
    checked = materialize(validate_centers(writes, grid))
    repaired = write_dataset(
        checked.where(is_cell).withColumns(true_position), output, "repaired"
    )
    return repaired.union(write_dataset(checked.where(~is_cell), output, "quarantine"))


def compact_history(writes: DataFrame, output: str) -> DataFrame:
    """Write the periods of unchanged activity of every cell as ``activity_periods``."""
    return write_dataset(compact_log(writes), output, "activity_periods")
