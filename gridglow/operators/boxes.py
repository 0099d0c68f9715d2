"""Location filters that match points to bounding boxes. Box boundaries are inclusive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.functions.geo import is_valid_bbox
from gridglow.functions.grid import Grid
from gridglow.operators.posts import LATITUDE, LONGITUDE

INDEX_GRID = Grid(5)


@dataclass(frozen=True)
class BoundingBox:
    """An area to filter on, by default the whole world. ``west > east`` spans the antimeridian."""

    west: float = -180
    south: float = -90
    east: float = 180
    north: float = 90

    def __post_init__(self) -> None:
        latitudes_valid = -90 <= self.south <= self.north <= 90
        if not (latitudes_valid and abs(self.west) <= 180 and abs(self.east) <= 180):
            raise ValueError(f"{self} is not a box on the globe")

    def holds_post(self) -> Column:
        """Return a containment predicate on ``geo``, simple enough for Parquet filter pushdown."""
        lon = col(LONGITUDE)
        if self.west <= self.east:
            in_lon_range = lon.between(self.west, self.east)
        else:
            in_lon_range = lon.between(self.west, 180) | lon.between(-180, self.east)
        return col(LATITUDE).between(self.south, self.north) & in_lon_range


WHOLE_WORLD = BoundingBox()


def match_filters(
    points: DataFrame, boxes: DataFrame, index_grid: Grid = INDEX_GRID
) -> DataFrame:
    """Return one row per point (``lat, lon``) and ``filter_id`` with a box that contains it.

    Boxes are indexed by the grid cells they overlap, so each point is tested only against the
    filters in its own cell. Invalid boxes are ignored. Supports batch and streaming points.
    """

    def contains_point(box: Column) -> Column:
        return col("lat").between(box.south, box.north) & col("lon").between(
            box.west, box.east
        )

    indexed_points = points.withColumn("index_cell", index_grid.locate())
    candidates = LookupTable(_index_boxes(boxes, index_grid), ["index_cell"]).join(
        indexed_points
    )
    return candidates.where(exists("boxes", contains_point)).select(
        "filter_id", *points.columns
    )


def _index_boxes(boxes: DataFrame, index_grid: Grid) -> DataFrame:
    """Collect the distinct ``boxes`` per index cell and filter, split at the antimeridian."""
    west, east = col("west"), col("east")

    def lon_range(start: Column, end: Column) -> Column:
        return struct(start.alias("west"), end.alias("east"))

    lon_ranges = when(west <= east, array(lon_range(west, east))).otherwise(
        array(lon_range(west, lit(180.0)), lon_range(lit(-180.0), east))
    )
    return (
        boxes.where(is_valid_bbox())
        .select("filter_id", "south", "north", inline(lon_ranges))
        .withColumn(
            "row", explode(sequence(index_grid.row("north"), index_grid.row("south")))
        )
        .withColumn(
            "column",
            explode(sequence(index_grid.column(west), index_grid.column(east))),
        )
        .groupBy(index_grid.cell_at("row", "column").alias("index_cell"), "filter_id")
        .agg(collect_set(struct("west", "south", "east", "north")).alias("boxes"))
    )
