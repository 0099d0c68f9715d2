"""Equal-angle global grid with cell IDs assigned in row-major order from the north-west."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    concat,
    floor,
    lit,
    radians,
    sequence,
    sin,
    when,
)

from gridglow.functions.columns import ColumnLike, as_column, clamp, int_divide
from gridglow.functions.geo import EARTH_RADIUS_KM, is_valid_point


@dataclass(frozen=True)
class Grid:
    """A latitude/longitude grid whose cells are ``step`` degrees on a side.

    A point on a cell boundary is assigned to the cell farther from zero, with zero treated as
    positive. The poles and the antimeridian are assigned to the outermost rows and columns.
    """

    step: float = 5

    def __post_init__(self) -> None:
        if not (
            0 < self.step <= 180
            and math.isclose(self.rows * self.step, 180, rel_tol=1e-12)
        ):
            raise ValueError(
                f"the grid step must divide 180 degrees, but is {self.step}"
            )

    @property
    def rows(self) -> int:
        return round(180 / self.step)

    @property
    def columns(self) -> int:
        return 2 * self.rows

    @property
    def size(self) -> int:
        return self.rows * self.columns

    def row(self, lat: ColumnLike) -> Column:
        """Return the row index of a valid latitude, starting at 0 in the north."""
        return self.rows - 1 - self._index(as_column(lat), self.rows)

    def column(self, lon: ColumnLike) -> Column:
        """Return the column index of a valid longitude, starting at 0 in the west."""
        return self._index(as_column(lon), self.columns)

    def cell_id(self, lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
        """Return a point's cell ID, or null if its coordinates are missing or out of range."""
        return when(is_valid_point(lat, lon), self.locate(lat, lon))

    def locate(self, lat: ColumnLike = "lat", lon: ColumnLike = "lon") -> Column:
        """Return the cell ID of a validated point. Cheaper than :meth:`cell_id` and never null."""
        return self.cell_at(self.row(lat), self.column(lon))

    def cell_at(self, row: ColumnLike, column: ColumnLike) -> Column:
        """Return the cell ID at the given row and column."""
        return as_column(row).cast("long") * self.columns + as_column(column)

    def row_of(self, cell: ColumnLike = "cell_id") -> Column:
        return int_divide(cell, self.columns)

    def column_of(self, cell: ColumnLike = "cell_id") -> Column:
        return as_column(cell) % self.columns

    def all_cells(self) -> Column:
        """Return an array of all cell IDs."""
        return sequence(lit(0).cast("long"), lit(self.size - 1))

    def has_cell(self, cell: ColumnLike = "cell_id") -> Column:
        return as_column(cell).between(0, self.size - 1)

    def center(self, cell: ColumnLike = "cell_id") -> dict[str, Column]:
        """Return a cell's ``center_lat`` and ``center_lon``, or nulls for an out-of-range ID."""
        step = float(self.step)
        is_valid_cell = self.has_cell(cell)
        return {
            "center_lat": when(is_valid_cell, 90 - (self.row_of(cell) + 0.5) * step),
            "center_lon": when(
                is_valid_cell, (self.column_of(cell) + 0.5) * step - 180
            ),
        }

    def area_km2(self, cell: ColumnLike = "cell_id") -> Column:
        """Return a cell's surface area in square kilometres, which decreases towards the poles."""
        north_lat = 90 - self.row_of(cell) * float(self.step)
        height = sin(radians(north_lat)) - sin(radians(north_lat - self.step))
        return EARTH_RADIUS_KM**2 * math.radians(self.step) * height

    def block(self, cell: ColumnLike = "cell_id") -> Column:
        """Return the cell IDs in a cell's 3x3 neighbourhood. Columns wrap around; rows do not."""
        row = self.row_of(cell)
        column = self.column_of(cell)
        offsets = sorted({offset % self.columns for offset in (-1, 0, 1)})
        same_row = [
            self.cell_at(row, (column + offset) % self.columns) for offset in offsets
        ]
        row_above = array(*[neighbour - self.columns for neighbour in same_row])
        row_below = array(*[neighbour + self.columns for neighbour in same_row])
        return concat(
            when(row > 0, row_above).otherwise(array()),
            array(*same_row),
            when(row < self.rows - 1, row_below).otherwise(array()),
        )

    def _index(self, degrees: Column, num_cells: int) -> Column:
        # With an odd cell count the middle cell is centred on zero, so boundaries shift half a step.
        steps = degrees / self.step + 0.5 if num_cells % 2 else degrees / self.step
        center_offset = when(degrees < 0, ceil(steps) - 1).otherwise(floor(steps))
        return clamp(center_offset + num_cells // 2, 0, num_cells - 1)


WORLD_GRID = Grid(5)
