"""Column helpers shared by the other expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, floor, greatest, least, lit

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def int_divide(value: ColumnLike, divisor: int) -> Column:
    """Divide integers, truncating towards zero, without casting to double."""
    return call_function("div", as_column(value), lit(divisor))


def divide_by_power_of_two(value: ColumnLike, exponent: Column) -> Column:
    """Floor-divide an integer by ``2 ** exponent``."""
    return call_function("shiftright", as_column(value), exponent)


def round_half_up(value: ColumnLike) -> Column:
    """Round to the nearest integer. Ties go towards positive infinity, even for negative values."""
    return floor(as_column(value) + 0.5)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``[low, high]``. Null becomes ``low``, so guard nullable input."""
    return least(greatest(value, lit(low)), lit(high))


def is_finite(value: ColumnLike) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark sorts above infinity."""
    return F.abs(as_column(value)) < float("inf")


def to_wide_decimal(count: ColumnLike) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow or lose precision."""
    return as_column(count).cast("decimal(18,0)")
