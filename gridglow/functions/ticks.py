"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

from gridglow.functions.columns import ColumnLike, int_divide

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return timestamp_micros(lit((dt - EPOCH) // timedelta(microseconds=1)))


def floor_time(time: ColumnLike, seconds: int) -> Column:
    """Round ``time`` down to the start of its epoch-aligned interval of ``seconds``."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def period_index(time: ColumnLike, seconds: int) -> Column:
    """Return the number of complete intervals of ``seconds`` between the epoch and ``time``."""
    return int_divide(unix_seconds(floor_time(time, seconds)), seconds)


def shift_time(time: ColumnLike, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``time``."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(time: ColumnLike) -> Column:
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def arrival_minute() -> Column:
    """Return ``received_at`` truncated to the minute, aliased as ``minute_start``."""
    return floor_time("received_at", MINUTE).alias("minute_start")


@dataclass(frozen=True)
class Cadence:
    """A sliding window of ``window`` seconds that advances every ``refresh`` seconds.

    A *tick* is an epoch-aligned multiple of ``refresh``; its window is ``[tick - window, tick)``.
    A *pane* is the interval between consecutive ticks, so a window is a whole number of panes.
    """

    window: int = 60
    refresh: int = 3

    def __post_init__(self) -> None:
        if self.refresh <= 0 or self.window <= 0 or self.window % self.refresh:
            raise ValueError(
                f"the window ({self.window} s) must be a positive multiple "
                f"of the refresh interval ({self.refresh} s)"
            )

    @property
    def panes(self) -> int:
        return self.window // self.refresh

    def next_tick(self, time: ColumnLike = "received_at") -> Column:
        """Return the first tick after ``time``, which ends the earliest window containing it."""
        return shift_time(floor_time(time, self.refresh), self.refresh)


DEFAULT_CADENCE = Cadence(window=60, refresh=3)
