"""An append-only table that serves time-range queries without reading or listing unrelated data."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import lru_cache, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from gridglow.functions.ticks import MINUTE, period_index
from gridglow.sources.stores import BATCH_ID, BatchLog

# Inclusive (start, end) bounds, in microseconds since the epoch.
TimeRange = tuple[int, int]
MAX_TIME_RANGES = 16
MIN_TIME = -(2**62)


@dataclass(frozen=True)
class BatchTimeBounds:
    """Time metadata for one batch.

    ``stretches`` holds the time ranges that cover the batch's rows. ``newest`` is the maximum
    timestamp in the log up to and including this batch.
    """

    stretches: Sequence[TimeRange] = ()
    newest: int = MIN_TIME


class TimeIndexedLog:
    """A log of micro-batches numbered from 0, each stored with its :class:`BatchTimeBounds`."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time: str):
        self.time = time
        self._log = BatchLog(spark, path, schema)
        self._read_extent = lru_cache(maxsize=4096)(self._read_extent)

    def append(self, df: DataFrame, batch_id: int) -> BatchTimeBounds:
        """Append a batch unless it is already in the log, and return its time bounds."""
        self._log.append(df, batch_id)
        micros = unix_micros(self.time)
        timestamped_df = self.read_batch(batch_id).where(micros.isNotNull())
        by_period = timestamped_df.groupBy(period_index(self.time, 10 * MINUTE))
        time_ranges = merge_time_ranges(
            row[1:] for row in by_period.agg(F.min(micros), F.max(micros)).collect()
        )
        max_time = max(
            [self.extent(batch_id - 1).newest, *(end for _, end in time_ranges)]
        )
        bounds = BatchTimeBounds(time_ranges, max_time)
        (self._log.batch_folder(batch_id) / "_extent").write_text(
            json.dumps(asdict(bounds))
        )
        return bounds

    def extent(self, batch_id: int) -> BatchTimeBounds:
        """Return a batch's time bounds, or empty bounds if the batch is not in the log."""
        try:
            return self._read_extent(batch_id)
        except FileNotFoundError:
            return BatchTimeBounds()

    def last_batch(self) -> int:
        """Return the ID of the last complete batch, or -1 if the log has no rows yet."""
        started_ids = reversed(self._log.started_ids())
        return next(
            (
                batch_id
                for batch_id in started_ids
                if self.extent(batch_id).newest > MIN_TIME
            ),
            -1,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._log.read_batches([batch_id]).drop(BATCH_ID)

    def read(self, time_ranges: Sequence[TimeRange], through: int) -> DataFrame:
        """Read the rows within ``time_ranges`` from batches up to and including ``through``."""
        batch_ids = []
        for batch_id in range(through, -1, -1):
            bounds = self.extent(batch_id)
            if all(bounds.newest < start for start, _ in time_ranges):
                break
            if any(
                a <= d and c <= b
                for (a, b), (c, d) in product(bounds.stretches, time_ranges)
            ):
                batch_ids.append(batch_id)
        return (
            self._log.read_batches(batch_ids)
            .drop(BATCH_ID)
            .where(in_time_ranges(self.time, time_ranges))
        )

    def forget_before(self, time: int) -> None:
        """Delete batches that this instance wrote before the log's max timestamp reached ``time``."""
        self._log.discard(
            batch_id
            for batch_id in self._log.written_ids()
            if self.extent(batch_id).newest < time
        )

    def _read_extent(self, batch_id: int) -> BatchTimeBounds:
        metadata_file = self._log.batch_folder(batch_id) / "_extent"
        if not (text := metadata_file.read_text() if metadata_file.exists() else ""):
            raise FileNotFoundError(metadata_file.path)
        return BatchTimeBounds(**json.loads(text))


def merge_time_ranges(time_ranges: Iterable[TimeRange]) -> list[TimeRange]:
    """Merge into at most ``MAX_TIME_RANGES`` sorted ranges, closing the smallest gaps if needed."""
    valid_ranges = [(start, end) for start, end in time_ranges if start <= end]
    starts, ends = (
        sorted(time_range[i] for time_range in valid_ranges) for i in (0, 1)
    )
    gaps = [
        (end, next_start)
        for end, next_start in zip(ends, starts[1:])
        if end < next_start
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_TIME_RANGES - 1]
    endpoints = sorted(
        [
            *starts[:1],
            *ends[-1:],
            *(endpoint for gap in largest_gaps for endpoint in gap),
        ]
    )
    return list(zip(endpoints[::2], endpoints[1::2]))


def in_time_ranges(time: str, time_ranges: Sequence[TimeRange]) -> Column:
    """Return a predicate that is true when the column ``time`` is within any of ``time_ranges``."""
    ts_ranges = (
        [timestamp_micros(lit(micros)) for micros in time_range]
        for time_range in time_ranges
    )
    return reduce(
        operator.or_, (col(time).between(*bounds) for bounds in ts_ranges), lit(False)
    )
