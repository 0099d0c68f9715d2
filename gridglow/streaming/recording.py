"""Persist windowed aggregations of a stream without dropping late data.

No watermark is used. Each batch appends its partial aggregates per pane to a log, and results are
computed from the panes near the ticks affected by new batches:

- A continuously running job writes each tick once, when a later pane or the clock has passed it.
  Rows that arrive after that update the ticks they belong to.
- A job that terminates writes all results on completion, including the ticks after the last row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from gridglow.functions.ticks import HOUR, MICROS_PER_SECOND, period_index
from gridglow.sources.stores import KeyedTable
from gridglow.sources.timed_log import (
    TimeRange,
    TimeIndexedLog,
    merge_time_ranges,
    in_time_ranges,
)
from gridglow.streaming.runtime import Job, JobRun
from gridglow.streaming.windows import WindowedAggregation


class PaneLog:
    """A log of each batch's pane aggregates. Ticks stay open for an extra ``hold`` seconds."""

    def __init__(
        self,
        run: JobRun,
        stream: DataFrame,
        aggregation: WindowedAggregation,
        hold: int = 0,
    ):
        self.run, self.windowed = run, aggregation
        # Prune columns explicitly, because Spark cannot tell which ones a batch handler uses.
        self.stream = stream.select(
            "received_at", *aggregation.group, *aggregation.needs
        )
        self._hold = hold * MICROS_PER_SECOND
        self._reach = aggregation.reach * MICROS_PER_SECOND
        schema = aggregation.summarise(stream).schema.toNullable().toDDL()
        self._log = TimeIndexedLog(run.spark, run.path("panes"), schema, "tick")

    def start(
        self, write_results: Callable[[int, bool], None], read: Callable[[], DataFrame]
    ) -> Job:
        """Start logging batches. ``write_results(batch_id, is_final)`` must be safe to replay."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._log.append(self.windowed.summarise(batch_df), batch_id)
            if self.run.every is not None:
                write_results(batch_id, False)

        def finalize() -> None:
            write_results(self._log.last_batch(), True)

        return Job(
            [self.run.for_each_batch(self.stream, process_batch)], read, finalize
        )

    def open_ticks(self, batch_id: int) -> TimeRange:
        """Return the range of ticks that on-time rows can still change after ``batch_id``."""
        max_time = self._log.extent(batch_id).newest
        return max_time - self._hold, max_time + self._reach

    def due_ticks(self, after: int, through: int) -> list[TimeRange]:
        """Return closed tick ranges changed by batches ``(after, through]`` or open before them."""
        batch_bounds = map(self._log.extent, range(after + 1, through + 1))
        affected_ranges = [
            (start, end + self._reach)
            for bounds in batch_bounds
            for start, end in bounds.stretches
        ]
        last_closed = self.open_ticks(through)[0] - 1
        return merge_time_ranges(
            (start, min(end, last_closed))
            for start, end in [*affected_ranges, self.open_ticks(after)]
        )

    def results(self, tick_ranges: list[TimeRange], through: int) -> DataFrame:
        """Compute the results for ``tick_ranges`` from batches up to and including ``through``."""
        panes = self._log.read(
            [(start - self._reach, end) for start, end in tick_ranges], through
        )
        return self.windowed.results(panes).where(in_time_ranges("as_of", tick_ranges))


def record_history(
    run: JobRun,
    stream: DataFrame,
    aggregation: WindowedAggregation,
    read_transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    hold: int = 0,
) -> Job:
    """Upsert a stream's windowed results into ``history``, applying ``read_transform`` on read."""
    pane_log = PaneLog(run, stream, aggregation, hold)
    schema = pane_log.results([], -1).schema.toNullable().toDDL()
    keys = ["as_of", *aggregation.keys]
    hour_partition = period_index("as_of", HOUR)
    history_table = KeyedTable(
        run.spark, run.path("history"), schema, keys, part=hour_partition
    )

    def write_results(batch_id: int, is_final: bool) -> None:
        # Each batch produces up to two revisions: one for its closed ticks, and one for all ticks
        # if it is the job's final batch.
        revision = 2 * batch_id + is_final
        last_revision = history_table.last_batch()
        if revision > last_revision:
            tick_ranges = pane_log.due_ticks(
                last_revision // 2, batch_id
            ) + is_final * [pane_log.open_ticks(batch_id)]
            history_table.merge(pane_log.results(tick_ranges, batch_id), revision)

    return replace(
        pane_log.start(write_results, lambda: read_transform(history_table.read())),
        tables=[history_table],
    )
