"""A persisted write log for the current-activity table, bounded by a retention policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.functions.ticks import MINUTE
from gridglow.operators.regions import apply_retention
from gridglow.sources import schemas
from gridglow.sources.stores import BATCH_ID, BatchLog, SnapshotTable

RETENTION_SECONDS = 10 * MINUTE


class WriteLog:
    """A log stored as a snapshot from the last expiry plus the segments appended since.

    Expiry commits with a single atomic write before deleting any files, so it can be interrupted
    without data loss. It reads only the previous snapshot and the newer segments.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._segments = BatchLog(spark, f"{path}/segments", schemas.REGION_WRITES)
        self._kept = SnapshotTable(spark, f"{path}/kept", schemas.REGION_WRITES)

    def append(self, writes: DataFrame) -> None:
        self._segments.append(writes.to(self._segments.schema), self._next_number())

    def read(self) -> DataFrame:
        snapshot_id = self._kept.last_batch()
        newer_ids = [
            batch_id for batch_id in self._complete_segments() if batch_id > snapshot_id
        ]
        return self._kept.read().union(
            self._segments.read_batches(newer_ids).drop(BATCH_ID)
        )

    def expire(self, retention: int = RETENTION_SECONDS) -> list[str]:
        """Drop writes not visible to any as-of read within the log's last ``retention`` seconds.

        Obsolete files written by this instance are deleted. Obsolete directories from earlier runs
        are no longer read; their paths are returned for the log's owner to delete.
        """
        self._kept.replace(apply_retention(self.read(), retention), self._next_number())
        return (
            self._segments.discard(self._segments.started_ids())
            + self._kept.clear_superseded()
        )

    def _complete_segments(self) -> list[int]:
        return list(filter(self._segments.has_batch, self._segments.started_ids()))

    def _next_number(self) -> int:
        return max([self._kept.last_batch(), *self._complete_segments()]) + 1
