"""Utilities for starting, resuming, resetting and awaiting streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridglow.distributed.tasks import SHUFFLE_PARTITIONS_KEY
from gridglow.distributed.workspace import cached
from gridglow.functions.grid import Grid
from gridglow.functions.ticks import Cadence
from gridglow.sources.folders import Folder
from gridglow.sources.stores import KeyedTable, SnapshotTable

BatchHandler = Callable[[DataFrame, int], None]
GENERATION = "generation"

# Use RocksDB for per-post or per-word state, which, unlike per-cell state, does not fit on the heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Target:
    """Output location, checkpoint location and run options for a streaming job.

    ``every`` is the trigger interval in seconds. If set, the job runs until stopped; otherwise it
    processes the available data and exits. ``reset`` discards the tables and checkpointed state
    together by starting a new, empty *generation* of both. Older generations are not deleted
    automatically. ``partitions`` overrides the session's shuffle partition count. Spark keeps the
    count that a checkpoint was created with, and each partition writes one file per batch.
    """

    table: str
    checkpoint: str
    every: int | None = None
    reset: bool = False
    partitions: int | None = None

    def open(self, spark: SparkSession, *settings: Grid | Cadence) -> JobRun:
        """Create the job's directories, or resume from them if they already exist.

        The stored counts depend on ``settings``, so changing them requires a reset.
        """
        roots = [Folder(spark, self.table), Folder(spark, self.checkpoint)]
        latest_generations = {
            max(root.numbered(GENERATION), default=-1) for root in roots
        }
        if len(latest_generations) > 1 and not self.reset:
            raise ValueError(
                f"the checkpoint {self.checkpoint} does not belong to the table {self.table}; "
                "name the matching one, or reset both"
            )
        generation = (
            max(latest_generations) + 1 if self.reset else max(*latest_generations, 0)
        )
        table, checkpoint = (root / f"{GENERATION}={generation}" for root in roots)
        table.create()
        checkpoint.create()
        _save_or_validate_settings(
            checkpoint / "settings.json", [asdict(setting) for setting in settings]
        )
        return JobRun(spark, table.path, checkpoint.path, self.every, self.partitions)


def get_current_generation_path(spark: SparkSession, table: str) -> str:
    """Return the path of the latest generation of a job's ``table``."""
    return f"{table}/{GENERATION}={max(Folder(spark, table).numbered(GENERATION), default=0)}"


@dataclass(frozen=True)
class JobRun:
    """An opened :class:`Target`, used to start the job's streaming queries."""

    spark: SparkSession
    table: str
    checkpoint: str
    every: int | None
    partitions: int | None

    def path(self, name: str) -> str:
        return f"{self.table}/{name}"

    def snapshot_table(
        self, name: str, schema: str, format: str = "parquet"
    ) -> SnapshotTable:
        """Return the job's snapshot table ``name``, creating an empty one if it does not exist."""
        return SnapshotTable(self.spark, self.path(name), schema, format).create()

    def append(self, stream_df: DataFrame, name: str) -> StreamingQuery:
        """Append a stream to the Parquet table ``name`` with exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option("path", self.path(name))
        return self._start(writer, name)

    def for_each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch of a stateless stream. It must be idempotent."""
        return self._start(stream_df.writeStream.foreachBatch(handler), "batches")

    def for_each_result(
        self, aggregated_df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler`` on each non-empty output micro-batch of a stateful stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # State is committed as the batch is evaluated, so materialize it fully and only once,
            # even if the handler skips a replayed batch or reads it twice.
            with cached(batch_df):
                if batch_df.count():
                    handler(batch_df, batch_id)

        return self._start(
            aggregated_df.writeStream.outputMode(mode).foreachBatch(process_batch),
            "results",
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.every} seconds")
        shuffle_conf = (
            {SHUFFLE_PARTITIONS_KEY: str(self.partitions)} if self.partitions else {}
        )
        with query_settings(self.spark, shuffle_conf):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/{name}-progress"
            ).start()


@dataclass(frozen=True)
class Job:
    """A handle to a started job and its streaming queries.

    ``read`` returns the output written so far. ``finish`` flushes pending results after the
    queries terminate. ``tables`` lists the state tables that the job maintains.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    finish: Callable[[], None] | None = None
    tables: Sequence[SnapshotTable | KeyedTable] = ()

    def wait(self) -> DataFrame:
        """Block until the job terminates and return its output. Raises if a query fails."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(5)
                ]
        finally:
            self.stop()
        if self.finish:
            self.finish()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def clear_superseded(self) -> list[str]:
        """Delete only the superseded batches written by this run.

        Returns the superseded directories from earlier runs, which must be deleted separately.
        """
        return [path for table in self.tables for path in table.clear_superseded()]


@contextmanager
def query_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config. Queries started in the block keep their own copy."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _save_or_validate_settings(settings_file: Folder, settings: list[dict]) -> None:
    stored_json = settings_file.read_text() if settings_file.exists() else ""
    if not stored_json:
        settings_file.write_text(json.dumps(settings))
    elif json.loads(stored_json) != settings:
        raise ValueError(
            f"the job was started with {stored_json}; reset it to use {settings}"
        )
