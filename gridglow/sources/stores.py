"""File-backed tables that jobs update one batch at a time.

Each batch writes its own directory, which becomes visible only once it is committed. Readers
therefore never see a partial batch. Writes are idempotent: a batch replayed after a failure is
recognized by its id and has no further effect. Each table expects a single writer at a time.

A table instance deletes only the batches it wrote itself. ``clear_superseded`` returns the
obsolete paths left by earlier runs, for the directory's owner to delete.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from gridglow.sources.folders import Folder

BATCH_ID = "batch_id"
PART = "part"


class BatchLog:
    """An append-only table, stored as ``<path>/batch_id=<n>``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, format: str = "parquet"
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.format = format
        self._written: set[int] = set()

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH_ID}={batch_id}"

    def has_batch(self, batch_id: int) -> bool:
        return (self.batch_folder(batch_id) / "_SUCCESS").exists()

    def started_ids(self) -> list[int]:
        return self.folder.numbered(BATCH_ID)

    def batch_ids(self) -> list[int]:
        """Return committed batch ids. Writes are sequential, so only the last can be incomplete."""
        ids = self.started_ids()
        return ids if not ids or self.has_batch(ids[-1]) else ids[:-1]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it is already committed."""
        if self.has_batch(batch_id):
            return
        (
            df.select(*self.schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("ignoreNullFields", False)
            .save(self.batch_folder(batch_id).path, self.format, mode="overwrite")
        )
        self._written.add(batch_id)

    def written_ids(self) -> list[int]:
        """Return the ids of the batches that this instance wrote and has not discarded."""
        return sorted(self._written)

    def discard(self, batch_ids: Iterable[int]) -> list[str]:
        """Delete the given batches that this instance wrote and return the paths of the rest."""
        discard_ids = set(batch_ids)
        unowned_paths = [
            f"{self.folder.path}/{BATCH_ID}={n}"
            for n in sorted(discard_ids - self._written)
        ]
        for batch_id in discard_ids & self._written:
            self.batch_folder(batch_id).remove()
        self._written -= discard_ids
        return unowned_paths

    def read(self) -> DataFrame:
        return self.read_batches(self.batch_ids()).drop(BATCH_ID)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = StructType(list(self.schema)).add(BATCH_ID, "long")
        if not batch_ids:
            return _create_empty_df(self.spark, schema)
        paths = [f"{self.folder.path}/{BATCH_ID}={batch_id}" for batch_id in batch_ids]
        return self.spark.read.load(
            paths, self.format, schema, basePath=self.folder.path
        )


class SnapshotTable:
    """A current-state table that each batch fully overwrites. It is empty until the first write.

    The last ``retained`` snapshots are kept for readers that are still scanning them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        format: str = "parquet",
        retained: int = 20,
    ):
        self.retained = retained
        self._snapshots = BatchLog(spark, path, schema, format)

    def create(self) -> SnapshotTable:
        """Create the empty table if it does not exist."""
        self._snapshots.folder.create()
        return self

    def last_batch(self) -> int:
        """Return the batch id of the current snapshot, or -1 for a new table."""
        return max(self._snapshots.batch_ids(), default=-1)

    def read(self) -> DataFrame:
        return self._snapshots.read_batches(self._snapshots.batch_ids()[-1:]).drop(
            BATCH_ID
        )

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``, unless this batch or a later one is committed."""
        if batch_id <= self.last_batch():
            return
        self._snapshots.append(df, batch_id)
        self._snapshots.discard(self._snapshots.written_ids()[: -self.retained])

    def clear_superseded(self) -> list[str]:
        """Delete this instance's superseded snapshots; return the paths of earlier runs' ones."""
        return self._snapshots.discard(self._snapshots.batch_ids()[:-1])


class PartitionedTable:
    """A table partitioned by the integer ``part``; a batch rewrites only the affected partitions.

    Partition versions are stored in ``<path>/part=<p>/batch_id=<n>``. They become visible once the
    batch has a commit marker in ``<path>/_applied``, so all of a batch's partitions change
    atomically. The previous version is kept for readers that are still scanning it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, part: Column):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.part = part.alias(PART)
        self._written: dict[int, list[int]] = defaultdict(list)

    def batch_ids(self) -> list[int]:
        return (self.folder / "_applied").numbered(BATCH_ID)

    def last_batch(self) -> int:
        return max(self.batch_ids(), default=-1)

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(current_df, changes_df)``."""
        partitions = [
            row[0] for row in changes_df.select(self.part).distinct().collect()
        ]
        (
            merge_fn(self.read(partitions), changes_df)
            .select(*self.schema.names, self.part, lit(batch_id).alias(BATCH_ID))
            .hint("rebalance", PART)
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.folder.path, mode="overwrite", partitionBy=[PART, BATCH_ID])
        )
        # Spark does not write a directory for a partition that is now empty.
        for part in partitions:
            self._version(part, batch_id).create()
        self._entry(batch_id).create()
        for part in partitions:
            self._written[part].append(batch_id)
            self._remove_own_versions(part, keep=2)

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current version of the given partitions, or of all partitions by default."""
        partitions = self.folder.numbered(PART) if partitions is None else partitions
        paths = [
            self._version(part, n).path
            for part in partitions
            for n in self._versions(part)[-1:]
        ]
        if not paths:
            return _create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def clear_superseded(self) -> list[str]:
        """Delete this instance's superseded versions; return the paths of earlier runs' ones."""
        unowned_paths = []
        for part in self.folder.numbered(PART):
            self._remove_own_versions(part, keep=1)
            unowned_paths += [
                self._version(part, n).path for n in self._versions(part)[:-1]
            ]
        return unowned_paths

    def _remove_own_versions(self, part: int, keep: int) -> None:
        while len(self._written[part]) > keep:
            self._version(part, self._written[part].pop(0)).remove()

    def _versions(self, part: int) -> list[int]:
        started_ids = (self.folder / f"{PART}={part}").numbered(BATCH_ID)
        return [batch_id for batch_id in started_ids if self._entry(batch_id).exists()]

    def _version(self, part: int, batch_id: int) -> Folder:
        return self.folder / f"{PART}={part}/{BATCH_ID}={batch_id}"

    def _entry(self, batch_id: int) -> Folder:
        return self.folder / f"_applied/{BATCH_ID}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, for data too large to rewrite on every batch.

    Each batch stores only its upserts and deletes, and readers take the latest record per key.
    Every ``compact_every`` batches, the changes are compacted into a base table that later reads
    start from. If ``part`` can be derived from the keys, compaction rewrites only the partitions
    that changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 200,
        part: Column | int = 0,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self._changes = BatchLog(spark, f"{path}/changes", f"{schema}, deleted BOOLEAN")
        self._base = PartitionedTable(spark, f"{path}/base", schema, lit(part))

    def last_batch(self) -> int:
        """Return the id of the latest merged batch, or -1 for a new table."""
        return max([self._base.last_batch(), *self._changes.batch_ids()])

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. A row with ``deleted`` set to true deletes its key."""
        if batch_id <= self._base.last_batch():
            return
        if "deleted" not in changes_df.columns:
            changes_df = changes_df.withColumn("deleted", lit(False))
        self._changes.append(changes_df, batch_id)
        compacted_ids, pending_ids = self._folded_and_pending()
        if len(pending_ids) >= self.compact_every:
            self._base.merge(
                self._changes.read_batches(pending_ids), pending_ids[-1], self._newest
            )
            # The previous compaction covered these batches, so no recent reader has opened them.
            self._changes.discard(compacted_ids)

    def read(self) -> DataFrame:
        _, pending_ids = self._folded_and_pending()
        changes_df = self._changes.read_batches(pending_ids)
        if len(pending_ids) == 1 and not self._base.batch_ids():
            return changes_df.where(~col("deleted")).drop("deleted", BATCH_ID)
        return self._newest(self._base.read(), changes_df)

    def clear_superseded(self) -> list[str]:
        """Delete this instance's data superseded by compaction; return earlier runs' paths."""
        return (
            self._changes.discard(self._folded_and_pending()[0])
            + self._base.clear_superseded()
        )

    def _newest(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        value_cols = [name for name in base_df.columns if name not in self.keys]
        base_defaults = {"deleted": lit(False), BATCH_ID: lit(-1)}
        return (
            changes_df.unionByName(base_df.withColumns(base_defaults))
            .groupBy(*self.keys)
            .agg(
                *[
                    max_by(name, BATCH_ID).alias(name)
                    for name in [*value_cols, "deleted"]
                ]
            )
            .where(~col("deleted"))
            .select(*base_df.columns)
        )

    def _folded_and_pending(self) -> tuple[list[int], list[int]]:
        batch_ids = self._changes.batch_ids()
        split_index = bisect_right(batch_ids, self._base.last_batch())
        return batch_ids[:split_index], batch_ids[split_index:]


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).limit(0).select(*null_cols)
