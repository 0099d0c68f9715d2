"""Incrementally loaded counts by creation minute, where late posts update earlier minutes."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_seconds

from gridglow.distributed.workspace import new_scratch_path
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import HOUR, MINUTE, floor_time, period_index
from gridglow.operators.posts import deduplicate_posts, with_cell_id
from gridglow.sources.folders import Folder
from gridglow.sources.stores import BatchLog, PartitionedTable

LOAD_INTERVAL_SECONDS = 10 * MINUTE
KEY_COLUMNS = ["minute_start", "cell_id"]
SEEN_POSTS_SCHEMA = (
    "post_id BIGINT, minute_start TIMESTAMP, cell_id BIGINT, load BIGINT"
)
COUNTS_SCHEMA = """
    minute_start TIMESTAMP, cell_id BIGINT, activity BIGINT, load_count BIGINT, last_load TIMESTAMP
"""


class CreationCounts:
    """A persisted table of distinct post counts per cell and creation minute.

    A *load* is the batch of posts received in one ``load_seconds`` interval, numbered from the
    epoch. Seen posts are stored alongside the counts for deduplication. They are scanned once per
    backlog, regardless of its size, and each load reads only the hourly partitions it updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grid: Grid = WORLD_GRID,
        load_seconds: int = LOAD_INTERVAL_SECONDS,
    ):
        self.spark = spark
        self.grid = grid
        self.load_seconds = load_seconds
        self._seen = BatchLog(spark, f"{path}/seen_posts", SEEN_POSTS_SCHEMA)
        hour_partition = period_index("minute_start", HOUR)
        self._counts = PartitionedTable(
            spark, f"{path}/counts", COUNTS_SCHEMA, hour_partition
        )

    def read(self) -> DataFrame:
        return self._counts.read()

    def apply_all(self, posts: DataFrame) -> None:
        """Split posts into loads by arrival time and apply them in chronological order."""
        self._apply(posts, period_index("received_at", self.load_seconds))

    def apply(self, posts: DataFrame, load_id: int) -> None:
        """Upsert one load, incrementing existing (minute, cell) counts and inserting new ones.

        Reapplying a load is a no-op. A new load must be later than all applied loads, because
        those have already determined which delivery of each post counts as the first.
        """
        self._apply(posts, lit(load_id).cast("long"))

    def _apply(self, posts: DataFrame, load_id: Column) -> None:
        self._merge_admitted()
        deliveries = posts.select(
            "post_id", "ts", "received_at", "geo", load_id.alias("load")
        )
        applied_ids = self._counts.batch_ids()
        incoming_ids = {
            row.load for row in deliveries.select("load").distinct().collect()
        }
        new_ids = sorted(incoming_ids.difference(applied_ids))
        if new_ids and applied_ids and new_ids[0] < applied_ids[-1]:
            raise ValueError(
                f"cannot apply load {new_ids[0]}: load {applied_ids[-1]} is later"
            )
        if new_ids:
            self._admit(deliveries.where(col("load") >= new_ids[0]), new_ids)
            self._merge_admitted()

    def _admit(self, deliveries: DataFrame, load_ids: list[int]) -> None:
        """Append unseen posts to the seen-posts log, using the last load ID as the batch ID."""
        new_posts = deduplicate_posts(deliveries).join(
            self._seen.read(), "post_id", "anti"
        )
        keyed_posts = with_cell_id(new_posts, self.grid).withColumn(
            "minute_start", floor_time("ts", MINUTE)
        )
        # Add a placeholder row per load so that loads with only duplicates are still marked applied.
        placeholders = self.spark.createDataFrame(pa.table({"load": load_ids}))
        self._seen.append(
            keyed_posts.unionByName(placeholders, allowMissingColumns=True),
            load_ids[-1],
        )

    def _merge_admitted(self) -> None:
        """Merge the latest backlog's pending loads into the counts table, one at a time."""
        last_admitted = self._seen.batch_ids()[-1:]
        last_applied = self._counts.batch_ids()[-1:]
        if last_admitted == last_applied:
            return
        backlog = self._seen.read_batches(last_admitted)
        pending = (
            backlog.where(col("load") > last_applied[0]) if last_applied else backlog
        )
        staging = Folder(self.spark, new_scratch_path(self.spark, "loads"))
        try:
            self._stage(pending, staging.path)
            for load_id in staging.numbered("load"):
                updates = self.spark.read.schema(COUNTS_SCHEMA).parquet(
                    f"{staging.path}/load={load_id}"
                )
                self._counts.merge(
                    updates.dropna(subset=KEY_COLUMNS), load_id, _merge_counts
                )
        finally:
            staging.remove()

    def _stage(self, posts: DataFrame, path: str) -> None:
        load_start = timestamp_seconds(col("load") * self.load_seconds)
        (
            posts.groupBy("load", *KEY_COLUMNS)
            .agg(count("*").alias("activity"))
            .withColumns({"load_count": lit(1).cast("long"), "last_load": load_start})
            .hint("rebalance", "load")
            .write.parquet(path, partitionBy="load")
        )


def _merge_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    agg_funcs = {"activity": F.sum, "load_count": F.sum, "last_load": F.max}
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return stored.union(added).groupBy(*KEY_COLUMNS).agg(*agg_exprs)
