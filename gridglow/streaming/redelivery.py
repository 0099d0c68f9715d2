"""Jobs that keep state for every post, because duplicates and deletions can arrive at any time.

State has one row per post and never expires. It is stored in RocksDB and partitioned by post, so
the cost of a batch depends on the batch size rather than the total state size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.operators.activity import count_by_minute
from gridglow.operators.feed import parse_feed
from gridglow.operators.posts import LATITUDE, LONGITUDE, with_cell_id
from gridglow.sources.stores import BatchLog, KeyedTable
from gridglow.streaming.runtime import LARGE_STATE_CONF, Job, Target, query_settings

MINUTE_COUNTS_SCHEMA = "minute_start TIMESTAMP, cell_id BIGINT, activity BIGINT"
LIVE_POSTS_SCHEMA = "post_id BIGINT, received_at TIMESTAMP, lat DOUBLE, lon DOUBLE"


def count_distinct_posts(
    posts: DataFrame, target: Target, grid: Grid = WORLD_GRID
) -> Job:
    """Count posts per cell and minute, deduplicating by ``post_id`` and keeping the first delivery.

    Batches must arrive in ``received_at`` order; rows within a batch may be unordered.
    """
    run = target.open(posts.sparkSession, grid)
    increment_log = BatchLog(run.spark, run.path("increments"), MINUTE_COUNTS_SCHEMA)
    # `dropDuplicates` keeps an arbitrary delivery within a batch. Aggregating keeps the earliest,
    # but re-emits the post on each redelivery, so it is new only if its first and last batch match.
    new_posts = (
        with_cell_id(posts, grid)
        .withColumn("batch_time", current_timestamp())
        .groupBy("post_id")
        .agg(
            F.min("received_at").alias("received_at"),
            min_by("cell_id", "received_at").alias("cell_id"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
        .where(col("is_new") & isnotnull("cell_id"))
        .select("received_at", "cell_id")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increment_log.append(count_by_minute(batch_df), batch_id)

    def read() -> DataFrame:
        by_minute = increment_log.read().groupBy("minute_start", "cell_id")
        return by_minute.agg(F.sum("activity").alias("activity"))

    with query_settings(run.spark, LARGE_STATE_CONF):
        return Job([run.for_each_result(new_posts, process_batch, mode="update")], read)


def keep_live_posts(lines: DataFrame, target: Target) -> Job:
    """Maintain a table of posts from raw feed lines, excluding those with a deletion notice.

    A notice applies whether it arrives before or after its post, and redelivery never restores a
    deleted post.
    """
    run = target.open(lines.sparkSession)
    table = KeyedTable(
        run.spark, run.path("live_posts"), LIVE_POSTS_SCHEMA, keys=["post_id"]
    )
    delivery = struct(
        "received_at",
        "line_id",
        col(LATITUDE).alias("lat"),
        col(LONGITUDE).alias("lon"),
    )
    changes = (
        parse_feed(lines, ["post_id", "geo", "delete"])
        .select(
            coalesce("post_id", "withdrawn_id").alias("post_id"),
            when(isnotnull("post_id"), delivery).alias("delivery"),
        )
        .where(isnotnull("post_id"))
        .groupBy("post_id")
        .agg(
            F.min("delivery").alias("first"),
            bool_or(isnull("delivery")).alias("deleted"),
        )
        .select("post_id", "first.received_at", "first.lat", "first.lon", "deleted")
    )
    with query_settings(run.spark, LARGE_STATE_CONF):
        query = run.for_each_result(changes, table.merge, mode="update")
    return Job([query], table.read, tables=[table])
