"""Ingestion of raw feed lines into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridglow.distributed.workspace import cached
from gridglow.operators.feed import parse_feed
from gridglow.sources import schemas
from gridglow.sources.feed import feed_lines
from gridglow.sources.stores import BatchLog
from gridglow.sources.tables import Source
from gridglow.streaming.runtime import Job, Target

LINE_SCHEMA = "line_id BIGINT, conn_id BIGINT"
NOTICE_SCHEMA = "withdrawn_id BIGINT, withheld BIGINT"
# Reserved ID that streaming queries never assign. Batch loads do not track which files they read,
# so combining one with any other load could write duplicate lines.
ARCHIVE_BATCH_ID = -1


class FeedTables:
    """The output tables for the feed. Each line is routed to exactly one of them."""

    def __init__(self, spark: SparkSession, base_path: str):
        def open_table(name: str, schema: str) -> BatchLog:
            return BatchLog(spark, f"{base_path}/{name}", schema)

        self.posts = open_table("posts", f"{LINE_SCHEMA}, {schemas.POSTS}")
        self.notices = open_table("notices", f"{schemas.FEED_LINES}, {NOTICE_SCHEMA}")
        self.keep_alives = open_table(
            "keep_alives", f"{LINE_SCHEMA}, received_at TIMESTAMP"
        )
        self.quarantine = open_table(
            "quarantine", f"{schemas.FEED_LINES}, reason STRING"
        )

    def store(self, lines: DataFrame, batch_id: int) -> None:
        """Parse a batch of lines once and append each row to the matching table. Idempotent."""
        kind = col("kind")
        with cached(parse_feed(lines)) as parsed_df:
            rejected_df = parsed_df.where(kind.isin("malformed", "invalid")).withColumn(
                "reason", kind
            )
            self.posts.append(parsed_df.where(kind == "post"), batch_id)
            self.notices.append(parsed_df.where(kind == "notice"), batch_id)
            self.keep_alives.append(parsed_df.where(kind == "keep_alive"), batch_id)
            self.quarantine.append(rejected_df, batch_id)

    def read_all(self) -> DataFrame:
        """Return the union of all tables, with a ``kind`` column classifying each line."""
        dfs = [
            self.posts.read().withColumn("kind", lit("post")),
            self.notices.read().withColumn("kind", lit("notice")),
            self.keep_alives.read().withColumn("kind", lit("keep_alive")),
            self.quarantine.read().withColumnRenamed("reason", "kind"),
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )


def ingest_feed(
    spark: SparkSession, source: Source, target: Target, *, stream: bool = True
) -> Job:
    """Ingest the feed into :class:`FeedTables`.

    In streaming mode, each run processes only the files that earlier runs have not seen. With
    ``stream=False``, an archive is loaded as one batch, and the tables must be new or being reset.
    """
    run = target.open(spark)
    tables = FeedTables(spark, run.table)
    existing_batch_ids = tables.posts.started_ids()
    if ARCHIVE_BATCH_ID in existing_batch_ids or (existing_batch_ids and not stream):
        raise ValueError(
            f"a batch load must be all that {target.table} holds; reset it first"
        )
    if not stream:
        tables.store(feed_lines(spark, source, stream=False), ARCHIVE_BATCH_ID)
        return Job([], tables.read_all)
    return Job(
        [run.for_each_batch(feed_lines(spark, source), tables.store)], tables.read_all
    )


def archive_posts(spark: SparkSession, source: Source, target: Target) -> Job:
    """Append a stream of already parsed posts, in any file format, to a Parquet archive."""
    run = target.open(spark)
    archive = Source(run.path("posts"))
    query = run.append(source.stream(spark, schemas.POSTS), "posts")
    return Job([query], lambda: archive.read(spark, schemas.POSTS))
