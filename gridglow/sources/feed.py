"""Reader for the raw feed, with or without per-line arrival timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from gridglow.sources import schemas
from gridglow.sources.tables import Source


def feed_lines(
    spark: SparkSession, source: Source, *, stream: bool = True
) -> DataFrame:
    """Read the feed as a streaming or batch DataFrame with the ``schemas.FEED_LINES`` schema.

    A ``text`` source contains only raw payloads, one per line. In that case ``received_at`` is the
    file's modification time, which is stable across replays, and each file is treated as one
    connection. ``line_id`` is a hash, so identical lines in the same file share an id.
    """
    load = source.stream if stream else source.read
    if source.format != "text":
        return load(spark, schemas.FEED_LINES)
    return load(spark, "payload STRING").select(
        xxhash64("_metadata.file_path", "payload").alias("line_id"),
        xxhash64("_metadata.file_path").alias("conn_id"),
        col("_metadata.file_modification_time").alias("received_at"),
        "payload",
    )
