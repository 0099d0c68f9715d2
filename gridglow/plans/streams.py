"""Queries that run a streaming job over stored posts to completion and read its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.distributed.workspace import new_scratch_path
from gridglow.operators.feed import parse_feed_locations
from gridglow.plans.inputs import create_temp_target, replay_posts
from gridglow.sources.stores import KeyedTable
from gridglow.sources.tables import read_table, stream_table, get_table_source
from gridglow.streaming import (
    alerts,
    current,
    history,
    ingest,
    live,
    redelivery,
    trailing,
)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the post stream and return every delivery with its coordinates flattened."""
    job = ingest.archive_posts(
        spark, get_table_source(data_dir, "posts"), create_temp_target(spark)
    )
    return job.wait().select("*", "geo.*").drop("geo")


def live_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live table of each cell's activity over the last minute."""
    return live.keep_activity(
        spark, get_table_source(data_dir, "posts"), create_temp_target(spark)
    ).wait()


def scan_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cells by reading the live table from its path alone."""
    target = create_temp_target(spark)
    live.keep_activity(spark, get_table_source(data_dir, "posts"), target).wait()
    return live.list_active_cells(live.scan_activity(spark, target.table))


def feed_to_active_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final JSON list of active cells published from the raw feed."""
    feed_source = get_table_source(data_dir, "feed_lines")
    return live.publish_active_cells(
        spark, feed_source, create_temp_target(spark)
    ).wait()


def live_heat_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final frame of the live heat map."""
    return live.keep_heat_map(
        spark, get_table_source(data_dir, "posts"), create_temp_target(spark)
    ).wait()


def multi_source_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final active cells from posts and the raw feed, upserting changes to a store."""
    posts_df, feed_df = (
        stream_table(spark, data_dir, name) for name in ("posts", "feed_lines")
    )
    cell_schema = "cell_id BIGINT, activity BIGINT"
    store = KeyedTable(
        spark, new_scratch_path(spark, "store"), cell_schema, keys=["cell_id"]
    )
    streams = [posts_df, parse_feed_locations(feed_df)]
    return live.maintain_live_map(
        streams, create_temp_target(spark), on_change=store.merge
    ).wait()


def recent_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last minute's posts projected to map points."""
    posts_df = stream_table(spark, data_dir, "posts")
    return current.keep_recent_points(posts_df, create_temp_target(spark)).wait()


def stream_decayed_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially decayed heat per cell, with a one-minute half-life and no cutoff."""
    posts_df = stream_table(spark, data_dir, "posts")
    return current.keep_decayed_heat(posts_df, create_temp_target(spark)).wait()


def stateful_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell's trailing post count as of each post's arrival."""
    posts_df = stream_table(spark, data_dir, "posts")
    return trailing.record_trailing_counts(posts_df, create_temp_target(spark)).wait()


def stream_dedup_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated posts per cell and minute."""
    posts_df = stream_table(spark, data_dir, "posts")
    return redelivery.count_distinct_posts(posts_df, create_temp_target(spark)).wait()


def tumbling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per cell in three-second tumbling windows."""
    return history.record_tumbling_activity(*replay_posts(spark, data_dir)).wait()


def sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per active cell in one-minute windows that slide every three seconds."""
    return history.record_sliding_activity(*replay_posts(spark, data_dir)).wait()


def idle_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window counts, plus a zero-count row whenever a cell becomes idle."""
    return history.record_idle_decay(*replay_posts(spark, data_dir)).wait()


def event_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-time sliding-window counts of posts received within six seconds of creation."""
    return history.record_event_time_activity(*replay_posts(spark, data_dir)).wait()


def approx_sliding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window counts, each with an approximate distinct author count."""
    return history.record_sliding_authors(*replay_posts(spark, data_dir)).wait()


def stream_active_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's activity sessions, split on gaps longer than one minute."""
    return history.record_active_spells(*replay_posts(spark, data_dir)).wait()


def stream_filter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sliding-window counts for each location filter."""
    boxes_df = read_table(spark, data_dir, "watch_boxes")
    return history.record_filter_activity(
        *replay_posts(spark, data_dir), boxes_df
    ).wait()


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words per cell and minute."""
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return history.record_top_words(
        *replay_posts(spark, data_dir), stop_words_df
    ).wait()


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time a cell's share of global activity triples."""
    return alerts.record_burst_alerts(*replay_posts(spark, data_dir)).wait()
