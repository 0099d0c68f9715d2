"""Queries on raw feed ingestion and delivery quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridglow.operators import delivery, feed
from gridglow.operators.posts import LATITUDE, LONGITUDE
from gridglow.plans.inputs import create_temp_target, read_gridded_posts
from gridglow.sources.tables import read_table, stream_table, get_table_source
from gridglow.streaming.ingest import ingest_feed
from gridglow.streaming.redelivery import keep_live_posts


def feed_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed and return every stored line, with typed fields for lines that are posts."""
    ingested = ingest_feed(
        spark, get_table_source(data_dir, "feed_lines"), create_temp_target(spark)
    ).wait()
    coord_cols = [col(LATITUDE).alias("lat"), col(LONGITUDE).alias("lon")]
    return ingested.select(
        "line_id", "kind", "post_id", "user_id", "ts", "text", *coord_cols
    )


def stream_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's posts that have no matching delete notice."""
    return keep_live_posts(
        stream_table(spark, data_dir, "feed_lines"), create_temp_target(spark)
    ).wait()


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered and withheld post counts per connection."""
    return feed.compute_feed_health(read_table(spark, data_dir, "feed_lines"))


def withheld_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts withheld by the source per minute and compute the correction factor."""
    return feed.count_withheld_per_minute(read_table(spark, data_dir, "feed_lines"))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of located deliveries per minute, with counts of data quality issues."""
    return delivery.build_coverage_report(read_table(spark, data_dir, "posts"))


def arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals with no arrivals and count the backlog delivered after each."""
    return delivery.find_arrival_gaps(read_table(spark, data_dir, "posts"))


def clock_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts per cell and minute by arrival time and by event time."""
    return delivery.compare_arrival_and_event_counts(
        read_gridded_posts(spark, data_dir)
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay percentiles per cell, to help choose a late-data threshold."""
    return delivery.compute_delay_quantiles(read_gridded_posts(spark, data_dir))
