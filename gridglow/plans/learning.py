"""Queries that fit a model to the posts and apply it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridglow.models import anomalies, forecast, geolocation, hubs, topics
from gridglow.operators.posts import deduplicate_posts, with_cell_id
from gridglow.plans.inputs import (
    read_gridded_posts,
    read_located_posts,
    read_text_inputs,
)
from gridglow.sources.tables import read_table

FORECAST_FROM = datetime(2024, 1, 1, 0, 5)
LOCATE_FROM = datetime(2024, 1, 1, 0, 10)


def activity_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual counts per cell for every minute after the training cutoff."""
    return forecast.run_backtest(
        read_gridded_posts(spark, data_dir), train_until
    ).forecasts


def locate_posts_from_text(
    spark: SparkSession, data_dir: str, train_until: datetime = LOCATE_FROM
) -> DataFrame:
    """Predict a cell from the text of each post that is unlocated or arrived after the training cutoff."""
    posts = with_cell_id(deduplicate_posts(read_table(spark, data_dir, "posts")))
    return geolocation.predict_post_locations(posts, train_until).predictions


def activity_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster post locations into 20 activity hubs and return their centers."""
    return hubs.find_activity_hubs(read_located_posts(spark, data_dir))


def regional_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model across all cells and return each cell's topic distribution."""
    return topics.fit_regional_topics(*read_text_inputs(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every minute of each non-empty cell against that cell's baseline activity pattern."""
    return anomalies.detect_activity_anomalies(read_gridded_posts(spark, data_dir))
