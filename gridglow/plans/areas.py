"""Queries that join posts to bounding boxes, places and countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.operators import boxes, countries, places
from gridglow.operators.posts import drop_unlocated
from gridglow.plans.inputs import read_located_posts
from gridglow.sources.tables import read_table


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that match each bounding box filter."""
    points = read_located_posts(spark, data_dir).select(
        "post_id", "received_at", "lat", "lon"
    )
    return boxes.match_filters(points, read_table(spark, data_dir, "watch_boxes"))


def place_fallback_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per cell, falling back to the tagged place for posts without valid coordinates."""
    posts, gazetteer = (
        read_table(spark, data_dir, name) for name in ("posts", "places")
    )
    return places.count_with_place_fallback(posts, gazetteer)


def nearest_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by nearest city, so that activity can be labelled with a place name."""
    points = drop_unlocated(read_table(spark, data_dir, "posts", spread=True))
    return places.count_by_nearest_city(points, read_table(spark, data_dir, "places"))


def place_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per place, how many of its tagged posts have coordinates inside its bounding box."""
    gazetteer = read_table(spark, data_dir, "places")
    return places.compute_place_agreement(
        read_located_posts(spark, data_dir), gazetteer
    )


def country_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per country and minute."""
    shapes, arcs = (
        read_table(spark, data_dir, name) for name in ("countries", "border_arcs")
    )
    return countries.compute_country_activity(
        read_located_posts(spark, data_dir), shapes, arcs
    )
