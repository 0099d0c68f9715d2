"""Spatial clustering queries: hot zones, zone tracks, peak basins and density clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.operators import gatherings, zones
from gridglow.plans.inputs import read_distinct_posts, read_gridded_posts


def hot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-activity quarter-degree cells into zones, so a city forms one area."""
    return zones.find_hot_zones(read_gridded_posts(spark, data_dir, zones.FINE_GRID))


def hot_zone_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hot zones over time as they appear, merge and disappear."""
    return zones.track_hot_zones(read_gridded_posts(spark, data_dir, zones.TRACK_GRID))


def peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-empty quarter-degree cell to its local activity peak."""
    return zones.assign_peak_basins(
        read_gridded_posts(spark, data_dir, zones.FINE_GRID)
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster posts by spatial density (DBSCAN), labeling isolated posts as noise."""
    return gatherings.find_density_clusters(read_distinct_posts(spark, data_dir))


def nearby_trailing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each post, count the other posts within 250 meters in the trailing minute."""
    return gatherings.count_recent_nearby_posts(read_distinct_posts(spark, data_dir))
