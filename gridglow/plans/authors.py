"""Queries on author counts and movement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.distributed.workspace import new_scratch_path
from gridglow.jobs.archive import write_author_sketches
from gridglow.operators import authors
from gridglow.plans.inputs import read_distinct_posts, read_gridded_posts
from gridglow.sources.tables import read_table


def distinct_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct author count per cell and tick."""
    return authors.count_distinct_authors(read_gridded_posts(spark, data_dir))


def approx_cell_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five-minute and cumulative distinct author counts per cell from stored sketches."""
    posts = read_table(spark, data_dir, "posts")
    return authors.estimate_authors(
        write_author_sketches(posts, new_scratch_path(spark, "authors"))
    )


def stationary_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that repeatedly post from one point, with their share of the cell's activity."""
    return authors.find_stationary_sources(read_distinct_posts(spark, data_dir))


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cell-to-cell moves between each author's consecutive posts."""
    return authors.compute_cell_flows(read_distinct_posts(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect location spoofing: accounts that move faster than an airliner between posts."""
    return authors.detect_impossible_travel(read_distinct_posts(spark, data_dir))
