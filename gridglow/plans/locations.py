"""Queries that validate, parse, bin and project individual locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridglow.distributed.workspace import new_scratch_path
from gridglow.functions.grid import WORLD_GRID
from gridglow.jobs.archive import write_locations_by_status
from gridglow.operators import posts
from gridglow.plans.inputs import read_gridded_posts, read_located_posts
from gridglow.sources.tables import read_table

DELIVERY_COLUMNS = ("post_id", "received_at")


def drop_unlocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries that have a valid location, with their coordinates."""
    return read_located_posts(spark, data_dir).select(*DELIVERY_COLUMNS, "lat", "lon")


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's coordinates, or the reason its location was rejected."""
    deliveries = read_table(spark, data_dir, "posts")
    return write_locations_by_status(
        deliveries, new_scratch_path(spark, "locations")
    ).drop("rejected_geo")


def parse_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse location strings into coordinates and cell IDs, with a status that flags invalid input."""
    parsed = posts.parse_location(read_table(spark, data_dir, "location_strings"))
    return parsed.select("post_id", "status", "lat", "lon", "cell_id")


def cell_row_col(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid row and column of each located delivery."""
    return read_located_posts(spark, data_dir).select(
        *DELIVERY_COLUMNS,
        WORLD_GRID.row("lat").cast("int").alias("cell_row"),
        WORLD_GRID.column("lon").cast("int").alias("cell_col"),
    )


def cell_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell ID of each located delivery."""
    return read_gridded_posts(spark, data_dir).select(*DELIVERY_COLUMNS, "cell_id")


def cell_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center of each distinct cell ID in the write log, or null for invalid IDs."""
    cell_ids = (
        read_table(spark, data_dir, "region_writes")
        .select(col("bbid").cast("long"))
        .distinct()
    )
    return cell_ids.withColumns(WORLD_GRID.center("bbid"))


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery with its cell's row, column, ID and center, or nulls if it is unlocated."""
    assigned = posts.assign_cells(read_table(spark, data_dir, "posts"))
    return assigned.select(
        *DELIVERY_COLUMNS, "cell_row", "cell_col", "cell_id", "center_lat", "center_lon"
    )


def project_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each delivery to Mercator pixel coordinates on the world map canvas."""
    projected = posts.project_posts(read_table(spark, data_dir, "posts"))
    return projected.select(*DELIVERY_COLUMNS, "x", "y", "on_canvas")
