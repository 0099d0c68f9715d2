"""Deduplicate posts, validate their locations, and map them to grid cells and pixels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, isnull, min_by, split, struct, when

from gridglow.functions.columns import is_finite
from gridglow.functions.geo import is_valid_point
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.projection import WORLD_VIEW, Viewport
from gridglow.functions.text import parse_decimal

LATITUDE = "geo.latitude"
LONGITUDE = "geo.longitude"

# Placeholder location string for a post without coordinates.
NO_LOCATION = "(no location)"


def location_status() -> Column:
    """Classify a post's location as ``located``, ``no_location``, ``incomplete`` or ``invalid``."""
    lat_missing = isnull(LATITUDE)
    lon_missing = isnull(LONGITUDE)
    return (
        when(lat_missing & lon_missing, "no_location")
        .when(lat_missing | lon_missing, "incomplete")
        .when(is_valid_point(LATITUDE, LONGITUDE), "located")
        .otherwise("invalid")
    )


def extract_location(posts: DataFrame) -> DataFrame:
    """Add ``status``, ``lat`` and ``lon``; the coordinates are null unless the location is valid."""
    is_valid = is_valid_point(LATITUDE, LONGITUDE)
    return posts.withColumns(
        {
            "status": location_status(),
            "lat": when(is_valid, col(LATITUDE)),
            "lon": when(is_valid, col(LONGITUDE)),
        }
    )


def drop_unlocated(posts: DataFrame) -> DataFrame:
    """Keep the posts with a valid point, and add it as ``lat`` and ``lon``."""
    located = posts.where(is_valid_point(LATITUDE, LONGITUDE))
    return located.withColumns({"lat": col(LATITUDE), "lon": col(LONGITUDE)})


def with_cell_id(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Add ``cell_id`` to every post; it is null for those that cannot be mapped."""
    return posts.withColumn("cell_id", grid.cell_id(LATITUDE, LONGITUDE))


def filter_to_grid(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Keep the posts with a valid point, and add ``lat``, ``lon`` and ``cell_id``."""
    return drop_unlocated(posts).withColumn("cell_id", grid.locate())


def assign_cells(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Add the row, column, id and centre of each post's cell; all null if it cannot be mapped."""
    position_columns = {
        "cell_row": grid.row_of().cast("int"),
        "cell_col": grid.column_of().cast("int"),
    }
    return with_cell_id(posts, grid).withColumns(position_columns | grid.center())


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by ``post_id``, keeping the earliest received row.

    Apply location filters afterwards, because a redelivery may differ from the first delivery.
    """

    # A post's rows with the same received_at are identical, so columns can be aggregated separately.
    # That keeps the aggregate hash-based and lets Spark prune unused columns.
    def earliest_value(name: str) -> Column:
        return min_by(name, "received_at").alias(name.rpartition(".")[2])

    geo = struct(earliest_value(LATITUDE), earliest_value(LONGITUDE)).alias("geo")
    value_columns = [name for name in posts.columns if name != "post_id"]
    return posts.groupBy("post_id").agg(
        *[geo if name == "geo" else earliest_value(name) for name in value_columns]
    )


def parse_location(df: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Parse ``location`` as ``latitude,longitude``, and add ``status, lat, lon, cell_id``.

    The status is ``ok``, ``no_location``, ``malformed`` or ``out_of_range``; only ``ok`` rows get
    coordinates. Fields after the second, such as an altitude, are ignored.
    """
    location = col("location")
    lat = col("lat")
    lon = col("lon")
    fields = split(location, ",", 3)
    is_valid = is_valid_point(lat, lon)
    status = (
        when(location.isNull() | (location == NO_LOCATION), "no_location")
        .when(lat.isNull() | lon.isNull(), "malformed")
        .when(is_valid, "ok")
        .otherwise("out_of_range")
    )
    parsed_columns = {
        "lat": parse_decimal(get(fields, 0)),
        "lon": parse_decimal(get(fields, 1)),
    }
    validated_columns = {
        "status": status,
        "lat": when(is_valid, lat),
        "lon": when(is_valid, lon),
    }
    return df.withColumns(parsed_columns).withColumns(
        validated_columns | {"cell_id": grid.cell_id()}
    )


def project_posts(posts: DataFrame, view: Viewport = WORLD_VIEW) -> DataFrame:
    """Keep the posts with finite coordinates, and add their pixel ``x, y`` and ``on_canvas``."""
    return (
        posts.where(is_finite(LATITUDE) & is_finite(LONGITUDE))
        .withColumns(view.project(LATITUDE, LONGITUDE))
        .withColumn("on_canvas", view.contains())
    )
