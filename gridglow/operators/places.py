"""Match posts to named places, either by place tag or by nearest city."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import int_divide
from gridglow.functions.geo import (
    AXES,
    bbox_center,
    bbox_contains,
    distance_km,
    is_valid_bbox,
    unit_vector,
)
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.operators.posts import with_cell_id

# Each step must evenly divide the previous one. Add a finer step for a very dense gazetteer.
SEARCH_STEPS = (180, 36, 9, 3)
ROUNDING_TOLERANCE = 1e-12


def count_with_place_fallback(
    posts: DataFrame, places: DataFrame, grid: Grid = WORLD_GRID
) -> DataFrame:
    """Count posts per cell, falling back to the place's centre for posts without a valid point."""
    # Aggregate before joining so that popular places do not skew the join.
    fallback_place_id = when(isnull("cell_id"), col("place_id")).alias("place_id")
    counts = with_cell_id(posts, grid).groupBy("cell_id", fallback_place_id).count()
    centers = places.where(is_valid_bbox()).withColumns(bbox_center())
    place_cells = centers.select("place_id", grid.locate().alias("place_cell"))
    exact_count = F.sum(when(isnotnull("cell_id"), col("count")).otherwise(0))
    return (
        counts.join(place_cells, "place_id", "left")
        .groupBy(coalesce("cell_id", "place_cell").alias("cell_id"))
        .agg(
            exact_count.alias("exact_count"),
            (F.sum("count") - exact_count).alias("place_count"),
            F.sum("count").alias("post_count"),
        )
        .dropna(subset="cell_id")
    )


def compute_place_agreement(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each tagged place with a valid bounding box, count the points inside and outside it.

    A point that is inside only with latitude and longitude exchanged counts as swapped. Such points
    pass every range check but appear in the wrong part of the map.
    """
    is_inside = bbox_contains("lat", "lon")
    is_inside_swapped = bbox_contains("lon", "lat")
    return (
        LookupTable(
            places.where(is_valid_bbox()).drop("place_name", "kind"), ["place_id"]
        )
        .join(points.select("place_id", "lat", "lon"))
        .groupBy("place_id")
        .agg(
            count_if(is_inside).alias("inside_count"),
            count_if(~is_inside & is_inside_swapped).alias("swapped_count"),
            count_if(~is_inside & ~is_inside_swapped).alias("elsewhere_count"),
        )
    )


def get_city_centers(places: DataFrame) -> DataFrame:
    """Return the id, name and centre ``lat, lon`` of every city with a valid bounding box."""
    valid_cities = places.where((col("kind") == "city") & is_valid_bbox())
    return valid_cities.withColumns(bbox_center()).select(
        "place_id", "place_name", "lat", "lon"
    )


def with_nearest_city(
    points: DataFrame, city_centers: DataFrame, steps: Sequence[float] = SEARCH_STEPS
) -> DataFrame:
    """Add the ``city_id`` of each point's nearest city, at any distance, and its ``city_km``.

    Each cell of a fine grid lists the few cities that can be nearest to some point in it, so the
    points are matched without being shuffled. Ties are broken by the smallest id.
    """

    def score_candidate(city: Column) -> Column:
        km = distance_km("lat", "lon", city.lat, city.lon)
        return struct(km.alias("city_km"), city.place_id.alias("city_id"))

    indexed_points = points.withColumn("search_cell", Grid(steps[-1]).locate())
    candidates = _build_city_candidates(city_centers, [Grid(step) for step in steps])
    return (
        LookupTable(candidates, ["search_cell"])
        .join(indexed_points)
        .withColumn("nearest", array_min(transform("shortlist", score_candidate)))
        .select(*points.columns, "nearest.city_id", "nearest.city_km")
    )


def count_by_nearest_city(points: DataFrame, places: DataFrame) -> DataFrame:
    """For every city, count the points that are nearest to it and compute their mean distance."""
    centers = get_city_centers(places)
    counts = (
        with_nearest_city(points.select("lat", "lon"), centers)
        .groupBy(col("city_id").alias("place_id"))
        .agg(count("*").alias("post_count"), avg("city_km").alias("mean_km"))
    )
    city_names = centers.select("place_id", "place_name")
    return city_names.join(counts, "place_id", "left").fillna(0, "post_count")


def _build_city_candidates(city_centers: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Build each cell's list of candidate cities, pruning from the coarsest grid to the finest."""
    distinct_centers = city_centers.groupBy("lat", "lon").agg(
        F.min("place_id").alias("place_id")
    )
    all_cells = explode(grids[0].all_cells())
    candidates = distinct_centers.withColumns(unit_vector()).withColumn(
        "cell_id", all_cells
    )
    for coarse_grid, fine_grid in pairwise(grids):
        candidates = materialize(_refine_candidates(candidates, coarse_grid, fine_grid))
    return candidates.groupBy(col("cell_id").alias("search_cell")).agg(
        collect_list(struct("place_id", "lat", "lon")).alias("shortlist")
    )


def _refine_candidates(
    candidates: DataFrame, coarse_grid: Grid, fine_grid: Grid
) -> DataFrame:
    """Expand candidates to the cells of a finer grid, and prune those that cannot be nearest there.

    The city nearest to a cell's centre is closer than another city everywhere on its own side of
    their bisecting plane. The other city remains a candidate only if that plane passes near the cell.
    """
    ratio = fine_grid.rows // coarse_grid.rows
    child_index = col("part")
    child_cell_id = fine_grid.cell_at(
        coarse_grid.row_of() * ratio + int_divide(child_index, ratio),
        coarse_grid.column_of() * ratio + child_index % ratio,
    )
    center = unit_vector("center_lat", "center_lon")
    scored = (
        candidates.withColumn("part", explode(sequence(lit(0), lit(ratio * ratio - 1))))
        .withColumn("cell_id", child_cell_id)
        .withColumns(fine_grid.center())
        .withColumn("closeness", sum(center[axis] * col(axis) for axis in AXES))
    )
    nearest = struct(
        *[max_by(name, "closeness").alias(name) for name in ("closeness", *AXES)]
    )
    nearest_by_cell = scored.groupBy("cell_id").agg(nearest.alias("leader"))
    closeness_gap = col("leader.closeness") - col("closeness")
    separation = sqrt(sum((col("leader")[axis] - col(axis)) ** 2 for axis in AXES))
    half_diagonal = math.radians(fine_grid.step) / math.sqrt(2)
    # Keep this null-safe, or Spark infers a null check that recomputes the closeness many times.
    is_candidate = coalesce(
        closeness_gap <= half_diagonal * separation + ROUNDING_TOLERANCE, lit(True)
    )
    return (
        scored.join(nearest_by_cell, "cell_id")
        .where(is_candidate)
        .select(*candidates.columns)
    )
