"""Multi-resolution grid counts, and spatial statistics that correct for grid geometry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    try_divide,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import divide_by_power_of_two, to_wide_decimal
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import arrival_minute
from gridglow.operators.activity import count_by_minute

ZOOM_STEPS = (90, 20, 5, 1, 0.25)
LEVELS_PER_SCAN = 6


def build_grid_pyramid(
    points: DataFrame, steps: Sequence[float] = ZOOM_STEPS
) -> DataFrame:
    """Count ``lat, lon`` points on several grids in one scan.

    Points are first grouped by their cell ids on all grids at once, which yields about as many
    groups as the finest grid has cells and does not require the grids to nest.
    """
    grids = {
        f"cell_{level}": Grid(step) for level, step in enumerate(dict.fromkeys(steps))
    }
    combined_counts = points.groupBy(
        *[grid.locate().alias(name) for name, grid in grids.items()]
    ).count()
    levels = [
        struct(
            lit(float(grid.step)).alias("step"),
            col(name).alias("cell_id"),
            *[value.alias(axis) for axis, value in grid.center(name).items()],
        )
        for name, grid in grids.items()
    ]
    return (
        combined_counts.select(inline(array(*levels)), "count")
        .groupBy("step", "cell_id", "center_lat", "center_lon")
        .agg(F.sum("count").alias("post_count"))
    )


def build_adaptive_grid(
    points: DataFrame,
    grid: Grid = WORLD_GRID,
    max_depth: int = 12,
    min_posts: int = 10,
    capacity_divisor: int = 1000,
) -> DataFrame:
    """Build a quadtree, splitting cells with over ``max(min_posts, total // capacity_divisor)`` points.

    Each scan counts several depths at once, and the next covers only the cells still over capacity.
    There are fewer than ``capacity_divisor`` of those, so shuffle size does not grow with the input.
    """
    scan_depths = [*range(LEVELS_PER_SCAN, max_depth, LEVELS_PER_SCAN), max_depth]
    counts = materialize(
        _count_by_depth(
            _with_grid_position(points, grid, scan_depths[0]), 0, scan_depths[0]
        )
    )
    total = counts.where(col("depth") == 0).agg(F.sum("post_count")).first()[0] or 0
    capacity = max(min_posts, total // capacity_divisor)
    is_over_capacity = col("post_count") > capacity

    for previous_depth, depth in zip(scan_depths, scan_depths[1:]):
        cells_to_split = counts.where(
            (col("depth") == previous_depth) & is_over_capacity
        ).select("row", "column")
        remaining_points = LookupTable(cells_to_split, ["row", "column"]).join(
            _with_grid_position(points, grid, previous_depth)
        )
        deeper_counts = _count_by_depth(
            _with_grid_position(remaining_points, grid, depth),
            previous_depth + 1,
            depth,
        )
        counts = counts.union(materialize(deeper_counts))

    depth = col("depth")
    sibling_window = Window.partitionBy(
        "depth", shiftright("row", 1), shiftright("column", 1)
    )
    is_in_tree = (depth == 0) | (F.sum("post_count").over(sibling_window) > capacity)
    subdivisions = F.pow(2, depth)
    return (
        counts.withColumn("reached", is_in_tree)
        .where(col("reached") & (~is_over_capacity | (depth == max_depth)))
        .select(
            "depth",
            (
                col("row") * subdivisions.cast("long") * grid.columns + col("column")
            ).alias("cell_id"),
            (90 - (col("row") + 0.5) * (grid.step / subdivisions)).alias("center_lat"),
            ((col("column") + 0.5) * (grid.step / subdivisions) - 180).alias(
                "center_lon"
            ),
            "post_count",
        )
    )


def compute_activity_density(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Compute activity per square kilometre and the mean post position for each minute and cell."""
    return posts.groupBy(arrival_minute(), "cell_id").agg(
        count("*").alias("activity"),
        (count("*") / grid.area_km2()).alias("per_km2"),
        avg("lat").alias("mean_lat"),
        avg("lon").alias("mean_lon"),
    )


def compute_hot_spot_scores(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Compute the Getis-Ord Gi* score of each cell's 3x3 block per minute; empty cells count as 0."""
    minute_window = Window.partitionBy("minute_start")
    moments = {
        "total": F.sum("activity").over(minute_window),
        "squares": F.sum(
            to_wide_decimal("activity") * to_wide_decimal("activity")
        ).over(minute_window),
    }
    blocks = (
        count_by_minute(posts)
        .withColumns(moments)
        .withColumn("cell_id", explode(grid.block()))
        .groupBy("minute_start", "cell_id", *moments)
        .agg(F.sum("activity").alias("block_count"))
    )
    blocks = blocks.withColumn("members", size(grid.block()).cast("double"))
    num_cells = grid.size
    block_size = col("members")
    # Use exact decimal arithmetic so that uniform activity has a standard deviation of exactly 0.
    stddev = (
        sqrt(
            col("squares") * num_cells
            - to_wide_decimal("total") * to_wide_decimal("total")
        )
        / num_cells
    )
    excess = col("block_count") - block_size * (col("total") / num_cells)
    std_error = stddev * sqrt(block_size * (num_cells - block_size) / (num_cells - 1))
    return blocks.withColumn("z_score", try_divide(excess, std_error)).drop(
        "members", *moments
    )


def _with_grid_position(points: DataFrame, grid: Grid, depth: int) -> DataFrame:
    fine_grid = Grid(grid.step / 2**depth)
    return points.withColumns(
        {"row": fine_grid.row("lat"), "column": fine_grid.column("lon")}
    )


def _count_by_depth(points: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Count points by their ``row`` and ``column`` at ``max_depth``, and roll up to ``min_depth``."""
    ancestor_keys = [
        divide_by_power_of_two(axis, max_depth - col("depth")).alias(axis)
        for axis in ("row", "column")
    ]
    return (
        points.groupBy("row", "column")
        .count()
        .withColumn("depth", explode(sequence(lit(min_depth), lit(max_depth))))
        .groupBy("depth", *ancestor_keys)
        .agg(F.sum("count").alias("post_count"))
    )
