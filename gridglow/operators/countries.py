"""Point-in-polygon country lookup by ray casting: count the borders an eastward ray crosses.

Borders are indexed on a grid, where each cell stores the segments that pass through it. For
segments entirely east of a cell only the point's latitude matters, and shared endpoints cancel
out, so even a long coastline reduces to a few latitudes at which the crossing parity flips. Each
point is then tested against its own cell's short edge list, without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import clamp
from gridglow.functions.ticks import arrival_minute

# Arc coordinates are in units of 1/128 degree, with the origin at the world's south-west corner.
ARC_UNITS_PER_DEGREE = 128
INDEX_STEP = 2
EDGE_COLUMNS = ("x0", "y0", "x1", "y1")


def decode_arc_segments(
    arcs: DataFrame, units_per_degree: int = ARC_UNITS_PER_DEGREE
) -> DataFrame:
    """Decode delta-encoded arcs into segments from ``x0, y0`` (south) to ``x1, y1`` (north).

    Horizontal segments are dropped because they cross no latitude.
    """
    arc_window = Window.partitionBy("arc_no").orderBy("position")
    end = struct(
        (F.sum("step.dy").over(arc_window) / units_per_degree - 90).alias("y"),
        (F.sum("step.dx").over(arc_window) / units_per_degree - 180).alias("x"),
    )
    south = least("start", "end")
    north = greatest("start", "end")
    coordinates = (south.x, south.y, north.x, north.y)
    return (
        arcs.select("arc_no", posexplode("deltas").alias("position", "step"))
        .withColumn("end", end)
        .withColumn("start", lag("end").over(arc_window))
        .where(col("start.y") != col("end.y"))
        .select(
            "arc_no",
            *[value.alias(name) for name, value in zip(EDGE_COLUMNS, coordinates)],
        )
    )


def build_country_borders(countries: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each country's border segments, skipping geometries with nulls or missing arcs."""
    no_nulls = forall(
        "deltas", lambda delta: delta.dx.isNotNull() & delta.dy.isNotNull()
    )
    valid_arcs = arcs.where(no_nulls)
    # A negative index n refers to arc -n-1 reversed; direction does not affect parity.
    # Flattening returns null if any polygon or ring is null, which drops the country.
    arc_index = col("number")
    arc_refs = countries.select(
        "country_id", explode(flatten(flatten("polygons"))).alias("number")
    ).withColumn(
        "arc_no", when(arc_index < 0, bitwise_not(arc_index)).otherwise(arc_index)
    )
    invalid_countries = arc_refs.join(valid_arcs, "arc_no", "anti").select("country_id")
    return (
        arc_refs.join(invalid_countries, "country_id", "anti")
        .join(decode_arc_segments(valid_arcs), "arc_no")
        .select("country_id", *EDGE_COLUMNS)
    )


def with_country(points: DataFrame, borders: DataFrame) -> DataFrame:
    """Return one row per point (``lat, lon``) and containing ``country_id``, excluding holes."""
    lat, lon = col("lat"), col("lon")

    def intersects_ray(edge: Column) -> Column:
        is_east_of_point = (edge.x1 - edge.x0) * (lat - edge.y0) > (lon - edge.x0) * (
            edge.y1 - edge.y0
        )
        return (
            (edge.y0 <= lat) & (lat < edge.y1) & (edge.x0.isNull() | is_east_of_point)
        )

    indexed_points = points.withColumns(
        {"band": _axis_bucket(lat, 90), "slot": _axis_bucket(lon, 180)}
    )
    candidates = LookupTable(_index(borders), ["band", "slot"]).join(indexed_points)
    is_inside = size(F.filter("edges", intersects_ray)) % 2 == 1
    return candidates.where(is_inside).select(*points.columns, "country_id")


def compute_country_activity(
    posts: DataFrame, countries: DataFrame, arcs: DataFrame
) -> DataFrame:
    """Count located posts per country and arrival minute."""
    points = posts.select("lat", "lon", arrival_minute())
    return (
        with_country(points, build_country_borders(countries, arcs))
        .groupBy("country_id", "minute_start")
        .agg(count("*").alias("activity"))
        .join(countries.select("country_id", "country_name"), "country_id")
        .select("country_id", "minute_start", "country_name", "activity")
    )


def _axis_bucket(degrees: Column, limit: int) -> Column:
    """Bucket a coordinate on one index axis, clamping overflow to a single bucket per side."""
    overflow_bucket = math.ceil(limit / INDEX_STEP) + 1
    return clamp(floor(floor(degrees) / INDEX_STEP), -overflow_bucket, overflow_bucket)


def _index(borders: DataFrame) -> DataFrame:
    """Collect the ``edges`` to test per latitude ``band``, longitude ``slot`` and country."""
    bands = sequence(_axis_bucket(col("y0"), 90), _axis_bucket(col("y1"), 90))
    extent = {
        "west": _axis_bucket(least("x0", "x1"), 180),
        "east": _axis_bucket(greatest("x0", "x1"), 180),
    }
    band_segments = materialize(
        borders.withColumns(extent).withColumn("band", explode(bands))
    )
    cell_segments = band_segments.select(
        "country_id",
        "band",
        explode(sequence("west", "east")).alias("slot"),
        *EDGE_COLUMNS,
    )
    return (
        cell_segments.unionByName(
            _build_parity_edges(band_segments), allowMissingColumns=True
        )
        .groupBy("band", "slot", "country_id")
        .agg(collect_list(struct(*EDGE_COLUMNS)).alias("edges"))
    )


def _build_parity_edges(band_segments: DataFrame) -> DataFrame:
    """Summarize the segments east of each cell as synthetic edges with no ``x`` and infinite ``y1``.

    A segment covers the latitudes from its southern endpoint (inclusive) to its northern endpoint
    (exclusive). Each endpoint therefore flips the parity for all slots west of the segment.
    """
    band_start = col("band") * INDEX_STEP
    endpoints = explode(array(greatest("y0", band_start), greatest("y1", band_start)))
    parity_flips = band_segments.select(
        "country_id", "band", "west", endpoints.alias("y0")
    ).where(col("y0") < band_start + INDEX_STEP)
    westward_window = Window.partitionBy("country_id", "band", "y0").orderBy(
        desc("west")
    )
    next_flip_slot = coalesce(
        lead("west").over(westward_window), _axis_bucket(lit(-180.0), 180)
    )
    return (
        parity_flips.withColumns(
            {"turn": row_number().over(westward_window), "undone_at": next_flip_slot}
        )
        .where((col("turn") % 2 == 1) & (col("undone_at") < col("west")))
        .withColumn("slot", explode(sequence("undone_at", col("west") - 1)))
        .select("country_id", "band", "slot", "y0", lit(math.inf).alias("y1"))
    )
