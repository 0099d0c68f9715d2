"""Example-based and property-based tests for the column expressions."""

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, unix_seconds

from gridglow import Cadence, Grid, Viewport
from gridglow.functions import text
from gridglow.functions.geo import EARTH_RADIUS_KM, distance_km
from gridglow.functions.heat import (
    WORLD_GRADIENT,
    normalize_color_stops,
    gradient_literal,
    interpolate_color,
)
from gridglow.functions.ticks import floor_time, timestamp_literal, utc_date
from gridglow.operators.activity import build_grid_cells
from gridglow.operators.layers import scale_by_peak
from tests.rows import at, collect_sorted_tuples


def evaluate(spark, *expressions):
    columns = [value.alias(f"value_{index}") for index, value in enumerate(expressions)]
    return tuple(spark.range(1).select(*columns).first())


def number(value):
    return lit(value).cast("double")


@pytest.mark.parametrize(
    ("lat", "lon", "step", "cell", "center"),
    [
        (0, 0, 5, 1260, (2.5, 2.5)),
        (-0.0, -0.0, 5, 1260, (2.5, 2.5)),
        (59.33, 18.06, 5, 471, (57.5, 17.5)),
        (40.71, -74.01, 5, 669, (42.5, -72.5)),
        (-33.87, 151.21, 5, 1794, (-32.5, 152.5)),
        (-0.125, -0.125, 5, 1331, (-2.5, -2.5)),
        (5, 5, 5, 1189, (7.5, 7.5)),
        (-5, -5, 5, 1402, (-7.5, -7.5)),
        (90, -180, 5, 0, (87.5, -177.5)),
        (0, 180, 5, 1295, (2.5, 177.5)),
        (-90, 0, 5, 2556, (-87.5, 2.5)),
        (-90, 180, 5, 2591, (-87.5, 177.5)),
        (45, -135, 90, 0, (45, -135)),
        (-45, 135, 90, 7, (-45, 135)),
        (15, 10, 20, 63, (20, 10)),
    ],
)
def test_point_maps_to_cell_id_and_center(spark, lat, lon, step, cell, center):
    grid = Grid(step)
    cell_id = grid.cell_id(number(lat), number(lon))
    assert evaluate(spark, cell_id, *grid.center(cell_id).values()) == (cell, *center)


@pytest.mark.parametrize(
    "point", [(None, 0), (0, None), (math.nan, 0), (91, 0), (0, -181)]
)
def test_cell_id_is_null_for_invalid_coordinates(spark, point):
    assert evaluate(spark, Grid().cell_id(*map(number, point))) == (None,)


@pytest.mark.parametrize("step", [0, -5, 7, 40, 360, math.nan])
def test_grid_step_must_divide_180(step):
    with pytest.raises(ValueError, match="divide 180"):
        Grid(step)


@pytest.mark.parametrize("step", [180, 20, 5, 0.3])
def test_cell_centers_round_trip_and_cells_cover_globe(spark, step):
    grid = Grid(step)
    round_trips = bool_and(grid.cell_id("center_lat", "center_lon") == col("cell_id"))
    all_match, total_area = (
        build_grid_cells(spark, grid).agg(round_trips, F.sum(grid.area_km2())).first()
    )
    assert all_match
    assert total_area == pytest.approx(4 * math.pi * EARTH_RADIUS_KM**2)


@settings(max_examples=12, deadline=None, database=None)
@given(
    points=st.lists(
        st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=20, max_size=60
    ),
    step=st.sampled_from([180, 60, 20, 5, 0.25, 0.1]),
)
def test_point_is_within_half_step_of_cell_center(spark, points, step):
    grid = Grid(step)
    points_df = spark.createDataFrame(points, "lat DOUBLE, lon DOUBLE")
    for row in points_df.withColumns(grid.center(grid.cell_id())).collect():
        assert abs(row.lat - row.center_lat) <= step / 2 + 1e-12
        assert abs(row.lon - row.center_lon) <= step / 2 + 1e-12


def test_blocks_wrap_at_date_line_but_not_at_poles(spark):
    corner_block, edge_block = evaluate(
        spark, Grid().block(lit(0)), Grid().block(lit(143))
    )
    assert sorted(corner_block) == [0, 1, 71, 72, 73, 143]
    assert sorted(edge_block) == [0, 70, 71, 72, 142, 143, 144, 214, 215]


@pytest.mark.parametrize(
    ("point", "pixel"),
    [
        ((0, 0), (480, 250)),
        ((0, 180), (960.5, 250)),
        ((45, -90), (239.75, 115.1958)),
        ((45, 270), (239.75, 115.1958)),
        ((90, 0), (None, None)),
    ],
)
def test_mercator_projection(spark, point, pixel):
    projected = evaluate(spark, *Viewport().project(*map(number, point)).values())
    assert projected == pytest.approx(pixel, abs=1e-4)


def test_distance_across_date_line_and_to_antipode(spark):
    date_line_km = distance_km(*map(number, (0, 179.5, 0, -179.5)))
    antipode_km = distance_km(*map(number, (30, 10, -30, -170)))
    km_per_degree = EARTH_RADIUS_KM * math.pi / 180
    assert evaluate(spark, date_line_km, antipode_km) == pytest.approx(
        (km_per_degree, 180 * km_per_degree)
    )


def test_next_tick_is_strictly_after_received_at(spark):
    times_df = spark.createDataFrame(
        [(at(2.999999),), (at(3),)], "received_at TIMESTAMP"
    )
    assert collect_sorted_tuples(
        times_df.select(Cadence().next_tick().alias("tick"))
    ) == [(3,), (6,)]


def test_pre_epoch_timestamps_round_down(spark):
    timestamp = timestamp_literal(
        datetime(1970, 1, 1, 0, 59, 59, tzinfo=timezone(timedelta(hours=1)))
    )
    floored = unix_seconds(floor_time(timestamp, 60))
    assert evaluate(spark, floored, utc_date(timestamp)) == (-60, date(1969, 12, 31))


@pytest.mark.parametrize(("window", "refresh"), [(60, 7), (0, 3), (60, 0)])
def test_window_must_be_positive_multiple_of_refresh(window, refresh):
    with pytest.raises(ValueError, match="multiple"):
        Cadence(window, refresh)


def test_intensity_saturates_at_three_quarters_of_peak(spark):
    cells_df = spark.createDataFrame(
        [(4000,), (3000,), (1500,), (1,), (None,)], "activity BIGINT"
    )
    expected = [(None, None), (1, 0.0005), (1500, 0.5), (3000, 1), (4000, 1)]
    assert (
        collect_sorted_tuples(scale_by_peak(cells_df), "activity", "intensity")
        == expected
    )


@pytest.mark.parametrize(
    ("band", "value", "color"),
    [
        (0, 0.0, (17, 75, 95)),
        (0, 0.5, (228, 253, 225)),
        (1, 0.75, (236, 172, 165)),
        (1, 1.0, (244, 91, 105)),
    ],
)
def test_interpolates_world_gradient_colors(spark, band, value, color):
    stops = normalize_color_stops(gradient_literal(WORLD_GRADIENT))
    channels = interpolate_color(stops[band], stops[band + 1], lit(value))
    assert evaluate(spark, *channels.values()) == color


def test_extracts_words_and_hashtags(spark):
    sentence = lit("Rain, #rain in #São_Paulo2 #RAIN あめ")
    words, tags = evaluate(
        spark, text.extract_words(sentence), text.extract_hashtags(sentence)
    )
    assert words == ["rain", "rain", "in", "são", "paulo2", "rain", "あめ"]
    assert tags == ["rain", "são_paulo2"]
