"""Tests for rasters, images and contours."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from gridglow import Grid
from gridglow.distributed.lookups import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from gridglow.distributed.workspace import AQE_ENABLED_KEY
from gridglow.jobs.render import render_canvases, render_for_viewers
from gridglow.operators import contours
from gridglow.operators.activity import count_by_cell
from gridglow.operators.colors import colorize_canvases
from gridglow.operators.images import encode_images
from gridglow.operators.raster import (
    compute_disc_weights,
    render_heat_raster,
    join_canvas_settings,
)
from gridglow.operators.regions import active_cells, get_latest_per_cell
from gridglow.operators.tiles import summarize_tiles, unpack_tiles
from gridglow.operators.world_map import draw_for_viewers, resolve_viewer_canvases
from gridglow.plans import heat, heat_sql
from gridglow.plans.inputs import read_gridded_posts
from gridglow.sources.schemas import CANVASES, HEAT_POINTS, REGION_WRITES
from gridglow.sources.tables import read_table
from tests.brute_force import decode_png, disc_weight
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_df, collect_sorted_tuples, write

POINTS_SCHEMA = (
    "width INT, height INT, radius INT, blur INT, x DOUBLE, y DOUBLE, intensity DOUBLE"
)


@pytest.mark.parametrize(
    ("radius", "blur"), [(0, 0), (3, 0), (0, 1), (4, 1), (2, 7), (20, 20)]
)
def test_disc_weights_match_brute_force(radius, blur):
    offsets = np.arange(-radius - blur - 1, radius + blur + 2)
    expected = [[disc_weight(radius, blur, dx, dy) for dx in offsets] for dy in offsets]
    np.testing.assert_allclose(
        compute_disc_weights(radius, blur, offsets, offsets), expected, atol=1e-13
    )


def test_overlapping_points_are_blended_not_summed(spark):
    points_df = spark.createDataFrame([(9, 9, 0, 0, 3.5, 2.49, 0.5)] * 2, POINTS_SCHEMA)
    assert collect_sorted_tuples(render_heat_raster(points_df)) == [(4, 2, 191)]


def test_renders_edge_of_large_disc_centred_off_canvas(spark):
    points_df = spark.createDataFrame(
        [(200, 1, 300, 12, -170.0, 20.0, 0.9)], POINTS_SCHEMA
    )
    alphas = [
        int(255 * 0.9 * disc_weight(300, 12, px + 170, -20) + 0.5) for px in range(200)
    ]
    assert collect_sorted_tuples(render_heat_raster(points_df)) == [
        (px, 0, a) for px, a in enumerate(alphas) if a
    ]


def test_sharded_tile_rendering_matches_reference_sql(spark, odd_data):
    points_df, canvases_df = (
        read_table(spark, odd_data, name) for name in ("heat_points", "canvases")
    )
    raster_df = render_heat_raster(
        join_canvas_settings(points_df, canvases_df), ["canvas_id"], points_per_task=10
    )
    assert_same_rows(raster_df, run_sql(heat_sql.CANVAS_RASTERS, odd_data))


def test_decoded_images_match_coloured_pixels(spark, odd_data, tmp_path):
    points_df, canvases_df = (
        read_table(spark, odd_data, name) for name in ("heat_points", "canvases")
    )
    pixels_df = render_canvases(points_df, canvases_df, str(tmp_path))
    images = spark.read.parquet(str(tmp_path / "images")).collect()
    assert len(images) == canvases_df.where("width > 0 AND height > 0").count()

    decoded = []
    for image in images:
        rgba = decode_png(bytes(image.png))
        assert rgba.shape == (image.height, image.width, 4)
        decoded += [
            (image.canvas_id, x, y, *rgba[y, x])
            for y, x in np.argwhere(rgba.any(axis=2))
        ]
    assert sorted(decoded) == collect_sorted_tuples(
        pixels_df, "canvas_id", "px", "py", "r", "g", "b", "alpha"
    )


@pytest.mark.parametrize("points_per_task", [None, 10])
def test_packed_tiles_match_pixel_rows(spark, odd_data, points_per_task):
    points_df, canvases_df = (
        read_table(spark, odd_data, name) for name in ("heat_points", "canvases")
    )
    joined_df = join_canvas_settings(points_df, canvases_df)
    pixels_df, tiles_df = (
        colorize_canvases(
            render_heat_raster(joined_df, ["canvas_id"], points_per_task, packed),
            canvases_df,
        )
        for packed in (False, True)
    )
    assert (
        collect_sorted_tuples(unpack_tiles(tiles_df, ["canvas_id"]))
        == collect_sorted_tuples(pixels_df)
        != []
    )


def test_fully_transparent_tile_is_dropped(spark):
    faint = (200, 9, 2, 0, 4.0, 4.0, 0.001)
    bright = (200, 9, 2, 0, 150.0, 4.0, 0.5)
    tiles_df = render_heat_raster(
        spark.createDataFrame([faint, bright], POINTS_SCHEMA), packed=True
    )
    assert collect_sorted_tuples(tiles_df, "tile_x", "tile_y") == [(1, 0)]


def get_shuffle_write_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0])
def test_rendering_shuffles_less_than_one_byte_per_pixel(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_SETTING, str(broadcast_bytes))
    width, height, area = 600, 300, 600 * 300
    canvases_df = make_df(
        spark, [(1, width, height, 400, 0, 4.0, 0.0, [(0, "#030507")])], CANVASES
    )
    writes_df = make_df(spark, [write(1, 7, 2, 0, (0.0, 0.0))], REGION_WRITES)
    points_df = make_df(
        spark, [{"canvas_id": 1, "x": 300.0, "y": 150.0, "activity": 2}], HEAT_POINTS
    )

    bytes_before = get_shuffle_write_bytes(spark)
    (summary,) = collect_sorted_tuples(
        render_for_viewers(writes_df, canvases_df, str(tmp_path))
    )
    means = (1, 128, 3, 5, 7, 64 * (width - 1), 64 * (height - 1))
    assert summary == (1, *(area * mean for mean in means))
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < area

    bytes_before = get_shuffle_write_bytes(spark)
    assert render_canvases(points_df, canvases_df, str(tmp_path)).count() == area
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < area


def make_scattered_writes() -> list:
    return [
        write(n, n, n, 0, (13.0 * n % 100 - 50, 37.0 * n % 280 - 140))
        for n in range(1, 9)
    ]


@pytest.mark.parametrize("broadcast_bytes", [DEFAULT_BROADCAST_BYTES, 0])
def test_small_canvas_pixels_are_not_shuffled(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_SETTING, str(broadcast_bytes))
    canvases_df = make_df(
        spark, [(n, 960, 500, 40 + n, 60) for n in range(3)], CANVASES
    )
    writes_df = make_df(spark, make_scattered_writes(), REGION_WRITES)

    bytes_before = get_shuffle_write_bytes(spark)
    assert len(render_for_viewers(writes_df, canvases_df, str(tmp_path)).collect()) == 3
    shuffle_bytes = get_shuffle_write_bytes(spark) - bytes_before
    images = spark.read.parquet(str(tmp_path / "viewer_images")).collect()
    assert shuffle_bytes < sum(len(image.png) for image in images) / 4
    assert spark.conf.get(AQE_ENABLED_KEY) == "true"


@pytest.mark.parametrize("points_per_task", [1, 100])
def test_single_task_and_distributed_rendering_produce_same_images(
    spark, tmp_path, monkeypatch, points_per_task
):
    monkeypatch.setattr("gridglow.jobs.render.POINTS_PER_TASK", points_per_task)
    canvas_rows = [
        (1, 960, 700),
        (2, 2100, 2100),
        (3, 0, 9),
        (4, 1, 1, 0, 0),
        (5, 9, 9, -1),
    ]
    canvases_df = make_df(
        spark, [*canvas_rows, (6, 50, None), (7, -5, -5), (None, 300, 300)], CANVASES
    )
    writes_df = make_df(
        spark,
        [*make_scattered_writes() * 2, write(9, 9, 4, 0, (None, None))],
        REGION_WRITES,
    )
    summaries = collect_sorted_tuples(
        render_for_viewers(writes_df, canvases_df, str(tmp_path))
    )
    images_df = spark.read.parquet(str(tmp_path / "viewer_images"))

    active_df = active_cells(get_latest_per_cell(writes_df))
    viewers_df = resolve_viewer_canvases(canvases_df, active_df)
    tiles_df = draw_for_viewers(active_df, viewers_df, packed=True)
    # The canvas with a null id stays blank and is reported with id 0.
    blank_summaries = [(canvas_id, *[0] * 7) for canvas_id in (0, 3, 4, 6, 7)]
    assert summaries == sorted(
        collect_sorted_tuples(summarize_tiles(tiles_df, ["canvas_id"]))
        + blank_summaries
    )
    expected = (
        encode_images(tiles_df, viewers_df, ["canvas_id"]).sort("canvas_id").collect()
    )
    assert images_df.sort("canvas_id").collect() == expected
    assert [image.canvas_id for image in expected] == [None, 1, 2, 4]


def parse_wkt_rings(wkt: str) -> list[np.ndarray]:
    return [
        np.array([vertex.split() for vertex in ring.split(",")], dtype=float)
        for ring in re.findall(r"\(([^()]+)\)", wkt)
    ]


def winding_numbers(
    rings: list[np.ndarray], lon: np.ndarray, lat: np.ndarray
) -> np.ndarray:
    """Return 1 for points inside an anticlockwise ring and outside its clockwise holes, else 0."""
    winding = np.zeros(len(lon), dtype=int)
    for ring in rings:
        assert (ring[0] == ring[-1]).all()
        for (x0, y0), (x1, y1) in zip(ring[:-1], ring[1:]):
            side = (x1 - x0) * (lat - y0) - (lon - x0) * (y1 - y0)
            winding += (y0 <= lat) & (lat < y1) & (side > 0)
            winding -= (y1 <= lat) & (lat < y0) & (side < 0)
    return winding


def test_ring_of_cells_produces_polygon_with_hole(spark):
    ring = [(36 * row + column, 8.0) for row in (4, 5, 6) for column in (4, 5, 6)]
    ring.remove((36 * 5 + 5, 8.0))
    heat_df = spark.createDataFrame(ring, "cell_id BIGINT, heat DOUBLE")
    (polygon,) = contours.trace_contours(heat_df, Grid(10), levels=[0.25]).collect()
    exterior, hole = parse_wkt_rings(polygon.wkt)
    assert (polygon.threshold, polygon.cell_count) == (2, 8)
    assert (exterior.min(axis=0).tolist(), exterior.max(axis=0).tolist()) == (
        [-142.5, 17.5],
        [-107.5, 52.5],
    )
    assert {tuple(p) for p in hole} == {
        (-127.5, 35),
        (-125, 37.5),
        (-122.5, 35),
        (-125, 32.5),
    }


def test_smoothing_preserves_total_and_wraps_at_date_line(spark):
    counts_df = spark.createDataFrame(
        [(36 * 9, 100)], "cell_id BIGINT, post_count BIGINT"
    )
    heat_by_cell = dict(
        collect_sorted_tuples(contours.smooth_counts(counts_df, Grid(10)))
    )
    assert sum(heat_by_cell.values()) == pytest.approx(100)
    assert heat_by_cell[36 * 9 + 35] == pytest.approx(heat_by_cell[36 * 9 + 1])


def test_contours_enclose_exactly_the_cells_at_or_above_threshold(spark, odd_data):
    grid = contours.CONTOUR_GRID
    heat_df = contours.smooth_counts(
        count_by_cell(read_gridded_posts(spark, odd_data, grid)), grid
    )
    cells_pdf = heat_df.withColumns(grid.center()).toPandas()
    levels = (
        heat.heat_contours(spark, odd_data)
        .groupBy("threshold")
        .agg(collect_list("wkt"))
    )
    levels = levels.collect()
    assert len(levels) == len(contours.LEVELS)
    for threshold, polygons in levels:
        rings = [ring for wkt in polygons for ring in parse_wkt_rings(wkt)]
        winding = winding_numbers(
            rings, cells_pdf.center_lon.to_numpy(), cells_pdf.center_lat.to_numpy()
        )
        np.testing.assert_array_equal(winding, cells_pdf.heat >= threshold)
