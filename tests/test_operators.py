"""Example-based tests for the batch operators, including non-default settings."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridglow import Cadence, Grid
from gridglow.operators import (
    activity,
    authors,
    delivery,
    grids,
    places,
    regions,
    words,
    zones,
)
from gridglow.operators.boxes import BoundingBox
from gridglow.operators.feed import parse_feed
from gridglow.operators.posts import deduplicate_posts, filter_to_grid
from gridglow.operators.similarity import find_similar_cells
from gridglow.plans import words_sql
from gridglow.plans.inputs import read_gridded_posts, read_located_posts
from gridglow.sources import schemas
from gridglow.sources.tables import read_table
from tests.brute_force import distances_km
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    at,
    make_df,
    make_feed_line,
    make_post,
    collect_sorted_tuples,
    write,
)


def make_arrivals_df(spark, seconds):
    return filter_to_grid(
        make_df(
            spark, [make_post(post_id, time) for post_id, time in enumerate(seconds)]
        )
    )


def test_snapshot_window_includes_start_and_excludes_end(spark):
    snapshot = activity.activity_snapshot(
        make_arrivals_df(spark, [-0.001, 0, 59.999, 60]), at(60)
    )
    assert collect_sorted_tuples(snapshot) == [(1260, 2, 2.5, 2.5)]


def test_trailing_count_breaks_ties_and_includes_window_start(spark):
    counts_df = activity.compute_trailing_count(
        make_arrivals_df(spark, [0, 1, 1, 30, 60, 62])
    )
    expected = [(0, 1), (1, 2), (1, 3), (30, 4), (60, 5), (62, 3)]
    assert collect_sorted_tuples(counts_df, "received_at", "activity") == expected


@pytest.mark.parametrize("cadence", [Cadence(10, 10), Cadence(20, 5), Cadence(150, 1)])
def test_sliding_post_and_author_counts_with_custom_cadence(spark, cadence):
    rng = random.Random(1)
    events = [
        (rng.randrange(-200, 200), rng.choice([None, 1, 2, 3])) for _ in range(40)
    ]
    rows = [
        make_post(post_id, time, user_id=user)
        for post_id, (time, user) in enumerate(events)
    ]
    expected = []
    for tick in range(-400, 400, cadence.refresh):
        users = [user for time, user in events if tick - cadence.window <= time < tick]
        if users:
            expected.append((1260, tick, len(users), len(set(users) - {None})))

    posts = filter_to_grid(make_df(spark, rows))
    assert (
        collect_sorted_tuples(authors.count_distinct_authors(posts, cadence))
        == expected
    )
    assert collect_sorted_tuples(activity.compute_sliding_activity(posts, cadence)) == [
        row[:3] for row in expected
    ]


def test_deduplication_does_not_fill_missing_location_from_later_delivery(spark):
    rows = [
        make_post(1, 5, (1.0, 1.0)),
        make_post(1, 2, None),
        make_post(2, 2, (8.0, 8.0)),
        make_post(2, 5, None),
    ]
    assert collect_sorted_tuples(
        filter_to_grid(deduplicate_posts(make_df(spark, rows))), "post_id", "lat"
    ) == [(2, 8.0)]


def test_cell_is_inactive_when_latest_write_is_zero(spark):
    log = [write(1, 7, 5, 0), write(2, 7, 0, 1), write(4, 8, 9, 1), write(3, 8, 0, 1)]
    latest_df = regions.get_latest_per_cell(make_df(spark, log, schemas.REGION_WRITES))
    assert collect_sorted_tuples(
        regions.active_cells(latest_df), "bbid", "activity"
    ) == [(8, 9)]


@pytest.mark.parametrize("wordless", [None, "", "The"])
def test_trending_words_accept_baseline_period_with_posts_but_no_words(spark, wordless):
    rain_posts = [
        make_post(n, start + n, text="rain") for start in (300, 900) for n in range(3)
    ]
    posts = filter_to_grid(
        make_df(spark, [make_post(9, 0, (50.0, 50.0), text=wordless), *rain_posts])
    )
    trending_df = words.find_trending_words(
        posts, make_df(spark, [{"word": "the"}], schemas.STOP_WORDS)
    )
    assert collect_sorted_tuples(trending_df) == [(300, 1260, "rain", 3, 0)]


def test_top_words_ignore_case_and_break_ties_alphabetically(spark):
    texts = ["Rain, rain #Sun", "sun CAFÉ café", "", None]
    posts = filter_to_grid(
        make_df(spark, [make_post(n, 0, text=text) for n, text in enumerate(texts)])
    )
    top_words_df = words.get_top_words_per_cell(
        posts, make_df(spark, [], schemas.STOP_WORDS), top=2
    )
    assert collect_sorted_tuples(top_words_df) == [
        (1260, 1, "café", 2),
        (1260, 2, "rain", 2),
    ]


def test_similarity_is_independent_of_vocabulary_sharding(spark, sample_data):
    stop_words = read_table(spark, sample_data, "stop_words")
    matches = find_similar_cells(
        read_gridded_posts(spark, sample_data), stop_words, words_per_task=100
    )
    assert_same_rows(matches, run_sql(words_sql.MOST_SIMILAR_CELLS, sample_data))


def test_parse_feed_rejects_invalid_json_but_allows_duplicate_keys(spark):
    # Synthetic payloads, deliberately corrupted for this test.
    expected_kinds = {
        '{"post_id":1,}': "malformed",
        '{"post_id":1,"geo":{"latitude":NaN}}': "malformed",
        '{"post_id":1,"client":[1,}': "malformed",
        '{"post_id":1,"text":"raw\ttab"}': "malformed",
        '{"post_id":1,"geo":{"latitude":tru},"lang":"x"}': "malformed",
        '{"post_id":1}/* remark */': "malformed",
        '{"post_id":1},{"payload hash":0}]}': "malformed",
        '{"post_id":1,"client":1,"client":2}': "post",
    }
    lines = make_df(
        spark,
        [make_feed_line(n, payload) for n, payload in enumerate(expected_kinds)],
        schemas.FEED_LINES,
    )
    assert (
        dict(collect_sorted_tuples(parse_feed(lines), "payload", "kind"))
        == expected_kinds
    )


def test_bounding_box_includes_edges_and_can_cross_antimeridian(spark):
    points = [
        (0.0, 170.0),
        (10.0, -170.0),
        (5.0, 0.0),
        (11.0, 175.0),
        (5.0, 190.0),
        None,
    ]
    posts = make_df(
        spark, [make_post(post_id, 0, point) for post_id, point in enumerate(points)]
    )
    inside_df = posts.where(BoundingBox(170, 0, -170, 10).holds_post())
    assert collect_sorted_tuples(inside_df, "post_id") == [(0,), (1,)]
    with pytest.raises(ValueError, match="not a box"):
        BoundingBox(0, 10, 5, 0)


def test_arrival_gaps_count_backlog_for_short_and_very_long_gaps(spark):
    long_gap = 1_500_000_000
    rows = [
        make_post(1, -long_gap),
        make_post(2, 0, ts=at(-long_gap / 2)),
        make_post(3, 3),
        make_post(4, 7, ts=at(3)),
    ]
    rows += [make_post(5, 8, ts=at(3.5)), make_post(6, 2, ts=at(4))]
    gaps = delivery.find_arrival_gaps(make_df(spark, rows))
    assert collect_sorted_tuples(gaps) == [(-long_gap, 0, long_gap, 1), (3, 7, 4, 1)]


def test_grid_pyramid_rejects_step_that_does_not_divide_180(spark, odd_data):
    with pytest.raises(ValueError, match="divide 180"):
        grids.build_grid_pyramid(read_located_posts(spark, odd_data), steps=[5, 7])


def test_peak_basins_follow_long_path_across_antimeridian(spark):
    grid = Grid(5)
    ramp = [
        (72 * 10 + (50 + step) % 72,) for step in range(40) for _ in range(step + 1)
    ]
    basins = zones.assign_peak_basins(
        spark.createDataFrame(ramp, "cell_id BIGINT"), grid
    )
    expected = [(737, hops, len(ramp)) for hops in range(40)]
    assert (
        collect_sorted_tuples(basins, "peak_cell_id", "hops", "basin_posts") == expected
    )


def test_nearest_city_matches_brute_force_in_dense_and_sparse_areas(spark):
    rng = np.random.default_rng(3)

    def sample_points(num_uniform, num_clustered):
        uniform_points = rng.uniform((-90, -180), (90, 180), (num_uniform, 2))
        return np.vstack(
            [uniform_points, rng.normal((48, 2), 0.05, (num_clustered, 2))]
        )

    def make_points_df(positions, id_col):
        rows = [
            (row_id, *position) for row_id, position in enumerate(positions.tolist())
        ]
        return spark.createDataFrame(rows, [id_col, "lat", "lon"])

    cities = sample_points(15, 300)
    points = sample_points(1500, 500)
    nearest_df = places.with_nearest_city(
        make_points_df(points, "post_id"), make_points_df(cities, "place_id")
    )
    expected = distances_km(points, cities).argmin(axis=1)
    assert collect_sorted_tuples(nearest_df, "post_id", "city_id") == list(
        enumerate(expected)
    )


def test_deep_adaptive_grid_counts_every_point_once(spark, odd_data):
    points = read_located_posts(spark, odd_data)
    cells = grids.build_adaptive_grid(points, Grid(90), max_depth=15, min_posts=3)
    assert tuple(cells.agg(F.sum("post_count"), F.max("depth")).first()) == (
        points.count(),
        15,
    )
