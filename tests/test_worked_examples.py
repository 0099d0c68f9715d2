"""Tests that check named queries on small synthetic datasets against hand-computed results."""

import json
import math

import pytest
from pytest import approx

from gridglow.operators.contours import LEVELS
from gridglow.plans import (
    activity,
    areas,
    authors,
    delivery,
    heat,
    locations,
    regions,
    words,
    zones,
)
from gridglow.sources.schemas import TABLE_SCHEMAS
from tests.rows import (
    at,
    make_feed_line,
    make_post,
    collect_sorted_tuples,
    write,
    write_rows,
)

# Points in cells 1260, 1261 and 1262 of the five-degree grid.
HERE = (1.0, 1.0)
NEXT = (1.0, 6.0)
THIRD = (1.0, 11.0)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, *columns: str, session=spark, **tables: list) -> list[tuple]:
        for table_name, rows in tables.items():
            write_rows(
                tmp_path / f"{table_name}.parquet",
                rows,
                TABLE_SCHEMAS[table_name],
                files=3,
            )
        return collect_sorted_tuples(query(session, str(tmp_path)), *columns)

    return run_query


def test_bbox_filter_includes_edges_crosses_antimeridian_and_matches_once(run):
    boxes = [
        (1, 10, 0, 0, 1, 1),
        (2, 10, 1, 1, 2, 2),
        (3, 20, 170, -5, -170, 5),
        (4, 30, -180, 0, -180, 0),
        (5, 40, 0, 2, 2, 0),
        (6, 40, None, 0, 2, 2),
    ]
    points = {
        1: HERE,
        2: (0.0, 180.0),
        3: (0.0, -180.0),
        4: (0.0, 169.9),
        5: (math.nan, 1.0),
    }
    posts = [
        make_post(1, 0),
        *(make_post(post_id, 0, point) for post_id, point in points.items()),
    ]
    matches = run(
        areas.filter_bbox, "filter_id", "post_id", posts=posts, watch_boxes=boxes
    )
    assert matches == [(10, 1), (10, 1), (20, 2), (20, 3), (30, 3)]


def test_parses_and_validates_location_strings(run):
    raw_locations = ["1.0E-4,-0.0", " -5 ,\t-5,99", None, "(no location)"]
    raw_locations += ["NaN,1", "1;2", "90.1,0", "90,180"]
    null_fields = (None, None, None)
    assert run(
        locations.parse_location, location_strings=list(enumerate(raw_locations))
    ) == [
        (0, "ok", 0.0001, 0.0, 1260),
        (1, "ok", -5.0, -5.0, 19 * 72 + 34),
        (2, "no_location", *null_fields),
        (3, "no_location", *null_fields),
        (4, "malformed", *null_fields),
        (5, "malformed", *null_fields),
        (6, "out_of_range", *null_fields),
        (7, "ok", 90.0, 180.0, 71),
    ]


def test_country_polygon_includes_south_and_west_edges_and_excludes_holes(run):
    def make_square_arc(arc_no: int, corner: int, side: int) -> tuple:
        deltas = [
            (180 + corner, 90 + corner),
            (side, 0),
            (0, side),
            (-side, 0),
            (0, -side),
        ]
        return arc_no, [(128 * dx, 128 * dy) for dx, dy in deltas]

    countries = [
        (1, "Ring", [[[0], [-2]]]),
        (2, "Enclave", [[[1]]]),
        (3, "Broken", [[[0, 7]]]),
    ]
    points = [(1.0, 1.0), (0.0, 5.0), (5.0, 0.0), (10.0, 5.0), (5.0, 10.0), (5.0, 5.0)]
    posts = [*(make_post(1, 0, point) for point in points), make_post(2, 60)]
    arcs = [make_square_arc(0, corner=0, side=10), make_square_arc(1, corner=4, side=2)]
    assert run(
        areas.country_activity, posts=posts, countries=countries, border_arcs=arcs
    ) == [
        (1, 0, "Ring", 3),
        (1, 60, "Ring", 1),
        (2, 0, "Enclave", 1),
    ]


def test_scores_single_hot_spot_in_grid_corner(run):
    # With one active cell out of n, a neighbourhood of w cells containing it scores sqrt((n - w) / w).
    top_row_score = approx(math.sqrt(431))
    second_row_score = approx(math.sqrt(287))
    assert run(
        activity.hot_spot_scores, posts=[make_post(1, 0, (89.0, -179.0))] * 3
    ) == [
        *[(0, cell_id, 3, top_row_score) for cell_id in (0, 1, 71)],
        *[(0, cell_id, 3, second_row_score) for cell_id in (72, 73, 143)],
    ]


def test_hot_zone_connects_long_zigzag_across_antimeridian(run):
    def cell_centre(row: int, column: int) -> tuple:
        return 90 - (row + 0.5) / 4, (column + 0.5) / 4 - 180

    zigzag_cells = [(100 + step % 2, (1000 + step) % 1440) for step in range(900)]
    posts = [
        make_post(1, 0, cell_centre(*cell))
        for cell in [*zigzag_cells, (103, 1)] * 2 + [(102, 1)]
    ]
    expected_zigzag_rows = [
        (1440 * row + column, 2, 144_000, 900, 1800)
        for row, column in sorted(zigzag_cells)
    ]
    assert run(zones.hot_zones, posts=posts) == [
        *expected_zigzag_rows,
        (148_321, 2, 148_321, 1, 2),
    ]


def test_tracks_hot_zone_moving_one_cell_per_minute(run):
    moving_posts = [
        make_post(1, 60 * minute, (0.5, minute - 149.5))
        for minute in [*range(300), 301]
    ]
    assert run(zones.hot_zone_tracks, posts=[*moving_posts * 2, moving_posts[7]]) == [
        (0, 89 * 360 + 30, 299 * 60, 300, 601, 3),
        (301 * 60, 89 * 360 + 331, 301 * 60, 1, 2, 2),
    ]


def test_collinear_posts_form_one_cluster_with_border_points_at_each_end(run):
    # Posts are 445 m apart, so each has two neighbours on either side within the search radius.
    collinear_posts = [
        make_post(post_id, 0, (0.0, 0.004 * post_id)) for post_id in [*range(400), 410]
    ]
    assert run(zones.density_clusters, posts=collinear_posts) == [
        *[(post_id, "border", 2) for post_id in (0, 1)],
        *[(post_id, "core", 2) for post_id in range(2, 398)],
        *[(post_id, "border", 2) for post_id in (398, 399)],
        (410, "noise", None),
    ]


def test_long_ridge_has_one_contour_per_level(run):
    ridge_posts = [make_post(1, 0, (0.1, step / 4 - 149.9)) for step in range(1200)]
    levels = run(heat.heat_contours, "level", posts=ridge_posts)
    assert levels == [(level,) for level in sorted(LEVELS)]


def test_cell_enters_top_ten_from_rank_eleven(run):
    initial_posts = [make_post(1, 0, (1.0, 5.0 * column + 1)) for column in range(11)]
    ranks = run(
        activity.hottest_cells, posts=[*initial_posts, make_post(2, 3, (1.0, 51.0))]
    )
    assert ranks[:10] == [(3, rank, 1259 + rank, 1, None) for rank in range(1, 11)]
    assert ranks[10:12] == [(6, 1, 1270, 2, 11), (6, 2, 1260, 1, 1)]
    assert (len(ranks), ranks[-1]) == (201, (63, 1, 1270, 1, 1))


def test_offsetting_arrival_and_expiry_emit_no_delta(run):
    assert run(
        activity.frame_deltas,
        posts=[make_post(1, 0), make_post(2, 30), make_post(3, 60)],
    ) == [
        (3, 1260, 1, 1, "appeared"),
        (33, 1260, 2, 1, "changed"),
        (93, 1260, 1, -1, "changed"),
        (123, 1260, 0, -1, "vanished"),
    ]


def test_trending_words_count_posts_not_occurrences(run):
    posts = [
        make_post(1, 0, text="rain"),
        *[make_post(2, 300, text="The FIRE, the rain")] * 3,
        make_post(3, 300, text="hail hail hail"),
        *[make_post(4, 900, text="after a silence")] * 9,
    ]
    trends = run(words.trending_words, posts=posts, stop_words=[("the",)])
    assert trends == [(300, 1260, "fire", 3, 0)]


def test_words_used_in_every_cell_have_zero_tf_idf(run):
    text_by_point = {HERE: "sun Surf surf", NEXT: "sun", THIRD: "a"}
    posts = [make_post(1, 0, point, text=text) for point, text in text_by_point.items()]
    assert run(words.distinctive_words, posts=posts, stop_words=[("A",)]) == [
        (1260, 1, "surf", 2, approx(2 * math.log(2))),
        (1260, 2, "sun", 1, 0),
        (1261, 1, "sun", 1, 0),
    ]


def test_cell_flows_order_by_creation_time_and_keep_first_delivery(run):
    first_user_posts = [
        make_post(1, 50, ts=at(0)),
        make_post(2, 10, NEXT),
        make_post(3, 20),
        make_post(4, 20, NEXT),
    ]
    second_user_posts = [
        make_post(5, 0),
        make_post(6, 1, None),
        make_post(6, 2, THIRD),
        make_post(7, 3.5, NEXT),
    ]
    posts = [
        row | {"user_id": user_id}
        for user_id, rows in enumerate([first_user_posts, second_user_posts])
        for row in rows
    ]
    flows = run(
        authors.cell_flows, posts=[*posts, make_post(8, 0), make_post(9, 1, THIRD)]
    )
    assert flows == [(1260, 1261, 3, 2, 4.5), (1261, 1260, 1, 1, 10.0)]


def test_stationary_source_requires_80_percent_of_posts_at_one_location(run):
    points_by_user = {
        1: [HERE] * 4 + [NEXT],
        2: [HERE] * 3 + [NEXT],
        3: [NEXT] * 2,
        None: [HERE] * 3,
    }
    user_points = [
        (user_id, point)
        for user_id, points in points_by_user.items()
        for point in points
    ]
    posts = [
        make_post(post_id, 0, point, user_id=user_id)
        for post_id, (user_id, point) in enumerate(user_points)
    ]
    assert run(authors.stationary_sources, posts=posts * 2) == [
        (1, 1.0, 1.0, 1260, 5, 4, 0.4)
    ]


def test_impossible_travel_flags_quarter_of_equator_in_nine_hours(run):
    waypoints = [(1, 0, 0.0), (1, 9, 90.0), (1, 9, 90.5), (2, 0, 0.0), (2, 10, 90.0)]
    posts = [
        make_post(post_id, 3600 * hour, (0.0, lon), user_id=user_id)
        for post_id, (user_id, hour, lon) in enumerate(waypoints)
    ]
    assert run(authors.impossible_travel, posts=posts) == [
        (1, 2, 1, approx(6371 * math.pi / 2))
    ]


def test_place_agreement_classifies_points_as_inside_swapped_or_outside(run):
    gazetteer = [
        (1, "Port", "city", 10, 0, 12, 2),
        (2, "Upside down", "city", 10, 2, 12, 0),
    ]
    points = [(1.0, 11.0), (2.0, 12.0), (11.0, 1.0), (5.0, 5.0), None]
    posts = [
        make_post(1, 0, point, place_id=place_id)
        for point in points
        for place_id in (1, 2, 3)
    ]
    assert run(areas.place_agreement, posts=posts, places=gazetteer) == [(1, 2, 1, 1)]


def test_snapshots_region_table_at_end_of_each_minute_with_writes(run):
    write_log = [
        write(1, 7, 5, 0),
        write(2, 7, 6, 0),
        write(3, 8, 1, 59),
        write(4, 8, None, 60),
    ]
    columns = ("as_of", "bbid", "activity", "written_at")
    assert run(
        regions.region_table_as_of,
        *columns,
        region_writes=[*write_log, write(5, 8, 2, 200)],
    ) == [
        *[(60, 7, 6, 0), (60, 8, 1, 59)],
        (120, 7, 6, 0),
        *[(240, 7, 6, 0), (240, 8, 2, 200)],
    ]


def test_log_compaction_merges_consecutive_equal_values_into_intervals(run):
    timed_values = [(5, 0), (9, 3), (5, 3), (None, 6), (None, 9), (5, 12)]
    write_log = [
        write(write_id, 7, value, second)
        for write_id, (value, second) in enumerate(timed_values)
    ]
    assert run(
        regions.region_log_compaction,
        region_writes=[*write_log, write_log[0], write(9, 8, 5, 0)],
    ) == [
        (7, 0, 6, 5, 2),
        (7, 6, 12, None, 2),
        (7, 12, None, 5, 1),
        (8, 0, None, 5, 1),
    ]


def test_converts_cumulative_withheld_counts_to_per_minute_deltas(run):
    running_totals = [(1, 0, 4), (1, 10, 3), (2, 20, 2), (1, 60, 9), (2, 120, 1)]
    limit_lines = [
        make_feed_line(
            line_id, json.dumps({"limit": {"track": total}}), second, connection
        )
        for line_id, (connection, second, total) in enumerate(running_totals)
    ]
    post_lines = [
        make_feed_line(10 + i, '{"post_id":1}', second)
        for i, second in enumerate([0, 1, 2, 130])
    ]
    per_minute_rows = run(
        delivery.withheld_per_minute, feed_lines=limit_lines + post_lines
    )
    assert per_minute_rows == [(0, 3, 6, 3.0), (60, 0, 5, None), (120, 1, 0, 1.0)]


def test_ingestion_tolerates_duplicate_keys_and_oversized_fields_on_default_session(
    spark, run
):
    geo_fragment = '"geo":{"latitude":1,"longitude":2'
    deeply_nested_json = '{"a":' * 1490 + "1" + "}" * 1490
    payloads = [
        '{"post_id":1,' + geo_fragment + ',"a":1,"a":2}}',
        '{"post_id":2,"text":{"a":1,"a":2},' + geo_fragment + "}}",
        '{"delete":{"post_id":5,"user_id":1,"user_id":1}}',
        '{"limit":{"track":5,"t":1,"t":2}}',
        '{"post_id":10,"payload hash":"x"}',
        '{"post_id":11,"user_id":' + "7" * 1200 + "}",
        '{"post_id":12,"other":' + "[" * 1200 + "]" * 1200 + "}",
        '{"post_id":13,"text":'
        + deeply_nested_json
        + ',"geo":{"longitude":'
        + deeply_nested_json
        + "}}",
    ]
    lines = [
        make_feed_line(line_id, payload) for line_id, payload in enumerate(payloads)
    ]
    columns = ("line_id", "kind", "post_id", "lon")
    stored_rows = run(
        delivery.feed_ingest_job, *columns, session=spark.newSession(), feed_lines=lines
    )
    assert stored_rows == [
        *[(0, "post", 1, 2.0), (1, "post", 2, 2.0)],
        *[(2, "notice", None, None), (3, "notice", None, None)],
        *[(line_id, "post", line_id + 6, None) for line_id in (4, 5, 6, 7)],
    ]
