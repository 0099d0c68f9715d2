"""Tests for the physical plan properties that determine whether a query scales."""

import re

import pytest

from gridglow.plans import activity, areas, authors, delivery, locations, words


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(query) -> str:
        query(spark, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_snapshot_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of(activity.activity_snapshot)
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    assert (
        "GreaterThanOrEqual(received_at" in pushed_filters
        and "LessThan(received_at" in pushed_filters
    )
    assert "GreaterThanOrEqual(geo.latitude" in pushed_filters
    assert "ReadSchema: struct<received_at:timestamp,geo:struct<" in plan
    assert parse_plan_operators(plan).count("Exchange") == 1


def test_deduplication_prunes_unused_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(words.hashtag_spread))
    assert not {"user_id", "lang", "place_id", "ts"} & set(
        re.findall(r"(\w+):", read_schema)
    )


@pytest.mark.parametrize(
    "query",
    [
        locations.assign_cells,
        locations.parse_location,
        locations.project_mercator,
        areas.filter_bbox,
    ],
)
def test_row_level_queries_do_not_shuffle(plan_of, query):
    assert "Exchange" not in parse_plan_operators(plan_of(query))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(words.top_words_per_cell))


@pytest.mark.parametrize(
    "query",
    [
        activity.zero_fill,
        activity.hottest_cells,
        activity.trailing_count,
        areas.country_activity,
        areas.nearest_city_activity,
        authors.distinct_author_activity,
        delivery.arrival_gaps,
        delivery.feed_health_report,
        words.distinctive_words,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, query):
    slow_operator_pattern = re.compile("Cartesian|NestedLoop|Python|Arrow|Pandas")
    assert not [
        name
        for name in parse_plan_operators(plan_of(query))
        if slow_operator_pattern.search(name)
    ]
