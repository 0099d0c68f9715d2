"""Tests that evaluate the ML models on held-out or synthetic data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, explode, lit

from gridglow.models import anomalies, forecast, geolocation, hubs, topics
from gridglow.operators.posts import deduplicate_posts, filter_to_grid, with_cell_id
from gridglow.plans import learning, learning_sql
from gridglow.plans.inputs import read_gridded_posts, read_located_posts
from gridglow.sources import schemas
from gridglow.sources.tables import read_table
from tests.brute_force import unit_vectors
from tests.comparison import assert_same_rows, run_sql
from tests.rows import at, make_df, make_post, collect_sorted_tuples


def make_posts_from_minute_counts(spark, counts_by_cell: dict[int, list[int]]):
    """Build a posts DataFrame with the given counts per cell in consecutive minutes."""
    counts = [
        (cell, at(60 * minute), int(count))
        for cell, values in counts_by_cell.items()
        for minute, count in enumerate(values)
    ]
    counts_df = spark.createDataFrame(
        counts, "cell_id BIGINT, received_at TIMESTAMP, count INT"
    )
    return counts_df.withColumn("copy", explode(array_repeat(lit(0), "count")))


def test_forecasts_cover_every_trained_cell_and_holdout_minute(spark, data_dir):
    sql = learning_sql.ACTUAL_COUNTS_AFTER_TRAINING
    forecasts = learning.activity_forecast(spark, data_dir)
    assert_same_rows(forecasts.drop("predicted"), run_sql(sql, data_dir))
    assert all(
        0 <= value < math.inf
        for (value,) in collect_sorted_tuples(forecasts, "predicted")
    )


def test_forecast_beats_last_minute_baseline(spark, sample_data):
    result = forecast.run_backtest(
        read_gridded_posts(spark, sample_data), learning.FORECAST_FROM
    )
    assert result.error < 0.9 * result.last_minute_error


def test_forecast_is_comparable_to_baseline_for_oscillating_high_volume_cells(spark):
    rng = np.random.default_rng(0)
    rates = {cell: 3000 + 1500 * np.sin(np.arange(30) / 2 + cell) for cell in range(8)}
    posts = make_posts_from_minute_counts(
        spark, {cell: rng.poisson(rate) for cell, rate in rates.items()}
    )
    result = forecast.run_backtest(posts, at(20 * 60))
    assert result.error <= 1.05 * result.last_minute_error


def test_forecast_does_not_leak_current_or_future_minutes(spark):
    def predict(future_counts):
        posts = make_posts_from_minute_counts(
            spark, {1: [5, 0, 7, 6, 5, 8, *future_counts]}
        )
        return collect_sorted_tuples(
            forecast.run_backtest(posts, at(300)).forecasts, "minute_start", "predicted"
        )

    assert predict([1, 1])[:2] == predict([900, 900])[:2]


def test_text_geolocation_beats_majority_class_baseline(spark, sample_data):
    posts = with_cell_id(deduplicate_posts(read_table(spark, sample_data, "posts")))
    result = geolocation.predict_post_locations(posts, learning.LOCATE_FROM)
    assert result.accuracy >= 2 * result.commonest_cell_accuracy


def test_geolocation_predicts_known_cell_for_every_non_training_post(spark, odd_data):
    sql = learning_sql.TRAINING_SPLIT
    predictions_df = learning.locate_posts_from_text(spark, odd_data)
    non_training_posts = run_sql(
        f"SELECT post_id, cell_id FROM ({sql}) WHERE NOT teaches", odd_data
    )
    assert_same_rows(predictions_df.drop("predicted_cell_id"), non_training_posts)
    training_cells = run_sql(f"SELECT cell_id FROM ({sql}) WHERE teaches", odd_data)[
        "cell_id"
    ].to_pylist()
    assert {
        cell for (cell,) in collect_sorted_tuples(predictions_df, "predicted_cell_id")
    } <= set(training_cells)


def squared_distances(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.square(vectors[:, None] - unit_vectors(centers)).sum(axis=2)


def test_hubs_are_cluster_centroids_and_beat_top_cells_baseline(spark, data_dir):
    hub_rows = np.array(collect_sorted_tuples(learning.activity_hubs(spark, data_dir)))
    assert hub_rows[:, 0].tolist() == list(range(20))
    vectors = unit_vectors(
        np.array(
            collect_sorted_tuples(read_located_posts(spark, data_dir), "lat", "lon")
        )
    )
    distances = squared_distances(vectors, hub_rows[:, 1:3])
    for hub_id, position in enumerate(unit_vectors(hub_rows[:, 1:3])):
        members = vectors[distances.argmin(axis=1) == hub_id]
        assert len(members) == hub_rows[hub_id, 3] > 0
        vector_sum = members.sum(axis=0)
        assert position @ vector_sum / np.linalg.norm(vector_sum) >= math.cos(
            math.radians(0.5)
        )

    top_cell_centers = (
        run_sql(learning_sql.TOP_CELL_CENTERS, data_dir).to_pandas().to_numpy()
    )
    assert (
        distances.min(axis=1).sum()
        <= squared_distances(vectors, top_cell_centers).min(axis=1).sum()
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 1.0)],
        [(0.0, 0.0), (0.0, 180.0)],
        [(10 + n * 1e-4, 20.0) for n in range(7)],
    ],
)
def test_few_distinct_points_each_become_a_hub(spark, points):
    hubs_df = hubs.find_activity_hubs(
        spark.createDataFrame(points * 3, "lat DOUBLE, lon DOUBLE")
    )
    expected = [(*point, 3) for point in points]
    np.testing.assert_allclose(
        collect_sorted_tuples(hubs_df.drop("hub_id")), expected, atol=1e-7
    )


@pytest.mark.parametrize("seed", [0, 1, 3])
def test_topics_separate_regions_with_distinct_vocabularies(spark, seed):
    rng = random.Random(2)
    themes = [[f"{theme}{n}" for n in range(15)] for theme in ("sea", "snow", "sand")]
    rows = [
        make_post(
            cell,
            0,
            (1.0, 5.0 * cell),
            text=" ".join(rng.choices(themes[cell % 3], k=60)),
        )
        for cell in range(30)
    ]
    rows += [
        make_post(98, 0, (50.0, 0.0), text="the"),
        make_post(99, 0, (60.0, 0.0), text=None),
    ]
    stop_words = make_df(spark, [{"word": "The"}], schemas.STOP_WORDS)
    settings = topics.TopicSettings(seed=seed)
    topic_shares = topics.fit_regional_topics(
        filter_to_grid(make_df(spark, rows)), stop_words, settings
    ).toPandas()

    np.testing.assert_allclose(topic_shares.groupby("cell_id").share.sum(), np.ones(30))
    for dominant_topic in topic_shares.loc[
        topic_shares.groupby("cell_id").share.idxmax()
    ].itertuples():
        assert set(dominant_topic.top_words.split()) <= set(
            themes[(dominant_topic.cell_id - 1260) % 3]
        )


def test_top_words_recover_synthetic_topics_in_large_vocabulary(spark):
    rng = random.Random(3)
    themes = [
        [f"{theme}{n}" for n in range(8)] for theme in ("sea", "snow", "sand", "moss")
    ]

    def make_text(cell: int) -> str:
        rare_words = (f"w{cell}x{n}" for n in range(1400))
        return " ".join([*rng.choices(themes[cell % 4], k=700), *rare_words])

    # Skew the data: the first cell holds a third of all posts.
    cells = [*range(40), *[0] * 20]
    rows = [
        make_post(cell, 0, (1.0, 5.0 * cell - 99), text=make_text(cell))
        for cell in cells
    ]
    assert len({word for row in rows for word in row["text"].split()}) > 50_000
    no_stop_words = make_df(spark, [], schemas.STOP_WORDS)
    settings = topics.TopicSettings(topics=8)
    topic_shares = topics.fit_regional_topics(
        filter_to_grid(make_df(spark, rows)), no_stop_words, settings
    ).toPandas()
    dominant_topics = topic_shares.loc[
        topic_shares.groupby("cell_id").share.idxmax()
    ].sort_values("cell_id")
    assert [sorted(words.split()) for words in dominant_topics.top_words] == themes * 10


def test_detects_injected_anomalies_but_not_seasonality_or_backlog(spark):
    rng = np.random.default_rng(1)
    rates = {cell: np.full(48, 150.0) for cell in range(60)}
    rates[0] += 110 * np.sin(2 * np.pi * np.arange(48) / 12)
    rates[1][20] = 450
    rates[2][30] = 0
    rates[3][:] = 0.1
    for rate in rates.values():
        rate[10], rate[11] = 0, rate[11] * 2
    posts = make_posts_from_minute_counts(
        spark, {cell: rng.poisson(rate) for cell, rate in rates.items()}
    )
    scored_df = anomalies.detect_activity_anomalies(posts)
    detected = collect_sorted_tuples(
        scored_df.where("kind != 'normal'"), "cell_id", "minute_start", "kind"
    )
    assert detected == [(1, 20 * 60, "surge"), (2, 30 * 60, "silence")]


def test_anomaly_scores_are_finite_on_edge_case_rows(spark, odd_data):
    scores = learning.activity_anomalies(spark, odd_data).toPandas()
    assert np.isfinite(scores[["expected", "score"]]).all(axis=None)
    assert scores.activity.sum() == read_located_posts(spark, odd_data).count()
