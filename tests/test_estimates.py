"""Tests that compare sketches and samples with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, timestamp_millis, timestamp_seconds, when

from gridglow.operators import layers
from gridglow.operators.authors import (
    build_author_sketches,
    roll_up_sketches,
    estimate_authors,
)
from gridglow.operators.words import find_frequent_words
from gridglow.plans import (
    authors,
    authors_sql,
    delivery,
    delivery_sql,
    heat,
    heat_sql,
    streams,
    words,
    words_sql,
)
from gridglow.sources import schemas
from tests.comparison import run_sql
from tests.rows import make_df, collect_sorted_tuples


def join_with_exact(result_df, sql, data_dir, join_keys) -> pd.DataFrame:
    """Full outer join a result with the exact one, whose overlapping columns get suffix ``_exact``."""
    actual_pdf = result_df.toArrow().to_pandas()
    for column in actual_pdf.select_dtypes("datetimetz"):
        actual_pdf[column] = actual_pdf[column].dt.tz_convert(None)
    exact_pdf = run_sql(sql, data_dir).to_pandas()
    return actual_pdf.merge(
        exact_pdf, "outer", join_keys, suffixes=("", "_exact"), validate="1:1"
    )


def assert_close(estimate: pd.Series, exact: pd.Series, rel_tol: float) -> None:
    scaled_error = (estimate - exact).abs() / np.maximum(rel_tol * exact, 2)
    assert (scaled_error <= 1).mean() >= 0.99
    assert (scaled_error <= 3).all()


def test_per_period_and_cumulative_author_estimates_within_tolerance(spark, data_dir):
    sql = authors_sql.EXACT_AUTHORS_PER_PERIOD
    result_df = authors.approx_cell_authors(spark, data_dir)
    joined = join_with_exact(result_df, sql, data_dir, ["cell_id", "period_start"])
    assert joined.post_count.equals(joined.post_count_exact)
    assert_close(joined.authors, joined.authors_exact, 0.05)
    assert_close(joined.authors_so_far, joined.so_far, 0.05)


def test_sketches_roll_up_to_longer_periods(spark):
    posts_df = spark.range(300_000).select(
        lit(1).alias("cell_id"),
        (col("id") % 100_000).alias("user_id"),
        timestamp_millis(col("id") * 10).alias("received_at"),
    )
    (hourly_row,) = estimate_authors(
        roll_up_sketches(build_author_sketches(posts_df), 3600)
    ).collect()
    assert hourly_row.post_count == 300_000
    assert hourly_row.authors == pytest.approx(100_000, rel=0.03)


def test_sliding_window_author_estimates_within_tolerance(spark, data_dir):
    result_df = streams.approx_sliding_authors(spark, data_dir)
    joined = join_with_exact(
        result_df, authors_sql.AUTHORS_PER_TICK, data_dir, ["cell_id", "as_of"]
    )
    assert joined.activity.equals(joined.activity_exact)
    assert_close(joined.authors, joined.authors_exact, 0.10)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = delivery_sql.SORTED_DELAYS
    result_df = delivery.approx_delay_quantiles(spark, data_dir)
    for cell in join_with_exact(result_df, sql, data_dir, ["cell_id"]).itertuples():
        assert cell.post_count == len(cell.delays)
        assert cell.p50 <= cell.p95 <= cell.p99
        for quantile, estimate in [(0.5, cell.p50), (0.95, cell.p95), (0.99, cell.p99)]:
            ranks = np.flatnonzero(cell.delays == estimate) + 1
            assert (
                min(abs(ranks - quantile * cell.post_count))
                <= 0.005 * cell.post_count + 1
            )


def test_reports_all_frequent_words_and_no_rare_words(spark, data_dir):
    sql = words_sql.EXACT_WORD_COUNTS_PER_PERIOD
    result_df = words.approx_frequent_words(spark, data_dir)
    joined = join_with_exact(result_df, sql, data_dir, ["period_start", "word"])
    reported = joined[joined.occurrences.notna()]
    missing = joined[joined.occurrences.isna()]
    assert (missing.occurrences_exact < 0.002 * missing.total).all()
    assert (reported.occurrences_exact >= 0.001 * reported.total).all()
    assert (
        abs(reported.occurrences - reported.occurrences_exact) <= 0.001 * reported.total
    ).all()
    assert (reported.total_words == reported.total).all()


def test_finds_frequent_word_when_vocabulary_exceeds_sketch_size(spark):
    word = when(col("id") % 500 == 0, "often").when(col("id") % 1001 == 1, "seldom")
    posts_df = spark.range(400_000).select(
        timestamp_seconds(lit(0)).alias("received_at"),
        word.otherwise(col("id").cast("string")).alias("text"),
    )
    (row,) = find_frequent_words(
        posts_df, make_df(spark, [], schemas.STOP_WORDS)
    ).collect()
    assert row.word == "often"
    assert row.occurrences == pytest.approx(800, abs=100)


def test_sampled_dots_are_input_posts_with_weights_summing_to_cell_totals(
    spark, data_dir
):
    sql = heat_sql.ALL_DOTS
    join_keys = ["post_id", "cell_id", "lat", "lon"]
    joined = join_with_exact(
        heat.sampled_dots(spark, data_dir), sql, data_dir, join_keys
    )
    assert joined.n.notna().all()
    cell_stats = joined.groupby("cell_id").weight.agg(["size", "count", "sum"])
    assert (cell_stats["count"] == np.minimum(cell_stats["size"], 20)).all()
    np.testing.assert_allclose(cell_stats["sum"], cell_stats["size"])

    downsampled = joined[joined.weight > 1]
    expected = (downsampled.n // 2 / downsampled.n).sum()
    assert abs(downsampled.early.sum() - expected) <= 4 * np.sqrt(len(downsampled) / 4)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def sample(num_partitions, seed):
        posts_df = spark.range(500, numPartitions=num_partitions).toDF("post_id")
        posts_df = posts_df.withColumns(
            {name: lit(1) for name in ("cell_id", "lat", "lon")}
        )
        return collect_sorted_tuples(layers.sample_dots(posts_df, seed=seed), "post_id")

    assert sample(2, seed=0) == sample(7, seed=0) != sample(2, seed=1)
