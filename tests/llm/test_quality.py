from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from gridglow.llm import queries
from gridglow.llm.mcd import McdConfig, chi2_quantile, fit_mcd
from gridglow.llm.quality import drop_low_quality, evaluate_quality
from gridglow.llm.tables import SCHEMAS
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_documents_with_ids,
    generate_text,
    split_words,
)
from tests.rows import make_df

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_chi_square_quantiles_match_published_values():
    assert chi2_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi2_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_base_statistics_match_reference(spark, corpus):
    data_dir, texts = corpus
    actual = collect_by_id(
        queries.quality_verdicts(spark, data_dir), *BASE_STAT_COLUMNS, "kept"
    )
    assert {i: row[:-1] for i, row in actual.items()} == {
        i: base_statistics(text) for i, text in texts.items()
    }
    assert not any(failed and kept for *_, failed, kept in actual.values())


def test_mcd_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400.0, 270], [270, 225]])
    inliers = rng.multivariate_normal([50, -20], covariance, 4000)
    # These are multivariate outliers: each coordinate on its own is within the normal range.
    points = np.concatenate([inliers, rng.normal([80, -45], 8, (2000, 2))])
    rows = [("a", list(point)) for point in points] + [
        ("b", list(-point)) for point in points
    ]
    points_df = make_df(spark, rows, "group STRING, point ARRAY<DOUBLE>").repartition(3)
    estimates = collect_by_id(
        fit_mcd(points_df, 2, McdConfig(start_sample=100)).table, "center", "whitening"
    )
    for group, sign in ("a", 1), ("b", -1):
        center = estimates[group][0]
        whitening = np.reshape(estimates[group][1], (2, 2))
        assert center == pytest.approx([sign * 50, sign * -20], abs=1.5)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.15
        )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_data):
    quality_df = queries.quality_verdicts(spark, sample_data).where("NOT base_failed")
    labelled_df = quality_df.join(
        spark.read.parquet(f"{sample_data}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(labelled_df.select("quality", "kept").collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_outliers_are_detected_per_source(spark):
    plain = [generate_text(seed, 100 + seed) for seed in range(60)]
    tabular = [text.replace(" ", " | ") for text in plain]
    texts_by_source = {
        None: [tabular[0], *plain[1:]],
        "tables": [plain[0], *tabular[1:]],
    }
    rows = [
        (i, t, "en", s, 0)
        for s, texts in texts_by_source.items()
        for i, t in enumerate(texts)
    ]
    quality_df = evaluate_quality(make_df(spark, rows, SCHEMAS["documents"]))
    assert [row.doc_id for row in quality_df.where("NOT kept").collect()] == [0, 0]


def test_only_base_rules_apply_with_too_few_documents(spark):
    quality_df = evaluate_quality(
        make_documents_df(
            spark,
            [
                generate_text(1, 9),
                generate_text(1, 10),
                generate_text(2, 50) + "#" * 900,
            ],
        )
    )
    assert collect_by_id(quality_df, "kept", "distance") == {
        0: (False, None),
        1: (True, None),
        2: (True, None),
    }


def test_drops_duplicated_outliers_and_leaves_valid_rows_unchanged(spark):
    clean_rows = [(None, generate_text(seed, 60 + seed)) for seed in range(50)]
    low_quality_rows = [(1, generate_text(0, 60).replace(" ", "### "))] * 200
    docs = make_documents_with_ids(
        spark, [*clean_rows, clean_rows[0], *low_quality_rows, (2, None)]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(filtered_df.collect()) == Counter(
        docs.where("doc_id IS NULL").collect()
    )
