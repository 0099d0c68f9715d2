"""Quality filtering: two fixed rules, then robust outlier detection per language and source.

A document fails outright if it has fewer than ten words, or if over 20% of its words are in
repeated 5-grams. The remaining documents are represented as feature vectors of transformed text
statistics. A minimum covariance determinant (MCD) estimate is fitted per language and source
(:mod:`gridglow.llm.mcd`), and a document is rejected if its Mahalanobis distance from the estimate
exceeds a threshold.

A null text has no words and fails; long texts are never truncated. A null language or source is
treated as a regular group value. Rows are evaluated independently, so ids may be null or
duplicated. Duplicate documents get the same result but count once when fitting. Empty input gives
empty output.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    sqrt,
    struct,
    to_json,
    when,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize
from gridglow.llm.columns import map_values
from gridglow.llm.mcd import McdConfig, chi2_quantile, fit_mcd, squared_distance

STATISTICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    n_lines BIGINT, n_digits BIGINT, n_capitals BIGINT
"""
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
BASE_FAILED_EXPR = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# Maps each feature to its minimum scale, which applies even if a group has zero variance. Log and
# square-root transforms reduce the skew of counts and ratios; the constants smooth short texts.
FEATURE_SCALES = {
    "ln(n_words)": 1.0,
    "ln((word_chars + 50) / (n_words + 10))": 0.12,
    "sqrt(n_symbols / (word_chars + 100))": 0.035,
    "sqrt(n_digits / (word_chars + 200))": 0.12,
    "sqrt(n_capitals / (word_chars + 200))": 0.1,
    "sqrt(n_dup_lines / (n_lines + 2))": 0.15,
    "sqrt(n_repeat_words / (n_words + 10))": 0.2,
}
POOLED_GROUP = "small groups"


@dataclass(frozen=True)
class QualityRules:
    """Outlier detection settings.

    ``confidence`` is the fraction of a normal distribution that lies within the distance threshold.
    Groups with fewer than ``min_group`` distinct documents are pooled into one estimate. If the
    pool is also too small, only the fixed rules apply to them.
    """

    confidence: float = 0.999
    min_group: int = 30
    search: McdConfig = McdConfig()


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` per row."""
    stats_df = materialize(_compute_statistics(docs, col("doc_id")))
    return _apply_quality_rules(
        stats_df, *_fit_estimates(stats_df, rules), rules
    ).withColumnRenamed("row", "doc_id")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass the quality rules, preserving all columns regardless of name.

    The statistics are computed twice, which is cheaper than persisting or shuffling the texts.
    """
    fitted = _fit_estimates(_compute_statistics(docs, col("doc_id")), rules)
    return (
        _apply_quality_rules(_compute_statistics(docs, struct("*")), *fitted, rules)
        .where("kept")
        .select("row.*")
    )


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Compute the ``STATISTICS_SCHEMA`` fields for a text. Words are split on ASCII whitespace."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]

    def count_chars(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (
        len(words),
        len(text) - count_chars(string.whitespace.encode()),
        count_chars(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_chars(string.digits.encode()),
        count_chars(string.ascii_uppercase.encode()),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    covered = end = 0
    for start, ngram in enumerate(ngrams):
        if ngram_counts[ngram] > 1:
            covered += start + REPEAT_WINDOW - max(start, end)
            end = start + REPEAT_WINDOW
    return covered


def _compute_statistics(docs: DataFrame, row_col: Column) -> DataFrame:
    stats_df = docs.select(
        row_col.alias("row"),
        to_json(array("lang", "source")).alias("group"),
        map_values(text_statistics, "text", STATISTICS_SCHEMA).alias("statistics"),
    )
    base_failed = expr(BASE_FAILED_EXPR)
    return stats_df.select("row", "group", "statistics.*").withColumn(
        "base_failed", base_failed
    )


def _feature_vector() -> Column:
    return array(*(expr(feature) / scale for feature, scale in FEATURE_SCALES.items()))


def _fit_estimates(
    stats_df: DataFrame, rules: QualityRules
) -> tuple[LookupTable, LookupTable]:
    """Return the groups large enough to be fitted separately, and all MCD estimates."""
    valid_df = stats_df.where(~col("base_failed"))
    points = materialize(
        valid_df.select("group", _feature_vector().alias("point")).distinct()
    )
    group_sizes = points.groupBy("group").count()
    is_large = col("count") >= rules.min_group
    large_groups = LookupTable(group_sizes.where(is_large), ["group"])
    pool_size = group_sizes.where(~is_large).agg(F.sum("count")).first()[0] or 0
    points = (
        _pool_small_groups(points, large_groups)
        if pool_size >= rules.min_group
        else large_groups.join(points, "left_semi")
    )
    return large_groups, fit_mcd(points, len(FEATURE_SCALES), rules.search)


def _pool_small_groups(df: DataFrame, large_groups: LookupTable) -> DataFrame:
    group = when(isnull("count"), POOLED_GROUP).otherwise(col("group"))
    return large_groups.join(df, "left").withColumn("group", group).drop("count")


def _apply_quality_rules(
    stats_df: DataFrame,
    large_groups: LookupTable,
    estimates: LookupTable,
    rules: QualityRules,
) -> DataFrame:
    threshold = chi2_quantile(rules.confidence, len(FEATURE_SCALES)) ** 0.5
    is_valid = ~col("base_failed") & coalesce(col("distance") <= threshold, lit(True))
    return (
        estimates.join(
            _pool_small_groups(stats_df, large_groups).withColumn(
                "point", _feature_vector()
            ),
            "left",
        )
        .withColumn("distance", sqrt(squared_distance(len(FEATURE_SCALES))))
        .select(*stats_df.drop("group").columns, is_valid.alias("kept"), "distance")
    )
