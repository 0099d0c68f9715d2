"""Word, hashtag and language statistics per grid cell.

Counts are aggregated by cell and word before ranking, and Spark applies each top-N limit before
the shuffle, so no single task receives the entire vocabulary of a skewed cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    min_by,
    row_number,
    stack,
    struct,
    when,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize
from gridglow.functions import text
from gridglow.functions.ticks import MINUTE, floor_time, shift_time
from gridglow.operators.layers import scale_by_peak


def explode_words(
    posts: DataFrame, stop_words: DataFrame, once_per_post: bool = False
) -> DataFrame:
    """Explode post text into one row per ``word``, excluding stop words. Supports batch and streaming."""
    words = (
        array_distinct(text.extract_words()) if once_per_post else text.extract_words()
    )
    return _explode_without_stop_words(posts, words, stop_words)


def _explode_without_stop_words(
    posts: DataFrame, words: Column, stop_words: DataFrame
) -> DataFrame:
    words_df = posts.withColumn("word", explode(words)).drop("text")
    stop_word_lookup = LookupTable(
        stop_words.select(lower("word").alias("word")), ["word"]
    )
    return stop_word_lookup.join(words_df, "anti")


def count_words(posts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count ``occurrences`` per cell and word."""
    words_df = explode_words(posts, stop_words)
    return words_df.groupBy("cell_id", "word").agg(F.count("*").alias("occurrences"))


def rank_words(
    counts: DataFrame, group_keys: Sequence[str], score: Column, top: int
) -> DataFrame:
    """Return each group's ``top`` words by score with a ``word_rank``, breaking ties alphabetically."""
    window = Window.partitionBy(*group_keys).orderBy(score.desc(), "word")
    value_cols = [name for name in counts.columns if name not in group_keys]
    ranked_df = counts.select(
        *group_keys, row_number().over(window).alias("word_rank"), *value_cols
    )
    return ranked_df.where(col("word_rank") <= top)


def get_top_words_per_cell(
    posts: DataFrame, stop_words: DataFrame, top: int = 10
) -> DataFrame:
    """Return the most frequent words in each cell."""
    return rank_words(
        count_words(posts, stop_words), ["cell_id"], col("occurrences"), top
    )


def find_distinctive_words(
    posts: DataFrame, stop_words: DataFrame, top: int = 10
) -> DataFrame:
    """Return each cell's top words by TF-IDF, treating all posts in a cell as one document."""
    counts_df = materialize(count_words(posts, stop_words))
    num_cells = counts_df.agg(count_distinct("cell_id")).scalar()
    doc_frequency = F.count("*").over(Window.partitionBy("word"))
    scored_df = counts_df.withColumn(
        "score", col("occurrences") * log(num_cells / doc_frequency)
    )
    # Round so that scores differing only by floating-point error rank as ties.
    return rank_words(scored_df, ["cell_id"], F.round("score", 9), top)


def find_trending_words(
    posts: DataFrame,
    stop_words: DataFrame,
    period: int = 5 * MINUTE,
    growth_factor: int = 3,
) -> DataFrame:
    """Find words per cell and period where ``mentions >= growth_factor * (previous_mentions + 1)``.

    A period is excluded if the previous one has no posts, since there is no baseline to compare to.
    """
    bucketed_df = posts.withColumn("period_start", floor_time("received_at", period))
    # Append a null sentinel word to every post, so the counts include every period that has posts.
    words = array_append(coalesce(array_distinct(text.extract_words()), array()), None)
    keys = ["period_start", "cell_id", "word"]
    counts_df = materialize(
        _explode_without_stop_words(bucketed_df, words, stop_words)
        .groupBy(*keys)
        .count()
    )

    next_period = shift_time("period_start", period)
    eligible_periods_df = (
        counts_df.where(isnull("word"))
        .select(next_period.alias("period_start"))
        .distinct()
    )
    count = col("count")
    zero = lit(0).cast("long")
    stacked_counts = stack(
        lit(2), col("period_start"), count, zero, next_period, zero, count
    )
    return (
        counts_df.where(isnotnull("word"))
        .select(
            "cell_id", "word", stacked_counts.alias("period_start", "now", "before")
        )
        .groupBy(*keys)
        .agg(F.sum("now").alias("mentions"), F.sum("before").alias("previous_mentions"))
        .where(col("mentions") >= growth_factor * (col("previous_mentions") + 1))
        .join(eligible_periods_df, "period_start")
    )


def build_word_heat_maps(
    posts: DataFrame, stop_words: DataFrame, top: int = 20
) -> DataFrame:
    """Build a heat layer for each of the ``top`` words by post count, scaled by its own peak."""
    words_df = explode_words(posts, stop_words, once_per_post=True)
    grouped = words_df.groupBy("word", "cell_id")
    mentions_df = materialize(grouped.agg(F.count("*").alias("mentions")))
    totals_df = mentions_df.groupBy("word").agg(F.sum("mentions").alias("total"))
    top_words_df = totals_df.orderBy(desc("total"), "word").limit(top).select("word")
    layers_df = mentions_df.join(broadcast(top_words_df), "word")
    return scale_by_peak(layers_df, ["word"], "mentions").drop("peak")


def find_frequent_words(
    posts: DataFrame,
    stop_words: DataFrame,
    period: int = 5 * MINUTE,
    min_share: float = 0.002,
) -> DataFrame:
    """Find words making up at least ``min_share`` of a period's words, using a fixed-size sketch.

    All such words are returned, and none below ``min_share / 2``. The count error is less than
    ``min_share / 8`` of the period's total. Only one small sketch per task and period is shuffled.
    """
    threshold = 0.75 * min_share
    num_candidates = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(24 / min_share)
    sketch = call_function(
        "approx_top_k", col("word"), lit(num_candidates), lit(max_items_tracked)
    )
    return (
        explode_words(posts, stop_words)
        .groupBy(floor_time("received_at", period).alias("period_start"))
        .agg(sketch.alias("leaders"), F.count("*").alias("total_words"))
        .select(
            "period_start",
            inline("leaders").alias("word", "occurrences"),
            "total_words",
        )
        .where(col("occurrences") >= threshold * col("total_words"))
    )


def with_hashtags(posts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``hashtags``, which are much cheaper to shuffle."""
    return posts.withColumn("hashtags", text.extract_hashtags()).drop("text")


def compute_hashtag_spread(posts: DataFrame) -> DataFrame:
    """Return the origin, top cell, and post and cell counts for each tag in ``hashtags``."""
    first_post = F.min(struct("received_at", "post_id", "cell_id"))
    total_posts = F.sum("posts")
    return (
        posts.withColumn("hashtag", explode("hashtags"))
        .groupBy("hashtag", "cell_id")
        .agg(F.count("*").alias("posts"), first_post.alias("first"))
        .groupBy("hashtag")
        .agg(
            total_posts.alias("post_count"),
            F.count("*").alias("cell_count"),
            F.min("first")["received_at"].alias("first_received"),
            F.min("first")["cell_id"].alias("origin_cell_id"),
            min_by("cell_id", struct(-col("posts"), "cell_id")).alias("top_cell_id"),
            (F.max("posts") / total_posts).alias("top_share"),
        )
    )


def compute_language_shares(posts: DataFrame) -> DataFrame:
    """Compute each language's share of a cell's posts. Undetermined is never flagged ``is_leading``."""
    counts_df = posts.groupBy("cell_id", text.normalize_language().alias("lang")).agg(
        F.count("*").alias("post_count")
    )
    sort_key = when(
        col("lang") != text.UNDETERMINED_LANGUAGE, struct(-col("post_count"), "lang")
    )
    cell_stats_df = counts_df.groupBy("cell_id").agg(
        F.sum("post_count").alias("total"), min_by("lang", sort_key).alias("leader")
    )
    return counts_df.join(cell_stats_df, "cell_id").select(
        *counts_df.columns,
        (col("post_count") / col("total")).alias("share"),
        col("lang").eqNullSafe(col("leader")).alias("is_leading"),
    )
