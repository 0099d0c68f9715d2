"""Text analytics queries over posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridglow.operators import similarity, words
from gridglow.operators.posts import deduplicate_posts, filter_to_grid
from gridglow.plans.inputs import read_gridded_posts, read_text_inputs
from gridglow.sources.tables import read_table


def top_words_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each cell."""
    return words.get_top_words_per_cell(*read_text_inputs(spark, data_dir))


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words with the highest TF-IDF score in each cell."""
    return words.find_distinctive_words(*read_text_inputs(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words whose mentions in a cell spike from one five-minute window to the next."""
    return words.find_trending_words(*read_text_inputs(spark, data_dir))


def word_heat_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map layer for each of the twenty most mentioned words overall."""
    return words.build_word_heat_maps(*read_text_inputs(spark, data_dir))


def similar_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's five most similar cells by Jaccard similarity of their vocabularies."""
    return similarity.find_similar_cells(*read_text_inputs(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words per five-minute window, including unlocated posts."""
    posts_df = read_table(spark, data_dir, "posts", spread=True)
    return words.find_frequent_words(
        posts_df, read_table(spark, data_dir, "stop_words")
    )


def hashtag_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hashtag's origin cell, top cell by post count and distinct cell count."""
    tagged_df = words.with_hashtags(read_table(spark, data_dir, "posts"))
    return words.compute_hashtag_spread(filter_to_grid(deduplicate_posts(tagged_df)))


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's share of posts per cell, flagging the most common language."""
    return words.compute_language_shares(read_gridded_posts(spark, data_dir))
