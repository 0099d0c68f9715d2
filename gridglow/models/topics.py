"""Fit a topic model on post text and compute each region's topic distribution.

Individual posts are too short for topic modeling, so each cell's posts are pooled into one
document. All word occurrences are counted. The model is probabilistic latent semantic analysis
(Hofmann, 1999), stored as two tables of expected topic counts: one per word and one per cell. Each
EM iteration joins the word counts to both tables and re-aggregates them, so the vocabulary size is
not limited.

The model is initialized from a k-means clustering of the cells, because random initialization often
merges distinct themes into one topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import cached, materialize
from gridglow.operators.words import rank_words, count_words

# Pseudocounts that keep every cell-topic and topic-word probability above zero.
TOPIC_PRIOR = 0.05
WORD_PRIOR = 0.01
# Dimension of the random projections used to cluster cells; the topic model does not use them.
PROJECTION_DIM = 1024
# Fraction of a cell's words initially spread uniformly rather than assigned to its cluster's topic.
INIT_SMOOTHING = 0.1


@dataclass(frozen=True)
class TopicSettings:
    topics: int = 12
    passes: int = 8
    label_words: int = 8
    seed: int = 1


def fit_regional_topics(
    posts: DataFrame, stop_words: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return each topic's ``share`` and ``top_words`` for every cell that has words.

    Shares sum to 1 per cell. Fewer topics are returned if there are too few distinct cells.
    """
    counts = materialize(count_words(posts, stop_words))
    if counts.isEmpty():
        schema = "cell_id BIGINT, topic_id INT, share DOUBLE, top_words STRING"
        return posts.sparkSession.createDataFrame([], schema)

    clusters, num_topics = _cluster_cells(counts, settings)
    uniform = INIT_SMOOTHING / num_topics
    weights = [
        f"{uniform}D + if(cluster = {t}, {1 - INIT_SMOOTHING}D, 0)"
        for t in range(num_topics)
    ]
    word_topics, cell_topics = _allocate_topic_counts(clusters.join(counts), weights)
    for _ in range(settings.passes):
        totals = cell_topics.table.agg(_elementwise_sum("in_cell", num_topics)).first()[
            0
        ]
        joined = cell_topics.join(counts.join(word_topics, "word")).withColumn(
            "sizes", lit(totals)
        )
        weights = [
            f"(in_cell[{t}] + {TOPIC_PRIOR}) * (of_word[{t}] + {WORD_PRIOR}) / (sizes[{t}] + 1)"
            for t in range(num_topics)
        ]
        word_topics, cell_topics = _allocate_topic_counts(joined, weights)

    cell_total = aggregate(
        "in_cell", lit(num_topics * TOPIC_PRIOR), lambda acc, x: acc + x
    )
    shares = transform("in_cell", lambda count: (count + TOPIC_PRIOR) / cell_total)
    mixtures = cell_topics.table.select(
        "cell_id", posexplode(shares).alias("topic_id", "share")
    )
    labeled = mixtures.join(
        broadcast(_build_topic_labels(word_topics, settings)), "topic_id"
    )
    return labeled.select("cell_id", "topic_id", "share", "top_words")


def _cluster_cells(
    counts: DataFrame, settings: TopicSettings
) -> tuple[LookupTable, int]:
    """Return a lookup table of each cell's ``cluster``, and the number of clusters."""
    # Cosine similarity of square-rooted counts measures the overlap of two word distributions.
    signed_sqrt = sqrt("occurrences") * when(xxhash64("word") < 0, -1).otherwise(1)
    buckets = sequence(lit(0), lit(PROJECTION_DIM))
    # No word hashes to the last bucket, so its default value guarantees a nonzero vector.
    vector = transform(buckets, lambda bucket: coalesce(col("sums")[bucket], lit(1e-6)))
    cell_features = materialize(
        counts.groupBy(
            "cell_id", pmod(F.hash("word"), lit(PROJECTION_DIM)).alias("slot")
        )
        .agg(F.sum(signed_sqrt).alias("sum"))
        .groupBy("cell_id")
        .agg(map_from_entries(collect_list(struct("slot", "sum"))).alias("sums"))
        .withColumns({"evidence": size("sums"), "features": array_to_vector(vector)})
        .drop("sums")
        .sortWithinPartitions("cell_id")
    )
    model = KMeans(
        k=settings.topics,
        distanceMeasure="cosine",
        weightCol="evidence",
        predictionCol="cluster",
        maxIter=settings.passes,
        seed=settings.seed,
    ).fit(cell_features)
    clusters = LookupTable(
        model.transform(cell_features).select("cell_id", "cluster"), ["cell_id"]
    )
    return clusters, len(model.clusterCenters())


def _allocate_topic_counts(
    counts: DataFrame, weights: list[str]
) -> tuple[DataFrame, LookupTable]:
    """Split each count across topics in proportion to ``weights``; sum by word and by cell."""
    topic_ids = range(len(weights))
    total_sql = " + ".join(f"odds[{t}]" for t in topic_ids)
    topic_counts_sql = ", ".join(f"odds[{t}] * scale" for t in topic_ids)
    allocated = (
        counts.withColumn("odds", expr(f"array({', '.join(weights)})"))
        .withColumn("scale", expr(f"occurrences / ({total_sql})"))
        .select("cell_id", "word", expr(f"array({topic_counts_sql})").alias("parts"))
    )
    with cached(allocated):
        sums = _elementwise_sum("parts", len(weights))
        word_topics = materialize(allocated.groupBy("word").agg(sums.alias("of_word")))
        return word_topics, LookupTable(
            allocated.groupBy("cell_id").agg(sums.alias("in_cell")), ["cell_id"]
        )


def _elementwise_sum(array_col: str, length: int) -> Column:
    return array(*(F.sum(col(array_col)[index]) for index in range(length)))


def _build_topic_labels(word_topics: DataFrame, settings: TopicSettings) -> DataFrame:
    weights = word_topics.select(
        "word", posexplode("of_word").alias("topic_id", "weight")
    )
    top_words = rank_words(weights, ["topic_id"], col("weight"), settings.label_words)
    sorted_words = sort_array(collect_list(struct("word_rank", "word")))["word"]
    return top_words.groupBy("topic_id").agg(
        array_join(sorted_words, " ").alias("top_words")
    )
