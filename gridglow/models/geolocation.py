"""Predict a post's location from its words and language.

The model is a lookup table of location-indicative terms. A term is associated with a cell if a
large enough share of the posts containing it come from that cell, so each term maps to only a few
cells and widespread words map to none. A post is assigned to the cell with the highest total weight
over its terms.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    min_by,
    struct,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.workspace import materialize
from gridglow.functions import text
from gridglow.functions.ticks import timestamp_literal

MIN_TERM_SHARE = 0.05
# Pseudocount added to each term's total to avoid overconfidence in rare terms.
SMOOTHING_STRENGTH = 3.0

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TextLocator:
    """Text geolocation model.

    ``clues`` holds the term weights as ``term, guess, strength`` rows. ``commonest_cell`` is the
    fallback prediction for posts with no matching term.
    """

    clues: LookupTable
    commonest_cell: int | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> TextLocator:
        """Fit the model on deduplicated posts with ``text``, ``lang`` and ``cell_id``."""
        top_cell = (
            train_df.groupBy("cell_id")
            .count()
            .orderBy(desc("count"), "cell_id")
            .first()
        )
        if top_cell is None:
            log.warning(
                "there are no located posts to learn from, so no post can be placed"
            )
        share = col("count") / (
            F.sum("count").over(Window.partitionBy("term")) + SMOOTHING_STRENGTH
        )
        term_weights = (
            train_df.select(
                explode(_extract_terms()).alias("term"), col("cell_id").alias("guess")
            )
            .groupBy("term", "guess")
            .count()
            .withColumn("share", share)
            .where(col("share") >= MIN_TERM_SHARE)
            # Cubing lets one location-specific word outweigh many that only indicate the language.
            .select("term", "guess", F.pow("share", 3).alias("strength"))
        )
        return cls(LookupTable(term_weights, ["term"]), top_cell and top_cell.cell_id)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add ``predicted_cell_id`` to deduplicated posts, using only ``text`` and ``lang``."""
        terms = posts.select("post_id", explode(_extract_terms()).alias("term"))
        # Decimal sums are order-independent, so identical posts get identical predictions.
        score = F.sum(col("strength").cast("decimal(8,7)"))
        best_cells = (
            self.clues.join(terms)
            .groupBy("post_id", "guess")
            .agg(score.alias("evidence"))
            .groupBy("post_id")
            .agg(min_by("guess", struct(-col("evidence"), "guess")).alias("guess"))
        )
        prediction = coalesce("guess", lit(self.commonest_cell)).alias(
            "predicted_cell_id"
        )
        return posts.join(best_cells, "post_id", "left").select(
            *posts.columns, prediction
        )


@dataclass(frozen=True)
class GeolocationResult:
    """Predictions and their accuracy on held-out posts with a known location, if there are any."""

    predictions: DataFrame
    accuracy: float | None
    commonest_cell_accuracy: float | None


def predict_post_locations(
    posts: DataFrame, train_until: datetime
) -> GeolocationResult:
    """Train on located posts received before ``train_until`` and predict a cell for all others.

    ``posts`` must be deduplicated, with a null ``cell_id`` where the location is unknown.
    """
    is_training = isnotnull("cell_id") & (
        col("received_at") < timestamp_literal(train_until)
    )
    examples = materialize(
        posts.select("post_id", "cell_id", "text", "lang", is_training.alias("teaches"))
    )
    model = TextLocator.fit(examples.where("teaches"))
    predicted_df = model.predict(examples.where(~col("teaches")))
    predictions = materialize(
        predicted_df.select("post_id", "cell_id", "predicted_cell_id")
    )

    def compute_accuracy(prediction: Column) -> Column:
        return avg((col("cell_id") == prediction).cast("double"))

    accuracy, baseline = predictions.agg(
        compute_accuracy(col("predicted_cell_id")),
        compute_accuracy(lit(model.commonest_cell)),
    ).first()
    log.info(
        "held-out accuracy %s; guessing the commonest cell gives %s", accuracy, baseline
    )
    return GeolocationResult(predictions, accuracy, baseline)


def _extract_terms() -> Column:
    language = concat(lit("lang:"), text.normalize_language())
    return array_append(
        array_distinct(text.extract_words(coalesce("text", lit("")))), language
    )
