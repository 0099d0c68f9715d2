"""Two-phase windowed aggregations: compute partial aggregates per pane, then merge them.

Partial aggregates are mergeable, so results do not depend on batch boundaries. Each post is
aggregated once, into its pane, and only pane totals are replicated to the windows that contain
them (Li et al., "No pane, no gain", 2005).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    when,
)

from gridglow.functions.ticks import DEFAULT_CADENCE, MINUTE, Cadence, shift_time
from gridglow.operators.activity import explode_panes
from gridglow.operators.words import rank_words

# 2^11 HyperLogLog registers give a standard error of 2.3% in at most 2 KB.
SKETCH_PRECISION = 11


@dataclass(frozen=True)
class WindowedAggregation:
    """An aggregation over panes of ``pane`` seconds, each keyed by its end time, ``tick``.

    A partial aggregate holds the ``arrivals`` count per tick and ``group``, plus any ``extra``
    aggregates, whose input columns are listed in ``needs``. ``combine`` merges partial aggregates
    into one row per ``as_of`` and ``keys``. A tick's result depends on its own panes and on those
    in the preceding ``reach`` seconds.
    """

    pane: int
    combine: Callable[[DataFrame], DataFrame]
    reach: int = 0
    group: Sequence[str] = ("cell_id",)
    keys: Sequence[str] = ("cell_id",)
    extra: Sequence[Column] = ()
    needs: Sequence[str] = ()

    def summarise(self, df: DataFrame) -> DataFrame:
        tick = Cadence(self.pane, self.pane).next_tick().alias("tick")
        return df.groupBy(tick, *self.group).agg(
            count("*").alias("arrivals"), *self.extra
        )

    def results(self, partials_df: DataFrame) -> DataFrame:
        """Merge partial aggregates, dropping heartbeat rows, which have null grouping keys."""
        return self.combine(partials_df.dropna(subset=list(self.group)))


def tumbling_activity(cadence: Cadence = DEFAULT_CADENCE) -> WindowedAggregation:
    """Aggregate ``activity`` per cell over tumbling windows of one refresh interval."""
    return sliding_activity(Cadence(cadence.refresh, cadence.refresh))


def sliding_activity(
    cadence: Cadence = DEFAULT_CADENCE,
    key: str = "cell_id",
    *extra_aggs: Column,
    ticks: int | None = None,
) -> WindowedAggregation:
    """Aggregate ``activity`` and ``extra_aggs`` per ``key`` for ``ticks`` ticks from each pane."""
    ticks = ticks or cadence.panes
    activity = F.sum(when(col("age") < cadence.panes, col("arrivals")).otherwise(0))

    def combine(panes_df: DataFrame) -> DataFrame:
        by_window = explode_panes(panes_df, cadence, ticks).groupBy(key, "as_of")
        return by_window.agg(activity.alias("activity"), *extra_aggs)

    return WindowedAggregation(
        cadence.refresh, combine, (ticks - 1) * cadence.refresh, [key], [key]
    )


def idle_decay(cadence: Cadence = DEFAULT_CADENCE) -> WindowedAggregation:
    """Extend sliding activity by one tick so that a cell emits a zero when it becomes idle."""
    return sliding_activity(cadence, ticks=cadence.panes + 1)


def sliding_authors(cadence: Cadence = DEFAULT_CADENCE) -> WindowedAggregation:
    """Aggregate exact ``activity`` and approximate distinct ``authors`` per cell and tick."""
    sketch = hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")
    authors = hll_sketch_estimate(hll_union_agg("sketch")).alias("authors")
    return replace(
        sliding_activity(cadence, "cell_id", authors), extra=[sketch], needs=["user_id"]
    )


def top_words(top_n: int) -> WindowedAggregation:
    """Rank the ``top_n`` words per cell and minute. Expects one row per ``word`` occurrence."""

    def combine(panes_df: DataFrame) -> DataFrame:
        by_word = panes_df.groupBy(col("tick").alias("as_of"), "cell_id", "word")
        counts_df = by_word.agg(F.sum("arrivals").alias("occurrences"))
        return rank_words(counts_df, ["as_of", "cell_id"], col("occurrences"), top_n)

    return WindowedAggregation(
        MINUTE, combine, group=["cell_id", "word"], keys=["cell_id", "word_rank"]
    )


def partial_sessions(quiet: int = DEFAULT_CADENCE.window) -> WindowedAggregation:
    """Aggregate each cell's posts into panes of ``quiet`` seconds, too short for two sessions."""

    def combine(panes_df: DataFrame) -> DataFrame:
        partials_df = panes_df.withColumnsRenamed(
            {"tick": "as_of", "arrivals": "post_count"}
        )
        return partials_df.groupBy("cell_id", "as_of").agg(*_session_aggregates())

    session_bounds = [
        F.min("received_at").alias("spell_start"),
        F.max("received_at").alias("spell_end"),
    ]
    return WindowedAggregation(quiet, combine, extra=session_bounds)


def join_spell_pieces(
    pieces: DataFrame, quiet: int = DEFAULT_CADENCE.window
) -> DataFrame:
    """Merge each cell's partial sessions. A gap of more than ``quiet`` seconds ends a session."""
    # Each cell has only one row per pane here, regardless of its post count.
    cell_window = Window.partitionBy("cell_id").orderBy("spell_start")
    is_same_session = col("spell_start") <= shift_time(
        lag("spell_end").over(cell_window), quiet
    )
    return (
        pieces.withColumn("begins", when(is_same_session, 0).otherwise(1))
        .withColumn("spell", F.sum("begins").over(cell_window))
        .groupBy("cell_id", "spell")
        .agg(*_session_aggregates())
        .drop("spell")
    )


def _session_aggregates() -> list[Column]:
    agg_funcs = {"spell_start": F.min, "spell_end": F.max, "post_count": F.sum}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
