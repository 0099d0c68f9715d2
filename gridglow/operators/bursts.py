"""Burst detection: sudden increases in a cell's share of global activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridglow.functions.columns import to_wide_decimal
from gridglow.functions.ticks import DEFAULT_CADENCE, Cadence
from gridglow.operators.activity import compute_lagged_activity


def lookback(cadence: Cadence) -> int:
    """Return the seconds of pane history needed to detect a burst onset at a tick."""
    return 2 * cadence.window + cadence.refresh


def burst_onsets(
    panes: DataFrame,
    cadence: Cadence = DEFAULT_CADENCE,
    factor: int = 3,
    min_activity: int = 5,
) -> DataFrame:
    """Find ticks where a cell's share first reaches ``factor`` times its share one window earlier.

    Comparing shares rather than counts prevents a backlog that affects all cells from being
    flagged as a burst. The earlier activity (``baseline``) gets add-one smoothing, so a single
    post in a previously idle cell is not enough to trigger one.
    """

    def is_burst(activity_col: str, baseline_col: str) -> Column:
        tick_window = Window.partitionBy("as_of")
        total, baseline_total = (
            to_wide_decimal(F.sum(name).over(tick_window))
            for name in (activity_col, baseline_col)
        )
        meets_factor = (
            to_wide_decimal(activity_col) * baseline_total
            >= to_wide_decimal(factor * (col(baseline_col) + 1)) * total
        )
        return (col(activity_col) >= min_activity) & meets_factor

    lags = {
        "activity": 0,
        "baseline": cadence.panes,
        "last_activity": 1,
        "last_baseline": cadence.panes + 1,
    }
    is_onset = is_burst("activity", "baseline") & ~is_burst(
        "last_activity", "last_baseline"
    )
    return (
        compute_lagged_activity(panes, cadence, lags)
        .withColumn("begins", is_onset)
        .where("begins")
        .select("cell_id", "as_of", "activity", "baseline")
    )
