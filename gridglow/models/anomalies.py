"""Fit each cell's seasonal baseline and detect surges and silences relative to it.

The model predicts a cell's share of global posts, so an outage or backlog that affects all cells
equally is not reported once per cell. The share is a constant plus one sinusoid. Its period is
selected per cell, and the sinusoid is kept only if it is statistically significant.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sin,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from gridglow.distributed.workspace import materialize
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import MINUTE, shift_time
from gridglow.operators.activity import build_zero_filled_snapshots

PERIOD_MINUTES = (8, 10, 12, 14, 16, 18, 20, 24, 30, 60, 12 * 60, 24 * 60)
MIN_F_STATISTIC = 8.0
# Median absolute deviation of the standard normal distribution.
NORMAL_MAD = 0.6745


def build_minute_series(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Return each cell's ``activity`` and the ``world`` total for every minute that has posts."""
    return build_zero_filled_snapshots(posts, grid, MINUTE).select(
        "cell_id",
        shift_time("as_of", -MINUTE).alias("minute_start"),
        "activity",
        F.sum("activity").over(Window.partitionBy("as_of")).alias("world"),
    )


def fit_seasonality(
    series: DataFrame, periods: Sequence[int] = PERIOD_MINUTES
) -> DataFrame:
    """Fit ``share = level + cosine * cos + sine * sin`` and a ``period`` for each active cell."""
    activity = col("activity")
    world = col("world")
    median_share = percentile_approx(activity / world, 0.5)
    cell_stats = (
        series.groupBy("cell_id")
        .agg(median_share.alias("typical"), F.max(activity).alias("most"))
        .where(col("most") > 0)
    )
    # Clip surges before fitting so they do not inflate the baseline.
    clipped_share = least(activity, 2 * col("typical") * world + 5) / world
    moments = (
        series.join(cell_stats, "cell_id")
        .withColumn("period", explode(lit(list(periods))))
        .withColumns(_harmonic_features() | {"share": clipped_share})
        .groupBy("cell_id", "period")
        .agg(
            count("*").alias("minutes"),
            *[avg(name).alias(name) for name in ("share", "cos", "sin")],
            *[var_pop(name).alias(f"var_{name}") for name in ("share", "cos", "sin")],
            covar_pop("cos", "sin").alias("cos_sin"),
            covar_pop("share", "cos").alias("share_cos"),
            covar_pop("share", "sin").alias("share_sin"),
        )
    )
    best_fits = (
        _solve_least_squares(moments).groupBy("cell_id").agg(F.max("fit").alias("fit"))
    )
    return best_fits.select(
        "cell_id", "fit.period", "fit.level", "fit.cosine", "fit.sine"
    )


def score_anomalies(
    series: DataFrame, seasonality: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score activity against its ``expected`` value and set ``kind`` to surge, silence or normal.

    ``score`` is a z-score, scaled by the larger of Poisson noise and the cell's observed noise.
    """
    harmonics = _harmonic_features()
    share = (
        col("level") + col("cosine") * harmonics["cos"] + col("sine") * harmonics["sin"]
    )

    def stabilize_variance(count_col: str) -> Column:
        # The Anscombe transform gives Poisson counts roughly unit variance regardless of rate.
        return 2 * sqrt(col(count_col) + 3 / 8)

    residuals = materialize(
        series.join(seasonality, "cell_id")
        .withColumn("expected", greatest(share, lit(0.0)) * col("world"))
        .withColumn(
            "residual", stabilize_variance("activity") - stabilize_variance("expected")
        )
        .select("cell_id", "minute_start", "activity", "expected", "residual")
    )
    noise = percentile_approx(F.abs("residual"), 0.5) / NORMAL_MAD
    scales = residuals.groupBy("cell_id").agg(greatest(noise, lit(1.0)).alias("noise"))
    score = col("residual") / col("noise")
    kind = (
        when(F.abs(score) < threshold, "normal")
        .when(score > 0, "surge")
        .otherwise("silence")
    )
    scored = residuals.join(scales, "cell_id").withColumns(
        {"score": score, "kind": kind}
    )
    return scored.drop("residual", "noise")


def detect_activity_anomalies(posts: DataFrame, grid: Grid = WORLD_GRID) -> DataFrame:
    """Fit seasonality on the posts and score every minute of every active cell."""
    series = materialize(build_minute_series(posts, grid))
    return score_anomalies(series, fit_seasonality(series))


def _harmonic_features() -> dict[str, Column]:
    period_seconds = col("period") * MINUTE
    phase = (
        2
        * math.pi
        * pmod(unix_seconds("minute_start"), period_seconds)
        / period_seconds
    )
    return {"cos": cos(phase), "sin": sin(phase)}


def _solve_least_squares(moments: DataFrame) -> DataFrame:
    """Solve each row's regression and add a ``fit`` struct that sorts by explained variance."""
    var_cos, var_sin, cos_sin, share_cos, share_sin, minutes = map(
        col, ("var_cos", "var_sin", "cos_sin", "share_cos", "share_sin", "minutes")
    )
    determinant = var_cos * var_sin - cos_sin * cos_sin
    cosine = try_divide(share_cos * var_sin - share_sin * cos_sin, determinant)
    sine = try_divide(share_sin * var_cos - share_cos * cos_sin, determinant)
    explained = cosine * share_cos + sine * share_sin
    unexplained = col("var_share") - explained
    is_significant = explained * (minutes - 3) > 2 * MIN_F_STATISTIC * unexplained
    is_seasonal = (minutes >= col("period")) & is_significant

    terms = {"explained": explained, "cosine": cosine, "sine": sine}
    level = col("share") - col("cosine") * col("cos") - col("sine") * col("sin")
    return moments.withColumns(
        {name: when(is_seasonal, value).otherwise(0.0) for name, value in terms.items()}
    ).withColumn(
        "fit", struct("explained", "period", level.alias("level"), "cosine", "sine")
    )
