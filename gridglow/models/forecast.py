"""One-minute-ahead forecasts of each cell's activity.

A cell's count is modeled as Poisson noise around a rate that drifts by some percentage per minute.
The optimal forecast is an exponentially weighted moving average whose gain depends on the rate:
low-volume cells are mostly noise and are smoothed heavily, while high-volume cells track their
most recent minute.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    when,
)

from gridglow.distributed.workspace import materialize
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import MINUTE, timestamp_literal, shift_time
from gridglow.operators.activity import count_by_minute

LAG_COLUMNS = [f"lag_{minutes}" for minutes in range(1, 11)]
DRIFT_CANDIDATES = (0.01, 0.02, 0.04, 0.06, 0.08, 0.12, 0.16, 0.25, 0.5, 1.0, 100.0)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Forecasts for the minutes after the training period, with their total absolute error."""

    forecasts: DataFrame
    drift: float
    error: float
    last_minute_error: float


def build_lag_features(counts: DataFrame) -> DataFrame:
    """Return the ``actual`` count and ``LAG_COLUMNS`` per cell and minute, zero-filling gaps.

    All-zero rows are omitted because their forecast error is always zero.
    """
    lag = col("lag")
    return (
        counts.withColumn("lag", explode(sequence(lit(0), lit(len(LAG_COLUMNS)))))
        .groupBy(
            "cell_id", shift_time("minute_start", lag * MINUTE).alias("minute_start")
        )
        .agg(
            *[
                F.sum(when(lag == minutes, col("activity")).otherwise(0)).alias(name)
                for minutes, name in enumerate(["actual", *LAG_COLUMNS])
            ]
        )
    )


def with_forecast(features: DataFrame, drift: Column | float) -> DataFrame:
    """Add a ``predicted`` column.

    ``drift`` is the standard deviation of the rate's relative change per minute.
    """
    signal_to_noise = drift**2 * sum(map(col, LAG_COLUMNS)) / len(LAG_COLUMNS)
    gain = (sqrt(signal_to_noise * (signal_to_noise + 4)) - signal_to_noise) / 2
    weights = [F.pow("retention", age) for age in range(len(LAG_COLUMNS))]
    rate = sum(weight * col(name) for weight, name in zip(weights, LAG_COLUMNS)) / sum(
        weights
    )
    # Approximate the Poisson median, since the median minimizes absolute error.
    median = floor(rate + 1 / 3).cast("double")
    weighted = features.withColumn("retention", 1 - gain)
    return weighted.withColumn("predicted", median).drop("retention")


def fit_drift(features: DataFrame) -> float:
    """Return the drift with the lowest median error ratio against the last-minute baseline.

    Taking the median over minutes keeps an outage and its backlog from dominating the fit.
    """
    candidates = features.withColumn("drift", explode(lit(list(DRIFT_CANDIDATES))))
    forecasts = with_forecast(candidates, col("drift"))
    error, last_minute_error = _absolute_error_sums()
    best = (
        forecasts.groupBy("drift", "minute_start")
        .agg(((error + 1) / (last_minute_error + 1)).alias("ratio"))
        .groupBy("drift")
        .agg(percentile_approx("ratio", 0.5).alias("ratio"))
        .orderBy("ratio", desc("drift"))
        .first()
    )
    return best.drift if best else DRIFT_CANDIDATES[-1]


def run_backtest(
    posts: DataFrame, train_until: datetime, grid: Grid = WORLD_GRID
) -> BacktestResult:
    """Fit on the minutes before ``train_until``, then forecast each later minute from its lags.

    Every cell seen in training gets a forecast for every later minute in which any post arrived.
    """
    counts = materialize(count_by_minute(posts))
    features = materialize(build_lag_features(counts))
    is_training = col("minute_start") < timestamp_literal(train_until)
    drift = fit_drift(features.where(is_training))

    test_keys = (
        counts.where(~is_training)
        .select("minute_start")
        .distinct()
        .withColumn("cell_id", explode(grid.all_cells()))
        .join(counts.where(is_training).select("cell_id").distinct(), "cell_id")
    )
    test_features = test_keys.join(
        features, ["cell_id", "minute_start"], "left"
    ).fillna(0)
    forecasts = materialize(with_forecast(test_features, drift))
    error, last_minute_error = (
        float(total or 0) for total in forecasts.agg(*_absolute_error_sums()).first()
    )
    log.info(
        "forecast error %g; repeating the last minute gives %g",
        error,
        last_minute_error,
    )
    columns = ("cell_id", "minute_start", "actual", "predicted")
    return BacktestResult(forecasts.select(*columns), drift, error, last_minute_error)


def _absolute_error_sums() -> list[Column]:
    return [
        F.sum(F.abs(col("actual") - col(name)))
        for name in ("predicted", LAG_COLUMNS[0])
    ]
