"""Alerts for cells whose share of global activity spikes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from gridglow.distributed.workspace import materialize
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.functions.ticks import DEFAULT_CADENCE, Cadence
from gridglow.operators.bursts import burst_onsets, lookback
from gridglow.operators.posts import filter_to_grid
from gridglow.sources.stores import BatchLog
from gridglow.sources.timed_log import in_time_ranges
from gridglow.streaming.recording import PaneLog
from gridglow.streaming.runtime import Job, Target
from gridglow.streaming.windows import WindowedAggregation

ALERTS_SCHEMA = "cell_id BIGINT, as_of TIMESTAMP, activity BIGINT, baseline BIGINT"


def record_burst_alerts(
    posts: DataFrame,
    target: Target,
    grid: Grid = WORLD_GRID,
    cadence: Cadence = DEFAULT_CADENCE,
) -> Job:
    """Append one alert per burst onset to the ``alerts`` table.

    A tick is evaluated only after a later post arrives, so ticks in an idle period are deferred
    until the feed resumes. Reads also include provisional alerts for the latest tick.

    Late posts may add alerts, but alerts are never retracted. If a post would change a stored
    alert, the job fails before writing anything further and keeps failing until it is reset.
    """
    run = target.open(posts.sparkSession, grid, cadence)
    onset_agg = WindowedAggregation(
        cadence.refresh, partial(burst_onsets, cadence=cadence), lookback(cadence)
    )
    pane_log = PaneLog(run, filter_to_grid(posts, grid), onset_agg)
    alert_log = BatchLog(run.spark, run.path("alerts"), ALERTS_SCHEMA)
    last_batch_id = max(alert_log.batch_ids(), default=-1)

    def write_alerts(batch_id: int, is_final: bool) -> None:
        nonlocal last_batch_id
        if batch_id <= last_batch_id:
            return
        tick_ranges = pane_log.due_ticks(last_batch_id, batch_id)
        alerts = pane_log.results(tick_ranges, batch_id)
        if any(
            start < pane_log.open_ticks(last_batch_id)[0] for start, _ in tick_ranges
        ):
            alerts = _exclude_stored_alerts(
                materialize(alerts),
                alert_log.read().where(in_time_ranges("as_of", tick_ranges)),
            )
        alert_log.append(alerts, batch_id)
        last_batch_id = batch_id

    def read() -> DataFrame:
        return alert_log.read().union(
            pane_log.results(
                [(pane_log.open_ticks(last_batch_id)[0],) * 2], last_batch_id
            )
        )

    return pane_log.start(write_alerts, read)


def _exclude_stored_alerts(
    detected_alerts: DataFrame, stored_alerts: DataFrame
) -> DataFrame:
    if stale_alert := stored_alerts.subtract(detected_alerts).first():
        raise RuntimeError(
            f"late posts contradict the stored alert {stale_alert}; reset the job"
        )
    return detected_alerts.subtract(stored_alerts)
