"""Heartbeat streams (clocks) that advance a job's time while its feed is idle.

A clock is any stream with a ``now`` column. It only controls how soon results are emitted and the
map fades; posts with timestamps behind the clock are still counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridglow.functions.ticks import shift_time


def wall_clock(spark: SparkSession, lag: int) -> DataFrame:
    """Return a clock that trails wall-clock time by ``lag`` seconds.

    Intended for live feeds where most posts reach the source within that delay.
    """
    rate_stream = spark.readStream.format("rate").option("numPartitions", 1).load()
    return rate_stream.select(shift_time("timestamp", -lag).alias("now"))


def with_heartbeats(df: DataFrame, clock: DataFrame | None) -> DataFrame:
    """Union ``df`` with heartbeat rows from ``clock``, in which only ``received_at`` is set."""
    if clock is None:
        return df
    heartbeats = clock.select(col("now").alias("received_at"))
    return df.unionByName(heartbeats, allowMissingColumns=True)
