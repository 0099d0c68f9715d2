"""Partitioning and serialization helpers for compute-heavy tasks with small inputs."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def repartition_and_group(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` across all shuffle partitions, so AQE does not coalesce the small ones."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
