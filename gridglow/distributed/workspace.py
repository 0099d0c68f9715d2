"""Scratch storage, checkpointing and caching helpers that tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory used for intermediate data.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="gridglow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory, truncating its lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_partitioned(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but grouping the result by its partition keys needs no shuffle.

    A checkpoint loses an adaptive plan's output partitioning, so the query is planned with AQE off.
    """
    # The config is session-wide, so disable AQE only during planning, not during execution.
    conf = rows.sparkSession.conf
    if conf.get(AQE_ENABLED_KEY).lower() == "true":
        conf.set(AQE_ENABLED_KEY, "false")
        try:
            rows._jdf.queryExecution().executedPlan()
        finally:
            conf.set(AQE_ENABLED_KEY, "true")
    return materialize(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
