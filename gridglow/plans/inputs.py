"""Input readers and streaming helpers shared by the queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridglow.distributed.workspace import new_scratch_path
from gridglow.functions.grid import WORLD_GRID, Grid
from gridglow.operators.posts import drop_unlocated, deduplicate_posts, filter_to_grid
from gridglow.sources import schemas
from gridglow.sources.tables import read_table, get_table_source
from gridglow.streaming.runtime import Target

REPLAY_SETTING = "spark.gridglow.replayBatchBytes"
DEFAULT_REPLAY_BYTES = 256 * 2**30


def read_located_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries with valid coordinates."""
    return drop_unlocated(read_table(spark, data_dir, "posts"))


def read_gridded_posts(
    spark: SparkSession, data_dir: str, grid: Grid = WORLD_GRID
) -> DataFrame:
    """Read all deliveries with valid coordinates and assign each to a grid cell."""
    return filter_to_grid(read_table(spark, data_dir, "posts"), grid)


def read_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by first delivery, then keep those with valid coordinates and assign cells."""
    return filter_to_grid(deduplicate_posts(read_table(spark, data_dir, "posts")))


def read_text_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the located deliveries, partitioned across all cores for text processing, and the stop words."""
    posts = read_table(spark, data_dir, "posts", spread=True)
    return filter_to_grid(posts), read_table(spark, data_dir, "stop_words")


def create_temp_target(spark: SparkSession) -> Target:
    """Create a temporary target for a streaming job that processes the available data and stops."""
    base_dir = new_scratch_path(spark, "stream")
    return Target(f"{base_dir}/table", f"{base_dir}/checkpoint")


def replay_posts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Target]:
    """Return the posts as an unordered stream of size-limited micro-batches, and a new target."""
    options = {
        "maxBytesPerTrigger": spark.conf.get(REPLAY_SETTING, str(DEFAULT_REPLAY_BYTES))
    }
    source = replace(get_table_source(data_dir, "posts"), options=options)
    return source.stream(spark, schemas.POSTS), create_temp_target(spark)
