"""Queries over the write log of a current-activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridglow.distributed.workspace import new_scratch_path
from gridglow.jobs.regions import compact_history, export_active_regions, repair_centers
from gridglow.jobs.retention import WriteLog
from gridglow.operators import regions
from gridglow.plans.inputs import create_temp_target
from gridglow.sources.tables import read_table, stream_table
from gridglow.streaming.current import keep_latest_writes


def latest_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest write for each cell."""
    return regions.get_latest_per_cell(_read_writes(spark, data_dir)).drop("write_id")


def active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells whose current activity is positive."""
    return regions.active_cells(latest_per_cell(spark, data_dir))


def region_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log as a stream of upserts and return the resulting keyed table."""
    writes_df = stream_table(spark, data_dir, "region_writes")
    return keep_latest_writes(writes_df, create_temp_target(spark)).wait()


def active_regions_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active cells as JSON and read the export back."""
    return export_active_regions(
        _read_writes(spark, data_dir), new_scratch_path(spark, "export")
    )


def cell_center_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each write with its correct cell center and the status of its stored coordinates."""
    repaired_df = repair_centers(
        _read_writes(spark, data_dir), new_scratch_path(spark, "repair")
    )
    return repaired_df.select(
        "write_id", "bbid", "activity", "center_lat", "center_lon", "status"
    )


def region_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the active cells at the end of each minute."""
    return regions.build_periodic_snapshots(_read_writes(spark, data_dir))


def region_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the write log into validity intervals of unchanged activity per cell."""
    return compact_history(
        _read_writes(spark, data_dir), new_scratch_path(spark, "compaction")
    )


def region_log_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the write log after expiring writes not needed to query its last ten minutes."""
    write_log = WriteLog(spark, new_scratch_path(spark, "write-log"))
    write_log.append(read_table(spark, data_dir, "region_writes"))
    write_log.expire()
    return write_log.read().withColumn("bbid", col("bbid").cast("long"))


def _read_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    writes_df = read_table(spark, data_dir, "region_writes")
    return writes_df.withColumn("bbid", col("bbid").cast("long"))
