"""Batch and streaming readers for input tables, and a writer for batch job output."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from gridglow.sources import schemas
from gridglow.sources.folders import Folder


@dataclass(frozen=True)
class Source:
    """A file or directory in any Spark-supported file format, with its reader options.

    A single file is often one block, so only one task can read it. Set ``spread`` to repartition
    it across all cores, which helps when per-row work is expensive, such as text processing.
    ``spread`` has no effect on directories.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    spread: bool = False

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the source's current contents as a batch DataFrame."""
        return self._dealt(
            spark.read.load(self.path, self.format, schema, **self.options)
        )

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream the source's existing files and any files added later."""
        path = self.path
        if Folder(spark, path).is_file():
            # File streams require a directory or a glob, so express the single file as a glob.
            parent, name = os.path.split(path)
            path = os.path.join(parent, f"{{{name}}}")
        return self._dealt(
            spark.readStream.load(path, self.format, schema, **self.options)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        if self.spread and Folder(spark, self.path).is_file():
            return df.repartition(spark.sparkContext.defaultParallelism)
        return df


def get_table_source(data_dir: str, name: str, spread: bool = False) -> Source:
    """Return the source for the input table stored at ``<data_dir>/<name>.parquet``."""
    return Source(f"{data_dir}/{name}.parquet", spread=spread)


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return get_table_source(data_dir, name, spread).read(
        spark, schemas.TABLE_SCHEMAS[name]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    return get_table_source(data_dir, name, spread).stream(
        spark, schemas.TABLE_SCHEMAS[name]
    )


def write_dataset(
    df: DataFrame,
    output_dir: str,
    name: str,
    *,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write ``df`` to ``<output_dir>/<name>`` and read the dataset back.

    Overwrites the whole dataset or, with ``keep_other_partitions``, only the partitions present
    in ``df`` (dynamic partition overwrite). Nothing else in ``output_dir`` is modified.
    """
    path = f"{output_dir}/{name}"
    df.write.save(
        path,
        format,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        partitionOverwriteMode="dynamic" if keep_other_partitions else "static",
        ignoreNullFields=False,
    )
    return df.sparkSession.read.load(path, format, df.schema).select(*df.columns)
