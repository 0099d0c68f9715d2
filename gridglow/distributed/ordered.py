"""Skew-resistant running totals, lag and lead over a global sort order.

A window partitioned by cell or author sends all rows of a hot key to one task. Instead, this module
range-partitions the rows into chunks of roughly equal size, regardless of key boundaries. Each
chunk is scanned independently, and a one-row summary per chunk carries results across boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from gridglow.distributed.tasks import get_shuffle_partitions
from gridglow.distributed.workspace import materialize

CHUNK_COL = "_chunk"
CARRY_COL = "_carry"
ORIGIN_COL = "_origin"


@dataclass(frozen=True)
class OrderedRows:
    """A globally ordered DataFrame. Create it with :meth:`sort`; read the result from ``rows``."""

    chunked: DataFrame
    order: tuple[str, ...]

    @classmethod
    def sort(cls, df: DataFrame, *sort_cols: str) -> OrderedRows:
        """Order rows by ``sort_cols``. Rows that tie on all of them must be interchangeable."""
        # Break ties on the input partition id so that a long run of duplicates can still be split.
        partitioned_df = df.withColumn(
            ORIGIN_COL, spark_partition_id()
        ).repartitionByRange(*sort_cols, ORIGIN_COL)
        # Each job resamples the range bounds, so materialize to give all readers the same chunks.
        chunked_df = materialize(
            partitioned_df.withColumn(CHUNK_COL, spark_partition_id()).drop(ORIGIN_COL)
        )
        return cls(
            chunked_df.repartitionById(
                get_shuffle_partitions(df.sparkSession), CHUNK_COL
            ),
            sort_cols,
        )

    @property
    def rows(self) -> DataFrame:
        return self.chunked.drop(CHUNK_COL)

    def count(self) -> int:
        return self.chunked.count()

    def where(self, condition: Column) -> OrderedRows:
        return replace(self, chunked=self.chunked.where(condition))

    def with_running_total(self, name: str, value: Column) -> OrderedRows:
        """Add the cumulative sum of ``value``, including the current row."""
        preceding_chunks = Window.orderBy(CHUNK_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry = F.sum(F.sum(value)).over(preceding_chunks)
        running_window = self._in_chunk().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._add(
            name, F.sum(value).over(running_window) + coalesce(CARRY_COL, lit(0)), carry
        )

    def with_previous(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct of ``columns`` from the previous row, or null for the first row overall."""
        value = struct(*columns)
        last_in_chunk = max_by(value, struct(*self.order))
        carry = lag(last_in_chunk).over(Window.orderBy(CHUNK_COL))
        return self._add(
            name, coalesce(lag(value).over(self._in_chunk()), CARRY_COL), carry
        )

    def with_next(self, name: str, *columns: str) -> OrderedRows:
        """Add a struct of ``columns`` from the next row, or null for the last row overall."""
        value = struct(*columns)
        first_in_chunk = min_by(value, struct(*self.order))
        carry = lead(first_in_chunk).over(Window.orderBy(CHUNK_COL))
        return self._add(
            name, coalesce(lead(value).over(self._in_chunk()), CARRY_COL), carry
        )

    def _in_chunk(self) -> WindowSpec:
        return Window.partitionBy(CHUNK_COL).orderBy(*self.order)

    def _add(self, name: str, result: Column, carry: Column) -> OrderedRows:
        # Safe to broadcast: one row per shuffle partition, regardless of data size.
        summary_df = broadcast(
            self.chunked.groupBy(CHUNK_COL).agg(carry.alias(CARRY_COL))
        )
        joined_df = self.chunked.join(summary_df, CHUNK_COL)
        return replace(self, chunked=joined_df.withColumn(name, result).drop(CARRY_COL))
