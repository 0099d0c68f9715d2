"""Broadcast and salted joins for large tables with skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gridglow.distributed.workspace import materialize

BROADCAST_SETTING = "spark.gridglow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
HOT_KEY_SETTING = "spark.gridglow.maxRowsPerKey"
DEFAULT_ROWS_PER_KEY = 1_000_000
STREAM_SALT_BUCKETS = 32
SALT_COL = "_salt"


class LookupTable:
    """A materialized table that is broadcast only if its measured size is within the threshold.

    Spark's own size estimate is unreliable for a table built with ``explode`` or a filter.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = materialize(table)
        self.on = list(on)
        row_bytes = sum(
            _estimate_size_bytes(col(field.name), field.dataType)
            for field in table.schema
        )
        self.bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0

    @property
    def is_empty(self) -> bool:
        return self.bytes == 0

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join a batch or streaming ``df`` (left side) to this table (right side).

        Above the broadcast threshold this falls back to a sort-merge join. AQE splits hot keys in
        batch queries, but does not run for stateful streams, so streaming joins are salted.
        """
        if self.bytes <= _get_int_conf(df, BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES):
            return df.join(broadcast(self.table), self.on, how)
        if not df.isStreaming:
            return df.join(self.table.hint("merge"), self.on, how)
        num_salts = lit(STREAM_SALT_BUCKETS)
        replicated_df = _explode_salts(self.table, num_salts).hint("merge")
        return (
            _add_salt(df, num_salts)
            .join(replicated_df, [*self.on, SALT_COL], how)
            .drop(SALT_COL)
        )


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    on: Sequence[str],
    row_count: str,
    how: str = "inner",
) -> DataFrame:
    """Join distinct rows to their aggregate, which has one row per key and a ``row_count`` column.

    Keys with too many rows for one task are salted into as many buckets as needed. ``summary_df``
    is read twice, so it should be cheap to compute.
    """
    return join_salted(
        df, summary_df, find_hot_keys(summary_df, on, col(row_count)), how
    )


def join_skewed(
    small_df: DataFrame, skewed_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join ``small_df``, which has few rows per key, to the distinct rows of ``skewed_df``.

    Keys that would produce too many output rows for one task are salted. Both sides are read twice.
    """
    key_counts = (
        small_df.groupBy(*on)
        .count()
        .toDF(*on, "few")
        .join(skewed_df.groupBy(*on).count(), list(on))
    )
    return join_salted(
        skewed_df, small_df, find_hot_keys(key_counts, on, col("few") * col("count"))
    )


def find_hot_keys(
    keys_df: DataFrame, on: Sequence[str], row_count: Column
) -> LookupTable:
    """Filter distinct keys to those too large for one task, with the bucket count in ``salts``."""
    num_salts = ceil(
        row_count / _get_int_conf(keys_df, HOT_KEY_SETTING, DEFAULT_ROWS_PER_KEY)
    )
    return LookupTable(
        keys_df.where(num_salts > 1).select(*on, num_salts.alias("salts")), on
    )


def join_salted(
    skewed_df: DataFrame, small_df: DataFrame, hot_keys: LookupTable, how: str = "inner"
) -> DataFrame:
    """Join on the :func:`find_hot_keys` columns, salting ``skewed_df`` and replicating ``small_df``."""
    if hot_keys.is_empty:
        return skewed_df.join(small_df, hot_keys.on, how)
    num_salts = coalesce("salts", lit(1))
    salted_df = _add_salt(hot_keys.join(skewed_df, "left"), num_salts).drop("salts")
    replicated_df = _explode_salts(hot_keys.join(small_df, "left"), num_salts).drop(
        "salts"
    )
    return salted_df.join(replicated_df, [*hot_keys.on, SALT_COL], how).drop(SALT_COL)


def _get_int_conf(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size as an 8-byte word plus any variable-length content."""
    word_size = lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        array_size = aggregate(
            value, word_size, lambda acc, x: acc + _estimate_size_bytes(x, element_type)
        )
        return coalesce(array_size, word_size)
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(word_size + octet_length(value), word_size)
    return word_size


def _add_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    # Use a hash rather than a random number so that salts are deterministic across task retries.
    return df.withColumn(SALT_COL, pmod(xxhash64(*df.columns), num_salts))


def _explode_salts(df: DataFrame, num_salts: Column) -> DataFrame:
    return df.withColumn(
        SALT_COL, explode(sequence(lit(0).cast("long"), num_salts - 1))
    )
