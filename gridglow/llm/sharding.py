"""Stratified training shards that preserve the corpus's source mix throughout each shard.

Rows are shuffled within their source by a seeded hash, and the row of rank ``r`` among ``n`` gets
the fraction ``(r + 0.5) / n``. Sorting all rows by that fraction interleaves the sources
proportionally, and the sorted rows are split into shards of equal row count.

Neither ordering needs a single task per source or a global sort. Hashes and fractions are both
uniformly distributed, so equal-width bins are balanced. Rows are ranked within each bin, then
offset by the cumulative size of the preceding bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    isnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gridglow.distributed.tasks import get_shuffle_partitions
from gridglow.distributed.workspace import materialize

BINS_PER_PARTITION = 8


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, stratify_by: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based position in the shard.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed, not on
    partitioning or input order. All columns are preserved, except that ``shard`` and ``slot`` are
    overwritten. The data is shuffled twice, so pass only the columns you need.

    Null, empty and long texts each count as one row. A null source is its own stratum. Rows that
    share a ``doc_id`` get consecutive ranks within their source, and rows with a null ``doc_id``
    are shuffled by a hash of their content. Empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    content_hash = xxhash64(col("row").cast("string"))
    shuffle_key = xxhash64(
        lit(seed), "row.doc_id", when(isnull("row.doc_id"), content_hash)
    )
    keyed_df = df.select(struct("*").alias("row"), struct(stratify_by).alias("stratum"))
    uniform_key = shiftrightunsigned("draw", 11) / 2.0**53
    ranked_df = _with_rank(
        keyed_df.withColumn("draw", shuffle_key),
        ["stratum"],
        uniform_key,
        ["draw", content_hash],
    )
    fractions_df = ranked_df.select(
        "row", "stratum", expr("(rank + 0.5D) / total AS fraction")
    )
    return (
        _with_rank(fractions_df, [], col("fraction"), ["fraction", "stratum"])
        .withColumn("shard", expr(f"int(rank * {shards} div total)"))
        .selectExpr(
            "row.*",
            "shard",
            f"rank - (shard * total + {shards - 1}) div {shards} AS slot",
        )
    )


def write_shards(
    df: DataFrame, path: str, shards: int, seed: int = 0, rows_per_file: int = 50_000
) -> None:
    """Write rows to a new Parquet directory ``path``, partitioned as ``shard=<n>/part=<m>``.

    Each partition is one file sorted by slot. Existing ``shard``, ``slot`` or ``part`` columns are
    overwritten.
    """
    (
        assign_shards(df, shards, seed)
        .withColumn("part", expr(f"slot div {rows_per_file}"))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.parquet(path, partitionBy=["shard", "part"])
    )


def _with_rank(
    df: DataFrame,
    partition_by: Sequence[str],
    uniform_key: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add each row's zero-based ``rank`` in its ``partition_by`` group, and the group's ``total``.

    ``uniform_key`` must be uniform over [0, 1) and non-decreasing in ``order_by`` order.
    """
    num_bins = BINS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    binned_df = df.withColumn("bin", floor(uniform_key * num_bins))
    bin_keys = [*partition_by, "bin"]
    # These windows process one row per bin, regardless of the data size.
    group_window = Window.partitionBy(*partition_by)
    bin_size = count("*")
    offsets_df = binned_df.groupBy(*bin_keys).agg(
        (F.sum(bin_size).over(group_window.orderBy("bin")) - bin_size).alias("before"),
        F.sum(bin_size).over(group_window).alias("total"),
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy(*bin_keys).orderBy(*order_by))
        - 1
    )
    return (
        binned_df.join(materialize(offsets_df), bin_keys)
        .withColumn("rank", rank)
        .drop("bin", "before")
    )
