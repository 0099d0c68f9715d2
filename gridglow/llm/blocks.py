"""Hash-partition a corpus into blocks of a few megabytes for multi-pass operators.

One Spark row per n-gram or suffix would be many times larger than the source text. These operators
keep such data in arrays instead and shuffle *messages*: compressed Arrow tables (``parcel``) keyed
by a destination ``address``. Documents are assigned to blocks by hash and each block is sorted on
read, so its contents are deterministic across passes and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from gridglow.distributed.tasks import get_shuffle_partitions
from gridglow.llm.arrays import byte_lengths, find_runs, slice_by_size

BLOCK_SETTING = "spark.gridglow.textBlockBytes"
DEFAULT_BLOCK_BYTES = 4 * 2**20
MESSAGE_SCHEMA = "address BIGINT, parcel BINARY"
ROW_OVERHEAD_BYTES = 64
BLOCKS_PER_TASK = 128


@dataclass(frozen=True)
class TextBlocks:
    """A corpus partitioned into ``count`` blocks. All passes in a query reuse the same shuffle."""

    parcels: DataFrame
    count: int
    unpack: Callable[[pa.Table], pa.Table]

    @classmethod
    def deal(cls, docs: DataFrame, distinct: bool = False) -> TextBlocks:
        """Partition rows with ``doc_id`` and ``text`` into blocks, treating null text as empty.

        With ``distinct``, identical texts are deduplicated into one row with the minimum ``doc_id``
        and a ``copies`` count. Deduplication runs both before and after the shuffle.
        """
        docs = docs.withColumn("text", coalesce("text", lit("")))
        block_bytes = int(
            docs.sparkSession.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_BYTES))
        )
        total_bytes = (
            docs.agg(F.sum(octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0] or 1
        )
        num_blocks = math.ceil(total_bytes / block_bytes)
        doc_hash = xxhash64("text") if distinct else xxhash64("doc_id", "text")

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_size(
                    byte_lengths(batch["text"]), 4 * block_bytes
                ):
                    rows = pa.table(batch[chunk])
                    rows = _merge_duplicates(rows) if distinct else rows
                    yield from pack_messages(
                        rows, rows["block"].to_numpy()
                    ).to_batches()

        keyed_docs = docs.withColumns(
            {
                "doc_id": col("doc_id").cast("long"),
                "block": pmod(doc_hash, lit(num_blocks)),
                "copies": lit(1).cast("long"),
            }
        )
        return cls(
            keyed_docs.mapInArrow(pack_batches, MESSAGE_SCHEMA),
            num_blocks,
            partial(_unpack_messages, distinct=distinct),
        )

    def derive(self, func: Callable[[pa.Table], pa.Table]) -> TextBlocks:
        """Transform each block with ``func`` into a new block, preserving its output row order.

        ``func`` runs once per block, however many passes read the result. Empty blocks are dropped.
        """

        def transform_and_pack(block: pa.Table) -> pa.Table:
            rows = func(block)
            block_ids = np.full(rows.num_rows, block["block"][0].as_py())
            return pack_messages(
                rows.append_column("block", pa.array(block_ids)), block_ids
            )

        return TextBlocks(
            self.map(transform_and_pack, MESSAGE_SCHEMA), self.count, gather
        )

    def spread(self, df: DataFrame, key: str = "address") -> GroupedData:
        """Repartition and group by a key whose cardinality is close to the number of blocks.

        The partition count scales with the corpus to bound each task's sort and retry cost.
        """
        num_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(self.count / BLOCKS_PER_TASK),
        )
        return df.repartition(num_partitions, key).groupBy(key)

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block. The block ID is available in the ``block`` column."""
        unpack = self.unpack

        def process_block(parcels: pa.Table) -> pa.Table:
            return func(unpack(parcels))

        return self.spread(self.parcels).applyInArrow(process_block, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup blocks with ``messages`` on ``address`` and apply ``func`` to each pair."""
        unpack = self.unpack

        def process_block(parcels: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(unpack(parcels), block_messages)

        return (
            self.spread(self.parcels)
            .cogroup(self.spread(messages))
            .applyInArrow(process_block, schema)
        )


def pack_messages(rows: pa.Table, addresses: np.ndarray) -> pa.Table:
    """Serialize rows into one compressed Arrow IPC message per address."""
    order = np.argsort(addresses, kind="stable")
    starts, sizes = find_runs(addresses[order])
    rows = rows.combine_chunks()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    payloads = []
    for start, size in zip(starts, sizes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows.take(order[start : start + size]))
        payloads.append(sink.getvalue().to_pybytes())
    unique_addresses = addresses[order[starts]].astype(np.int64)
    return pa.table(
        {"address": unique_addresses, "parcel": pa.array(payloads, pa.binary())}
    )


def gather(parcels: pa.Table) -> pa.Table:
    """Deserialize one or more messages and concatenate their rows."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(payload.as_buffer(), options=options)
        for payload in parcels["parcel"]
    )
    return pa.concat_tables(reader.read_all() for reader in readers).combine_chunks()


def _unpack_messages(parcels: pa.Table, distinct: bool) -> pa.Table:
    rows = _merge_duplicates(gather(parcels)) if distinct else gather(parcels)
    sort_keys = ["doc_id", *(name for name in rows.column_names if name != "doc_id")]
    return rows.sort_by([(name, "ascending") for name in sort_keys])


def _merge_duplicates(rows: pa.Table) -> pa.Table:
    grouped = rows.group_by(["block", "text"], use_threads=False)
    merged = grouped.aggregate([("doc_id", "min"), ("copies", "sum")])
    return merged.rename_columns({"doc_id_min": "doc_id", "copies_sum": "copies"})
