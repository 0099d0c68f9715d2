"""Compute counts and SHA-256 digests for texts split into parts because they exceed one row."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def digest_parts(parts: DataFrame, key: str, order_by: str) -> DataFrame:
    """Aggregate by ``key``, summing numbers and hashing strings concatenated in ``order_by`` order.

    A null in any part makes that column null. SHA-256 is sequential, so all parts of a key are
    streamed through a single task, which holds only one batch in memory at a time.
    """
    sorted_df = (
        parts.repartition(key).sortWithinPartitions(key, order_by).drop(order_by)
    )
    return sorted_df.mapInArrow(
        partial(_aggregate_by_key, key, to_arrow_schema(sorted_df.schema)),
        sorted_df.schema,
    )


def _aggregate_by_key(
    key: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for key_value, parts in groupby(rows, lambda row: row.pop(key)):
        yield pa.RecordBatch.from_pylist(
            [{key: key_value, **_combine_parts(parts)}], schema
        )


def _combine_parts(parts: Iterable[dict]) -> dict:
    sums = Counter()
    hashers = defaultdict(hashlib.sha256)
    nulls = {}
    for part in parts:
        for name, value in part.items():
            if value is None:
                nulls[name] = None
            elif isinstance(value, str):
                hashers[name].update(value.encode())
            else:
                sums[name] += value
    return {
        **sums,
        **{name: hasher.hexdigest() for name, hasher in hashers.items()},
        **nulls,
    }
