"""Wrap Python functions as Arrow UDF column expressions with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from gridglow.llm.arrays import byte_lengths, slice_by_size

CHUNK_BYTES = 2 * 2**20


def map_chunks(
    func: Callable[[pa.Array], pa.Array], column: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to a column in chunks of a few megabytes, regardless of Spark's batch size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[chunk_slice])
            for batch in batches
            for chunk_slice in _chunk_slices(batch)
        )

    # Mark as nondeterministic so Spark does not re-evaluate the UDF for each filter or field access.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def map_values(func: Callable, column: Column | str, return_type: str) -> Column:
    """Apply ``func`` to each value of a column, including nulls."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return map_chunks(
        lambda chunk: pa.array(map(func, chunk.to_pylist()), arrow_type),
        column,
        return_type,
    )


def _chunk_slices(batch: pa.Array) -> Iterator[slice]:
    if pa.types.is_string(batch.type):
        sizes = byte_lengths(batch)
    else:
        sizes = np.full(len(batch), batch.nbytes // max(len(batch), 1))
    return slice_by_size(sizes, CHUNK_BYTES)
