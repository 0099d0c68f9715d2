"""Builders for test rows. Times are given in seconds after 2024-01-01 00:00 UTC."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridglow.sources import schemas

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_post(
    post_id: int, received_s: float, point: tuple | None = (1.0, 1.0), **overrides
) -> dict:
    """Build a post row. By default it is in cell 1260 and ``ts`` equals ``received_at``."""
    geo = point and {"latitude": point[0], "longitude": point[1]}
    timestamps = {"ts": at(received_s), "received_at": at(received_s)}
    return {"post_id": post_id, "geo": geo} | timestamps | overrides


def write(
    write_id: int, bbid: int, activity: int | None, written_s: float, point=(2.5, 2.5)
) -> dict:
    return {
        "write_id": write_id,
        "bbid": bbid,
        "latitude": point[0],
        "longitude": point[1],
        "activity": activity,
        "written_at": at(written_s),
    }


def make_feed_line(
    line_id: int, payload: str | None, received_s: float = 0, conn_id: int = 1
) -> dict:
    return {
        "line_id": line_id,
        "conn_id": conn_id,
        "received_at": at(received_s),
        "payload": payload,
    }


def as_arrow(rows: list[dict] | list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: list[dict], schema: str = schemas.POSTS
) -> DataFrame:
    return spark.createDataFrame(as_arrow(rows, schema))


def write_rows(
    directory: Path, rows: list[dict], schema: str = schemas.POSTS, files: int = 1
) -> None:
    """Append the rows to a directory as new Parquet files."""
    directory.mkdir(parents=True, exist_ok=True)
    for part in range(files):
        # Spark skips hidden files, so a running stream never reads a partially written file.
        hidden_path = directory / f".{uuid.uuid4().hex}.parquet"
        pq.write_table(as_arrow(rows[part::files], schema), hidden_path)
        hidden_path.rename(directory / hidden_path.name[1:])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as seconds after ``START``."""

    def normalize(value):
        return (value - START).total_seconds() if isinstance(value, datetime) else value

    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*[map(normalize, column.to_pylist()) for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
