"""Write web pages to WARC archives and read archives of any size in parallel.

Each record is a separate gzip member. The reader splits files into byte ranges. Each task scans its
split for the gzip magic bytes, validates candidates by decoding them, and reads the records that
start within the split (:mod:`gridglow.llm.warc_members`). Executors open files through PyArrow, so
the folder must be on a shared file system it supports: local or mounted, HDFS, S3, GCS or Azure.
"""

from __future__ import annotations

import base64
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    sha1,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridglow.distributed.lookups import LookupTable, join_summary
from gridglow.distributed.tasks import get_shuffle_partitions
from gridglow.distributed.workspace import materialize
from gridglow.llm.arrays import byte_lengths, slice_by_size
from gridglow.llm.columns import CHUNK_BYTES
from gridglow.llm.warc_members import (
    BLANK_LINE,
    GzipMember,
    ArchiveSplit,
    compress_record,
)
from gridglow.sources.folders import Folder

RECORD_SCHEMA = """
    path STRING, offset BIGINT, length BIGINT, record_id STRING, record_type STRING,
    refers_to STRING, url STRING, date STRING, page_id STRING, payload BINARY
"""
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response, and its duplicates as revisit records that refer to it. ``captured_at``
    is the record date, in UTC. Returns each file's ``path`` and number of ``records``; empty input
    produces no files.

    Null html is written as an empty payload, and html is never truncated. A null url is written as
    ``about:blank``, and invalid url characters are percent-encoded. A null id sorts lowest, and
    duplicate rows produce duplicate records. Other columns are ignored.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists; archives are written to a new folder")
    target.create()
    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    ).withColumn("id", F.md5(to_json(struct("page_id", "url", "digest"))))
    originals = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "id"))["id"].alias("original"),
            F.count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )
    records = LookupTable(originals, ["digest"]).join(records, "left")
    write_partition = partial(
        _write_file, target.uri(), f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    )
    return materialize(
        records.mapInArrow(write_partition, "path STRING, records BIGINT")
    )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 * 2**20,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at ``path``.

    The result does not depend on ``split_bytes``. ``payload`` is the record content without its
    HTTP headers; ``offset`` and ``length`` locate the record in its file. ``page_id`` is null
    unless the record has an integer ``Page-ID``. Corrupt data fails the read unless
    ``skip_damaged`` is set.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits = (
        files.where(col("length") > 0)
        .select(
            col("_metadata.file_path").alias("path"), explode(starts).alias("start")
        )
        .repartition(get_shuffle_partitions(spark))
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    read = partial(_read_splits, to_arrow_schema(schema), split_bytes, skip_damaged)
    return splits.mapInArrow(read, schema).withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct containing ``columns`` from each record's original response.

    A response is its own original. The struct is null if the response is missing from ``records``.
    The input is scanned twice.
    """
    keyed = records.drop("original").withColumn(
        "_group", coalesce("refers_to", "record_id")
    )
    original = F.max(when(col("record_type") == "response", struct(*columns)))
    groups = keyed.groupBy("_group").agg(
        original.alias("original"), F.count("*").alias("_size")
    )
    joined = join_summary(
        keyed, materialize(groups), ["_group"], row_count="_size", how="left"
    )
    return joined.drop("_group", "_size")


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in slice_by_size(byte_lengths(batch["payload"]), CHUNK_BYTES)
        for page in batch[chunk].to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    task, (fs, root) = TaskContext.get(), FileSystem.from_uri(folder)
    filename = f"pages-{task.partitionId():05}.warc.gz"
    # Write to a temp file so readers never see a failed attempt; retries replace the same output.
    temp_path = f"{root}/_attempt-{task.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        for count, page in enumerate(chain([first_page], pages), 1):
            file.write(_build_page_record(page, date))
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [count]})


def _build_page_record(page: dict, date: str) -> bytes:
    is_revisit = page["original"] not in (None, page["id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _md5_to_urn(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": _md5_to_urn(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + BLANK_LINE
    )
    return compress_record(
        fields, http_header if is_revisit else http_header + page["payload"]
    )


def _md5_to_urn(md5: str) -> str:
    return f"<{uuid.UUID(md5, version=3).urn}>"


def _read_splits(
    schema: pa.Schema,
    split_bytes: int,
    skip_damaged: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for member in _read_members(
            split["path"], split["start"], split_bytes, skip_damaged
        ):
            rows.append(_member_to_row(split["path"], member))
            buffered_bytes += len(member.block) + member.end - member.start
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _read_members(
    uri: str, start: int, size: int, skip_damaged: bool
) -> Iterator[GzipMember]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as file:
        try:
            yield from ArchiveSplit(file, start, start + size).members(skip_damaged)
        except ValueError as error:
            raise ValueError(f"{uri}: {error}") from error


def _member_to_row(path: str, member: GzipMember) -> dict:
    get_field = member.fields.get
    is_http = get_field("content-type", "").startswith("application/http")
    return {
        "path": path,
        "offset": member.start,
        "length": member.end - member.start,
        "record_id": get_field("warc-record-id"),
        "record_type": get_field("warc-type"),
        "refers_to": get_field("warc-refers-to"),
        "url": get_field("warc-target-uri"),
        "date": get_field("warc-date"),
        "page_id": get_field("page-id"),
        "payload": member.block.partition(BLANK_LINE)[2] if is_http else member.block,
    }
