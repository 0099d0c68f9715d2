from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridglow.distributed.lookups import HOT_KEY_SETTING
from gridglow.llm import queries
from gridglow.llm.tables import SCHEMAS
from gridglow.llm.warc import read_warc, write_warc
from gridglow.llm.warc_members import (
    GZIP_MAGIC,
    READ_AHEAD,
    ArchiveSplit,
    compress_record,
)
from tests.llm.corpus import collect_by_id, generate_text, with_clashing_columns
from tests.rows import make_df, write_rows

CAPTURE_TIME = datetime(2024, 1, 1)
BLOCKS = [generate_text(seed, 40 * seed).encode() for seed in range(12)]


def record(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def read_in_splits(
    archive: bytes, split_size: int, skip_damaged: bool = False
) -> list[bytes]:
    splits = (
        ArchiveSplit(pa.BufferReader(archive), offset, offset + split_size)
        for offset in range(0, len(archive), split_size)
    )
    return [member.block for split in splits for member in split.members(skip_damaged)]


@pytest.mark.parametrize("size", [7, len(record(b"")), 1000, 10**6])
def test_reads_each_record_once_for_any_split_size(size):
    assert read_in_splits(b"".join(map(record, BLOCKS)), size) == BLOCKS


@pytest.mark.parametrize("size", [97, 5000])
def test_nested_archive_in_payload_is_not_parsed_as_records(size):
    nested = GZIP_MAGIC + gzip.compress(b"no record") + b"".join(map(record, BLOCKS))
    uncompressed = gzip.compress(gzip.decompress(record(nested)), compresslevel=0)
    archive = record(b"first") + uncompressed + record(b"last")
    assert read_in_splits(archive, size) == [b"first", nested, b"last"]


@pytest.mark.parametrize("size", [300, 10**6])
def test_corrupt_records_raise_or_are_skipped_individually(size):
    members = [record(block) for block in BLOCKS]
    # Simulate corruption: remove bytes from the middle of one member and truncate the file.
    members[5] = members[5][:100] + members[5][200:]
    archive = b"".join(members)[:-10]
    with pytest.raises(ValueError, match="no valid WARC record"):
        read_in_splits(archive, size)
    assert read_in_splits(archive, size, skip_damaged=True) == BLOCKS[:5] + BLOCKS[6:-1]


def test_split_inside_large_record_has_bounded_read_ahead():
    large_block = random.Random(0).randbytes(32 * READ_AHEAD)
    split_size = 2 * READ_AHEAD
    archive = record(large_block) + record(b"last")
    assert read_in_splits(archive, split_size) == [large_block, b"last"]
    mock_file = Mock(wraps=pa.BufferReader(archive))
    assert list(ArchiveSplit(mock_file, split_size, 2 * split_size).members()) == []
    assert (
        sum(call.args[0] for call in mock_file.read_at.call_args_list)
        <= split_size + READ_AHEAD
    )


def test_invalid_page_id_is_read_as_null(spark, tmp_path):
    members = (
        compress_record({"Page-ID": page_id}, b"")
        for page_id in ("home", 2**70, None, -7)
    )
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    rows = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [row.page_id for row in rows] == [None, None, None, -7]


def test_round_trip_preserves_sample_page_payloads(spark, sample_data):
    pages = pq.read_table(f"{sample_data}/pages.parquet").to_pydict()
    payloads = dict(zip(pages["page_id"], map(str.encode, pages["html"])))
    actual = collect_by_id(
        queries.archived_pages(spark, sample_data), "payload_bytes", "payload_digest"
    )
    assert actual == {
        i: (len(data), hashlib.sha1(data).hexdigest()) for i, data in payloads.items()
    }


def test_large_duplicates_become_revisit_records_referring_to_max_page_id(
    spark, tmp_path, configure
):
    configure(HOT_KEY_SETTING, "2")
    large_html, small_html = "é" * 500, "x" * 999
    html_by_id = {
        1: large_html,
        9: large_html,
        4: large_html,
        2: small_html,
        3: small_html,
        5: None,
        6: "",
    }
    rows = [
        (page_id, "http://a.example/", html) for page_id, html in html_by_id.items()
    ]
    write_rows(tmp_path / "pages.parquet", rows, SCHEMAS["pages"], files=3)
    records_df = queries.archived_pages(spark, str(tmp_path))
    assert collect_by_id(records_df, "payload_bytes", "record_type", "refers_to") == {
        **dict.fromkeys([1, 4], (1000, "revisit", 9)),
        9: (1000, "response", None),
        **dict.fromkeys([2, 3], (999, "response", None)),
        **dict.fromkeys([5, 6], (0, "response", None)),
    }
    assert collect_by_id(records_df, "payload_digest")[1] == (
        hashlib.sha1(large_html.encode()).hexdigest(),
    )


def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path):
    long_payload = generate_text(0, 50_000)
    header_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (None, None, None),
        (1, "http://a.example/é\r\nX: y", header_like_payload),
        (2, "u", long_payload),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, [*rows, rows[-1]], SCHEMAS["pages"])
    ).repartition(2)
    output_dir = str(tmp_path / "my archives")
    assert (
        sum(
            row.records
            for row in write_warc(pages_df, output_dir, CAPTURE_TIME).collect()
        )
        == 4
    )
    records_df = read_warc(spark, output_dir, split_bytes=20_000).select(
        "page_id", "url", "payload"
    )
    assert Counter(records_df.collect()) == {
        (None, "about:blank", b""): 1,
        (1, "http://a.example/%C3%A9%0D%0AX:%20y", header_like_payload.encode()): 1,
        (2, "u", long_payload.encode()): 2,
    }
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir, CAPTURE_TIME)
