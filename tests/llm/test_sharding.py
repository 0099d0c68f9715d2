from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from gridglow.llm import queries
from gridglow.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import collect_by_id, make_documents_with_ids
from tests.rows import make_df

MIXTURE = {"web": 1500, "books": 700, None: 200, "rare": 9}


@pytest.fixture
def mixed(spark):
    rows = list(enumerate(Counter(MIXTURE).elements()))
    return make_df(spark, rows, "doc_id BIGINT, source STRING")


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    counts = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(counts) - min(counts) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, n in enumerate(counts) for slot in range(n)
    ]


def test_shards_are_contiguous_ranges_of_fractional_rank(mixed):
    rows = (
        assign_shards(mixed, 7, seed=5)
        .selectExpr("*", "xxhash64(5, doc_id) AS draw")
        .collect()
    )
    ranks, fractional_ranks = Counter(), {}
    for row in sorted(rows, key=lambda row: row.draw % 2**64):
        fractional_ranks[row.shard, row.slot] = (ranks[row.source] + 0.5) / MIXTURE[
            row.source
        ]
        ranks[row.source] += 1
    assert [
        fractional_ranks[assignment] for assignment in sorted(fractional_ranks)
    ] == sorted(fractional_ranks.values())
    assert_balanced_and_contiguous([(row.shard, row.slot) for row in rows], 7)
    for (_, source), count in Counter((row.shard, row.source) for row in rows).items():
        assert abs(count - MIXTURE[source] / 7) < 2


def test_assignment_depends_on_seed_but_not_partitioning(mixed, configure):
    baseline = collect_by_id(assign_shards(mixed, 4), "shard", "slot")
    configure("spark.sql.shuffle.partitions", "7")
    assert (
        collect_by_id(assign_shards(mixed.repartition(5), 4), "shard", "slot")
        == baseline
    )
    assert collect_by_id(assign_shards(mixed, 4, seed=1), "shard", "slot") != baseline


def test_every_document_has_shard_size_and_checksum(spark, corpus):
    data_dir, texts = corpus
    actual = collect_by_id(
        queries.shard_assignment(spark, data_dir), "size", "text_crc32", "shard", "slot"
    )
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert {i: row[:2] for i, row in actual.items()} == {
        i: (len(data) + 1, zlib.crc32(data)) for i, data in encoded.items()
    }
    assert_balanced_and_contiguous([row[2:] for row in actual.values()], 8)


def test_duplicate_and_null_id_rows_get_unique_slots(spark):
    docs = make_documents_with_ids(
        spark, [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, "")]
    )
    sharded_df = assign_shards(docs.selectExpr("*", "'old' AS shard"), 8)
    assert Counter(sharded_df.drop("shard", "slot").collect()) == Counter(
        docs.collect()
    )
    assert_balanced_and_contiguous(sharded_df.select("shard", "slot").collect(), 8)


def test_null_id_rows_are_distributed_across_all_shards(spark):
    docs = make_documents_with_ids(
        spark, [(i if i % 3 else None, f"text {i}") for i in range(1200)]
    )
    null_id_counts = (
        assign_shards(docs, 4)
        .where("doc_id IS NULL")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert len(null_id_counts) == 4 and all(
        70 < count < 130 for _, count in null_id_counts
    )


def test_part_files_are_sorted_by_slot(mixed, tmp_path):
    write_shards(mixed, str(tmp_path / "shards"), shards=3, rows_per_file=500)
    files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert slots == [list(range(500)), list(range(500, 803))]
