"""Tests for table stores under batch replays and write failures."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error

from gridglow.sources.stores import (
    BatchLog,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from gridglow.sources.timed_log import (
    MAX_TIME_RANGES,
    TimeIndexedLog,
    merge_time_ranges,
)
from tests.rows import at, make_df, collect_sorted_tuples, write_rows

SCHEMA = "key BIGINT, value STRING"


def rows(spark, *values, schema=SCHEMA):
    return spark.createDataFrame(list(values), schema).coalesce(1)


def test_batch_log_ignores_replayed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_tuples(log.read()) == []
    for batch_id, value in [(0, "a"), (1, "b"), (1, "again")]:
        log.append(rows(spark, (batch_id, value)), batch_id)
    assert collect_sorted_tuples(log.read()) == [(0, "a"), (1, "b")]


def test_uncommitted_batch_is_invisible_and_overwritten_on_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    write_rows(tmp_path / "batch_id=0", [{"key": 1, "value": "torn"}], SCHEMA)
    assert collect_sorted_tuples(log.read()) == []
    log.append(rows(spark, (1, "whole")), 0)
    assert collect_sorted_tuples(log.read()) == [(1, "whole")]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    table.replace(rows(spark, (1, "good")), 0)
    failing_df = rows(spark, (1, "bad")).withColumn(
        "value", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, 1)
    assert (table.last_batch(), collect_sorted_tuples(table.read())) == (
        0,
        [(1, "good")],
    )


def test_snapshot_table_deletes_only_its_own_old_snapshots(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(
        rows(spark, (0, "earlier run")), 0
    )
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, retained=2)
    for batch_id in (1, 2, 3, 4, 3):
        table.replace(rows(spark, (batch_id, "this run")), batch_id)
    assert collect_sorted_tuples(table.read()) == [(4, "this run")]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        f"batch_id={n}" for n in (0, 3, 4)
    ]


@pytest.mark.parametrize("compact_every", [2, 100])
def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path, compact_every):
    batches = [
        (0, [(1, "a", False), (2, "b", False), (3, "c", False)]),
        (1, [(2, None, False), (3, None, True)]),
        (1, [(2, "replayed", False)]),
        (2, [(1, None, True), (3, "back", False), (9, None, True)]),
    ]
    for batch_id, changes in batches:
        table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every)
        table.merge(
            rows(spark, *changes, schema=f"{SCHEMA}, deleted BOOLEAN"), batch_id
        )
    assert collect_sorted_tuples(table.read()) == [(2, None), (3, "back")]


def test_keyed_table_deletes_its_own_compacted_changes(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).merge(
        rows(spark, (0, "earlier run")), 0
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    for batch_id in (1, 2, 3, 4, 1):
        table.merge(rows(spark, (1, str(batch_id))), batch_id)
    assert table.clear_superseded() == [f"{tmp_path}/changes/batch_id=0"]
    batch_dirs = tmp_path.glob("**/[!_]*/batch_id=*")
    remaining_paths = sorted(str(path.relative_to(tmp_path)) for path in batch_dirs)
    assert remaining_paths == [
        "base/part=0/batch_id=3",
        "changes/batch_id=0",
        "changes/batch_id=4",
    ]
    assert collect_sorted_tuples(table.read()) == [(0, "earlier run"), (1, "4")]


def test_partitions_update_independently_and_only_after_commit(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, col("key"))
    table.merge(rows(spark, (1, "a"), (-2, "b")), 0, DataFrame.union)
    write_rows(tmp_path / "part=1/batch_id=1", [(1, "torn")], SCHEMA)
    assert collect_sorted_tuples(table.read()) == [(-2, "b"), (1, "a")]
    table.merge(rows(spark, (1, "whole")), 1, DataFrame.union)
    assert collect_sorted_tuples(table.read([1, 7])) == [(1, "a"), (1, "whole")]
    assert not (tmp_path / "part=-2/batch_id=1").exists()
    table.merge(rows(spark, (-2, "b")), 2, DataFrame.subtract)
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (1, "whole")]


def test_time_indexed_log_prunes_batches_outside_requested_range(spark, tmp_path):
    log = TimeIndexedLog(spark, str(tmp_path), "time TIMESTAMP", "time")
    for batch_id, hours in enumerate([[0, 1], [2], [-9000, 5], [], [3]]):
        log.append(
            make_df(spark, [(at(3600 * hour),) for hour in hours], "time TIMESTAMP"),
            batch_id,
        )
    time_ranges = [tuple(int(at(3600 * hour).timestamp()) * 10**6 for hour in (2, 3))]
    result_df = TimeIndexedLog(spark, str(tmp_path), "time TIMESTAMP", "time").read(
        time_ranges, through=4
    )
    assert (collect_sorted_tuples(result_df), len(result_df.inputFiles())) == (
        [(7200,), (10800,)],
        2,
    )


@given(st.lists(st.tuples(st.integers(0, 300), st.integers(-1, 3))))
def test_merged_time_ranges_are_capped_and_cover_all_inputs(starts_and_lengths):
    time_ranges = [(start, start + length) for start, length in starts_and_lengths]
    merged = merge_time_ranges(time_ranges)
    requested, covered = (
        {t for a, b in ranges for t in range(a, b + 1)}
        for ranges in (time_ranges, merged)
    )
    assert len(merged) <= MAX_TIME_RANGES and requested <= covered
    assert requested == covered or len(merged) == MAX_TIME_RANGES
