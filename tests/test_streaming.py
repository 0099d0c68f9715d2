"""Tests for streaming jobs across micro-batch boundaries, restarts, crashes and resets."""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest

from gridglow import Cadence, Grid, HeatStyle, Source
from gridglow.distributed.lookups import BROADCAST_SETTING
from gridglow.operators.boxes import BoundingBox
from gridglow.plans import delivery_sql, regions_sql, streams, streams_sql
from gridglow.sources import schemas
from gridglow.sources.tables import get_table_source
from gridglow.streaming import current, history, ingest, live, redelivery, trailing
from gridglow.streaming.clock import wall_clock
from gridglow.streaming.runtime import get_current_generation_path
from tests import odd_rows
from tests.comparison import assert_same_rows, run_sql
from tests.inbox import (
    StreamInbox,
    crash_before_commit,
    run_batches_with_replay,
    function_name,
    in_any_order,
    in_arrival_order,
    list_stored_batch_ids,
)
from tests.rows import (
    at,
    make_feed_line,
    make_post,
    collect_sorted_tuples,
    write,
    write_rows,
)


@pytest.mark.parametrize(
    ("job", "table", "cut", "sql"),
    [
        (current.keep_recent_points, "posts", in_any_order, streams_sql.FINAL_DOTS),
        (
            current.keep_decayed_heat,
            "posts",
            in_any_order,
            streams_sql.FINAL_DECAYED_HEAT,
        ),
        (
            current.keep_latest_writes,
            "region_writes",
            in_any_order,
            regions_sql.LATEST_WRITES,
        ),
        (
            redelivery.keep_live_posts,
            "feed_lines",
            in_any_order,
            delivery_sql.POSTS_NOT_WITHDRAWN,
        ),
        (
            trailing.record_trailing_counts,
            "posts",
            in_arrival_order,
            streams_sql.RUNNING_COUNTS,
        ),
        (
            redelivery.count_distinct_posts,
            "posts",
            in_arrival_order,
            streams_sql.DISTINCT_POSTS_PER_MINUTE,
        ),
    ],
    ids=function_name,
)
def test_output_table_recovers_from_restarts_and_crash(
    spark, odd_data, tmp_path, target, job, table, cut, sql
):
    inbox = StreamInbox(spark, tmp_path, schemas.TABLE_SCHEMAS[table])
    batches = cut(getattr(odd_rows, table)())
    result_df = run_batches_with_replay(
        inbox, batches, target, lambda: job(inbox.stream(), target).wait()
    )
    assert_same_rows(result_df, run_sql(sql, odd_data))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (live.keep_activity, "posts", streams_sql.FINAL_ACTIVITY),
        (live.keep_heat_map, "posts", streams_sql.FINAL_HEAT_MAP),
        (
            live.publish_active_cells,
            "feed_lines",
            streams_sql.FINAL_ACTIVE_CELLS_OF_FEED,
        ),
    ],
    ids=function_name,
)
def test_live_map_recovers_from_restarts_and_crash(
    spark, odd_data, tmp_path, target, job, table, sql
):
    inbox = StreamInbox(spark, tmp_path, schemas.TABLE_SCHEMAS[table])
    batches = in_any_order(getattr(odd_rows, table)())
    result_df = run_batches_with_replay(
        inbox, batches, target, lambda: job(spark, inbox.source, target).wait()
    )
    assert_same_rows(result_df, run_sql(sql, odd_data))


def test_ingestion_is_exactly_once_in_streaming_and_batch_modes(
    spark, odd_data, tmp_path, target
):
    inbox = StreamInbox(spark, tmp_path, schemas.FEED_LINES)
    batches = in_any_order(odd_rows.feed_lines())
    stream_result_df = run_batches_with_replay(
        inbox,
        batches,
        target,
        lambda: ingest.ingest_feed(spark, inbox.source, target).wait(),
    )
    expected = run_sql(
        f"SELECT line_id, kind FROM ({delivery_sql.TYPED_LINES})", odd_data
    )
    assert_same_rows(stream_result_df.select("line_id", "kind"), expected)

    batch_source = get_table_source(odd_data, "feed_lines")
    with pytest.raises(ValueError, match="reset"):
        ingest.ingest_feed(spark, batch_source, target, stream=False)
    batch_result_df = ingest.ingest_feed(
        spark, batch_source, replace(target, reset=True), stream=False
    ).wait()
    assert_same_rows(batch_result_df.select("line_id", "kind"), expected)

    with pytest.raises(ValueError, match="reset"):
        ingest.ingest_feed(spark, inbox.source, target, stream=False)

    tables = ingest.FeedTables(spark, get_current_generation_path(spark, target.table))
    reasons = dict(collect_sorted_tuples(tables.quarantine.read(), "payload", "reason"))
    assert (reasons["<html></html>"], reasons["{}"]) == ("malformed", "invalid")


@pytest.mark.parametrize(
    "job",
    [
        current.keep_recent_points,
        current.keep_decayed_heat,
        trailing.record_trailing_counts,
        history.record_idle_decay,
    ],
)
def test_micro_batch_is_read_once(inbox, target, job):
    inbox.add([make_post(post_id, post_id) for post_id in range(50)])
    running_job = job(inbox.stream(), target)
    running_job.wait()
    assert [
        progress.numInputRows for progress in running_job.queries[0].recentProgress
    ] == [50]


def test_trailing_counts_span_micro_batches_and_evict_old_arrivals(
    spark, inbox, target
):
    for seconds in ([0, 0], [0, 30], [60], [60, 60.5], [90, 200], [260], [261]):
        inbox.add([make_post(1, second) for second in seconds])
    counts_df = trailing.record_trailing_counts(
        inbox.stream(files_per_batch=1), target
    ).wait()
    assert collect_sorted_tuples(counts_df, "received_at", "activity") == [
        *[(0, 1), (0, 2), (0, 3), (30, 4), (60, 5), (60, 6)],
        *[(60.5, 4), (90, 5), (200, 1), (260, 2), (261, 2)],
    ]
    assert list_stored_batch_ids(target, "arrivals") == [5, 6]

    inbox.add([make_post(1, 260)])
    for _ in range(2):
        with pytest.raises(Exception, match="from before"):
            trailing.record_trailing_counts(inbox.stream(), target).wait()


def test_recent_points_are_written_incrementally_and_expired_batches_deleted(
    spark, inbox, target
):
    for rows in (
        [make_post(1, 0)],
        [make_post(2, 30), make_post(3, 31)],
        [make_post(2, 40)],
        [make_post(9, 70, None)],
    ):
        inbox.add(rows)
    points_df = current.keep_recent_points(
        inbox.stream(files_per_batch=1), target
    ).wait()
    assert collect_sorted_tuples(points_df, "post_id", "received_at") == [
        (2, 40),
        (3, 31),
    ]
    assert list_stored_batch_ids(target, "dots") == [1, 2, 3]
    stored_df = spark.read.parquet(
        f"{get_current_generation_path(spark, target.table)}/dots"
    )
    assert collect_sorted_tuples(stored_df.dropna(), "batch_id", "post_id") == [
        (1, 2),
        (1, 3),
        (2, 2),
    ]


def test_delete_notice_with_duplicate_json_key_removes_post(spark, tmp_path, target):
    inbox = StreamInbox(spark.newSession(), tmp_path, schemas.FEED_LINES)
    delete_notice = '{"delete":{"post_id":5,"user_id":1,"user_id":1}}'
    inbox.add(
        [
            make_feed_line(1, '{"post_id":5}'),
            make_feed_line(2, '{"post_id":6}'),
            make_feed_line(3, delete_notice),
        ]
    )
    assert collect_sorted_tuples(
        redelivery.keep_live_posts(inbox.stream(), target).wait(), "post_id"
    ) == [(6,)]


def test_multiple_streams_update_callback_and_shared_output_across_restarts(
    spark, tmp_path, target
):
    fast_inbox, slow_inbox = (
        StreamInbox(spark, tmp_path / name) for name in ("fast", "slow")
    )
    emitted_changes, style = [], HeatStyle(radius=0, blur=0, gradient=[(0, "#010203")])

    def run_job():
        job = live.maintain_live_map(
            [fast_inbox.stream(files_per_batch=1), slow_inbox.stream()],
            target,
            style=style,
            on_change=lambda cells_df, _: emitted_changes.append(
                collect_sorted_tuples(cells_df, "cell_id", "activity")
            ),
        )
        job.wait()
        return job

    fast_inbox.add([make_post(1, 0), make_post(2, 50, (1.0, 6.0))])
    run_job()
    crash_before_commit(target)
    fast_inbox.add([make_post(3, 61, None)])
    fast_inbox.add([make_post(4, 62, None)])
    slow_inbox.add([make_post(5, 10, (1.0, 11.0)), make_post(6, -500)])
    job = run_job()
    assert emitted_changes == [[(1260, 1), (1261, 1)]] * 2 + [
        [(1260, 0), (1262, 1)],
        [],
    ]

    superseded_paths = job.clear_superseded()
    assert [path.rsplit("/", 2)[1:] for path in superseded_paths] == [
        [name, "batch_id=0"] for name in ("activity", "active_cells", "frame")
    ]
    assert list_stored_batch_ids(target, "frame") == [0, 2]
    active_cells = collect_sorted_tuples(live.scan_active_cells(spark, target.table))
    assert active_cells == [(1261, 1, 2.5, 7.5, 63), (1262, 1, 2.5, 12.5, 63)]
    pixels = collect_sorted_tuples(live.scan_frame(spark, target.table))
    assert pixels == [(500, 243, 255, 1, 2, 3), (513, 243, 255, 1, 2, 3)]


def test_live_job_accepts_non_file_stream(spark, target):
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 7).load()
    )
    geo_expr = "named_struct('latitude', 1D, 'longitude', 1D) AS geo"
    posts_df = rate_df.selectExpr("timestamp AS received_at", geo_expr)
    activity_df = live.keep_activity(spark, posts_df, target).wait()
    assert collect_sorted_tuples(
        activity_df.where("activity > 0"), "cell_id", "activity"
    ) == [(1260, 7)]


def test_lookup_too_large_to_broadcast_uses_salted_join(spark, odd_data, configure):
    configure(BROADCAST_SETTING, "0")
    expected = run_sql(streams_sql.TOP_WORDS_PER_MINUTE, odd_data)
    assert_same_rows(streams.stream_top_words(spark, odd_data), expected)


def test_live_job_accepts_custom_format_grid_cadence_and_area(spark, tmp_path, target):
    rows = [
        make_post(1, 0),
        make_post(2, 11),
        make_post(3, 12),
        make_post(4, 13, (-50.0, 1.0)),
        make_post(5, 16, None),
    ]
    source_path = tmp_path / "posts.json"
    source_path.write_text(
        "\n".join(json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows)
    )
    northern_hemisphere = BoundingBox(south=0)
    job = live.keep_activity(
        spark,
        Source(str(source_path), "json"),
        target,
        Grid(90),
        Cadence(10, 5),
        area=northern_hemisphere,
    )
    stored_rows = collect_sorted_tuples(job.wait(), "cell_id", "activity", "as_of")
    assert stored_rows == [
        (cell_id, 2 if cell_id == 2 else 0, 20) for cell_id in range(8)
    ]


def test_publish_active_cells_drops_inactive_cells(spark, tmp_path, target):
    inbox = StreamInbox(spark, tmp_path, schemas.FEED_LINES)
    inbox.add(
        [make_feed_line(1, '{"post_id":1,"geo":{"latitude":1,"longitude":1}}', 0)]
    )
    live.publish_active_cells(spark, inbox.source, target).wait()
    published_json = "".join(
        path.read_text() for path in Path(target.table).glob("*/active_cells/*/*.json")
    )
    assert json.loads(published_json) == {
        "bbid": 1260,
        "activity": 1,
        "latitude": 2.5,
        "longitude": 2.5,
    }
    inbox.add([make_feed_line(2, "", 60)])
    assert (
        collect_sorted_tuples(
            live.publish_active_cells(spark, inbox.source, target).wait()
        )
        == []
    )


def test_raw_json_lines_use_file_modification_time_as_arrival_time(
    spark, tmp_path, target
):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for mtime_offset, longitude in [(0, 1), (70, 6), (80, 6)]:
        file_path = input_dir / f"{mtime_offset}.jsonl"
        payload = json.dumps(
            {"post_id": 1, "geo": {"latitude": 1, "longitude": longitude}}
        )
        file_path.write_text(f"{payload}\n\n{payload}\n")
        os.utime(file_path, (at(mtime_offset).timestamp(),) * 2)
    published_df = live.publish_active_cells(
        spark, Source(str(input_dir), "text"), target
    ).wait()
    assert collect_sorted_tuples(published_df) == [(1261, 4, 2.5, 7.5)]


def test_wall_clock_expires_activity_while_feed_is_idle(spark, inbox, target):
    inbox.add([make_post(1, 0)])
    job = live.keep_activity(
        spark, inbox.source, replace(target, every=1), clock=wall_clock(spark, lag=0)
    )
    try:
        deadline = time.monotonic() + 120
        while (
            live.scan_activity(spark, target.table).where("activity = 0").count() < 2592
        ):
            assert job.queries[0].isActive and time.monotonic() < deadline
    finally:
        job.stop()


def test_reset_drops_table_and_streaming_state(spark, tmp_path, target):
    def run_job(source_name, rows, target):
        write_rows(tmp_path / source_name, rows, schemas.REGION_WRITES)
        writes_df = Source(str(tmp_path / source_name)).stream(
            spark, schemas.REGION_WRITES
        )
        return collect_sorted_tuples(
            current.keep_latest_writes(writes_df, target).wait(), "bbid"
        )

    assert run_job("old", [write(1, 7, 1, 0)], target) == [(7,)]
    assert run_job("new", [write(2, 8, 1, 0)], replace(target, reset=True)) == [(8,)]
    assert run_job("new", [write(3, 9, 1, 0)], target) == [(8,), (9,)]


def test_table_rejects_mismatched_checkpoint(spark, tmp_path, target):
    target.open(spark)
    with pytest.raises(ValueError, match="does not belong"):
        replace(target, checkpoint=str(tmp_path / "other")).open(spark)


def test_changing_grid_requires_reset(spark, target):
    target.open(spark, Grid(5))
    target.open(spark, Grid(5.0))
    with pytest.raises(ValueError, match="reset it"):
        target.open(spark, Grid(1))
    replace(target, reset=True).open(spark, Grid(1))
