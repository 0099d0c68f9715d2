"""Streaming history jobs count every post regardless of batching, ordering, restarts or crashes."""

import random
import shutil
from dataclasses import replace

import pytest

from gridglow.plans import streams, streams_sql
from gridglow.plans.inputs import REPLAY_SETTING
from gridglow.sources.tables import read_table
from gridglow.streaming import alerts, history
from gridglow.streaming.runtime import get_current_generation_path
from tests import odd_rows
from tests.comparison import assert_same_rows, run_sql
from tests.inbox import (
    StreamInbox,
    run_batches_with_replay,
    function_name,
    in_any_order,
    in_arrival_order,
)
from tests.rows import at, make_post, collect_sorted_tuples

PRE_EPOCH_POST = make_post(1969, -1_720_000_000)

# Each case is (named query, streaming job, lookup table the job needs, reference SQL).
HISTORY_CASES = [
    (
        streams.tumbling_activity,
        history.record_tumbling_activity,
        None,
        streams_sql.COUNTS_PER_PANE,
    ),
    (
        streams.sliding_activity,
        history.record_sliding_activity,
        None,
        streams_sql.SLIDING_COUNTS,
    ),
    (
        streams.idle_decay,
        history.record_idle_decay,
        None,
        streams_sql.SLIDING_COUNTS_WITH_ZEROS,
    ),
    (
        streams.event_time_activity,
        history.record_event_time_activity,
        None,
        streams_sql.SLIDING_COUNTS_BY_CREATION,
    ),
    (
        streams.approx_sliding_authors,
        history.record_sliding_authors,
        None,
        streams_sql.SLIDING_COUNTS,
    ),
    (
        streams.stream_active_spells,
        history.record_active_spells,
        None,
        streams_sql.ACTIVITY_SESSIONS,
    ),
    (
        streams.stream_filter_activity,
        history.record_filter_activity,
        "watch_boxes",
        streams_sql.SLIDING_COUNTS_PER_FILTER,
    ),
    (
        streams.stream_top_words,
        history.record_top_words,
        "stop_words",
        streams_sql.TOP_WORDS_PER_MINUTE,
    ),
    (
        streams.stream_burst_alerts,
        alerts.record_burst_alerts,
        None,
        streams_sql.BURST_ONSETS,
    ),
]
parametrize_histories = pytest.mark.parametrize(
    ("query", "job", "lookup", "sql"), HISTORY_CASES, ids=function_name
)


@parametrize_histories
def test_shuffled_replay_matches_reference_sql(
    spark, odd_data, tmp_path, inbox, configure, query, job, lookup, sql
):
    configure(REPLAY_SETTING, "1")
    if lookup:
        shutil.copytree(f"{odd_data}/{lookup}.parquet", tmp_path / f"{lookup}.parquet")
    rows = [*odd_rows.posts(), PRE_EPOCH_POST]
    random.Random(0).shuffle(rows)
    for batch_index in range(5):
        inbox.add(rows[batch_index::5])
    assert_same_rows(
        query(spark, str(tmp_path)).drop("authors"), run_sql(sql, tmp_path)
    )


@parametrize_histories
def test_history_is_correct_after_restarts_crash_and_very_late_post(
    spark, odd_data, tmp_path, inbox, target, query, job, lookup, sql
):
    if lookup:
        shutil.copytree(f"{odd_data}/{lookup}.parquet", tmp_path / f"{lookup}.parquet")
    lookup_dfs = [read_table(spark, odd_data, lookup)] if lookup else []
    split_batches = (
        in_arrival_order if job is alerts.record_burst_alerts else in_any_order
    )
    batches = split_batches(odd_rows.posts())
    batches[-1].append(PRE_EPOCH_POST)
    result = run_batches_with_replay(
        inbox, batches, target, lambda: job(inbox.stream(), target, *lookup_dfs).wait()
    )
    assert_same_rows(result.drop("authors"), run_sql(sql, tmp_path))


def test_running_job_writes_each_tick_once_and_updates_it_for_late_post(
    spark, tmp_path, inbox, target
):
    clock = StreamInbox(spark, tmp_path / "clock", "now TIMESTAMP")
    job = history.record_idle_decay(
        inbox.stream(), replace(target, every=0), clock=clock.stream()
    )

    def process_batch(source: StreamInbox, rows: list) -> list[tuple]:
        source.add(rows)
        job.queries[0].processAllAvailable()
        return collect_sorted_tuples(job.read(), "as_of", "activity")

    def count_written_rows() -> int:
        return spark.read.parquet(
            f"{target.table}/generation=0/history/changes"
        ).count()

    count_ranges = [(3, 30, 3), (33, 60, 4), (63, 90, 3), (93, 120, 2), (123, 123, 0)]
    expected = [
        (tick, n)
        for first, last, n in count_ranges
        for tick in range(first, last + 1, 3)
    ]
    try:
        assert (
            process_batch(inbox, [make_post(1, second) for second in (0, 1, 1, 30)])
            == expected[:10]
        )
        assert (
            process_batch(inbox, [make_post(2, 60), make_post(3, 62)]) == expected[:20]
        )
        assert process_batch(clock, [(at(500),)]) == expected
        assert count_written_rows() == len(expected)
        revised = [
            *expected[:-1],
            *[(tick, 1) for tick in range(123, 181, 3)],
            (183, 0),
        ]
        assert process_batch(inbox, [make_post(4, 120)]) == revised
        assert count_written_rows() == len(expected) + 21
    finally:
        job.stop()


def test_session_gap_is_inclusive_and_late_post_merges_sessions(inbox, target):
    def sessions_after(*seconds: float) -> list[tuple]:
        inbox.add([make_post(1, second) for second in seconds])
        return collect_sorted_tuples(
            history.record_active_spells(inbox.stream(), target).wait()
        )

    assert sessions_after(0) == [(1260, 0, 0, 1)]
    assert sessions_after(60, 120.000001) == [
        (1260, 0, 60, 2),
        (1260, 120.000001, 120.000001, 1),
    ]
    assert sessions_after(61) == [(1260, 0, 120.000001, 4)]


def test_authors_are_deduplicated_across_batches(inbox, target):
    inbox.add([make_post(1, 0, user_id=7), make_post(2, 0, user_id=8)])
    inbox.add([make_post(3, 1, user_id=7), make_post(4, 1)])
    history_df = history.record_sliding_authors(
        inbox.stream(files_per_batch=1), target
    ).wait()
    assert collect_sorted_tuples(history_df, "activity", "authors") == [(4, 2)] * 20


def test_alert_is_deferred_until_feed_resumes_and_never_retracted(inbox, target):
    def alerts_after(rows: list) -> list[tuple]:
        inbox.add(rows)
        return collect_sorted_tuples(
            alerts.record_burst_alerts(inbox.stream(), target).wait()
        )

    other_cell_posts = [make_post(100 + n, n - 100, (50.0, 50.0)) for n in range(130)]
    assert (
        alerts_after(
            [*other_cell_posts, *[make_post(1, -20)] * 4, *[make_post(2, 45)] * 6]
        )
        == []
    )
    assert alerts_after([make_post(999, 300)]) == [(1260, 72, 6, 4)]
    assert alerts_after([make_post(998, -49, (50.0, 50.0))]) == [(1260, 72, 6, 4)]
    for rows in ([make_post(997, 50)], [make_post(996, 400)]):
        with pytest.raises(RuntimeError, match="contradict"):
            alerts_after(rows)


def test_late_future_dated_and_undated_posts_are_quarantined_with_reason(
    spark, inbox, target
):
    event_times = [at(4), at(3.9), at(10.1), None]
    inbox.add([make_post(post_id, 10, ts=ts) for post_id, ts in enumerate(event_times)])
    assert (
        history.record_event_time_activity(inbox.stream(), target).wait().count() == 20
    )
    quarantine_df = spark.read.parquet(
        f"{get_current_generation_path(spark, target.table)}/{history.QUARANTINE_TABLE}"
    )
    assert collect_sorted_tuples(quarantine_df, "post_id", "reason") == [
        (1, "late"),
        (2, "future_dated"),
        (3, "undated"),
    ]
