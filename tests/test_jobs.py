"""Tests for batch job outputs and rerun behaviour."""

import json
from datetime import date

import pytest

from gridglow import Source, Viewport
from gridglow.jobs import archive, regions, render
from gridglow.jobs.loads import LOAD_INTERVAL_SECONDS, CreationCounts
from gridglow.jobs.retention import WriteLog
from gridglow.sources import schemas
from gridglow.sources.stores import BatchLog, PartitionedTable
from tests.brute_force import decode_png
from tests.rows import (
    START,
    at,
    make_df,
    make_post,
    collect_sorted_tuples,
    write,
    write_rows,
)

NEW_YEAR = date(2024, 1, 1)
FIRST_LOAD_ID = int(START.timestamp()) // LOAD_INTERVAL_SECONDS


def make_write_log_df(spark, *writes):
    return make_df(spark, list(writes), schemas.REGION_WRITES)


def list_subdirectories(directory):
    return sorted(path.name for path in directory.iterdir() if path.is_dir())


def test_export_overwrites_only_previous_export(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    regions.export_active_regions(
        make_write_log_df(spark, write(1, 7, 5, 0)), str(tmp_path)
    )
    regions.export_active_regions(
        make_write_log_df(spark, write(2, 8, 6, 0, (float("nan"), 1.5))), str(tmp_path)
    )
    text = "".join(path.read_text() for path in tmp_path.glob("active_regions/*.json"))
    assert json.loads(text) == {
        "bbid": 8,
        "activity": 6,
        "latitude": None,
        "longitude": 1.5,
    }
    assert (tmp_path / "notes.txt").exists()


def test_repair_corrects_cell_centers_and_quarantines_invalid_writes(spark, tmp_path):
    writes = make_write_log_df(
        spark, write(1, 1260, 5, 0, (-87.5, 2.5)), write(2, 2592, 5, 0, (-272.5, 0.0))
    )
    regions.repair_centers(writes, str(tmp_path))
    repaired_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("repaired", "quarantine")
    )
    assert collect_sorted_tuples(repaired_df, "write_id", "latitude", "status") == [
        (1, 2.5, "misplaced")
    ]
    assert collect_sorted_tuples(quarantine_df, "write_id", "latitude") == [(2, -272.5)]


def test_rejected_locations_keep_their_coordinates(spark, tmp_path):
    points = [(1.0, 2.0), (95.0, 2.0), (None, 2.0), None]
    archive.write_locations_by_status(
        make_df(spark, [make_post(1, 0, p) for p in points]), str(tmp_path)
    )

    def read_partition(status, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/locations/status={status}"), *columns
        )

    assert read_partition("located", "lat", "lon") == [(1.0, 2.0)]
    assert read_partition("invalid", "rejected_geo.*") == [(95.0, 2.0)]
    assert read_partition("incomplete", "rejected_geo.*") == [(None, 2.0)]


def test_heat_map_matches_viewport_size_and_is_empty_without_activity(spark, tmp_path):
    viewport = Viewport(width=10, height=6)
    pixels_df = render.render_heat_map(
        make_write_log_df(spark, write(1, 7, 5, 0, (0.0, 0.0))), str(tmp_path), viewport
    )
    assert collect_sorted_tuples(pixels_df, "px", "py") == [
        (x, y) for x in range(10) for y in range(6)
    ]
    assert (
        render.render_heat_map(
            make_write_log_df(spark, write(1, 7, 0, 0)), str(tmp_path)
        ).count()
        == 0
    )


def test_timelapse_overwrites_only_rerendered_frames(spark, tmp_path):
    first_run_df = render.render_timelapse(
        make_df(spark, [make_post(1, 0), make_post(2, 60)]), str(tmp_path)
    )
    (lit_pixels,), _ = collect_sorted_tuples(first_run_df, "lit_pixels")
    render.render_timelapse(
        make_df(spark, [make_post(3, 61, (20.0, 20.0))]), str(tmp_path)
    )
    frames = spark.read.parquet(str(tmp_path / "frames"))
    assert collect_sorted_tuples(frames.groupBy("frame").count()) == [
        (1704067200, lit_pixels),
        (1704067260, lit_pixels),
    ]
    assert frames.columns == ["px", "py", "alpha", "r", "g", "b", "frame"]


def test_tiles_are_partitioned_by_zoom(spark, tmp_path):
    render.render_tiles(make_df(spark, [make_post(1, 0)]), str(tmp_path), max_zoom=2)
    assert list_subdirectories(tmp_path / "tiles") == ["zoom=0", "zoom=1", "zoom=2"]


def test_backfill_overwrites_only_requested_date_partition(spark, tmp_path):
    def backfill(name, rows, dates=None):
        write_rows(tmp_path / name, rows)
        history_df = archive.backfill_history(
            spark, Source(str(tmp_path / name)), str(tmp_path), dates
        )
        return collect_sorted_tuples(history_df, "as_of", "activity")

    previous_day = [(tick, 1) for tick in range(-9, 0, 3)]
    assert backfill("a", [make_post(1, -10)]) == previous_day + [
        (tick, 1) for tick in range(0, 49, 3)
    ]
    assert list_subdirectories(tmp_path / archive.HISTORY_TABLE) == [
        "date=2023-12-31",
        "date=2024-01-01",
    ]

    corrected = backfill(
        "b",
        [make_post(1, -10), make_post(2, -10), make_post(2, 5)],
        (NEW_YEAR, NEW_YEAR),
    )
    assert corrected == previous_day + [(tick, 2) for tick in range(0, 49, 3)]
    assert backfill("c", [make_post(1, -500)], (NEW_YEAR, NEW_YEAR)) == previous_day


def test_incremental_loads_merge_late_posts_and_are_idempotent(spark, tmp_path):
    first_df = make_df(spark, [make_post(1, 5), make_post(2, 6, None)])
    second_df = make_df(
        spark,
        [
            make_post(1, 700),
            make_post(2, 700),
            make_post(3, 700, ts=at(9)),
            make_post(4, 700),
        ],
    )
    for load_offset, posts in [
        (0, first_df),
        (1, second_df),
        (1, second_df),
        (0, first_df),
    ]:
        table = CreationCounts(spark, str(tmp_path))
        table.apply(posts, FIRST_LOAD_ID + load_offset)
    assert collect_sorted_tuples(table.read()) == [
        (0, 1260, 2, 2, 600),
        (660, 1260, 1, 1, 600),
    ]
    with pytest.raises(ValueError, match="cannot apply"):
        table.apply(first_df, FIRST_LOAD_ID - 1)


def test_backlog_has_bounded_reads_per_load_and_resumes_after_crash(
    spark, tmp_path, monkeypatch
):
    posts = make_df(
        spark,
        [make_post(n, n * LOAD_INTERVAL_SECONDS) for n in range(30)]
        + [make_post(0, 18_000)],
    )
    read_partitions = PartitionedTable.read
    read_log = BatchLog.read
    rows_read = []
    log_scans = []

    def instrumented_read(table, partitions):
        df = read_partitions(table, partitions)
        rows_read.append(df.count())
        if len(rows_read) == 13:
            raise ConnectionError("lost")
        return df

    with monkeypatch.context() as patched:
        patched.setattr(PartitionedTable, "read", instrumented_read)
        patched.setattr(
            BatchLog, "read", lambda log: log_scans.append(1) or read_log(log)
        )
        with pytest.raises(ConnectionError):
            CreationCounts(spark, str(tmp_path)).apply_all(posts)
        for _ in range(2):
            CreationCounts(spark, str(tmp_path)).apply_all(posts)
    hourly_reads = [0, 1, 2, 3, 4, 5]
    assert (rows_read, log_scans) == ([*hourly_reads * 2, 0, *hourly_reads * 3, 0], [1])
    counts = collect_sorted_tuples(CreationCounts(spark, str(tmp_path)).read())
    assert counts == [(600 * n, 1260, 1, 1, 600 * n) for n in range(30)]


def test_expiry_retains_rows_visible_to_recent_reads_and_deletes_only_own_files(
    spark, tmp_path
):
    WriteLog(spark, str(tmp_path)).append(
        make_write_log_df(spark, write(1, 7, 5, 0), write(2, 9999, 5, -5000))
    )
    write_log = WriteLog(spark, str(tmp_path))
    write_log.append(
        make_write_log_df(
            spark, write(4, 7, None, 99), write(3, 7, 8, 99), write(5, 7, 1, 100)
        )
    )
    write_log.append(make_write_log_df(spark, write(5, 7, 1, 100), write(6, 8, 1, 700)))
    # Simulate the uncommitted output of an expiry that was interrupted mid-write.
    write_rows(
        tmp_path / "kept/batch_id=3", [write(6, 8, 1, 700)], schemas.REGION_WRITES
    )
    assert write_log.read().count() == 7
    for _ in range(2):
        assert write_log.expire() == [f"{tmp_path}/segments/batch_id=0"]
        assert collect_sorted_tuples(
            WriteLog(spark, str(tmp_path)).read(), "write_id"
        ) == [(2,), (4,), (5,), (6,)]
    assert (
        list_subdirectories(tmp_path / "segments"),
        list_subdirectories(tmp_path / "kept"),
    ) == (
        ["batch_id=0"],
        ["batch_id=4"],
    )


def test_viewer_defaults_to_world_map_and_rerun_overwrites_images(spark, tmp_path):
    writes = make_write_log_df(
        spark, write(1, 7, 5, 0, (10.0, 20.0)), write(2, 8, 2, 0, (12.0, 179.0))
    )

    def render_images(*canvases) -> dict:
        render.render_for_viewers(
            writes, make_df(spark, canvases, schemas.CANVASES), str(tmp_path)
        )
        images_df = spark.read.parquet(str(tmp_path / "viewer_images"))
        return {
            canvas_id: decode_png(png)
            for canvas_id, png in collect_sorted_tuples(images_df, "canvas_id", "png")
        }

    world_map = decode_png(
        render.encode_world_map_png(render.render_heat_map(writes, str(tmp_path)))
    )
    images = render_images((1, 960, 500), (2, 100, 40), (3, 9, 9, -1))
    assert list(images) == [1, 2] and images[2].any()
    assert (images[1] == world_map).all() and (
        images[2] == world_map[230:270, 430:530]
    ).all()
    assert list(render_images((4, 2, 2))) == [4]
