"""Tests for the CLI, run in-process on the shared test SparkSession."""

import pytest

from gridglow.cli import main
from gridglow.plans import activity_sql, streams_sql
from gridglow.streaming.live import scan_activity
from tests.brute_force import decode_png
from tests.comparison import assert_same_rows, run_sql


def once(data_dir, table, target) -> list[str]:
    target_args = ["--table", target.table, "--checkpoint", target.checkpoint]
    return ["--source", f"{data_dir}/{table}.parquet", *target_args, "--once"]


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "Which cells were active" in capsys.readouterr().out


def test_query_writes_result(spark, odd_data, tmp_path):
    main(["query", "activity_snapshot", "--data", odd_data, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "activity_snapshot"))
    assert_same_rows(output_df, run_sql(activity_sql.SNAPSHOT, odd_data))


def test_live_activity_writes_and_resets_table(spark, odd_data, target):
    main(["live-activity", *once(odd_data, "posts", target)])
    expected = run_sql(streams_sql.FINAL_ACTIVITY, odd_data)
    assert_same_rows(scan_activity(spark, target.table), expected)
    main(["live-activity", *once(odd_data, "posts", target), "--reset", "--step", "90"])
    assert scan_activity(spark, target.table).count() == 8


def test_record_exports_history(spark, odd_data, target, tmp_path):
    main(
        [
            "record",
            "tumbling",
            *once(odd_data, "posts", target),
            "--output",
            str(tmp_path),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "tumbling"))
    assert_same_rows(output_df, run_sql(streams_sql.COUNTS_PER_PANE, odd_data))


@pytest.mark.parametrize(
    ("command", "table", "dataset"),
    [
        ("export-regions", "region_writes", "active_regions"),
        (
            "backfill --dates 2024-01-01 2024-01-02",
            "posts",
            "activity_history/date=2024-01-01",
        ),
    ],
)
def test_batch_job_writes_dataset(spark, odd_data, tmp_path, command, table, dataset):
    main(
        [
            *command.split(),
            "--source",
            f"{odd_data}/{table}.parquet",
            "--output",
            str(tmp_path),
        ]
    )
    assert list((tmp_path / dataset).glob("part-*"))


def test_heat_map_writes_png(spark, odd_data, tmp_path):
    png_path = tmp_path / "map.png"
    io_args = [
        "--source",
        f"{odd_data}/region_writes.parquet",
        "--output",
        str(tmp_path),
    ]
    main(
        [
            "heat-map",
            *io_args,
            "--width",
            "300",
            "--height",
            "270",
            "--png",
            str(png_path),
        ]
    )
    rgba = decode_png(png_path.read_bytes())
    assert rgba.shape == (270, 300, 4)
    assert (
        (rgba[..., 3] > 0).sum()
        == spark.read.parquet(str(tmp_path / "heat_map")).count()
        > 0
    )
