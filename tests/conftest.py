from __future__ import annotations

import os
from pathlib import Path

import pytest

from gridglow import build_session
from gridglow.sources.schemas import TABLE_SCHEMAS
from gridglow.streaming.runtime import Target
from tests import odd_rows
from tests.inbox import StreamInbox
from tests.rows import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # AQE would coalesce small inputs into one partition and hide partition-boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # A time zone with a half-hour offset exposes any dependence on local time.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override the Spark session config for the duration of one test."""
    previous_conf = {}

    def set_conf(key: str, value: str) -> None:
        previous_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in previous_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    """Return a data directory of small tables containing edge-case and malformed rows."""
    folder = tmp_path_factory.mktemp("odd")
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(
            folder / f"{name}.parquet", getattr(odd_rows, name)(), schema, files=3
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.fixture(params=["sample_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path) -> Target:
    return Target(str(tmp_path / "table"), str(tmp_path / "checkpoint"))


@pytest.fixture
def inbox(spark, tmp_path) -> StreamInbox:
    return StreamInbox(spark, tmp_path)
