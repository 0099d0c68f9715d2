"""Helpers for feeding input to streaming jobs one batch at a time."""

import os
import random
from dataclasses import replace
from pathlib import Path

from gridglow import Source
from gridglow.sources import schemas
from tests.rows import START, write_rows


class StreamInbox:
    """A streaming file source whose files are read in the order they were added."""

    def __init__(self, spark, folder: Path, schema: str = schemas.POSTS):
        self.spark = spark
        self.schema = schema
        self.folder = folder / "posts.parquet"
        self.folder.mkdir(parents=True)
        self.source = Source(str(self.folder))

    def add(self, rows: list[dict]) -> None:
        staging_dir = self.folder.with_name("staging")
        write_rows(staging_dir, rows, self.schema)
        (staged_file,) = staging_dir.iterdir()
        os.utime(
            staged_file, (START.timestamp() + len(list(self.folder.iterdir())),) * 2
        )
        staged_file.rename(self.folder / staged_file.name)

    def stream(self, files_per_batch: int = 1000):
        throttled_source = replace(
            self.source, options={"maxFilesPerTrigger": str(files_per_batch)}
        )
        return throttled_source.stream(self.spark, self.schema)


def list_stored_batch_ids(target, table: str) -> list[int]:
    batch_dirs = Path(target.table).glob(f"*/{table}/batch_id=*")
    return sorted(int(batch_dir.name.partition("=")[2]) for batch_dir in batch_dirs)


def function_name(parameter) -> str:
    return getattr(parameter, "__name__", "")


def crash_before_commit(target) -> None:
    """Delete the latest commit log entry so that the next run replays that batch."""
    for commits_dir in Path(target.checkpoint).glob("*/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_batches_with_replay(inbox, batches, target, run_job):
    """Restart a job for each batch, simulating one crash, and return the final result."""
    for batch_index, batch in enumerate(batches):
        if batch_index == 2:
            crash_before_commit(target)
        inbox.add(batch)
        result = run_job()
    return result


def in_any_order(rows):
    return [rows[offset::3] for offset in range(3)]


def in_arrival_order(rows):
    """Split rows into three time-ordered batches, with tied timestamps spanning the first two."""
    rows = sorted(rows, key=lambda row: row["received_at"])
    split_index = [row["post_id"] for row in rows].index(5000) + 20
    batches = [rows[:split_index], rows[split_index:-300], rows[-300:]]
    return [random.Random(0).sample(batch, len(batch)) for batch in batches]
