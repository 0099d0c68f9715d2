from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gridglow.llm.blocks import BLOCK_SETTING
from gridglow.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, make_document_rows
from tests.rows import write_rows


@pytest.fixture
def small_blocks(configure):
    """Reduce the block size so that even a tiny corpus spans many blocks and hash partitions."""
    configure(BLOCK_SETTING, "20000")


@pytest.fixture(scope="session")
def sample_texts(sample_data) -> dict[int, str]:
    table = pq.read_table(f"{sample_data}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", [], schema)
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Return a corpus directory containing ``EDGE_CASE_TEXTS``, with IDs starting at 0."""
    folder = tmp_path_factory.mktemp("odd_corpus")
    document_rows = make_document_rows(EDGE_CASE_TEXTS)
    benchmark_rows = [(1, "ONE two"), (2, None), (None, "漢字")]
    write_rows(
        folder / "documents.parquet", document_rows, SCHEMAS["documents"], files=3
    )
    write_rows(folder / "benchmark.parquet", benchmark_rows, SCHEMAS["benchmark"])
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def corpus(
    request, sample_data, sample_texts, odd_corpus
) -> tuple[str, dict[int, str | None]]:
    """Return a corpus directory and its texts keyed by document ID."""
    if request.param == "sample":
        return sample_data, sample_texts
    return odd_corpus, dict(enumerate(EDGE_CASE_TEXTS))
