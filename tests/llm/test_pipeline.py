"""End-to-end pipeline tests and empty-input tests for every operator. All PII is synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from gridglow.llm import queries
from gridglow.llm.bpe import ByteBpe
from gridglow.llm.tables import SCHEMAS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    mutate_text,
    make_documents_with_ids,
    generate_text,
)
from tests.rows import write_rows


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 150 + seed) for seed in range(50)]
    benchmark_question = generate_text(100, 25)
    pii_text = (
        f"{generate_text(101, 90)} ann.42@mail3.example.com {generate_text(102, 90)}"
    )
    rejected_texts = [
        generate_text(103, 200).replace(" ", "### "),
        "too short",
        clean_texts[3],
        mutate_text(clean_texts[4], 0, 2),
        f"{generate_text(104, 200)} {benchmark_question.title()}",
    ]
    rows = make_document_rows([*clean_texts, pii_text, *rejected_texts])
    write_rows(tmp_path / "documents.parquet", rows, SCHEMAS["documents"], files=2)
    write_rows(
        tmp_path / "benchmark.parquet", [(1, benchmark_question)], SCHEMAS["benchmark"]
    )

    result = collect_by_id(
        corpus_pipeline.run(spark, str(tmp_path)), "token_ids", "lossless"
    )
    assert sorted(result) == list(range(51)) and all(
        lossless for _, lossless in result.values()
    )
    texts = (
        ByteBpe()
        .decode(pa.array([result[doc_id][0] for doc_id in range(51)]))
        .to_pylist()
    )
    assert texts == [
        *clean_texts,
        pii_text.replace("ann.42@mail3.example.com", "[EMAIL]"),
    ]


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("quality_rules", [*range(14), 17]),
        ("jaccard_join", [5, 7, 14, 15, 16]),
        ("decontamination", [6, 7, 10]),
        ("personal_data", []),
        ("bpe", []),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_collisions(
    spark, odd_corpus, name, gone
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (14, EDGE_CASE_TEXTS[14]),
        (None, generate_text(9, 40)),
    ]
    docs = make_documents_with_ids(spark, rows)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_corpus)
    assert name == "bpe" or result_df.dtypes == docs.dtypes
    expected = Counter(doc_id for doc_id, _ in rows) - Counter(gone)
    assert Counter(row.doc_id for row in result_df.collect()) == expected


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicates,
        queries.quality_verdicts,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.archived_pages,
        queries.benchmark_overlap,
        queries.personal_data_spans,
        queries.shard_assignment,
        queries.token_round_trip,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
