"""Compare query results with equivalent DuckDB SQL and check their physical plans."""

from __future__ import annotations

import re

import duckdb
import pyarrow as pa
import pytest

from gridglow.llm import queries, queries_sql
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (
            queries.language_model_scores,
            "documents",
            queries_sql.TRIGRAM_BACKOFF_SCORES,
        ),
        (queries.archived_pages, "pages", queries_sql.ARCHIVED_PAGES),
    ],
    ids=["language_model_scores", "archived_pages"],
)
def test_query_matches_duckdb_reference(spark, sample_data, query, table, sql):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_data}/{table}.parquet'")
        assert_same_rows(query(spark, sample_data), pa.table(connection.sql(sql)))


def test_repeated_passages_reuses_one_text_shuffle_across_passes(
    spark, odd_corpus, capsys
):
    result_df = queries.repeated_passages(spark, odd_corpus)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert len(re.findall("FileScan", final_plan)) == 1
