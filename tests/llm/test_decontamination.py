from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from gridglow.distributed.lookups import BROADCAST_SETTING
from gridglow.llm import queries
from gridglow.llm.decontamination import (
    find_contamination,
    drop_contaminated,
    remove_contaminated_spans,
)
from gridglow.llm.tables import SCHEMAS
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_documents_with_ids,
    lower_ascii,
    sha256,
)
from tests.rows import make_df

BENCHMARK_ITEMS = [
    (10, "A b, c d"),
    (9, "c d e"),
    (2, "Zed"),
    (None, "nameless"),
    (4, "?!"),
    (5, None),
]


@pytest.fixture
def items(spark):
    return make_df(spark, BENCHMARK_ITEMS, SCHEMAS["benchmark"])


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def overlap(text: str | None, ngram_index: dict) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids - {None}
    return (
        len(words),
        len(hit_positions),
        len(matched_ids),
        sha256(",".join(sorted(map(str, matched_ids)))),
        bool(hit_positions),
    )


def test_benchmark_overlap_matches_brute_force(spark, corpus):
    corpus_dir, texts = corpus
    ngram_index = defaultdict(set)
    for item in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist():
        words = tokenize(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item["item_id"])
    result_df = queries.benchmark_overlap(spark, corpus_dir)
    expected = {doc_id: overlap(text, ngram_index) for doc_id, text in texts.items()}
    assert collect_by_id(result_df, *result_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_find_contamination_returns_expected_spans(
    spark, configure, items, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    docs_df = make_documents_df(
        spark, ["x a-B c d e y zed ZED", "a b x c", "zéd nameless", None]
    )
    assert collect_by_id(
        find_contamination(docs_df, items, width=3),
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
    ) == {
        0: (9, 7, [2, 9, 10], [(1, 6), (7, 9)]),
        1: (4, 0, [], []),
        2: (2, 1, [], [(1, 2)]),
        3: (0, 0, [], []),
    }


def test_removing_spans_preserves_other_text_and_columns(spark, items):
    texts = ["¿ Keep: a B c, Then\nzed. End!", "(zed)", " clean ", None]
    docs_df = make_documents_with_ids(spark, list(enumerate(texts)))
    cleaned_df = remove_contaminated_spans(docs_df, items, width=3)
    assert cleaned_df.columns == docs_df.columns
    expected = ["¿ Keep: Then\nEnd!", "(", " clean ", None]
    assert collect_by_id(cleaned_df, "text", "spans") == {
        i: (t, "my spans") for i, t in enumerate(expected)
    }


def test_drop_contaminated_filters_by_text_not_doc_id(spark, items):
    rows = [
        (1, "zed"),
        (1, "fine"),
        (1, "fine"),
        (None, "zed"),
        (None, "zed"),
        (None, None),
    ]
    cleaned_df = drop_contaminated(make_documents_with_ids(spark, rows), items).select(
        "doc_id", "text", "row"
    )
    assert Counter(cleaned_df.collect()) == {
        (1, "fine", "my row"): 2,
        (None, None, "my row"): 1,
    }


def test_empty_benchmark_drops_no_rows(spark, items):
    assert (
        drop_contaminated(make_documents_df(spark, ["zed"]), items.limit(0)).count()
        == 1
    )


def test_duplicate_rows_get_identical_spans(spark, items):
    docs_df = make_documents_with_ids(
        spark, [(None, "x a b c d y zed")] * 3000
    ).repartition(3)
    result_df = (
        find_contamination(docs_df, items, width=3).groupBy("n_hit", "spans").count()
    )
    assert result_df.collect() == [(5, [(1, 5), (6, 7)], 3000)]


def test_word_regex_avoids_slow_character_ranges(spark, items):
    plan = (
        find_contamination(make_documents_df(spark, ["zed"]), items)
        ._jdf.queryExecution()
        .analyzed()
    )
    char_classes = re.findall(r"\[\^(\\x[^]]+)\]", plan.toString())
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_only_non_alphanumeric_ascii_separates_words(spark, items):
    code_points = [*range(0x180), 0x2003, 0x212A, 0xFFFD, 0x1F600]
    rows = [(code_point, f"x{chr(code_point)}ZED") for code_point in code_points] + [
        (32, "x ZED"),
        (None, None),
        (1, ""),
    ]
    result_df = find_contamination(make_documents_with_ids(spark, rows), items).select(
        "doc_id", "n_words", "n_hit"
    )
    assert Counter(result_df.collect()) == Counter(
        (doc_id, len(tokenize(text)), tokenize(text).count("zed"))
        for doc_id, text in rows
    )
