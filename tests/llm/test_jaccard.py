from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridglow.distributed.lookups import HOT_KEY_SETTING
from gridglow.llm import jaccard, queries
from gridglow.llm.shingles import overlap_if_at_least, suffix_bound
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    mutate_text,
    make_documents_with_ids,
    lower_ascii,
    generate_text,
    split_words,
)
from tests.rows import collect_sorted_tuples

token_sets = st.sets(st.integers(0, 40))


def shingles(text: str | None, width: int) -> set:
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def links(texts: dict, width: int, percent: int) -> dict:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    overlaps = (
        ((a, b), len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    return {
        (a, b): overlap
        for (a, b), overlap in overlaps
        if overlap
        and 100 * overlap
        >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def groups(texts: dict, width: int = 5, percent: int = 75) -> dict:
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in links(texts, width, percent):
        low, high = sorted([labels[a], labels[b]])
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return {i: (len(shingles(text, width)), labels[i]) for i, text in texts.items()}


def make_overlapping_texts() -> list[str]:
    """Generate short texts from a small vocabulary to cover the full range of similarities."""
    rng = random.Random(0)
    return [" ".join(rng.choices("abcde", k=rng.randint(1, 14))) for _ in range(150)]


@given(token_sets, token_sets, st.integers(1, 20))
def test_overlap_filters_have_no_false_negatives(left, right, min_overlap):
    arrays = [np.array(sorted(tokens), np.int64) for tokens in (left, right)]
    overlap = len(left & right)
    assert overlap <= suffix_bound(*arrays, depth=3) <= min(len(left), len(right))
    assert overlap_if_at_least(*arrays, min_overlap) == (
        overlap if overlap >= min_overlap else None
    )


def test_groups_match_brute_force_reference(spark, corpus):
    data_dir, texts = corpus
    result_df = queries.near_duplicates(spark, data_dir)
    assert collect_by_id(result_df, "n_shingles", "component_id") == groups(texts)


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_returns_each_similar_pair_once(spark, small_blocks, monkeypatch, percent):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_SALT", 5)
    texts = list(dict.fromkeys(make_overlapping_texts()))
    actual = jaccard.find_similar_pairs(
        make_documents_df(spark, texts), 2, percent
    ).collect()
    expected = links(dict(enumerate(texts)), 2, percent)
    assert sorted(((a, b), overlap) for a, b, overlap, _ in actual) == sorted(
        expected.items()
    )


def test_grouping_handles_large_clusters_chains_and_threshold_boundary(
    spark, small_blocks, configure
):
    configure(HOT_KEY_SETTING, "100")
    cluster = [
        mutate_text(generate_text(1, 150), seed, seed % 7) for seed in range(300)
    ]
    chain = [
        " ".join(generate_text(2, 500).split()[start : start + 104])
        for start in range(0, 390, 13)
    ]
    # Sharing 75 of 100 shingles meets the similarity threshold; sharing 74 does not.
    boundary_texts = [
        generate_text(3, 104),
        generate_text(3, 79),
        generate_text(4, 104),
        generate_text(4, 78),
    ]
    texts = [
        *boundary_texts,
        *cluster,
        *chain,
        *make_overlapping_texts(),
        *[generate_text(1, 150)] * 200,
    ]
    groups_df = jaccard.find_near_duplicate_groups(make_documents_df(spark, texts))
    actual = collect_by_id(groups_df, "n_shingles", "component_id")
    assert [actual[i] for i in range(4)] == [(100, 0), (75, 0), (100, 2), (74, 3)]
    assert actual == groups(dict(enumerate(texts)))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 80)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, "x"),
        (5, None),
        (6, None),
    ]
    docs = make_documents_with_ids(spark, rows).select(
        "text", *make_documents_with_ids(spark, rows).drop("text").columns
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "keeper") == [
        (i, "my keeper") for i in (None, 3, 5, 6)
    ]


def test_null_id_rows_are_returned_but_do_not_connect_components(spark):
    words = generate_text(1, 124).split()
    left, bridge, right = (
        " ".join(words[start : start + 104]) for start in (0, 10, 20)
    )
    rows = [(1, left), (None, bridge), (2, right), (None, right), (None, None)]
    groups_df = jaccard.find_near_duplicate_groups(make_documents_with_ids(spark, rows))
    assert collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id") == [
        (None, 0, None),
        (None, 100, None),
        (None, 100, 2),
        (1, 100, 1),
        (2, 100, 2),
    ]
