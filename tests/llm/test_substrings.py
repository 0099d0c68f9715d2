from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridglow.llm import queries, substrings
from gridglow.llm.arrays import word_hashes
from gridglow.llm.substrings import remove_repeated_passages
from gridglow.llm.suffix_sort import sort_suffixes
from gridglow.llm.tables import SCHEMAS
from tests.llm.corpus import (
    collect_by_id,
    make_document_rows,
    make_documents_df,
    mutate_text,
    make_documents_with_ids,
    lower_ascii,
    generate_text,
    sha256,
    split_words,
)
from tests.rows import write_rows


def remove_duplicate_substrings_reference(texts: dict, length: int) -> dict:
    """Return each text's removed ranges and remaining bytes by counting every byte window."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]

    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return results


def repeated_words(texts: dict, ngram_size: int) -> dict:
    """Return the word ranges of each text's repeated passages by counting every word n-gram."""
    words_by_id = {
        doc_id: split_words(lower_ascii(text)) for doc_id, text in texts.items()
    }

    def make_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    counts = Counter(
        ngram for words in words_by_id.values() for ngram in make_ngrams(words)
    )
    results = {}
    for doc_id, words in words_by_id.items():
        duplicate_mask = bytearray(len(words))
        for start, ngram in enumerate(make_ngrams(words)):
            if counts[ngram] > 1:
                duplicate_mask[start : start + ngram_size] = b"x" * ngram_size
        results[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return results


@given(
    st.lists(st.sampled_from([b"a" * 19, b"ab", b"\xff", b"\0"])), st.integers(1, 45)
)
def test_sort_suffixes_orders_suffixes_and_flags_ties(parts, depth):
    data = b"".join(parts) + b"a" * depth
    starts = np.arange(len(data) - depth + 1)
    order, tied = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth
    )
    keys = [(start % 2, data[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(tied) == [False, *(a == b for a, b in zip(keys, keys[1:]))]


def test_removal_matches_brute_force_reference(spark, corpus):
    data_dir, texts = corpus
    actual = collect_by_id(
        queries.repeated_passages(spark, data_dir),
        "n_removed",
        "n_spans",
        "kept_sha256",
    )
    assert actual == {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in remove_duplicate_substrings_reference(
            texts, 400
        ).items()
    }


@pytest.mark.parametrize(
    ("length", "hot_anchor"), [(16, 5000), (17, 2), (61, 5000), (61, 3)]
)
def test_hot_anchors_and_block_boundaries_do_not_affect_results(
    spark, small_blocks, length, hot_anchor
):
    rng = random.Random(0)
    passage = generate_text(0, 40)
    texts = [
        f"{generate_text(i, 20)} {passage} {generate_text(-i, i % 9)}"
        for i in range(1, 80)
    ]
    texts += [mutate_text(generate_text(99, 120), seed, 3) for seed in range(40)]
    texts += ["".join(rng.choices("aaab", k=400)) for _ in range(20)] + ["xyz" * 90]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, texts), length, hot_anchor
    )
    assert collect_by_id(
        cleaned_df, "removed", "kept"
    ) == remove_duplicate_substrings_reference(dict(enumerate(texts)), length)


def test_min_length_is_exact_and_matches_do_not_span_documents(spark):
    at_threshold = generate_text(1, 99)[:400]
    below_threshold = generate_text(2, 99)[:399]
    split_passage = generate_text(3, 99)[:400]
    texts = [
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
    ]
    texts += [split_passage[:200], split_passage[200:], split_passage]
    actual = collect_by_id(
        remove_repeated_passages(make_documents_df(spark, texts)), "kept"
    )
    assert [actual[i][0].decode() for i in range(7)] == ["<>", "()", *texts[2:]]


def test_duplicate_and_null_id_rows_each_produce_an_output_row(spark):
    rows = [
        (1, generate_text(1, 99)),
        (1, generate_text(1, 99)),
        (None, "alone"),
        (None, None),
    ]
    cleaned_df = remove_repeated_passages(make_documents_with_ids(spark, rows)).select(
        "doc_id", "kept"
    )
    assert Counter(cleaned_df.collect()) == {
        (1, b""): 2,
        (None, b"alone"): 1,
        (None, b""): 1,
    }


def test_fifty_repeated_words_are_reported_even_if_too_short_to_remove(spark, tmp_path):
    above_threshold = generate_text(1, 55)
    at_threshold = generate_text(2, 50)
    below_threshold = generate_text(3, 49)
    texts = [
        f"a {above_threshold} b",
        f"c {above_threshold} d",
        at_threshold,
        at_threshold.upper().replace(" ", "\n "),
    ]
    texts += [f"e {below_threshold} f", f"g {below_threshold} h", generate_text(4, 200)]
    write_rows(
        tmp_path / "documents.parquet", make_document_rows(texts), SCHEMAS["documents"]
    )
    actual = collect_by_id(
        queries.repeated_passages(spark, str(tmp_path)), "n_removed", "n_repeated_words"
    )
    assert actual == {
        i: (0, word_count) for i, word_count in enumerate([55, 55, 50, 50, 0, 0, 0])
    }


def test_repeated_word_counts_match_brute_force_reference(spark, corpus):
    data_dir, texts = corpus
    assert collect_by_id(
        queries.repeated_passages(spark, data_dir), "n_repeated_words"
    ) == {
        doc_id: (sum(end - start for start, end in spans),)
        for doc_id, spans in repeated_words(texts, 50).items()
    }


@pytest.mark.parametrize(("words", "hot_anchor"), [(4, 5000), (11, 2)])
def test_returns_both_word_and_byte_ranges(spark, small_blocks, words, hot_anchor):
    texts = [
        f"{generate_text(i, 20)} {generate_text(0, i % 15)} {generate_text(-i, i % 9)}"
        for i in range(1, 80)
    ]
    texts += [mutate_text(generate_text(99, 120), seed, 3) for seed in range(40)] + [
        "a " * 90,
        " ",
        None,
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, texts), 61, hot_anchor, words
    )
    word_spans = repeated_words(dict(enumerate(texts)), words)
    assert collect_by_id(cleaned_df, "removed", "kept", "repeated_words") == {
        i: (*byte_result, word_spans[i])
        for i, byte_result in remove_duplicate_substrings_reference(
            dict(enumerate(texts)), 61
        ).items()
    }


@pytest.mark.parametrize("texts", [[], [None, "", " \n"]])
def test_corpus_without_words_has_no_repeated_words(spark, texts):
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, texts), report_words=50
    )
    assert collect_by_id(cleaned_df, "repeated_words") == {
        i: ([],) for i in range(len(texts))
    }


def test_only_duplicate_candidates_are_retokenized(spark, small_blocks, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)

    def word_hashes_spy(texts):
        tokenized_count.add(len(texts))
        return word_hashes(texts)

    monkeypatch.setattr(substrings, "word_hashes", word_hashes_spy)
    texts = [generate_text(seed, 200) for seed in [*range(40), 0]]
    cleaned_rows = remove_repeated_passages(
        make_documents_df(spark, texts), report_words=50
    ).collect()
    assert {row.doc_id for row in cleaned_rows if row.repeated_words} == {0, 40}
    assert tokenized_count.value == len(texts) + 2


def test_word_ranges_stay_aligned_with_null_and_duplicate_rows(spark):
    duplicate_text = "one two three four five"
    short_text = "a b c d"
    rows = [
        (1, None),
        (1, duplicate_text),
        (1, duplicate_text),
        (2, ""),
        (2, "seen in this row only"),
        (3, " \n"),
    ]
    rows += [(3, short_text), (None, f"é 漢 {short_text.upper()}"), (None, None)]
    cleaned_rows = remove_repeated_passages(
        make_documents_with_ids(spark, rows), 16, report_words=4
    ).collect()
    actual = Counter(
        (row.doc_id, row.kept.decode(), *row.repeated_words) for row in cleaned_rows
    )
    assert actual == {
        (1, ""): 1,
        (1, "", (0, 5)): 2,
        (2, ""): 1,
        (2, "seen in this row only"): 1,
        (3, " \n"): 1,
        (3, short_text, (0, 4)): 1,
        (None, "é 漢 A B C D", (2, 6)): 1,
        (None, ""): 1,
    }
