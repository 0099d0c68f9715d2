from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from gridglow.distributed.tasks import get_shuffle_partitions
from gridglow.llm import blocks, queries
from gridglow.llm.lm_scoring import stupid_backoff_scores
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_documents_with_ids,
    lower_ascii,
    generate_text,
    split_words,
)


def count_ngrams(texts, order: int) -> Counter:
    counts = Counter()
    for words in (split_words(lower_ascii(text)) for text in texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(zip(*(words[shift:] for shift in range(size))))
    return counts


def expected_score(
    text: str | None, corpus_counts: Counter, doc_counts: Counter, order: int
) -> tuple:
    def backoff_score(ngram: tuple) -> float:
        count = corpus_counts[ngram] - doc_counts[ngram]
        context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 1) / (context_count + 1)
        return count / context_count if count else 0.4 * backoff_score(ngram[1:])

    words = split_words(lower_ascii(text))
    ngrams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    return len(words), pytest.approx(
        sum(math.log10(backoff_score(ngram)) for ngram in ngrams)
    )


def leave_one_out_scores(texts: dict, order: int) -> dict:
    corpus_counts = count_ngrams(texts.values(), order)
    return {
        i: expected_score(text, corpus_counts, count_ngrams([text], order), order)
        for i, text in texts.items()
    }


def test_score_matches_hand_computed_value(spark):
    corpus_df = make_documents_df(spark, ["a b c", "a b d", "b c"])
    [row] = stupid_backoff_scores(
        make_documents_df(spark, ["A b c x"]), corpus_df
    ).collect()
    likelihood = 3 / 9 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 1 / 9)
    assert (row.n_words, row.n_backoffs, row.n_unseen) == (4, 2, 1)
    assert row.log10_score == pytest.approx(math.log10(likelihood))
    assert row.perplexity == pytest.approx(likelihood**-0.25)


def test_scores_match_in_memory_reference(spark, corpus):
    data_dir, texts = corpus
    actual = collect_by_id(
        queries.language_model_scores(spark, data_dir), "n_words", "log10_score"
    )
    assert actual == leave_one_out_scores(texts, 3)


@pytest.mark.parametrize("order", [1, 5])
def test_counts_are_aggregated_across_blocks_and_partitions(spark, small_blocks, order):
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices("aaabcdefg", k=rng.randrange(300))) for _ in range(300)
    ]
    scores_df = stupid_backoff_scores(make_documents_df(spark, texts), order=order)
    expected = leave_one_out_scores(dict(enumerate(texts)), order)
    assert collect_by_id(scores_df, "n_words", "log10_score") == expected


def test_duplicate_rows_share_counts_and_null_text_has_null_perplexity(spark):
    docs = make_documents_with_ids(spark, [(1, "x y"), (1, "x y"), (None, None)])
    scores_df = (
        stupid_backoff_scores(docs)
        .orderBy("doc_id")
        .select("doc_id", "n_unseen", "perplexity")
    )
    duplicate_row = (1, 0, pytest.approx(1.5**0.5))
    assert scores_df.collect() == [(None, 0, None), duplicate_row, duplicate_row]


def test_corpus_without_words_scores_zero(spark):
    assert collect_by_id(
        stupid_backoff_scores(make_documents_df(spark, [None])), "log10_score"
    ) == {0: (0.0,)}


def test_task_count_scales_with_corpus_size(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCKS_PER_TASK", 2)
    texts = [generate_text(seed % 40, 1000) for seed in range(60)]
    scores_df = stupid_backoff_scores(make_documents_df(spark, texts))
    rows = collect_by_id(
        scores_df.withColumn("task", spark_partition_id()),
        "n_words",
        "log10_score",
        "task",
    )
    assert len({row[2] for row in rows.values()}) > get_shuffle_partitions(spark)
    expected = leave_one_out_scores(dict(enumerate(texts)), 3)
    assert {doc_id: row[:2] for doc_id, row in rows.items()} == expected
