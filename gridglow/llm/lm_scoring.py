"""Stupid-backoff scores (Brants et al., "Large language models in machine translation", 2007).

Documents are exploded into n-grams, the n-grams are joined to hash-partitioned count tables (see
:mod:`gridglow.llm.gram_counts`), and the word scores are summed per document. Nothing is pruned or
sampled, and counts are never collected to the driver.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from gridglow.llm.arrays import (
    extend_hashes,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    word_hashes,
)
from gridglow.llm.blocks import TextBlocks
from gridglow.llm.gram_counts import join_corpus_counts

# N-grams are keyed by hash. Among 10^13 distinct n-grams, 1 in 7,000 collides and shares a count.
HASH_BITS = 56
# Hash reserved for the empty n-gram, whose count is the number of words in the corpus.
EMPTY_GRAM_HASH = np.zeros(1, np.uint64)
SCORES_SCHEMA = "doc_id BIGINT, n_words BIGINT, n_backoffs BIGINT, n_unseen BIGINT, log10_score DOUBLE"


def stupid_backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score how predictable each document in ``docs`` is from the n-gram counts of ``corpus``.

    Without a corpus, scoring is leave-one-out: a document's own n-grams are subtracted, or it would
    always predict itself. A word scores ``count(n-gram) / count(context)`` for the longest seen
    n-gram ending in it, multiplied by ``backoff`` for each longer unseen one. The unigram score is
    ``(count + 1) / (words in the corpus + 1)``. Words are split on ASCII whitespace with A to Z
    lowercased, and n-grams never cross document boundaries.

    Returns one row per input row, including duplicates and null ids: ``doc_id``, ``n_words``,
    ``n_backoffs``, ``n_unseen`` words, the summed ``log10_score`` and the ``perplexity``. A null or
    blank text scores 0 and has a null perplexity. Texts are never truncated, other columns are
    ignored, and an empty input gives an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("the order must be positive, and the backoff factor in (0, 1]")
    flagged_docs = _with_role_flags(docs, scored=True, counted=corpus is None)
    if corpus is not None:
        flagged_docs = flagged_docs.unionByName(
            _with_role_flags(corpus, scored=False, counted=True)
        )
    count_fn = partial(_count_ngrams, order)
    score_fn = partial(_score_block, order, backoff)
    scores = join_corpus_counts(
        TextBlocks.deal(flagged_docs), HASH_BITS, count_fn, score_fn, SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -try_divide("log10_score", "n_words"))
    )


def _with_role_flags(docs: DataFrame, **roles: bool) -> DataFrame:
    return docs.select(
        "doc_id", "text", *(lit(enabled).alias(role) for role, enabled in roles.items())
    )


def _hash_ngrams(
    block: pa.Table, order: int
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Return n-gram hashes (shortest first), their end positions per order, and each word's row."""
    words, doc_lengths = word_hashes(block["text"])
    positions = concat_ranges(0, doc_lengths)
    ends_by_order = [
        np.flatnonzero(positions >= context_len).astype(np.int32)
        for context_len in range(order)
    ]
    ngrams, hashes = [], words
    for ends in ends_by_order:
        ngrams.append(np.maximum(hashes[ends] >> (64 - HASH_BITS), EMPTY_GRAM_HASH + 1))
        hashes = extend_hashes(np.roll(hashes, 1), words)
    return (
        np.concatenate(ngrams),
        ends_by_order,
        np.repeat(np.arange(len(doc_lengths), dtype=np.int32), doc_lengths),
    )


def _count_ngrams(order: int, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ngrams, ends_by_order, word_rows = _hash_ngrams(block, order)
    in_corpus = block["counted"].to_numpy()[word_rows]
    unique_ngrams, counts = np.unique(ngrams, return_counts=True)
    query_ngrams, query_counts = np.unique(
        ngrams[~in_corpus[np.concatenate(ends_by_order)]], return_counts=True
    )
    counts[np.searchsorted(unique_ngrams, query_ngrams)] -= query_counts
    return np.concatenate([EMPTY_GRAM_HASH, unique_ngrams]), np.concatenate(
        [[in_corpus.sum()], counts]
    )


def _score_block(
    order: int, backoff: float, block: pa.Table, totals: np.ndarray
) -> pa.Table:
    ngrams, ends_by_order, word_rows = _hash_ngrams(block, order)
    in_corpus = block["counted"].to_numpy()
    ngram_rows = word_rows[np.concatenate(ends_by_order)]
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    other_doc_counts = (
        totals[1:][ngram_ids]
        - _count_within_documents(ngram_ids, ngram_rows) * in_corpus[ngram_rows]
    )
    unigram_counts, *higher_order_counts = np.split(
        other_doc_counts, sizes_to_offsets([len(ends) for ends in ends_by_order])[1:-1]
    )

    def sum_per_document(
        values: np.ndarray | None, dtype: type = np.int64
    ) -> np.ndarray:
        return np.bincount(word_rows, values, block.num_rows).astype(dtype)

    n_words = sum_per_document(None)
    ratio = (unigram_counts + 1) / (totals[0] - n_words * in_corpus + 1)[word_rows]
    backoffs = np.zeros(len(word_rows))
    context_counts = unigram_counts
    for ends, counts in zip(ends_by_order[1:], higher_order_counts):
        seen = counts > 0
        # An n-gram's context is the (n-1)-gram that ends one word earlier.
        ratio[ends[seen]] = counts[seen] / context_counts[ends[seen] - 1]
        backoffs[ends[~seen]] += 1
        context_counts = np.zeros_like(unigram_counts)
        context_counts[ends] = counts
    scores = {
        "doc_id": block["doc_id"],
        "n_words": n_words,
        "n_backoffs": sum_per_document(backoffs),
        "n_unseen": sum_per_document(unigram_counts == 0),
        "log10_score": sum_per_document(
            np.log10(ratio) + backoffs * np.log10(backoff), np.float64
        ),
    }
    return pa.table(scores).filter(block["scored"])


def _count_within_documents(
    ngram_ids: np.ndarray, ngram_rows: np.ndarray
) -> np.ndarray:
    """For each n-gram occurrence, return the count of that n-gram within the same document."""
    packed_keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    sort_order = packed_keys.astype(np.uint32)
    packed_keys += ngram_rows[sort_order] - sort_order
    _, run_lengths = find_runs(packed_keys)
    counts = np.empty(len(ngram_ids), np.int32)
    counts[sort_order] = np.repeat(run_lengths.astype(np.int32), run_lengths)
    return counts
