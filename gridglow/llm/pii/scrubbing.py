"""Train a tagger from DataFrames, and detect and mask PII in a text column.

The network processes every character of every text. A null text is treated as empty and has no
spans. Rows are independent, so duplicate rows, null ids and empty inputs need no special handling,
and other columns are left unchanged.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from gridglow.llm.columns import map_chunks
from gridglow.llm.pii.labelling import generate_labelled_examples
from gridglow.llm.pii.network import TrainingConfig
from gridglow.llm.pii.patterns import find_pattern_spans
from gridglow.llm.pii.tagger import Tagger

SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, by_pattern: BOOLEAN>>"
SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
EXCERPT_CHARS = 300
NUM_SYNTHETIC_EXAMPLES = 20_000


def fit_tagger(
    labelled: DataFrame, max_rows: int = 20_000, plan: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger on at most ``max_rows`` rows of ``text`` and ``spans`` (kind, start, end)."""
    rows = _sample_by_hash(labelled.select("text", "spans"), max_rows)
    examples = (
        (text, [(s.kind, s.start, s.end) for s in spans or []]) for text, spans in rows
    )
    return Tagger.fit(examples, plan)


def bootstrap_tagger(
    docs: DataFrame, max_rows: int = 2_000, plan: TrainingConfig = TrainingConfig()
) -> Tagger:
    """Train a tagger without manual labels, on excerpts of at most ``max_rows`` texts.

    The spans are generated by :mod:`gridglow.llm.pii.labelling`.
    """
    n_offsets = greatest(length("text") - EXCERPT_CHARS, lit(1))
    start = pmod(F.hash("text"), n_offsets) + 1
    excerpt = substring("text", start, EXCERPT_CHARS).alias("text")
    excerpts = [row.text for row in _sample_by_hash(docs.select(excerpt), max_rows)]
    return Tagger.fit(
        generate_labelled_examples(excerpts, NUM_SYNTHETIC_EXAMPLES, plan.seed), plan
    )


def personal_data(text: Column | str, tagger: Tagger) -> Column:
    """Return PII spans: ``kind``, ``start`` and ``end`` in code points, and a ``by_pattern`` flag.

    Pattern matches come first and are always kept. The tagger adds the spans that they miss.
    """

    def detect_chunk(texts: pa.Array) -> pa.Array:
        return pa.array(
            _detect_spans(tagger, texts.fill_null("").to_pylist()),
            pa.list_(SPAN_ARROW_TYPE),
        )

    return map_chunks(detect_chunk, text, SPANS_SCHEMA)


def mask_pii(text: Column | str, tagger: Tagger) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Nulls are preserved.

    A value can fail validation only because it runs into the next one, such as a card number
    followed by an IP address. The masked text is therefore rescanned until no pattern matches.
    """
    return map_chunks(partial(_mask_chunk, tagger), text, "STRING")


def _detect_spans(
    tagger: Tagger, texts: list[str]
) -> list[list[tuple[str, int, int, bool]]]:
    spans = []
    for text, tagger_spans in zip(texts, tagger.spans(texts)):
        pattern_spans = find_pattern_spans(text)
        covered = bytearray(len(text))
        for _, start, end in pattern_spans:
            covered[start:end] = b"\1" * (end - start)
        # A tagger span mostly covered by pattern matches is the same value with other boundaries.
        new_spans = [
            span
            for span in tagger_spans
            if covered.count(0, *span[1:]) > covered.count(1, *span[1:])
        ]
        spans.append(
            [(*span, True) for span in pattern_spans]
            + [(*span, False) for span in new_spans]
        )
    return spans


def _mask_chunk(tagger: Tagger, chunk: pa.Array) -> pa.Array:
    texts = chunk.fill_null("").to_pylist()
    masked = map(_mask_spans, texts, _detect_spans(tagger, texts))
    return pa.array(list(masked), pa.string(), mask=chunk.is_null().to_numpy(False))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    while spans:
        parts, cursor = [], 0
        for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
        spans = find_pattern_spans(text)
    return text


def _sample_by_hash(df: DataFrame, max_rows: int) -> list[Row]:
    """Collect at most ``max_rows`` distinct rows with a non-null ``text``, sampled by its hash."""
    df = df.where(isnotnull("text"))
    hash_bucket = pmod(xxhash64("text"), lit(max(df.count(), 1)))
    return (
        df.where(hash_bucket < max_rows)
        .distinct()
        .orderBy(hash_bucket, *df.columns)
        .take(max_rows)
    )
