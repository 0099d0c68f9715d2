"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

from __future__ import annotations

import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridglow.llm import queries
from gridglow.llm.pii.labelling import generate_labelled_examples
from gridglow.llm.pii.network import BiLstmCrf, TrainingConfig
from gridglow.llm.pii.patterns import find_pattern_spans
from gridglow.llm.pii.scrubbing import bootstrap_tagger, fit_tagger, mask_pii
from gridglow.llm.tables import read_corpus_table
from tests.llm.corpus import (
    collect_by_id,
    make_documents_with_ids,
    generate_text,
    sha256,
)
from tests.rows import make_df

FRAGMENTS = [
    "a",
    "@",
    ".",
    " ",
    "-",
    "+",
    "(",
    "0",
    "25",
    "256",
    "1.2",
    "4111",
    "1111",
    "é",
    "b.c",
]


def is_card_number(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) << position % 2) for position, digit in enumerate(digits[::-1])
    )
    return 16 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


def find_pii_reference(text: str) -> list[tuple]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_card_number(extract_digits(m))),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_data):
    return bootstrap_tagger(read_corpus_table(spark, sample_data, "documents"))


@pytest.fixture
def tiny_network() -> BiLstmCrf:
    rng = np.random.default_rng(1)
    network = BiLstmCrf.untrained(
        np.arange(4), 3, TrainingConfig(hidden=3, embedding=2), rng
    )
    return BiLstmCrf(*(w + rng.normal(0, 0.3, w.shape) for w in vars(network).values()))


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_pii_reference(text)


def test_invalid_matches_are_not_retried_and_long_runs_take_linear_time():
    assert find_pattern_spans("😀 4111 1111 1111 1111 x") == [("card", 2, 21)]
    assert find_pattern_spans("1 4111 1111 1111 1111 or 300.1.1.1.1") == []
    digit_runs = "0" * 300_000 + "@ " + "0" * 9_000 + ".1.2.3"
    assert find_pattern_spans(digit_runs) == [("ip", 300_002, 309_008)]


def test_gradients_match_finite_differences(tiny_network):
    rng = np.random.default_rng(2)
    batch = rng.integers(4, size=(6, 2)), rng.integers(3, size=(6, 2))
    loss, gradients = tiny_network.loss_and_gradients(*batch)
    for weights, gradient in zip(vars(tiny_network).values(), gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-7
            numerical_gradient = (
                tiny_network.loss_and_gradients(*batch)[0] - loss
            ) / 1e-7
            weights[index] -= 1e-7
            assert numerical_gradient == pytest.approx(gradient[index], abs=1e-4)


def test_decode_returns_most_likely_path(tiny_network):
    paths = [np.array(path)[:, None] for path in product(range(3), repeat=4)]
    for symbols in np.random.default_rng(3).integers(4, size=(5, 4, 1)):
        probabilities = np.exp(
            [-tiny_network.loss_and_gradients(symbols, path)[0] for path in paths]
        )
        _, tags, margins = tiny_network.decode(symbols)
        assert probabilities.sum() == pytest.approx(1)
        assert (tags.sum(axis=1) == paths[probabilities.argmax()].ravel()).all()
        assert margins.sum() == pytest.approx(
            np.log(probabilities.max() / probabilities[0])
        )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    texts, true_spans = zip(
        *generate_labelled_examples(
            [generate_text(seed, 50) for seed in range(99)], 2000, seed=77
        )
    )
    predicted_spans = tagger.spans(texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives >= 0.95 * sum(map(len, predicted_spans))
    assert true_positives >= 0.85 * sum(map(len, true_spans))


def test_detects_full_span_across_window_boundaries(tagger):
    secret = "9f2c47b1e08a65d3c7f41b92a0e5d8637c1f4b0a"
    filler = generate_text(1, 100)
    texts = [
        f'{filler[:prefix_length]} token = "{secret}" {filler}'
        for prefix_length in range(100, 260, 3)
    ]
    for text, spans in zip(texts, replace(tagger, window=128, overlap=32).spans(texts)):
        assert [(kind, text[start:end]) for kind, start, end in spans] == [
            ("secret", secret)
        ]


def test_no_false_positives_on_plain_text(tagger, sample_texts):
    plain_texts = [
        text for text in sample_texts.values() if not re.search("[0-9@]|[A-Z]{9}", text)
    ]
    hard_negatives = [
        "." * 300,
        "a" * 3000,
        "漢字" * 400,
        generate_text(3, 99).replace(" ", "."),
        "0 1 2 3 " * 9,
    ]
    assert not any(tagger.spans(plain_texts + hard_negatives))


def test_query_output_includes_all_pattern_spans(spark, corpus, tagger, monkeypatch):
    monkeypatch.setattr(queries, "bootstrap_tagger", lambda docs: tagger)
    data_dir, texts = corpus
    spans_df = queries.personal_data_spans(spark, data_dir)
    rows = collect_by_id(spans_df, *spans_df.columns[1:])
    assert rows.keys() == texts.keys()
    for doc_id, (*counts, digest, spans) in rows.items():
        expected_spans = find_pii_reference(texts[doc_id] or "")
        entries = [f"{kind}:{start}:{end}" for kind, start, end in expected_spans]
        assert counts == [
            sum(f"n_{s[0]}" == name for s in expected_spans)
            for name in spans_df.columns[1:5]
        ]
        assert digest == sha256(",".join(entries))
        assert [entry for entry in spans.split(",") if entry in entries] == entries


def test_masks_both_pattern_and_model_detections(spark, tagger):
    cases = {
        1: ("é write to ann.42@mail3.example.com today", "é write to [EMAIL] today"),
        2: ("call (555) 010-4477 or +1 10.20.30.40 now", "call [PHONE] or [PHONE] now"),
        3: ("use password=7c1f4b0a9f2c47b1e0 there", "use password=[SECRET] there"),
        4: ("version 3.12 of 2024-01-31 costs $120.50",) * 2,
        5: ("", ""),
        None: (None, None),
    }
    docs = make_documents_with_ids(
        spark, [(doc_id, text) for doc_id, (text, _) in cases.items()]
    )
    masked = collect_by_id(
        docs.withColumn("text", mask_pii("text", tagger)), "text", "spans"
    )
    assert masked == {doc_id: (text, "my spans") for doc_id, (_, text) in cases.items()}


def test_masked_text_has_no_remaining_pattern_matches(spark, tagger):
    rng = Random(0)
    pii_values = ["4111 1111 1111 1111", "10.0.0.1", "+1 555 010 4477"]
    dense_pii_texts = [
        "".join(rng.choices([*FRAGMENTS, *pii_values * 3], k=12)) for _ in range(2000)
    ]
    docs = make_documents_with_ids(
        spark, list(enumerate(["4111 1111 1111 1111 10.0.0.1", *dense_pii_texts]))
    )
    pattern_only_mask = mask_pii("text", replace(tagger, min_lead=np.inf))
    masked = collect_by_id(docs.withColumn("text", pattern_only_mask), "text")
    assert masked[0] == ("[CARD] [IP]",)
    assert not any(find_pii_reference(text) for (text,) in masked.values())


def test_fit_tagger_learns_from_labelled_spans(spark):
    def make_example(seed: int) -> tuple:
        prefix = f"{generate_text(seed, 6)} pin "
        span = ("secret", len(prefix), len(prefix) + 12)
        return f"{prefix}{(seed + 9) ** 17 % 10**12:012} {generate_text(-seed, 3)}", [
            span
        ]

    schema = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    labelled_df = make_df(
        spark, [*map(make_example, range(300)), (None, None), ("plain", None)], schema
    )
    texts, spans = zip(*map(make_example, range(300, 320)))
    assert fit_tagger(labelled_df, plan=TrainingConfig(steps=120)).spans(texts) == list(
        spans
    )
