from __future__ import annotations

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridglow.llm import queries
from gridglow.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    SHORT_WORD_LENGTH,
    ByteBpe,
    decode_ids,
    encode_text,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_with_ids,
    generate_text,
    sha256,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "the",
    "aaa",
    "12",
    "é",
    "\x1c",
]
mixed_texts = st.lists(st.text(max_size=5) | st.sampled_from(FRAGMENTS)).map("".join)


@pytest.fixture(scope="module")
def ours() -> ByteBpe:
    return ByteBpe()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )


def assert_same_token_ids(
    tokenizer: ByteBpe, reference: Tokenizer, texts: list[str]
) -> None:
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        reference.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(deadline=None)
@given(st.lists(mixed_texts, max_size=4))
def test_encode_matches_reference_for_arbitrary_text(ours, library, texts):
    assert_same_token_ids(ours, library, texts)


def test_encode_matches_reference_for_long_words_and_repeated_characters(ours, library):
    letters = generate_text(0, 4000).replace(" ", "")
    lengths = (SHORT_WORD_LENGTH - 1, SHORT_WORD_LENGTH, SHORT_WORD_LENGTH + 1, 20_000)
    long_texts = (letters, "a" * 20_000, "=" * 20_000, " " * 20_000, "漢" * 20_000)
    assert_same_token_ids(
        ours, library, [text[:length] for text in long_texts for length in lengths]
    )


def test_encode_matches_reference_for_random_code_points(ours, library):
    code_points = random.Random(0).sample(
        [*range(0xD800), *range(0xE000, 0x40000)], 20_000
    )
    assert_same_token_ids(
        ours, library, [f"{chr(code_point)}'s" for code_point in code_points]
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(ours, library, token_ids):
    decoded = ours.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(token_ids, skip_special_tokens=False)]


def test_token_round_trip_matches_reference(spark, corpus, library):
    corpus_dir, texts = corpus
    expected_ids = {
        i: library.encode(text or "", add_special_tokens=False).ids
        for i, text in texts.items()
    }
    result_df = queries.token_round_trip(spark, corpus_dir)
    assert collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == {
        i: (
            len(expected_ids[i]),
            sha256(",".join(map(str, expected_ids[i]))),
            sha256(text or ""),
        )
        for i, text in texts.items()
    }


def test_handles_nulls_and_duplicate_rows(spark, ours):
    docs_df = make_documents_with_ids(spark, [(None, None), (1, "Hello"), (1, "Hello")])
    encoded_df = docs_df.withColumn("ids", encode_text("text", ours))
    assert sorted(row.ids for row in encoded_df.collect()) == [[], [15496], [15496]]
    invalid_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(NULL, 15496, -1))) AS ids"
    )
    assert invalid_ids_df.select(decode_ids("ids", ours)).collect() == [
        ("",),
        ("Hello",),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
