from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridglow.llm.gram_counts import (
    DEFAULT_FAN_OUT,
    FAN_OUT_SETTING,
    ShuffleStage,
    plan_shuffle_stages,
)
from gridglow.llm.lm_scoring import stupid_backoff_scores
from gridglow.llm.shingles import build_shingle_sets
from gridglow.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    generate_text,
)

HASH_BITS = 56
hashes = st.integers(0, 2**HASH_BITS - 1)


def route_hash(
    stages: list[ShuffleStage], partition_id: int, gram_hash: int
) -> tuple[int, int]:
    """Return a hash's final partition and its remainder after all shuffle stages."""
    for stage in stages:
        bucket, gram_hash = divmod(gram_hash, stage.width)
        assert bucket < stage.fan_out
        [partition_id] = stage.partitions(partition_id, np.array([bucket])).tolist()
    return partition_id, gram_hash


@given(st.integers(1, 10**9), st.integers(2, 10_000), hashes, hashes, st.data())
def test_hashes_route_to_same_key_iff_equal(
    num_blocks, max_fan_out, hash_a, hash_b, data
):
    stages = plan_shuffle_stages(num_blocks, HASH_BITS, max_fan_out)
    block_a, block_b = (data.draw(st.integers(0, num_blocks - 1)) for _ in range(2))
    assert all(stage.fan_out <= max_fan_out for stage in stages)
    assert route_hash(stages, block_a, hash_a) == route_hash(stages, block_b, hash_a)
    is_same_key = route_hash(stages, block_a, hash_a) == route_hash(
        stages, block_b, hash_b
    )
    assert is_same_key == (hash_a == hash_b)


@pytest.mark.parametrize(
    ("blocks", "fan_outs"),
    [(1, [1]), (8192, [8192]), (8193, [91, 91]), (25_000_000, [5000, 5000])],
)
def test_plan_uses_fewest_shuffle_stages(blocks, fan_outs):
    assert [
        stage.fan_out
        for stage in plan_shuffle_stages(blocks, HASH_BITS, DEFAULT_FAN_OUT)
    ] == fan_outs


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match=FAN_OUT_SETTING):
        plan_shuffle_stages(5, HASH_BITS, 1)


@pytest.mark.parametrize(
    ("operator", "max_fan_out"),
    [
        (stupid_backoff_scores, 3),
        (remove_repeated_passages, 6),
        (lambda docs_df: build_shingle_sets(docs_df, 5, 75), 6),
    ],
)
def test_multi_stage_shuffle_matches_single_stage(
    spark, small_blocks, configure, operator, max_fan_out
):
    near_duplicates = [
        mutate_text(generate_text(seed % 20, 300), seed, seed % 4)
        for seed in range(120)
    ]
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, *near_duplicates])
    single_stage_rows = sorted(operator(docs_df).collect())
    configure(FAN_OUT_SETTING, str(max_fan_out))
    assert sorted(operator(docs_df).collect()) == single_stage_rows
