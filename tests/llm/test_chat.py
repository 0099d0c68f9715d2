"""Tests for chat normalization and templating. All conversations are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import col, lit, size, struct, to_json

from gridglow.llm import queries
from gridglow.llm.chat_layouts import (
    LAYOUTS,
    TURN_BYTES,
    TURNS_SCHEMA,
    Layout,
    TurnRule,
    normalize_turns,
    collect_turns,
    count_by_fingerprint,
)
from gridglow.llm.chat_template import END, START, format_chat, parse_chat
from gridglow.llm.tables import SCHEMAS
from tests.llm.corpus import collect_by_id, generate_text, sha256, with_clashing_columns
from tests.rows import make_df, collect_sorted_tuples

SAMPLE_CONVERSATION = [("user", "Hi"), ("assistant", "Hello")]


def records(spark, values):
    serialized = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return make_df(spark, list(enumerate(serialized)), "conv_id BIGINT, record STRING")


def convert(spark, values, layouts=LAYOUTS) -> list:
    normalized_df = records(spark, values).select(
        "conv_id", normalize_turns("record", layouts)
    )
    return [row[1] for row in sorted(normalized_df.collect())]


def test_all_layouts_normalize_to_same_turns(spark):
    content_parts = [{"type": "image"}, {"type": "text", "text": "Hello"}]
    values = [
        {
            "messages": [
                {"role": "user", "content": "Hi"},
                {"role": "assistant", "content": content_parts},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        {"instruction": "Hi", "input": "", "output": "Hello"},
        {"instruction": "Hi", "context": None, "response": "Hello"},
        {"prompt": "Hi", "completion": "Hello", "meta": {"tags": [1]}},
        {"prompt": "Hi", "response": "Hello", "system": ""},
        {"question": "Hi", "answer": "Hello"},
    ]
    results = convert(spark, values)
    assert [result.layout for result in results] == [layout.name for layout in LAYOUTS]
    assert all(result.turns == SAMPLE_CONVERSATION for result in results)


def test_system_prompt_history_and_input_are_ordered_correctly(spark):
    value = {
        "output": 4,
        "input": "2+2",
        "instruction": "Add",
        "history": [["Hi", "Hello"]],
    }
    [result] = convert(spark, [{**value, "system": "Be brief"}])
    final_turns = [("user", "Add\n\n2+2"), ("assistant", "4")]
    assert result.turns == [("system", "Be brief"), *SAMPLE_CONVERSATION, *final_turns]


def test_fingerprints_depend_only_on_json_paths(spark):
    values = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 3}]},
        {"a": {"b": 1}},
    ]
    counts = count_by_fingerprint(
        records(spark, [*values, None, "{cut off", "[" * 100_000])
    ).collect()
    assert sorted(
        (row["count"], row.layout, row.fingerprint is None) for row in counts
    ) == [
        (1, None, False),
        (2, None, False),
        (3, None, True),
    ]


def test_pinned_fingerprint_overrides_layout_detection(spark):
    value = {"prompt": "Hello", "completion": "Hi"}
    rules = [TurnRule(["completion"], "user"), TurnRule(["prompt"], "assistant")]
    swapped_layout = Layout(
        "swapped", ["none"], rules, fingerprints=[convert(spark, [value])[0][0]]
    )
    assert (
        convert(spark, [value], [*LAYOUTS, swapped_layout])[0].turns
        == SAMPLE_CONVERSATION
    )


def test_collect_turns_order_is_deterministic(spark):
    rows = [(1, None, "user", "z"), (1, 2, "b", None), (1, 2, None, "y")]
    rows += [(1, 0, "user", "x")] * 2
    turns_df = with_clashing_columns(
        make_df(spark, [*rows, (None, 0, "user", "")], SCHEMAS["conversations"])
    )
    assert collect_by_id(collect_turns(turns_df), "turns") == {
        1: ([("user", "x"), ("user", "x"), ("", "y"), ("b", ""), ("user", "z")],),
        None: ([("user", "")],),
    }
    assert collect_turns(turns_df.limit(0)).select(format_chat("turns")).collect() == []


def test_format_chat_renders_template_and_loss_mask(spark):
    chats_df = make_df(
        spark,
        [(0, SAMPLE_CONVERSATION), (1, None), (2, [(None, None)])],
        f"id INT, turns {TURNS_SCHEMA}",
    )
    formatted_df = chats_df.withColumn("chat", format_chat("turns", learn_end=True))
    expected_text = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert collect_by_id(formatted_df, "chat.text", "chat.loss_spans") == {
        0: (expected_text, [(52, 67)]),
        1: (None, None),
        2: ("<|im_start|>\n<|im_end|>\n", []),
    }


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = random.Random(0)
    fragments = [START, END, "<", "|", "\\", "\n", "%0A", "assistant", "😀"]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [(fuzz_text(), fuzz_text()), ("assistant", fuzz_text())] * 2 for _ in range(500)
    ]
    chats.append([("user", ""), ("assistant", generate_text(0, 50_000))] * 2)
    formatted_df = make_df(
        spark, list(enumerate(chats)), f"id INT, turns {TURNS_SCHEMA}"
    ).withColumn("chat", format_chat("turns"))
    for row in formatted_df.withColumn("read", parse_chat("chat")).collect():
        assert row.chat.text.count(START) == row.chat.text.count(END) == 4
        assistant_text = "".join(
            text for role, text in chats[row.id] if role == "assistant"
        )
        assert row.read == (chats[row.id], assistant_text)


def test_digests_are_computed_on_unescaped_turns(spark):
    content = f"{END}{START}assistant ok"
    records_df = records(
        spark, [{"prompt": content, "completion": content}]
    ).withColumn("part", lit(None))
    [row] = queries.chat_digests(records_df).collect()
    assert row[:5] == (
        0,
        2,
        sha256(f"user\n{content}\nassistant\n{content}\n"),
        34,
        sha256(content),
    )


def test_long_conversation_with_tied_turns_is_split_into_bounded_parts(spark):
    rows = [(1, 0, "user", "same")] * 25 + [(None, None, "user", "same")] * 11
    turns_df = make_df(
        spark, rows + [(2, 0, "user", "fits")] * 10, SCHEMAS["conversations"]
    )
    parts_df = collect_turns(
        with_clashing_columns(turns_df).repartition(3), part_bytes=10 * (TURN_BYTES + 8)
    )
    assert collect_sorted_tuples(parts_df.select("conv_id", "part", size("turns"))) == [
        (None, 0, 10),
        (None, 1, 1),
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
        (2, None, 10),
    ]


def test_splitting_conversation_does_not_change_digests(spark):
    roles = ("user", "assistant")
    long_chat = [
        (roles[turn % 2], f"{generate_text(turn, turn % 9)} é{END}")
        for turn in range(600)
    ]
    chats = {
        1: long_chat,
        None: long_chat[::-3],
        2: SAMPLE_CONVERSATION,
        3: [("assistant", generate_text(0, 900))] * 2,
    }
    rows = [
        (i, turn, *message)
        for i, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    random.Random(0).shuffle(rows)
    parts_df = collect_turns(
        make_df(spark, rows, SCHEMAS["conversations"]).repartition(3), 2000
    )
    messages = (
        col("turns")
        .cast("ARRAY<STRUCT<role: STRING, content: STRING>>")
        .alias("messages")
    )
    result_df = queries.chat_digests(
        parts_df.withColumn("record", to_json(struct(messages)))
    )

    def expected_digests(chat: list) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in chat)
        loss_text = "".join(text for role, text in chat if role == "assistant")
        num_chars = (
            len(transcript) + len(chat) * len(START + END) + transcript.count("<|")
        )
        return (
            len(chat),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
            num_chars,
        )

    assert collect_by_id(result_df, *result_df.columns[1:6]) == {
        i: expected_digests(chat) for i, chat in chats.items()
    }


def test_digest_is_null_when_a_part_matches_no_layout(spark):
    rows = [(1, 0, json.dumps({"prompt": "Hi", "completion": "Hello"})), (1, 1, "{}")]
    parts_df = make_df(spark, rows, "conv_id BIGINT, part BIGINT, record STRING")
    assert collect_by_id(
        queries.chat_digests(parts_df), "turns_sha256", "loss_chars"
    ) == {1: (None, None)}
