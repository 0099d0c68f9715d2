"""Normalize instruction and chat records with different layouts into a common list of turns.

Each record is a JSON string. Its *fingerprint* is a hash of its nested field paths, such as
``messages[].role``, so records with the same structure share a fingerprint. The fingerprint selects
a :class:`Layout`, a declarative mapping of the fields that hold roles and text. Supporting a new
dataset only requires a new entry in the list of layouts.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.ordered import OrderedRows
from gridglow.llm.columns import map_values

TURNS_SCHEMA = "ARRAY<STRUCT<role: STRING, text: STRING>>"
FINGERPRINT_CACHE_SIZE = 100_000
TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
# Target part size for long conversations, and the per-turn overhead on top of role and text.
PART_BYTES, TURN_BYTES = 4 * 2**20, 64


@dataclass(frozen=True)
class TurnRule:
    """A rule that extracts one turn by concatenating the values at the ``text`` paths.

    The role is either fixed or read from ``role_at``. An ``optional`` turn is skipped if empty.
    """

    text: Sequence[str]
    role: str = ""
    role_at: str | None = None
    optional: bool = False


@dataclass(frozen=True)
class ForEachRule:
    """A rule that applies ``turns`` to each value at ``path``, with paths relative to the value."""

    path: str
    turns: Sequence[TurnRule]


@dataclass(frozen=True)
class Layout:
    """A field mapping for records that contain every path in ``requires``.

    It also matches records listed in ``fingerprints``, taking precedence over other layouts.
    """

    name: str
    requires: Sequence[str]
    rules: Sequence[TurnRule | ForEachRule]
    role_names: Mapping[str, str] = field(default_factory=dict)
    fingerprints: Sequence[str] = ()


def _prompt_response_layout(
    name: str, prompt_paths: Sequence[str], response_path: str
) -> Layout:
    history = ForEachRule(
        "history[]", [TurnRule(["0"], "user"), TurnRule(["1"], "assistant")]
    )
    rules = [
        SYSTEM_TURN_RULE,
        history,
        TurnRule(prompt_paths, "user"),
        TurnRule([response_path], "assistant"),
    ]
    return Layout(name, [prompt_paths[0], response_path], rules)


SYSTEM_TURN_RULE = TurnRule(["system", "system_prompt"], "system", optional=True)
LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        [
            SYSTEM_TURN_RULE,
            ForEachRule(
                "messages[]", [TurnRule(["content", "content[].text"], role_at="role")]
            ),
        ],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        [
            SYSTEM_TURN_RULE,
            ForEachRule("conversations[]", [TurnRule(["value"], role_at="from")]),
        ],
        role_names={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    _prompt_response_layout("instruction_output", ["instruction", "input"], "output"),
    _prompt_response_layout(
        "instruction_response", ["instruction", "context"], "response"
    ),
    _prompt_response_layout("prompt_completion", ["prompt"], "completion"),
    _prompt_response_layout("prompt_response", ["prompt"], "response"),
    _prompt_response_layout("question_answer", ["question", "context"], "answer"),
)


def normalize_turns(
    record: Column | str, layouts: Sequence[Layout] = LAYOUTS
) -> Column:
    """Parse a JSON record into a struct of its ``fingerprint``, ``layout`` name and ``turns``.

    The first matching layout is used. Layout and turns are null if none matches; the fingerprint is
    also null if the record is null or invalid JSON. Null roles and texts become empty strings, text
    is never truncated, duplicate turns are preserved, and unmapped fields are ignored.
    """
    overrides = {
        fingerprint: layout for layout in layouts for fingerprint in layout.fingerprints
    }
    layout_cache: dict[str, Layout | None] = {}

    def normalize_record(text: str | None) -> tuple:
        try:
            parsed = json.loads(text)
            paths = set(_field_paths(parsed))
        except (TypeError, ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matches = (
                layout for layout in layouts if paths.issuperset(layout.requires)
            )
            layout_cache[fingerprint] = overrides.get(fingerprint) or next(
                matches, None
            )
        if layout := layout_cache[fingerprint]:
            return (
                fingerprint,
                layout.name,
                list(_extract_turns(parsed, layout.rules, layout.role_names)),
            )
        return fingerprint, None, None

    return map_values(
        normalize_record,
        record,
        f"fingerprint STRING, layout STRING, turns {TURNS_SCHEMA}",
    )


def count_by_fingerprint(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``record`` values per fingerprint. A null ``layout`` indicates a missing mapping."""
    normalized_df = records.select(
        normalize_turns("record", layouts).alias("converted")
    )
    return normalized_df.groupBy("converted.fingerprint", "converted.layout").count()


def collect_turns(df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Group ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)`` rows.

    A conversation of up to ``part_bytes`` becomes one row with a null ``part``. Longer ones are
    split at turn boundaries into rows of roughly that size, with ``part`` increasing from 0, to
    distribute them across tasks. Turns are never split or dropped, regardless of length.

    Null roles and texts become empty strings. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows are preserved. Rows with a null id form a single conversation.
    Other columns are ignored, and empty input produces an empty result.
    """
    if part_bytes < 1:
        raise ValueError("a part must have room for at least one byte")
    turns = df.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("key"),
        isnull("turn").alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    ).withColumn(
        "bytes", octet_length("role").cast("long") + octet_length("text") + TURN_BYTES
    )
    sizes = turns.groupBy("key").agg(F.sum("bytes").alias("total"))
    oversized = LookupTable(sizes.where(col("total") > part_bytes), ["key"])
    parts = oversized.join(turns, "left_anti").withColumn(
        "part", lit(None).cast("long")
    )
    if not oversized.is_empty:
        parts = parts.unionByName(
            _assign_parts(oversized.join(turns, "left_semi"), part_bytes)
        )
    sorted_turns = sort_array(collect_list(struct(*TURN_SORT_COLUMNS)))
    output_turns = transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    return parts.groupBy("key.conv_id", "part").agg(output_turns.alias("turns"))


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` based on its byte offset within the conversation."""
    running_totals = OrderedRows.sort(
        turns, "key", *TURN_SORT_COLUMNS
    ).with_running_total("end", col("bytes"))
    offsets_df = running_totals.rows.withColumn("start", col("end") - col("bytes"))
    base_offsets = LookupTable(
        offsets_df.groupBy("key").agg(F.min("start").alias("opening")), ["key"]
    )
    part = expr(f"(start - opening) div {part_bytes}")
    return base_offsets.join(offsets_df).select(*turns.columns, part.alias("part"))


def _field_paths(value: Any, path: str = "") -> Iterator[str]:
    yield path
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for item in value:
            yield from _field_paths(item, f"{path}[]")


def _extract_turns(
    record: Any, rules: Sequence[TurnRule | ForEachRule], role_names: Mapping[str, str]
) -> Iterator[tuple[str, str]]:
    for rule in rules:
        if isinstance(rule, ForEachRule):
            for item in _resolve_path(record, rule.path):
                yield from _extract_turns(item, rule.turns, role_names)
        elif (text := _extract_text(record, rule.text)) or not rule.optional:
            role = _extract_text(record, [rule.role_at]) if rule.role_at else rule.role
            yield role_names.get(role, role), text


def _extract_text(record: Any, paths: Sequence[str]) -> str:
    values = (value for path in paths for value in _resolve_path(record, path))
    texts = (str(value) for value in values if isinstance(value, str | int | float))
    # JSON can encode unpaired surrogates, which are not valid in Spark strings.
    return "\n\n".join(filter(None, texts)).encode(errors="replace").decode()


def _resolve_path(record: Any, path: str) -> list:
    """Return the values at ``path``. Each segment is a field or index; ``[]`` expands a list."""
    values = [record]
    for segment in path.split("."):
        values = [_get_child(value, segment.removesuffix("[]")) for value in values]
        if segment.endswith("[]"):
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _get_child(value: Any, name: str) -> Any:
    if isinstance(value, list) and name.isdigit() and int(name) < len(value):
        return value[int(name)]
    return value.get(name) if isinstance(value, dict) else None
