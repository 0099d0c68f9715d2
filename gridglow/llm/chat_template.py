r"""Render chat turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Roles
and text are escaped by adding a backslash wherever ``<`` and ``|`` are separated by zero or more
backslashes: ``<|`` becomes ``<\|``. This is reversible and prevents content from injecting control
tokens. Newlines and percent signs in roles are percent-encoded.

Null turns return null; null roles and texts are treated as empty. Nothing is truncated.
Concatenating the rendered parts of a conversation gives the same text as rendering it in full.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column

from gridglow.llm.chat_layouts import TURNS_SCHEMA
from gridglow.llm.columns import map_values

START, END = "<|im_start|>", "<|im_end|>"
FORMATTED_CHAT_SCHEMA = (
    "text STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)
TURN_PATTERN = re.compile(
    rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)
CONTROL_OPENING = re.compile(r"<(\\*)\|")
ESCAPED_OPENING = re.compile(r"<\\(\\*)\|")


def format_chat(
    turns: Column | str,
    learned: Collection[str] = ("assistant",),
    learn_end: bool = False,
) -> Column:
    """Render turns as a struct of ``text`` and ``loss_spans`` (code point offsets, end-exclusive).

    The loss mask covers the text of the ``learned`` roles, plus their end tokens if ``learn_end``.
    """
    return map_values(
        partial(_render, learned, learn_end), turns, FORMATTED_CHAT_SCHEMA
    )


def parse_chat(formatted: Column | str) -> Column:
    """Parse :func:`format_chat` output into ``turns`` and the ``loss_text`` its mask covers."""
    return map_values(_read, formatted, f"turns {TURNS_SCHEMA}, loss_text STRING")


def escape(text: str) -> str:
    return CONTROL_OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_OPENING.sub(r"<\1|", text)


def _render(
    learned: Collection[str], learn_end: bool, turns: list[dict] | None
) -> tuple | None:
    if turns is None:
        return None
    parts, spans, offset = [], [], 0
    for turn in filter(None, turns):
        role = (turn["role"] or "").replace("%", "%25").replace("\n", "%0A")
        header = f"{START}{escape(role)}\n"
        body = escape(turn["text"] or "")
        if turn["role"] in learned:
            start = offset + len(header)
            spans.append((start, start + len(body) + learn_end * len(END)))
        parts.append(f"{header}{body}{END}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _read(formatted: dict | None) -> tuple | None:
    if formatted is None:
        return None
    text = formatted["text"]
    turns = [
        (unquote(unescape(role)), unescape(body))
        for role, body in TURN_PATTERN.findall(text)
    ]
    loss_texts = (
        unescape(text[span["start"] : span["end"]]) for span in formatted["loss_spans"]
    )
    return turns, "".join(loss_texts)
