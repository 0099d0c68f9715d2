"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridglow.llm.tables import SCHEMAS
from tests.rows import make_df

# Names that collide with the operators' intermediate columns.
CLASHING_NAMES = (
    "row",
    "group",
    "count",
    "size",
    "block",
    "copies",
    "digest",
    "kept",
    "spans",
    "words",
    "rank",
    "bin",
    "total",
    "window",
    "document",
    "component",
    "keeper",
    "point",
    "id",
    "payload",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, word_letters))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[generate_text(rng.random(), 1)], [], [words[index]] * 2]
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    " one  two ",
    "one\ntwo",
    "É é İ K ß ẞ",
    "é é i̇ k ß ß",
    "no break em\u0085next\x1cfile \x00nul 😀 漢字 é",
    "a" * 3000,
    "ab " * 700,
    "same line\n\n \nsame line\nsame line\r\n \n#*$%&|<>",
    generate_text(1, 300),
    generate_text(1, 300),
    mutate_text(generate_text(1, 300), 2, 2),
    "é" * 201,
    generate_text(3, 30_000) + " " + generate_text(1, 90),
]


def make_document_rows(texts: Sequence[str | None]) -> list[tuple]:
    return [
        (i, text, "en", "web", text and len(text) or 0) for i, text in enumerate(texts)
    ]


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, make_document_rows(texts), SCHEMAS["documents"]).repartition(
        3
    )


def make_documents_with_ids(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build documents from ``(doc_id, text)`` rows, padding with nulls and adding clashing columns."""
    padded_rows = [(*row, None, None, None) for row in rows]
    return with_clashing_columns(make_df(spark, padded_rows, SCHEMAS["documents"]))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_NAMES})


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the first column of ``df``, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
