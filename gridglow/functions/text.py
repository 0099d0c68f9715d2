"""Column expressions for parsing words, hashtags, language codes and numbers from free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    trim,
)

from gridglow.functions.columns import ColumnLike

WORD_PATTERN = r"[\p{L}\p{N}]+"
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
PADDED_DECIMAL_PATTERN = (
    r"\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)
UNDETERMINED_LANGUAGE = "und"


def extract_words(text: ColumnLike = "text") -> Column:
    """Tokenize text into lowercase alphanumeric words, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def extract_hashtags(text: ColumnLike = "text") -> Column:
    """Extract distinct hashtags, lowercased and without the leading ``#``."""
    return array_distinct(regexp_extract_all(lower(text), lit(HASHTAG_PATTERN), 1))


def normalize_language(code: ColumnLike = "lang") -> Column:
    """Trim and lowercase a language code, defaulting to ``und`` if it is null or blank."""
    return coalesce(nullif(trim(lower(code)), lit("")), lit(UNDETERMINED_LANGUAGE))


def parse_decimal(text: ColumnLike) -> Column:
    """Parse a decimal string as a double, returning null for invalid input.

    Stricter than a cast, which also accepts ``NaN``, ``Infinity``, ``0x1p3`` and ``5f``.
    """
    return regexp_extract(text, PADDED_DECIMAL_PATTERN, 1).try_cast("double")
