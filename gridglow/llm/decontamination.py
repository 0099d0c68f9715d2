"""Finding and removing benchmark text in training documents, with built-in functions only.

Words are runs of ASCII letters and digits and of anything beyond ASCII, with A to Z lower-cased. A
*window* is ``width`` consecutive words of a benchmark item, or all the words of a shorter one. The
windows' hashes are broadcast once their size has been checked, and every window of a document is
probed against them where the document is read. Only the hits go on, to be verified word by word.

A null text has no words, in either table, and texts of any length are scanned whole. A document is
known by its id together with its text, so ids may be null or repeated; repeated rows each get their
result. An item without an id causes hits but is not listed. Empty tables give no hits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from gridglow.distributed.lookups import LookupTable

DEFAULT_NGRAM_SIZE = 10
# Listed one by one: Java looks those up in a table, and is several times slower with ranges.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the ``item_ids`` found and the hit ``spans``.

    Spans are the maximal runs of hit words, counted from 0 with the end excluded.
    """
    n_words = regexp_count(coalesce("row.text", lit("")), lit(WORD_PATTERN))
    n_hit = aggregate(
        "spans", lit(0), lambda total, span: total + span.end - span.start
    )
    return _with_hits(docs.select("doc_id", "text"), benchmark, width).select(
        "row.doc_id",
        n_words.cast("long").alias("n_words"),
        n_hit.cast("long").alias("n_hit"),
        "item_ids",
        "spans",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """The rows without any hit, with all their columns, whatever those are called."""
    return _with_hits(docs, benchmark, width).where(size("spans") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = DEFAULT_NGRAM_SIZE
) -> DataFrame:
    """All rows and columns, with each hit word and the separators after it cut from ``text``."""
    text = col("row.text")
    opening = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    words = regexp_extract_all(text, lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0)
    gaps = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", size("words")),
        lambda start, end: array_join(F.slice("words", start + 1, end - start), ""),
    )
    cleaned = when(isnull("words"), text).otherwise(
        concat(opening, array_join(gaps, ""))
    )
    return (
        _with_hits(docs, benchmark, width)
        .withColumn("words", when(size("spans") > 0, words))
        .select(col("row").withField("text", cleaned).alias("row"))
        .select("row.*")
    )


def _with_hits(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Each document as the struct ``row``, with its ``spans`` and ``item_ids``, possibly empty."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    document = struct("doc_id", xxhash64("text").alias("text_hash")).alias("document")
    hits = _find_hits(
        docs.select(document, _words()), _build_benchmark_lookup(benchmark, width)
    )
    # A set, so that the length of one text bounds it however often that row is repeated.
    places = collect_set(struct("start", "end"))
    per_document = hits.groupBy("document").agg(
        sort_array(places["start"]).alias("starts"),
        sort_array(places["end"]).alias("ends"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )
    found = LookupTable(
        per_document.select("document", _merge_hit_spans(), "item_ids"), ["document"]
    )
    joined = found.join(docs.select(document, struct("*").alias("row")), "left")
    return joined.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "item_ids")}
    )


def _words() -> Column:
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    # As a generator's result, the array is computed once and not again inside later filters.
    return explode(array(regexp_extract_all(lowered, lit(WORD_PATTERN), 0))).alias(
        "words"
    )


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """One row for every ``window`` of ``length`` in the array ``words``, with its ``start``."""
    last = size("words") - col("length")
    return (
        texts.where(last >= 0)
        .withColumn("start", explode(sequence(lit(0), last)))
        .withColumn("window", F.slice("words", col("start") + 1, col("length")))
        .drop("words")
    )


def _build_benchmark_lookup(benchmark: DataFrame, width: int) -> LookupTable:
    items = benchmark.select("item_id", _words()).where(size("words") > 0)
    windows = _explode_ngrams(
        items.withColumn("length", least(size("words"), lit(width)))
    )
    item_ids = collect_set("item_id").alias("item_ids")
    return LookupTable(windows.groupBy("window").agg(item_ids), ["window"])


def _find_hits(texts: DataFrame, tests: LookupTable) -> DataFrame:
    """The verified occurrences of test windows: ``document``, ``start``, ``end``, ``item_ids``."""
    hashed = xxhash64("window").alias("hash")
    hashes = LookupTable(tests.table.select(hashed), ["hash"])
    lengths = tests.table.agg(collect_set(size("window"))).first()[0]
    windows = _explode_ngrams(
        texts.withColumn("length", explode(lit(lengths).cast("array<int>")))
    )
    suspects = hashes.join(windows.select("*", hashed), "left_semi")
    end = col("start") + col("length")
    return tests.join(suspects).select(
        "document", "start", end.alias("end"), "item_ids"
    )


def _merge_hit_spans() -> Column:
    """Merge hits into spans. With both sorted, a gap lies between an end and the next start."""
    starts = col("starts")
    ends = col("ends")
    at_edge = lit(True)
    first = F.filter(
        starts, lambda start, i: coalesce(start > get(ends, i - 1), at_edge)
    )
    last = F.filter(ends, lambda end, i: coalesce(end < get(starts, i + 1), at_edge))
    return arrays_zip(first.alias("start"), last.alias("end")).alias("spans")
