"""The corpus operators as named queries, each a function of ``(spark, data_dir)``.

Each query applies one operator to a whole table and returns counts and digests instead of large
values, so that two runs can be compared row by row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from gridglow.distributed.workspace import materialize, new_scratch_path
from gridglow.llm.bpe import ByteBpe, encode_and_decode
from gridglow.llm.chat_layouts import normalize_turns
from gridglow.llm.chat_template import format_chat, parse_chat
from gridglow.llm.decontamination import find_contamination
from gridglow.llm.digests import digest_parts
from gridglow.llm.jaccard import find_near_duplicate_groups
from gridglow.llm.lm_scoring import stupid_backoff_scores
from gridglow.llm.pii.patterns import PII_KINDS
from gridglow.llm.pii.scrubbing import bootstrap_tagger, personal_data
from gridglow.llm.quality import evaluate_quality
from gridglow.llm.sharding import assign_shards
from gridglow.llm.substrings import remove_repeated_passages
from gridglow.llm.tables import read_corpus_table
from gridglow.llm.warc import read_warc, resolve_revisits, write_warc

NUM_SHARDS = 8
PASSAGE_WORDS = 50


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linked by Jaccard similarity of 0.75 or more."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte passages and summarize each document's removed and remaining text.

    ``n_repeated_words`` counts the words in repeated 50-word passages, whether removed or not.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs, report_words=PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _size_as_long("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        _total_length("repeated_words").alias("n_repeated_words"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leave-one-out trigram score and perplexity."""
    return stupid_backoff_scores(read_corpus_table(spark, data_dir, "documents"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Format and re-parse rows of ``conv_id``, ``part`` and JSON ``record``, and return digests.

    A row with a null ``part`` is a whole conversation. The parts of a long conversation are
    formatted separately and then aggregated. Each part has its own ``layout``, so it is null for
    these conversations.
    """
    whole_df, parts_df = (
        _round_trip_chats(records.where(predicate("part")))
        for predicate in (isnull, isnotnull)
    )
    digest_columns = {"turns": "turns_sha256", "loss": "loss_sha256"}
    aggregated_df = digest_parts(parts_df.drop("layout"), "conv_id", "part")
    return (
        whole_df.drop("part")
        .withColumns({name: sha2(name, 256) for name in digest_columns})
        .unionByName(aggregated_df, allowMissingColumns=True)
        .withColumnsRenamed(digest_columns)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and return each page's record as read back."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        warc_dir,
        datetime.now(timezone.utc),
    )
    index_df = read_warc(spark, warc_dir).select(
        "page_id",
        "record_id",
        "record_type",
        "refers_to",
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    return resolve_revisits(
        materialize(index_df), "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(isnotnull("refers_to"), col("original.page_id")).alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and summarize the matched items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, and all detected spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = docs.select(
        "doc_id", personal_data("text", bootstrap_tagger(docs)).alias("found")
    )
    pattern_matches = F.filter("found", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return _size_as_long(
            F.filter(pattern_matches, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    return pii_df.select(
        "doc_id",
        *map(count_matches, ("email", "ip", "card", "phone")),
        sha2(_format_spans(pattern_matches), 256).alias("base_sha256"),
        _format_spans(col("found")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight equal-sized shards, stratified by source."""
    text = coalesce("text", lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        "source",
    )
    return assign_shards(metadata_df, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    tokenized_df = docs.select(
        "doc_id", encode_and_decode("text", ByteBpe()).alias("coded")
    )
    return tokenized_df.select("doc_id", "coded.*").select(
        "doc_id",
        _size_as_long("ids").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _round_trip_chats(records: DataFrame) -> DataFrame:
    """Format each record, then parse it back into ``turns`` (as lines) and ``loss``-masked text."""
    normalized_df = records.select(
        "conv_id", "part", normalize_turns("record").alias("converted")
    )
    formatted_df = normalized_df.withColumn("formatted", format_chat("converted.turns"))
    lines = transform("read.turns", lambda t: format_string("%s\n%s\n", t.role, t.text))
    return formatted_df.withColumn("read", parse_chat("formatted")).select(
        "conv_id",
        "part",
        _size_as_long("read.turns").alias("n_turns"),
        array_join(lines, "").alias("turns"),
        length("read.loss_text").cast("long").alias("loss_chars"),
        col("read.loss_text").alias("loss"),
        length("formatted.text").cast("long").alias("formatted_chars"),
        "converted.layout",
    )


def _size_as_long(array_col: Column | str) -> Column:
    return size(array_col).cast("long")


def _total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then start."""

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span.kind, span.start, span.end).alias("text")
        return struct(array_position(lit(list(PII_KINDS)), span.kind), span.start, text)

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")
