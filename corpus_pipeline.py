"""Pipeline that turns raw documents into training tokens.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. Each result is written to Parquet and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from gridglow.distributed.workspace import new_scratch_path
from gridglow.llm.bpe import ByteBpe, encode_and_decode
from gridglow.llm.decontamination import drop_contaminated
from gridglow.llm.jaccard import drop_near_duplicates
from gridglow.llm.pii.scrubbing import bootstrap_tagger, mask_pii
from gridglow.llm.quality import drop_low_quality
from gridglow.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows are evaluated independently, regardless of id, language, source or length. All columns are
    preserved. Empty input produces empty output.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all columns.

    Texts are compared in full. Null and blank texts never match and are kept, duplicate rows are
    kept once, and all rows with a null id are kept. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share any word 10-gram with a benchmark item.

    Null and empty texts are kept. Rows are evaluated independently, regardless of id, and all
    columns are preserved. Empty input produces empty output, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in the full text of each document and recompute ``n_chars``.

    No rows are dropped. Null and empty texts and all other columns are unchanged.
    """
    masked_df = docs.withColumn("text", mask_pii("text", bootstrap_tagger(docs)))
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, ``n_tokens`` and whether the round trip is ``lossless``.

    Texts are encoded without truncation; null and empty texts have no tokens. Every row is kept
    with its id, language and source, even if they are null. Other columns are dropped.
    """
    metadata_cols = ("doc_id", "lang", "source")
    encoded_df = docs.select(
        *metadata_cols, "text", encode_and_decode("text", ByteBpe()).alias("coded")
    )
    return encoded_df.select(
        *metadata_cols,
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", scrub),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    output_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
