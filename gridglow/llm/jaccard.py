"""Exact Jaccard similarity join on word shingles, and near-duplicate grouping built on it.

The filters follow Xiao et al., "Efficient similarity joins for near duplicate detection", 2008.
With every set sorted rarest first, two similar sets must have a prefix shingle in common. Texts are
joined on those shingles, subject to the length and positional filters. Each candidate pair is then
verified once, with the suffix filter and a full comparison. Shingles are compared by 56-bit hash.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle width
yields one shingle. A null or blank text has no shingles and matches nothing. Texts are never
truncated, columns other than ``doc_id`` and ``text`` are ignored, and empty inputs give empty
results. A row with a null id cannot be part of a pair, so it adds no edges and is never dropped.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from gridglow.distributed.components import connected_components
from gridglow.distributed.lookups import (
    LookupTable,
    find_hot_keys,
    join_salted,
    join_summary,
)
from gridglow.distributed.workspace import materialize
from gridglow.llm.shingles import overlap_if_at_least, build_shingle_sets

WIDTH, PERCENT = 5, 75
# Texts that share a prefix shingle are salted into join buckets of about this size.
POSTINGS_PER_SALT = 256
# A candidate pair carries full shingle sets, so it counts as this many rows in hot-key detection.
ROWS_PER_PAIR = 100


def find_similar_pairs(
    docs: DataFrame, width: int = WIDTH, threshold_pct: int = PERCENT
) -> DataFrame:
    """Return all pairs of distinct texts with Jaccard similarity >= ``threshold_pct`` percent.

    The columns are ``left_id`` < ``right_id``, ``overlap`` and ``jaccard``. Identical texts appear
    under their smallest id, which :func:`find_near_duplicate_groups` returns as ``text_id``.
    """
    shingle_sets = _materialize_shingle_sets(docs, width, threshold_pct)
    prefixes = _explode_prefix_tokens(shingle_sets, threshold_pct).withColumn(
        "component", col("text_id")
    )
    return _verify_pairs(
        _pair_across_components(prefixes, threshold_pct), shingle_sets, threshold_pct
    )


def find_near_duplicate_groups(
    docs: DataFrame, width: int = WIDTH, threshold_pct: int = PERCENT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_id`` for each input row.

    ``component_id`` is the smallest id in the connected component. A large group of near duplicates
    is never expanded into all its pairs. Texts are first compared only with one representative text
    per prefix shingle. The full join then covers the pairs that are still in different components,
    as no other pair can change the result. Duplicate rows get the same result; if one id has
    several different texts, the edges of all of them count for that id. A row with a null id gets
    the component of an identical text that has an id, or null if there is none.
    """
    shingle_sets = _materialize_shingle_sets(docs, width, threshold_pct)
    seed_pairs = _pair_with_representatives(
        _explode_prefix_tokens(shingle_sets, threshold_pct), threshold_pct
    )
    seed_components = connected_components(
        _to_edges(_verify_pairs(seed_pairs, shingle_sets, threshold_pct))
    )
    cross_pairs = _pair_across_components(
        _with_component(
            _explode_prefix_tokens(shingle_sets, threshold_pct), seed_components
        ),
        threshold_pct,
    )
    unverified_pairs = cross_pairs.join(
        seed_pairs, ["left_id", "right_id"], "left_anti"
    )
    edges = _to_edges(
        _verify_pairs(unverified_pairs, shingle_sets, threshold_pct)
    ).union(seed_components)
    texts = _with_component(shingle_sets.drop("tokens"), connected_components(edges))

    digest = unhex(sha2(coalesce("text", lit("")), 256))
    doc_digests = docs.select("doc_id", digest.alias("digest"))
    component = when(col("size") > 0, col("component")).otherwise(col("doc_id"))
    return join_summary(doc_digests, texts, ["digest"], row_count="copies").select(
        "doc_id",
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        "text_id",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = WIDTH, threshold_pct: int = PERCENT
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Rows with that id are deduplicated on ``doc_id`` and ``text``. All rows with a null id are kept.
    """
    id_summary = (
        find_near_duplicate_groups(docs, width, threshold_pct)
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("keeper"), count("*").alias("rows"))
    )
    is_duplicate = col("keeper") != col("doc_id")
    is_repeated_id = col("rows") > 1
    flagged_ids = LookupTable(
        id_summary.where(is_duplicate | is_repeated_id), ["doc_id"]
    )
    deduplicated = flagged_ids.join(docs, "left_anti")
    repeated_ids = LookupTable(flagged_ids.table.where(~is_duplicate), ["doc_id"])
    if not repeated_ids.is_empty:
        deduplicated = deduplicated.union(
            repeated_ids.join(docs, "left_semi").dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(docs.schema)


def _materialize_shingle_sets(
    docs: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "shingles need a word or more, and the similarity must be in (0, 100]"
        )
    tokens_if_has_id = when(isnotnull("text_id"), col("tokens"))
    return materialize(
        build_shingle_sets(docs, width, threshold_pct).withColumn(
            "tokens", tokens_if_has_id
        )
    )


def _explode_prefix_tokens(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return one row per text and prefix ``token``; ``rest`` counts the tokens from that one on."""
    n_shared = F.size("tokens")
    prefix = F.slice(
        "tokens",
        1,
        (n_shared - ceil(col("size") * threshold_pct / 100) + 1).cast("int"),
    )
    return (
        shingle_sets.where(isnotnull("tokens"))
        .select("text_id", "size", n_shared.alias("shared"), posexplode(prefix))
        .selectExpr("col AS token", "text_id", "size", "shared - pos AS rest")
    )


def _with_component(texts: DataFrame, components: DataFrame) -> DataFrame:
    labelled = texts.join(
        components.withColumnRenamed("node", "text_id"), "text_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "text_id"))


def _pair_with_representatives(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each token's texts with its representative, the text with the fewest rarer tokens."""
    n_rarer = (col("size") - col("rest")).alias("rarer")
    representatives = prefixes.groupBy("token").agg(
        F.min(struct(n_rarer, "text_id", "size", "rest")).alias("other"),
        count("*").alias("holders"),
    )
    representatives = materialize(representatives.where(col("holders") > 1))
    return _filter_candidates(
        join_summary(prefixes, representatives, ["token"], row_count="holders"),
        threshold_pct,
    )


def _pair_across_components(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Self-join texts on their prefix tokens, excluding pairs within the same ``component``.

    Each pair has a text outside the token's largest component, so only those texts probe the index.
    """
    token_stats = (
        prefixes.groupBy("token", "component")
        .agg(count("*").alias("holders"), F.min("size").alias("smallest"))
        .groupBy("token")
        .agg(
            F.max(struct("holders", "component"))["component"].alias("largest"),
            F.sum("holders").alias("holders"),
            F.min("smallest").alias("smallest"),
            count("*").alias("components"),
        )
        .where(col("components") > 1)
    )
    postings = materialize(
        join_summary(prefixes, materialize(token_stats), ["token"], row_count="holders")
        .where(col("rest") >= _min_overlap(col("size"), col("smallest"), threshold_pct))
        .withColumn("salts", ceil(col("holders") / POSTINGS_PER_SALT))
    )
    probes = postings.where(col("component") != col("largest")).withColumn(
        "salt", explode(sequence(lit(0).cast("long"), col("salts") - 1))
    )
    index = postings.select(
        "token",
        pmod(xxhash64("text_id"), col("salts")).alias("salt"),
        struct("text_id", "size", "rest", "component").alias("other"),
    )
    candidates = probes.join(index, ["token", "salt"])
    return _filter_candidates(
        candidates.where(col("component") != col("other.component")), threshold_pct
    )


def _filter_candidates(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the distinct pairs that pass the length and positional filters at any shared token.

    A similar pair always passes at its first shared token.
    """
    ids = ("text_id", "other.text_id")
    sizes = (col("size"), col("other.size"))
    length_filter = 100 * least(*sizes) >= threshold_pct * greatest(*sizes)
    positional_filter = least("rest", "other.rest") >= _min_overlap(
        *sizes, threshold_pct
    )
    return materialize(
        candidates.where(length_filter & positional_filter)
        .select(least(*ids).alias("left_id"), greatest(*ids).alias("right_id"))
        .where(col("left_id") != col("right_id"))
        .distinct()
    )


def _min_overlap(size: Column, other_size: Column, threshold_pct: int) -> Column:
    """Return the minimum overlap for sets of these sizes to reach the similarity threshold."""
    return ceil((size + other_size) * threshold_pct / (100 + threshold_pct))


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold_pct: int
) -> DataFrame:
    non_null_sets = shingle_sets.where(isnotnull("tokens")).select(
        "text_id", "size", "tokens"
    )
    pair_counts = (
        pairs.selectExpr("explode(array(left_id, right_id)) AS id")
        .groupBy("id")
        .count()
    )
    hot_keys = find_hot_keys(pair_counts, ["id"], col("count") * ROWS_PER_PAIR)
    for side in ("left", "right"):
        keyed_pairs = pairs.withColumn("id", col(f"{side}_id"))
        side_columns = ("id", f"{side}_size", side)
        pairs = join_salted(keyed_pairs, non_null_sets.toDF(*side_columns), hot_keys)
    sizes = (col("left_size"), col("right_size"))
    overlap = col("overlap")
    # Mark the UDF nondeterministic so Spark does not run it for both the filter and the projection.
    overlap_udf = arrow_udf(_compute_overlaps, "long").asNondeterministic()
    jaccard = overlap / (sizes[0] + sizes[1] - overlap)
    return (
        pairs.withColumn(
            "overlap", overlap_udf("left", "right", _min_overlap(*sizes, threshold_pct))
        )
        .where(overlap.isNotNull())
        .select("left_id", "right_id", "overlap", jaccard.alias("jaccard"))
    )


def _compute_overlaps(left: pa.Array, right: pa.Array, needed: pa.Array) -> pa.Array:
    overlaps = [
        overlap_if_at_least(
            left_set.values.to_numpy(), right_set.values.to_numpy(), min_overlap
        )
        for left_set, right_set, min_overlap in zip(left, right, needed.to_pylist())
    ]
    return pa.array(overlaps, pa.int64())


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(col("right_id").alias("node"), col("left_id").alias("other"))
