"""DuckDB SQL reference implementations of queries in :mod:`gridglow.llm.queries`."""

# Leave-one-out scoring: every count excludes the document being scored.
TRIGRAM_BACKOFF_SCORES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
endings AS (
    SELECT doc_id, place, word, lag(word) OVER so_far || ' ' || word AS bigram,
        lag(word, 2) OVER so_far || ' ' || bigram AS trigram
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
),
grams AS (
    SELECT doc_id, place, unnest([1, 2, 3]) AS n, unnest([word, bigram, trigram]) AS gram
    FROM endings
),
counts AS (SELECT gram, count(*) AS total FROM grams GROUP BY gram),
counted AS (
    SELECT doc_id, place, n, total - count(*) OVER (PARTITION BY doc_id, gram) AS seen,
        count(*) OVER (PARTITION BY n) - count(*) OVER (PARTITION BY n, doc_id) AS corpus_size
    FROM grams JOIN counts USING (gram)
),
word_scores AS (
    SELECT doc_id, count(*) FILTER (n > 1 AND seen = 0) AS backoffs, max(seen) = 0 AS unseen,
        arg_max(if(n = 1, (seen + 1) / (corpus_size + 1), seen / context), n)
            FILTER (n = 1 OR seen > 0) AS ratio
    FROM counted
    LEFT JOIN (SELECT doc_id, place + 1 AS place, n + 1 AS n, seen AS context FROM counted)
        USING (doc_id, place, n)
    GROUP BY doc_id, place
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN word_scores USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""
