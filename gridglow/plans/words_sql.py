"""DuckDB SQL equivalents of the queries in :mod:`gridglow.plans.words`."""

from gridglow.plans.inputs_sql import MINUTE, POSTS, WORDS, floor_to, intensity_of

PERIOD = 5 * MINUTE

TOP_WORDS = f"""
WITH {WORDS}
SELECT cell_id,
    row_number() OVER (PARTITION BY cell_id ORDER BY count(*) DESC, word)::INT AS word_rank,
    word, count(*) AS occurrences
FROM words GROUP BY cell_id, word QUALIFY word_rank <= 10
"""

DISTINCTIVE_WORDS = f"""
WITH {WORDS},
scored AS (
    SELECT cell_id, word, count(*) AS occurrences, count(*) * ln(
        (SELECT count(DISTINCT cell_id) FROM words) / count(*) OVER (PARTITION BY word)) AS score
    FROM words GROUP BY cell_id, word
)
SELECT cell_id,
    row_number() OVER (PARTITION BY cell_id ORDER BY round(score, 9) DESC, word)::INT AS word_rank,
    word, occurrences, score
FROM scored QUALIFY word_rank <= 10
"""

TRENDING_WORDS = f"""
WITH {WORDS},
counts AS (
    SELECT {floor_to("t", PERIOD)} AS period, cell_id, word, count(*) AS n
    FROM mentions GROUP BY ALL
)
SELECT make_timestamp(period) AS period_start, cell_id, word, n AS mentions,
    coalesce(old, 0) AS previous_mentions
FROM counts
LEFT JOIN (SELECT period + {PERIOD} AS period, cell_id, word, n AS old FROM counts)
    USING (period, cell_id, word)
WHERE n >= 3 * (coalesce(old, 0) + 1)
    AND period - {PERIOD} IN (SELECT {floor_to("t", PERIOD)} FROM located)
"""

WORD_HEAT_LAYERS = f"""
WITH {WORDS}
SELECT word, cell_id, count(*) AS mentions,
    {intensity_of("count(*)", "max(count(*)) OVER (PARTITION BY word)")} AS intensity
FROM mentions
WHERE word IN (SELECT word FROM mentions GROUP BY word ORDER BY count(*) DESC, word LIMIT 20)
GROUP BY word, cell_id
"""

MOST_SIMILAR_CELLS = f"""
WITH {WORDS},
used AS (
    SELECT *, count(*) OVER (PARTITION BY cell_id) AS size
    FROM (SELECT DISTINCT cell_id, word FROM words)
),
pairs AS (
    SELECT a.cell_id, b.cell_id AS other_cell_id,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM used a JOIN used b ON a.word = b.word AND a.cell_id <> b.cell_id
    GROUP BY a.cell_id, b.cell_id, a.size, b.size
)
SELECT cell_id,
    row_number() OVER (PARTITION BY cell_id ORDER BY similarity DESC, other_cell_id)::INT
        AS match_rank,
    other_cell_id, similarity
FROM pairs QUALIFY match_rank <= 5
"""

HASHTAG_SPREAD = rf"""
WITH {POSTS},
tagged AS (
    SELECT post_id, received_at, cell_id,
        unnest(list_distinct(regexp_extract_all(lower(text), '#([\p{{L}}\p{{N}}_]+)', 1)))
            AS hashtag
    FROM firsts
)
SELECT hashtag, count(*) AS post_count, count(DISTINCT cell_id) AS cell_count,
    min(received_at) AS first_received,
    first(cell_id ORDER BY received_at, post_id) AS origin_cell_id,
    first(cell_id ORDER BY in_cell DESC, cell_id) AS top_cell_id,
    max(in_cell) / count(*) AS top_share
FROM (SELECT *, count(*) OVER (PARTITION BY hashtag, cell_id) AS in_cell FROM tagged)
GROUP BY hashtag
"""

LANGUAGE_SHARES = f"""
WITH {POSTS},
counts AS (
    SELECT cell_id, coalesce(nullif(trim(lower(lang), ' '), ''), 'und') AS lang,
        count(*) AS post_count
    FROM located GROUP BY 1, 2
)
SELECT *, post_count / sum(post_count) OVER (PARTITION BY cell_id) AS share,
    lang <> 'und' AND row_number() OVER (
        PARTITION BY cell_id ORDER BY lang = 'und', post_count DESC, lang) = 1 AS is_leading
FROM counts
"""

EXACT_WORD_COUNTS_PER_PERIOD = rf"""
WITH {POSTS},
words AS (
    SELECT make_timestamp({floor_to("t", 5 * MINUTE)}) AS period_start,
        unnest(regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+')) AS word
    FROM deliveries
)
SELECT period_start, word, count(*) AS occurrences,
    sum(count(*)) OVER (PARTITION BY period_start)::BIGINT AS total
FROM words WHERE word NOT IN (SELECT lower(word) FROM stop_words) GROUP BY 1, 2
"""
