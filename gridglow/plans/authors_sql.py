"""DuckDB reference SQL for the queries in :mod:`gridglow.plans.authors`."""

from gridglow.plans.inputs_sql import (
    MINUTE,
    POSTS,
    SECOND,
    explode_to_ticks,
    floor_to,
    haversine_km,
)

AUTHORS_PER_TICK = f"""
WITH {POSTS}
SELECT cell_id, make_timestamp(tick) AS as_of, count(*) AS activity,
    count(DISTINCT user_id) AS authors
FROM {explode_to_ticks("located")} GROUP BY cell_id, tick
"""

STATIONARY_ACCOUNTS = f"""
WITH {POSTS}
SELECT DISTINCT user_id, lat + 0 AS lat, lon + 0 AS lon, cell_id,
    count(*) OVER (PARTITION BY user_id) AS post_count,
    count(*) OVER (PARTITION BY user_id, lat, lon) AS point_count,
    point_count / count(*) OVER (PARTITION BY cell_id) AS cell_share
FROM firsts
QUALIFY user_id IS NOT NULL AND post_count >= 3 AND 5 * point_count >= 4 * post_count
"""

MOVES_BETWEEN_CELLS = f"""
WITH {POSTS},
steps AS (
    SELECT user_id, lag(cell_id) OVER trail AS from_cell_id, cell_id AS to_cell_id,
        (created - lag(created) OVER trail) / {SECOND} AS seconds
    FROM firsts WHERE user_id IS NOT NULL AND created IS NOT NULL
    WINDOW trail AS (PARTITION BY user_id ORDER BY created, post_id)
)
SELECT from_cell_id, to_cell_id, count(*) AS moves, count(DISTINCT user_id) AS authors,
    avg(seconds) AS mean_seconds
FROM steps WHERE from_cell_id <> to_cell_id GROUP BY ALL
"""

IMPOSSIBLE_JUMPS = f"""
WITH {POSTS},
trails AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created, post_id) AS place
    FROM firsts WHERE created IS NOT NULL
),
steps AS (
    SELECT a.user_id, {haversine_km("a", "b")} AS km,
        km > 100 + 1000 * ((b.created - a.created) / {3600 * SECOND}) AS is_jump
    FROM trails a JOIN trails b ON b.user_id = a.user_id AND b.place = a.place + 1
)
SELECT user_id, count(*) AS steps, count(*) FILTER (is_jump) AS jumps,
    max(km) FILTER (is_jump) AS longest_jump_km
FROM steps GROUP BY user_id HAVING jumps > 0
"""

EXACT_AUTHORS_PER_PERIOD = f"""
WITH {POSTS}
SELECT DISTINCT cell_id, make_timestamp({floor_to("t", 5 * MINUTE)}) AS period_start,
    count(*) OVER (PARTITION BY cell_id, period_start) AS post_count,
    count(DISTINCT user_id) OVER (PARTITION BY cell_id, period_start) AS authors,
    count(DISTINCT user_id) OVER (PARTITION BY cell_id ORDER BY period_start) AS so_far
FROM located WHERE user_id IS NOT NULL
"""
