"""DuckDB reference SQL for the queries in :mod:`gridglow.plans.activity`."""

from gridglow.plans.inputs_sql import (
    MINUTE,
    POSTS,
    TICK,
    explode_to_ticks,
    cell_of,
    center_of,
    floor_to,
)

SNAPSHOT = f"""
WITH {POSTS}
SELECT cell_id, count(*) AS activity, {center_of()}
FROM located
WHERE received_at >= '2024-01-01 00:09:00' AND received_at < '2024-01-01 00:10:00'
GROUP BY cell_id
"""

FULL_SNAPSHOT = f"""
SELECT cell_id, {center_of()}, coalesce(activity, 0) AS activity
FROM range(2592) grid(cell_id) LEFT JOIN ({SNAPSHOT}) USING (cell_id)
"""

FULL_SNAPSHOT_PER_MINUTE = f"""
WITH {POSTS}
SELECT minute_start + INTERVAL 1 MINUTE AS as_of, cell_id, {center_of()}, count(t) AS activity
FROM (
    SELECT minute_start, unnest(range(2592)) AS cell_id
    FROM (SELECT DISTINCT minute_start FROM deliveries)
) LEFT JOIN located USING (minute_start, cell_id)
GROUP BY minute_start, cell_id
"""

PEAKS = f"""
WITH {POSTS}
SELECT make_timestamp(tick) AS as_of, coalesce(max(activity), 0) AS peak,
    first(cell_id ORDER BY activity DESC, cell_id) AS peak_cell_id,
    count(cell_id) AS active_cells, coalesce(sum(activity), 0)::BIGINT AS total_activity
FROM (SELECT DISTINCT tick FROM {explode_to_ticks("deliveries")}) LEFT JOIN activity USING (tick)
GROUP BY tick
"""

TRAILING_COUNTS = f"""
WITH {POSTS}
SELECT post_id, received_at, cell_id,
    count(*) OVER (PARTITION BY cell_id ORDER BY t RANGE BETWEEN {MINUTE} PRECEDING AND 1 PRECEDING)
    + row_number() OVER (PARTITION BY cell_id, t ORDER BY post_id) AS activity
FROM located
"""

HOTTEST_CELLS = f"""
WITH {POSTS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tick ORDER BY activity DESC, cell_id)::INT AS place
    FROM activity
)
SELECT now.as_of, now.place AS cell_rank, now.cell_id, now.activity, old.place AS previous_rank
FROM ranked now LEFT JOIN ranked old ON old.cell_id = now.cell_id AND old.tick = now.tick - {TICK}
WHERE now.place <= 10
"""

CHANGES_BETWEEN_TICKS = f"""
WITH {POSTS},
pairs AS (
    SELECT tick, cell_id, coalesce(activity, 0) AS activity, coalesce(old, 0) AS old
    FROM activity
    FULL JOIN (SELECT cell_id, tick + {TICK} AS tick, activity AS old FROM activity)
        USING (cell_id, tick)
)
SELECT make_timestamp(tick) AS as_of, cell_id, activity, activity - old AS delta,
    CASE WHEN old = 0 THEN 'appeared' WHEN activity = 0 THEN 'vanished' ELSE 'changed' END
        AS change_kind
FROM pairs WHERE activity <> old
"""

CELL_PROFILES = f"""
WITH {POSTS}
SELECT * FROM (
    SELECT cell_id, count(*) AS post_count,
        min(received_at) AS first_received, max(received_at) AS last_received
    FROM located GROUP BY cell_id
) JOIN (
    SELECT cell_id, count(*) AS active_ticks, max(activity) AS peak_activity,
        first(as_of ORDER BY activity DESC, as_of) AS peak_as_of
    FROM activity GROUP BY cell_id
) USING (cell_id)
"""

HISTORY_BY_CREATION = f"""
WITH {POSTS}
SELECT cell_id, make_timestamp(tick) AS as_of, {center_of()}, count(*) AS activity
FROM {explode_to_ticks("firsts", "created")} WHERE created IS NOT NULL GROUP BY cell_id, tick
"""

COUNTS_BY_CREATION_MINUTE = f"""
WITH {POSTS}
SELECT make_timestamp({floor_to("created", MINUTE)}) AS minute_start, cell_id, count(*) AS activity,
    count(DISTINCT {floor_to("t", 10 * MINUTE)}) AS load_count,
    make_timestamp(max({floor_to("t", 10 * MINUTE)})) AS last_load
FROM firsts WHERE created IS NOT NULL GROUP BY 1, 2
"""

COUNTS_PER_ZOOM_STEP = f"""
WITH {POSTS}
SELECT step, cell_id, {center_of(step="step")}, count(*) AS post_count
FROM (
    SELECT step, {cell_of("step")} AS cell_id
    FROM (SELECT lat, lon, unnest([90, 20, 5, 1, 0.25]::DOUBLE[]) AS step FROM located)
)
GROUP BY step, cell_id
"""

ADAPTIVE_CELLS = f"""
WITH {POSTS},
paths AS (
    SELECT row_id, depth, 5 / 2 ^ depth AS step, {cell_of("step")} AS cell_id
    FROM (
        SELECT *, unnest(range(13))::INT AS depth
        FROM (SELECT row_number() OVER () AS row_id, lat, lon FROM located)
    )
),
leaves AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY depth, cell_id) AS post_count FROM paths)
    WHERE post_count <= 10 OR post_count * 1000 <= (SELECT count(*) FROM located) OR depth = 12
    QUALIFY depth = min(depth) OVER (PARTITION BY row_id)
)
SELECT DISTINCT depth, cell_id, {center_of(step="step")}, post_count FROM leaves
"""

DENSITY = f"""
WITH {POSTS}
SELECT minute_start, cell_id, count(*) AS activity,
    count(*) / (6371 ^ 2 * radians(5) * (
        sin(radians(90 - 5 * (cell_id // 72))) - sin(radians(85 - 5 * (cell_id // 72)))
    )) AS per_km2,
    avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM located GROUP BY minute_start, cell_id
"""

HOT_SPOT_SCORES = f"""
WITH {POSTS},
counts AS (SELECT minute_start, cell_id AS member, count(*) AS n FROM located GROUP BY ALL),
world AS (
    SELECT minute_start, sum(n) / 2592 AS m, sqrt(2592 * sum(n * n) - sum(n) * sum(n)) / 2592 AS s
    FROM counts GROUP BY minute_start
),
blocks AS (
    SELECT cell_id, member, count(*) OVER (PARTITION BY cell_id) AS w
    FROM range(2592) a(cell_id) JOIN range(2592) b(member)
        ON abs(cell_id // 72 - member // 72) <= 1 AND abs(cell_id % 72 - member % 72) IN (0, 1, 71)
)
SELECT minute_start, cell_id, sum(n)::BIGINT AS block_count,
    (sum(n) - w * m) / (nullif(s, 0) * sqrt((2592 * w - w * w) / 2591)) AS z_score
FROM counts JOIN blocks USING (member) JOIN world USING (minute_start)
GROUP BY minute_start, cell_id, w, m, s
"""
