"""DuckDB reference SQL for the queries in :mod:`gridglow.plans.delivery`."""

from gridglow.plans.inputs_sql import (
    LINES,
    MINUTE,
    POSTS,
    SECOND,
    TICK,
    floor_to,
    json_integer,
)

TYPED_LINES = f"""
WITH {LINES},
typed AS (
    SELECT line_id, post_id, {json_integer("user_id")} AS user_id, {json_integer("ts_ms")} AS ms,
        CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(ms) END AS ts,
        CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN body ->> '$.text' END AS text, lat, lon
    FROM lines WHERE post_id IS NOT NULL
)
SELECT line_id,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[[:space:]]*') THEN 'keep_alive'
         WHEN body IS NULL THEN 'malformed'
         WHEN lines.post_id IS NOT NULL THEN 'post'
         WHEN 'OBJECT' IN (json_type(body, '$.delete'), json_type(body, '$.limit')) THEN 'notice'
         ELSE 'invalid' END AS kind,
    typed.post_id, user_id, ts, text, typed.lat, typed.lon
FROM lines LEFT JOIN typed USING (line_id)
"""

POSTS_NOT_WITHDRAWN = f"""
WITH {LINES}
SELECT post_id, make_timestamp(t) AS received_at, lat, lon
FROM lines
ANTI JOIN (SELECT {json_integer("delete.post_id")} AS gone FROM lines WHERE post_id IS NULL)
    ON gone = post_id
WHERE post_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY t, line_id) = 1
"""

CONNECTION_HEALTH = f"""
WITH {LINES}
SELECT conn_id, count(*) AS line_count,
    make_timestamp(min(t)) AS first_received, make_timestamp(max(t)) AS last_received,
    count(post_id) AS post_count, coalesce(max(track) FILTER (track >= 0), 0) AS withheld,
    post_count / nullif(post_count::HUGEINT + withheld, 0) AS delivered_share
FROM (SELECT *, {json_integer("limit.track")} AS track FROM lines)
GROUP BY conn_id
"""

WITHHELD_PER_MINUTE = f"""
WITH {LINES},
totals AS (
    SELECT *, greatest(max({json_integer("limit.track")}) OVER in_order, 0) AS total
    FROM lines WINDOW in_order AS (PARTITION BY conn_id ORDER BY t, line_id)
)
SELECT make_timestamp({floor_to("t", MINUTE)}) AS minute_start, count(post_id) AS post_count,
    sum(increase)::BIGINT AS withheld, 1 + withheld / nullif(post_count, 0) AS correction
FROM (
    SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY conn_id ORDER BY t, line_id) AS increase
    FROM totals
)
GROUP BY 1
"""

COVERAGE = f"""
WITH {POSTS}
SELECT minute_start, count(*) AS row_count, count(cell_id) AS located_count,
    count(*) FILTER (lat IS NULL AND lon IS NULL) AS unlocated_count,
    row_count - located_count - unlocated_count AS invalid_count,
    count(*) FILTER (delivery > 1) AS repeat_count,
    count(*) FILTER (t - created > {6 * SECOND}) AS late_count,
    located_count / row_count AS located_share
FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY t) AS delivery FROM deliveries)
GROUP BY minute_start
"""

ARRIVAL_GAPS = f"""
WITH {POSTS},
steps AS (
    SELECT lag(t) OVER (ORDER BY t) AS since, t AS until FROM (SELECT DISTINCT t FROM deliveries)
)
SELECT make_timestamp(since) AS gap_start, make_timestamp(until) AS gap_end,
    (until - since) / {SECOND} AS gap_seconds,
    (SELECT count(*) FROM deliveries WHERE created > since AND created < until AND t >= until)
        AS backlog_count
FROM steps WHERE until - since > {TICK}
"""

COUNTS_BY_BOTH_CLOCKS = f"""
WITH {POSTS},
dated AS (SELECT * FROM located WHERE created IS NOT NULL)
SELECT minute_start, cell_id, coalesce(arrived, 0) AS by_arrival, coalesce(made, 0) AS by_creation,
    by_arrival - by_creation AS difference
FROM (SELECT minute_start, cell_id, count(*) AS arrived FROM dated GROUP BY 1, 2)
FULL JOIN (
    SELECT make_timestamp({floor_to("created", MINUTE)}) AS minute_start, cell_id, count(*) AS made
    FROM dated GROUP BY 1, 2
) USING (minute_start, cell_id)
"""

SORTED_DELAYS = f"""
WITH {POSTS}
SELECT cell_id, list_sort(list((t - created) / {SECOND})) AS delays
FROM located WHERE created IS NOT NULL GROUP BY cell_id
"""
