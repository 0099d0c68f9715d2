"""DuckDB SQL equivalents of the final results of :mod:`gridglow.plans.streams`."""

from gridglow.plans.activity_sql import TRAILING_COUNTS
from gridglow.plans.areas_sql import FILTER_MATCHES
from gridglow.plans.heat_sql import BLENDED_PIXELS, CELL_POINTS, COLOURED_PIXELS
from gridglow.plans.inputs_sql import (
    LINES,
    MINUTE,
    POSTS,
    SECOND,
    TICK,
    WORDS,
    explode_to_ticks,
    cell_of,
    center_of,
    floor_to,
    pixel_x,
    pixel_y,
)

FINAL_TICK = "(SELECT now FROM final_tick)"

FLATTENED_POSTS = """
SELECT post_id, user_id, make_timestamp(epoch_us(ts)) AS ts,
    make_timestamp(epoch_us(received_at)) AS received_at, text, lang, place_id,
    geo.latitude AS latitude, geo.longitude AS longitude
FROM posts
"""

FINAL_ACTIVITY = f"""
WITH {POSTS}
SELECT cell_id, {center_of()}, count(t) AS activity, make_timestamp({FINAL_TICK}) AS as_of
FROM range(2592) grid(cell_id)
LEFT JOIN (SELECT * FROM located WHERE t >= {FINAL_TICK} - {MINUTE}) USING (cell_id)
GROUP BY cell_id
"""

FINAL_ACTIVE_CELLS = f"""
SELECT cell_id AS bbid, activity, center_lat AS latitude, center_lon AS longitude
FROM ({FINAL_ACTIVITY}) WHERE activity > 0
"""

FINAL_ACTIVE_CELLS_OF_FEED = f"""
WITH {LINES},
counts AS (
    SELECT {cell_of()} AS cell_id, count(*) AS activity
    FROM lines
    WHERE post_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
        AND t >= (SELECT {floor_to("max(t)", TICK)} + {TICK} - {MINUTE} FROM lines)
    GROUP BY 1
)
SELECT cell_id AS bbid, activity, center_lat AS latitude, center_lon AS longitude
FROM (SELECT *, {center_of()} FROM counts)
"""

FINAL_ACTIVE_CELLS_OF_BOTH_SOURCES = f"""
WITH {POSTS}, {LINES},
arrivals AS (
    SELECT post_id, lat, lon, t FROM deliveries UNION ALL SELECT post_id, lat, lon, t FROM lines
),
counts AS (
    SELECT {cell_of()} AS cell_id, tick, count(*) AS activity
    FROM (SELECT *, {floor_to("max(t) OVER ()", TICK)} + {TICK} AS tick FROM arrivals)
    WHERE post_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND t >= tick - {MINUTE}
    GROUP BY ALL
)
SELECT cell_id AS bbid, activity, center_lat AS latitude, center_lon AS longitude,
    make_timestamp(tick) AS as_of
FROM (SELECT *, {center_of()} FROM counts)
"""

FINAL_HEAT_MAP = f"""
WITH {POSTS},
counts AS (SELECT 0 AS image, cell_id, activity AS n FROM activity WHERE tick = {FINAL_TICK}),
{CELL_POINTS},
{BLENDED_PIXELS}
{COLOURED_PIXELS}
"""

FINAL_DOTS = f"""
WITH {POSTS}
SELECT post_id, received_at, lat, lon, {pixel_x("lon")} AS x, {pixel_y("lat")} AS y
FROM located WHERE abs(lat) < 90 AND t >= {FINAL_TICK} - {MINUTE}
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY t DESC) = 1
"""

FINAL_DECAYED_HEAT = f"""
WITH {POSTS}
SELECT cell_id, sum(pow(0.5, ({FINAL_TICK} - t) / {MINUTE})) AS heat, max(received_at) AS last_received,
    make_timestamp({FINAL_TICK}) AS as_of
FROM located GROUP BY cell_id
"""

RUNNING_COUNTS = (
    f"SELECT cell_id, received_at, {center_of()}, activity FROM ({TRAILING_COUNTS})"
)

DISTINCT_POSTS_PER_MINUTE = f"""
WITH {POSTS} SELECT minute_start, cell_id, count(*) AS activity FROM firsts GROUP BY ALL
"""

COUNTS_PER_PANE = f"""
WITH {POSTS}
SELECT cell_id, make_timestamp({floor_to("t", TICK)}) AS batch_start, count(*) AS activity
FROM located GROUP BY ALL
"""

SLIDING_COUNTS = f"WITH {POSTS} SELECT cell_id, as_of, activity FROM activity"

SLIDING_COUNTS_WITH_ZEROS = f"""
WITH {POSTS}
SELECT cell_id, make_timestamp(tick) AS as_of, coalesce(activity, 0) AS activity
FROM activity FULL JOIN (SELECT cell_id, tick + {TICK} AS tick FROM activity) USING (cell_id, tick)
"""

SLIDING_COUNTS_BY_CREATION = f"""
WITH {POSTS}
SELECT cell_id, make_timestamp(tick) AS as_of, count(*) AS activity
FROM {explode_to_ticks("located", "created")} WHERE t - created BETWEEN 0 AND {6 * SECOND}
GROUP BY ALL
"""

SLIDING_COUNTS_PER_FILTER = f"""
WITH {POSTS}, {FILTER_MATCHES}
SELECT filter_id, make_timestamp(tick) AS as_of, count(*) AS activity
FROM {explode_to_ticks("matches")} GROUP BY ALL
"""

ACTIVITY_SESSIONS = f"""
WITH {POSTS},
breaks AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY cell_id ORDER BY t) > {MINUTE}, true) AS starts
    FROM located
)
SELECT cell_id, min(received_at) AS spell_start, max(received_at) AS spell_end,
    count(*) AS post_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY cell_id ORDER BY t) AS spell FROM breaks)
GROUP BY cell_id, spell
"""

TOP_WORDS_PER_MINUTE = f"""
WITH {WORDS}
SELECT minute_start, cell_id,
    row_number() OVER (PARTITION BY minute_start, cell_id ORDER BY count(*) DESC, word)::INT
        AS word_rank,
    word, count(*) AS occurrences
FROM words GROUP BY minute_start, cell_id, word QUALIFY word_rank <= 5
"""

BURST_ONSETS = f"""
WITH {POSTS},
world AS (SELECT tick, sum(activity) AS total FROM activity GROUP BY tick),
bursts AS (
    SELECT now.cell_id, now.tick, now.as_of, now.activity, coalesce(old.activity, 0) AS baseline
    FROM activity now
    JOIN world ON world.tick = now.tick
    LEFT JOIN activity old ON old.cell_id = now.cell_id AND old.tick = now.tick - {MINUTE}
    LEFT JOIN world old_world ON old_world.tick = now.tick - {MINUTE}
    WHERE now.activity >= 5
        AND now.activity * coalesce(old_world.total, 0) >= 3 * (baseline + 1) * world.total
)
SELECT cell_id, as_of, activity, baseline
FROM bursts ANTI JOIN (SELECT cell_id, tick + {TICK} AS tick FROM bursts) USING (cell_id, tick)
WHERE tick <= (SELECT {floor_to("max(t)", TICK)} + {TICK} FROM located)
"""
