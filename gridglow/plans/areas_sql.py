"""DuckDB reference SQL for the queries in :mod:`gridglow.plans.areas`."""

from gridglow.plans.inputs_sql import POSTS, VALID_BOX_PREDICATE, cell_of, haversine_km


def _box_contains(lat: str, lon: str) -> str:
    return f"""({lat} BETWEEN south AND north AND CASE WHEN west > east
        THEN {lon} >= west OR {lon} <= east ELSE {lon} BETWEEN west AND east END)"""


# matches: one row per located delivery and matching filter.
FILTER_MATCHES = f"""
matches AS (
    SELECT DISTINCT delivery, filter_id, post_id, received_at, t, lat, lon
    FROM (SELECT row_number() OVER () AS delivery, * FROM located)
    JOIN (SELECT * FROM watch_boxes WHERE {VALID_BOX_PREDICATE}) ON {_box_contains("lat", "lon")}
)"""

POSTS_PER_FILTER = f"""
WITH {POSTS}, {FILTER_MATCHES} SELECT filter_id, post_id, received_at, lat, lon FROM matches
"""

COUNTS_WITH_PLACE_FALLBACK = f"""
WITH {POSTS},
centres AS (
    SELECT place_id, (south + north) / 2 AS lat, (west + east) / 2 AS middle,
        middle + CASE WHEN west <= east THEN 0 WHEN middle <= 0 THEN 180 ELSE -180 END AS lon
    FROM places WHERE {VALID_BOX_PREDICATE}
)
SELECT coalesce(cell_id, fallback) AS cell_id, count(cell_id) AS exact_count,
    count(*) - count(cell_id) AS place_count, count(*) AS post_count
FROM deliveries LEFT JOIN (SELECT place_id, {cell_of()} AS fallback FROM centres) USING (place_id)
WHERE coalesce(cell_id, fallback) IS NOT NULL
GROUP BY 1
"""

COUNTS_PER_NEAREST_CITY = f"""
WITH {POSTS},
cities AS (
    SELECT place_id, place_name, (south + north) / 2 AS lat,
        (west + east) / 2 + CASE WHEN west > east THEN 180 ELSE 0 END AS lon
    FROM places WHERE kind = 'city' AND {VALID_BOX_PREDICATE}
),
choices AS (
    SELECT (SELECT min({{'km': {haversine_km("p", "c")}, 'id': c.place_id}}) FROM cities c) AS nearest
    FROM located p
)
SELECT place_id, place_name, count(nearest) AS post_count, avg(nearest.km) AS mean_km
FROM cities LEFT JOIN choices ON nearest.id = place_id
GROUP BY place_id, place_name
"""

POINTS_INSIDE_THEIR_PLACE = f"""
WITH {POSTS}
SELECT place_id, count(*) FILTER (inside) AS inside_count,
    count(*) FILTER (swapped AND NOT inside) AS swapped_count,
    count(*) - inside_count - swapped_count AS elsewhere_count
FROM (
    SELECT place_id, {_box_contains("lat", "lon")} AS inside, {_box_contains("lon", "lat")} AS swapped
    FROM located JOIN places USING (place_id) WHERE {VALID_BOX_PREDICATE}
)
GROUP BY place_id
"""

COUNTS_PER_COUNTRY = f"""
WITH {POSTS},
steps AS (
    SELECT arc_no, unnest(deltas) AS step, generate_subscripts(deltas, 1) AS place FROM border_arcs
),
corners AS (
    SELECT arc_no, place,
        sum(step.dx) OVER along / 128 - 180 AS x1, sum(step.dy) OVER along / 128 - 90 AS y1
    FROM steps WINDOW along AS (PARTITION BY arc_no ORDER BY place)
),
segments AS (
    SELECT *, lag(x1) OVER along AS x0, lag(y1) OVER along AS y0
    FROM corners WINDOW along AS (PARTITION BY arc_no ORDER BY place)
    QUALIFY y0 <> y1
),
parts AS (SELECT country_id, unnest(polygons) AS part FROM countries),
rings AS (SELECT country_id, unnest(coalesce(part, [NULL])) AS ring FROM parts),
uses AS (
    SELECT country_id, CASE WHEN n < 0 THEN -(n + 1) ELSE n END AS arc_no
    FROM (SELECT country_id, unnest(coalesce(ring, [NULL])) AS n FROM rings)
),
broken AS (
    SELECT country_id FROM uses
    WHERE arc_no IS NULL OR arc_no NOT IN (SELECT arc_no FROM border_arcs)
        OR arc_no IN (SELECT arc_no FROM steps WHERE step.dx IS NULL OR step.dy IS NULL)
),
borders AS MATERIALIZED (
    SELECT *, least(y0, y1) AS south, greatest(y0, y1) AS north
    FROM uses JOIN segments USING (arc_no) ANTI JOIN broken USING (country_id)
),
inside AS (
    SELECT country_id, minute_start
    FROM (SELECT row_number() OVER () AS delivery, minute_start, lat, lon FROM located)
    JOIN borders ON lat >= south AND lat < north
    WHERE x0 + (lat - y0) * (x1 - x0) / (y1 - y0) > lon
    GROUP BY delivery, country_id, minute_start HAVING count(*) % 2 = 1
)
SELECT country_id, minute_start, country_name, count(*) AS activity
FROM inside JOIN countries USING (country_id) GROUP BY ALL
"""
