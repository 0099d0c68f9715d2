"""DuckDB SQL equivalents of the queries in :mod:`gridglow.plans.zones`."""

from gridglow.plans.inputs_sql import MINUTE, POSTS, cell_of, haversine_km

# Computes labels(node, label) from links(node, other), which must be symmetric with self-loops.
CONNECTED_COMPONENTS = """
labels(node, label) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM links
    UNION ALL
    SELECT links.other, min(changed.label)
    FROM labels changed JOIN links USING (node) JOIN recurring.labels old ON old.node = links.other
    WHERE changed.label < old.label GROUP BY links.other
)"""


def _explode_neighbourhood(num_columns: int) -> str:
    """Return SQL for one row per cell of a 3x3 neighborhood. Ids beyond the poles match no cell."""
    return f"""unnest([
        (cell_id // {num_columns} + i // 3 - 1) * {num_columns}
            + (cell_id + {num_columns} + i % 3 - 1) % {num_columns}
        FOR i IN range(9)])"""


ZONES = f"""
WITH RECURSIVE {POSTS},
busy AS (
    SELECT {cell_of("0.25")} AS cell_id, count(*) AS post_count
    FROM located GROUP BY 1 HAVING count(*) >= 2
),
links AS (
    SELECT * FROM (SELECT cell_id AS node, {_explode_neighbourhood(1440)} AS other FROM busy)
    WHERE other IN (SELECT cell_id FROM busy)
),
{CONNECTED_COMPONENTS}
SELECT cell_id, post_count, label AS zone_id, count(*) OVER (PARTITION BY label) AS zone_cells,
    sum(post_count) OVER (PARTITION BY label)::BIGINT AS zone_posts
FROM busy JOIN labels ON node = cell_id
"""

TRACKS = f"""
WITH RECURSIVE {POSTS},
spots AS (
    SELECT *, row_number() OVER (ORDER BY minute_start, cell_id) AS node
    FROM (SELECT minute_start, {cell_of("1")} AS cell_id, count(*) AS n FROM located GROUP BY 1, 2)
    WHERE n >= 2
),
links AS (
    SELECT a.node, b.node AS other
    FROM (SELECT node, minute_start, {_explode_neighbourhood(360)} AS near FROM spots) a
    JOIN spots b ON b.cell_id = near AND abs(epoch(a.minute_start - b.minute_start)) <= 60
),
{CONNECTED_COMPONENTS}
SELECT min(minute_start) AS first_minute, arg_min(cell_id, node) AS origin_cell_id,
    max(minute_start) AS last_minute, count(DISTINCT cell_id) AS cell_count,
    sum(n)::BIGINT AS post_count, max(in_minute)::BIGINT AS peak_posts
FROM (
    SELECT *, sum(n) OVER (PARTITION BY label, minute_start) AS in_minute
    FROM spots JOIN labels USING (node)
)
GROUP BY label
"""

BASINS = f"""
WITH RECURSIVE {POSTS},
cells AS (SELECT {cell_of("0.25")} AS cell_id, count(*) AS post_count FROM located GROUP BY 1),
pointers AS (
    SELECT a.cell_id AS here, first(b.cell_id ORDER BY b.post_count DESC, b.cell_id) AS uphill
    FROM (SELECT cell_id, {_explode_neighbourhood(1440)} AS near FROM cells) a JOIN cells b ON b.cell_id = near
    GROUP BY a.cell_id
),
climbs AS (
    SELECT cell_id, post_count, cell_id AS here, 0 AS hops FROM cells
    UNION ALL
    SELECT cell_id, post_count, uphill, hops + 1
    FROM climbs JOIN pointers USING (here) WHERE uphill <> here
)
SELECT cell_id, post_count, here AS peak_cell_id, hops,
    sum(post_count) OVER (PARTITION BY here)::BIGINT AS basin_posts
FROM climbs JOIN pointers USING (here) WHERE uphill = here
"""

CLUSTERS = f"""
WITH RECURSIVE {POSTS},
near AS (
    SELECT a.post_id AS node, b.post_id AS other
    FROM firsts a JOIN firsts b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE {haversine_km("a", "b")} <= 1
),
core AS (SELECT node FROM near GROUP BY node HAVING count(*) > 4),
links AS (SELECT * FROM near WHERE node IN (FROM core) AND other IN (FROM core)),
{CONNECTED_COMPONENTS}
SELECT near.node AS post_id,
    CASE WHEN near.node IN (FROM core) THEN 'core'
         WHEN min(label) IS NULL THEN 'noise' ELSE 'border' END AS point_kind,
    min(label) AS cluster_id
FROM near LEFT JOIN labels ON labels.node = near.other GROUP BY near.node
"""

NEARBY_COUNTS = f"""
WITH {POSTS}
SELECT a.post_id, count(*) - 1 AS nearby_count
FROM firsts a JOIN firsts b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
WHERE a.t - b.t BETWEEN 0 AND {MINUTE} AND {haversine_km("a", "b")} <= 0.25
GROUP BY a.post_id
"""
