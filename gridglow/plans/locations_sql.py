"""DuckDB SQL equivalents of the queries in :mod:`gridglow.plans.locations`."""

from gridglow.plans.inputs_sql import POSTS, cell_of, center_of, pixel_x, pixel_y

LOCATED_DELIVERIES = f"WITH {POSTS} SELECT post_id, received_at, lat, lon FROM located"

LOCATION_STATUS = f"""
WITH {POSTS}
SELECT post_id, received_at,
    CASE WHEN lat IS NULL AND lon IS NULL THEN 'no_location'
         WHEN lat IS NULL OR lon IS NULL THEN 'incomplete'
         WHEN cell_id IS NULL THEN 'invalid' ELSE 'located' END AS status,
    CASE WHEN cell_id IS NOT NULL THEN lat END AS lat,
    CASE WHEN cell_id IS NOT NULL THEN lon END AS lon
FROM deliveries
"""

PARSED_LOCATIONS = rf"""
WITH fields AS (
    SELECT post_id, location, [
        CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN field::DOUBLE END
        FOR field IN [
            regexp_replace(part, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            FOR part IN string_split(location, ',')[:2]]
    ] AS numbers, numbers[1] AS lat, numbers[2] AS lon
    FROM location_strings
)
SELECT post_id,
    CASE WHEN location IS NULL OR location = '(no location)' THEN 'no_location'
         WHEN lat IS NULL OR lon IS NULL THEN 'malformed'
         WHEN abs(lat) > 90 OR abs(lon) > 180 THEN 'out_of_range' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN lat END AS lat,
    CASE WHEN status = 'ok' THEN lon END AS lon,
    CASE WHEN status = 'ok' THEN {cell_of()} END AS cell_id
FROM fields
"""

ROWS_AND_COLUMNS = f"""
WITH {POSTS}
SELECT post_id, received_at, (cell_id // 72)::INT AS cell_row, (cell_id % 72)::INT AS cell_col
FROM located
"""

CELL_IDS = f"WITH {POSTS} SELECT post_id, received_at, cell_id FROM located"

CELL_CENTERS = f"""
SELECT DISTINCT bbid::BIGINT AS bbid, {center_of("CASE WHEN bbid BETWEEN 0 AND 2591 THEN bbid END")}
FROM region_writes
"""

ASSIGNED_CELLS = f"""
WITH {POSTS}
SELECT post_id, received_at, (cell_id // 72)::INT AS cell_row, (cell_id % 72)::INT AS cell_col,
    cell_id, {center_of()}
FROM deliveries
"""

PROJECTED_POSTS = f"""
WITH {POSTS}
SELECT post_id, received_at,
    CASE WHEN abs(lat) < 90 THEN {pixel_x("wrapped")} END AS x,
    CASE WHEN abs(lat) < 90 THEN {pixel_y("lat")} END AS y,
    coalesce(x >= 0 AND x < 960 AND y >= 0 AND y < 500, false) AS on_canvas
FROM (
    SELECT *,
        CASE WHEN lon > 180 THEN lon - 360 WHEN lon < -180 THEN lon + 360 ELSE lon END AS wrapped
    FROM deliveries WHERE isfinite(lat) AND isfinite(lon)
)
"""
