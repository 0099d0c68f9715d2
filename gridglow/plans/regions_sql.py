"""DuckDB SQL equivalents of the queries in :mod:`gridglow.plans.regions`."""

from gridglow.plans.inputs_sql import MINUTE, WRITES, center_of, floor_to

LATEST_WRITES = (
    f"WITH {WRITES} SELECT bbid, latitude, longitude, activity, written_at FROM latest"
)

ACTIVE_CELLS = f"""
WITH {WRITES}
SELECT bbid, activity,
    CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
    CASE WHEN isfinite(longitude) THEN longitude END AS longitude
FROM latest WHERE activity > 0
"""

CHECKED_CENTERS = f"""
WITH {WRITES}
SELECT write_id, bbid, activity, {center_of("CASE WHEN bbid BETWEEN 0 AND 2591 THEN bbid END")},
    CASE WHEN center_lat IS NULL THEN 'no_such_cell'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
         WHEN latitude = center_lat AND longitude = center_lon THEN 'ok'
         ELSE 'misplaced' END AS status
FROM writes
"""

ACTIVE_CELLS_PER_MINUTE = f"""
WITH {WRITES},
ends AS (SELECT DISTINCT make_timestamp({floor_to("t", MINUTE)} + {MINUTE}) AS as_of FROM writes)
SELECT as_of, bbid, activity, latitude, longitude, written_at
FROM ends JOIN writes ON written_at < as_of
QUALIFY row_number() OVER (PARTITION BY as_of, bbid ORDER BY t DESC, write_id DESC) = 1
    AND activity > 0
"""

UNCHANGED_PERIODS = f"""
WITH {WRITES},
kept AS (
    SELECT * FROM writes QUALIFY write_id = max(write_id) OVER (PARTITION BY bbid, t)
),
runs AS (
    SELECT bbid, activity, min(written_at) AS valid_from, count(*) AS write_count
    FROM (
        SELECT *, row_number() OVER (PARTITION BY bbid ORDER BY t)
            - row_number() OVER (PARTITION BY bbid, activity ORDER BY t) AS run
        FROM kept
    )
    GROUP BY bbid, activity, run
)
SELECT bbid, valid_from, lead(valid_from) OVER (PARTITION BY bbid ORDER BY valid_from) AS valid_to,
    activity, write_count
FROM runs
"""

RETAINED_WRITES = f"""
WITH {WRITES}
SELECT write_id, bbid, latitude, longitude, activity, written_at
FROM (SELECT *, t >= max(t) OVER () - {10 * MINUTE} AS recent FROM writes)
QUALIFY recent OR row_number() OVER (PARTITION BY bbid, recent ORDER BY t DESC, write_id DESC) = 1
"""
