"""Shared DuckDB expressions and CTEs for the other ``*_sql`` modules. Times are epoch microseconds."""

SECOND = 1_000_000
TICK = 3 * SECOND
MINUTE = 60 * SECOND


def floor_to(time_col: str, interval: int) -> str:
    return f"({time_col} - (({time_col} % {interval}) + {interval}) % {interval})"


def axis_index(value: str, step: str, num_cells: str) -> str:
    position = f"{value} / {step} + ({num_cells} % 2) / 2"
    cell_offset = (
        f"CASE WHEN {value} < 0 THEN ceil({position}) - 1 ELSE floor({position}) END"
    )
    return (
        f"least(greatest({num_cells} // 2 + {cell_offset}, 0), {num_cells} - 1)::BIGINT"
    )


def cell_of(step: str = "5", lat: str = "lat", lon: str = "lon") -> str:
    num_rows = f"(180 / {step})::BIGINT"
    num_cols = f"(360 / {step})::BIGINT"
    row = f"({num_rows} - 1 - {axis_index(lat, step, num_rows)})"
    return f"({row} * {num_cols} + {axis_index(lon, step, num_cols)})"


def center_of(cell: str = "cell_id", step: str = "5") -> str:
    num_cols = f"(360 / {step})::BIGINT"
    return f"""
        90 - ({cell} // {num_cols} + 0.5::DOUBLE) * {step} AS center_lat,
        ({cell} % {num_cols} + 0.5::DOUBLE) * {step} - 180 AS center_lon"""


def pixel_x(lon: str) -> str:
    return f"(480 + 961 / (2 * pi()) * radians({lon}))"


def pixel_y(lat: str) -> str:
    return f"(250 - 961 / (2 * pi()) * ln(tan(pi() / 4 + radians({lat}) / 2)))"


def intensity_of(value: str, peak: str) -> str:
    return f"least(greatest({value} / (0.75::DOUBLE * {peak}), 0.0005), 1)"


def haversine_km(a: str, b: str) -> str:
    return f"""2 * 6371 * asin(sqrt(least(1,
        sin(radians({b}.lat - {a}.lat) / 2) ^ 2
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * sin(radians({b}.lon - {a}.lon) / 2) ^ 2
    )))"""


def explode_to_ticks(table: str, time_col: str = "t") -> str:
    """Return a subquery that explodes each row to the 20 ticks whose sliding windows contain it."""
    return f"(SELECT *, {floor_to(time_col, TICK)} + {TICK} * unnest(range(1, 21)) AS tick FROM {table})"


VALID_BOX_PREDICATE = """
    south >= -90 AND south <= north AND north <= 90 AND abs(west) <= 180 AND abs(east) <= 180"""

# deliveries: all rows. located: rows with valid coordinates. firsts: each post's first delivery, if located.
# activity: sliding-window count per cell and tick, omitting zero counts.
POSTS = f"""
deliveries AS (
    SELECT post_id, user_id, text, lang, place_id, geo.latitude AS lat, geo.longitude AS lon,
        epoch_us(ts) AS created, epoch_us(received_at) AS t,
        make_timestamp(t) AS received_at,
        make_timestamp({floor_to("t", MINUTE)}) AS minute_start,
        CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN {cell_of()} END AS cell_id
    FROM posts
),
located AS (SELECT * FROM deliveries WHERE cell_id IS NOT NULL),
firsts AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY t) = 1 AND cell_id IS NOT NULL
),
final_tick AS (SELECT {floor_to("max(t)", TICK)} + {TICK} AS now FROM deliveries),
activity AS (
    SELECT cell_id, tick, make_timestamp(tick) AS as_of, count(*) AS activity
    FROM {explode_to_ticks("located")} GROUP BY cell_id, tick
)"""


def json_integer(path: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{path}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(body, '$.{path}') AS BIGINT) END"""


def json_number(path: str) -> str:
    return f"""CASE WHEN json_type(body, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(body, '$.{path}')::DOUBLE END"""


# lines: all feed lines; body is the payload if it is a single JSON object, otherwise null.
LINES = f"""
bodies AS (
    SELECT line_id, conn_id, payload, epoch_us(received_at) AS t,
        CASE WHEN json_valid(payload) THEN
            CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM feed_lines
),
lines AS (
    SELECT *, {json_integer("post_id")} AS post_id,
        {json_number("geo.latitude")} AS lat, {json_number("geo.longitude")} AS lon
    FROM bodies
)"""

# latest: the most recent write per cell.
WRITES = """
writes AS (
    SELECT DISTINCT write_id, bbid::BIGINT AS bbid, latitude, longitude, activity,
        epoch_us(written_at) AS t, make_timestamp(t) AS written_at
    FROM region_writes
),
latest AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY bbid ORDER BY t DESC, write_id DESC) = 1
)"""

# words: one row per word occurrence in a located delivery. mentions: words deduplicated per delivery.
WORDS = rf"""{POSTS},
texts AS (SELECT *, regexp_extract_all(lower(text), '[\p{{L}}\p{{N}}]+') AS found FROM located),
words AS (
    SELECT * FROM (SELECT cell_id, t, minute_start, unnest(found) AS word FROM texts)
    WHERE word NOT IN (SELECT lower(word) FROM stop_words)
),
mentions AS (
    SELECT * FROM (SELECT cell_id, t, unnest(list_distinct(found)) AS word FROM texts)
    WHERE word NOT IN (SELECT lower(word) FROM stop_words)
)"""
