"""DuckDB reference SQL for the queries in :mod:`gridglow.plans.heat`."""

from gridglow.plans.inputs_sql import (
    POSTS,
    WRITES,
    center_of,
    intensity_of,
    pixel_x,
    pixel_y,
)

# Reads points(image, width, height, radius, blur, x, y, intensity); defines pixels(image, px, py, alpha).
BLENDED_PIXELS = """
offsets AS (
    SELECT *, unnest(range(-radius - blur, radius + blur + 1)) AS dy
    FROM (
        SELECT *, unnest(range(-radius - blur, radius + blur + 1)) AS dx
        FROM (SELECT DISTINCT radius, blur FROM points)
    )
),
discs AS (
    SELECT radius, blur, p.dx, p.dy, CASE WHEN blur = 0 THEN 1 ELSE least(1, sum(
        exp(-((p.dx - q.dx) ^ 2 + (p.dy - q.dy) ^ 2) / nullif(2 * (blur / 2) ^ 2, 0))
    ) / (2 * pi() * (blur / 2) ^ 2)) END AS weight
    FROM offsets p JOIN offsets q USING (radius, blur)
    WHERE p.dx ^ 2 + p.dy ^ 2 <= (radius + blur) ^ 2 AND q.dx ^ 2 + q.dy ^ 2 <= radius ^ 2
    GROUP BY radius, blur, p.dx, p.dy
),
pixels AS (
    SELECT image, px::INT AS px, py::INT AS py,
        floor(255 * (1 - product(1 - intensity * weight)) + 0.5)::INT AS alpha
    FROM (
        SELECT *, floor(x + 0.5) + dx AS px, floor(y + 0.5) + dy AS py
        FROM points JOIN discs USING (radius, blur)
    )
    WHERE px >= 0 AND px < width AND py >= 0 AND py < height
    GROUP BY image, px, py HAVING alpha > 0
)"""

WORLD_CANVAS = "960 AS width, 500 AS height, 20 AS radius, 20 AS blur"

# Reads counts(image, cell_id, n); defines points.
CELL_POINTS = f"""
points AS (
    SELECT image, {WORLD_CANVAS}, {pixel_x("center_lon")} AS x, {pixel_y("center_lat")} AS y,
        {intensity_of("n", "max(n) OVER (PARTITION BY image)")} AS intensity
    FROM (SELECT *, {center_of()} FROM counts)
)"""

CANVAS_POINTS = """
settings AS (
    SELECT canvas_id, width, height, coalesce(radius, 25) AS radius, coalesce(blur, 15) AS blur,
        coalesce(max_value, 1) AS top, coalesce(min_opacity, 0.05) AS faintest
    FROM canvases
),
points AS (
    SELECT *, canvas_id AS image, least(greatest(activity / top, faintest), 1) AS intensity
    FROM heat_points JOIN settings USING (canvas_id)
    WHERE radius >= 0 AND blur >= 0 AND top > 0 AND isfinite(top) AND faintest >= 0
        AND isfinite(faintest) AND isfinite(x) AND isfinite(y) AND activity IS NOT NULL
)"""


def _world_channel(low: int, middle: int, high: int) -> str:
    t = "(alpha + 0.5::DOUBLE) / 256"
    return f"""floor(0.5 + CASE WHEN alpha < 128 THEN {low} + {middle - low} * 2 * {t}
        ELSE {middle} + {high - middle} * (2 * {t} - 1) END)::INT"""


COLOURED_PIXELS = f"""
SELECT px, py, alpha, {_world_channel(0x11, 0xE4, 0xF4)} AS r,
    {_world_channel(0x4B, 0xFD, 0x5B)} AS g, {_world_channel(0x5F, 0xE1, 0x69)} AS b
FROM pixels
"""

CELL_INTENSITIES = f"""
WITH {WRITES}
SELECT bbid, activity, max(activity) OVER () AS peak,
    {intensity_of("activity", "peak")} AS intensity
FROM latest WHERE activity > 0
"""

FRAME_POINTS = f"""
WITH {POSTS}
SELECT as_of, cell_id, activity, max(activity) OVER (PARTITION BY as_of) AS peak,
    {pixel_x("center_lon")} AS x, {pixel_y("center_lat")} AS y,
    {intensity_of("activity", "peak")} AS intensity
FROM (SELECT *, {center_of()} FROM activity)
"""

POINTS_PER_TILE = f"""
WITH {CANVAS_POINTS},
tiles AS (
    SELECT *, unnest(range((height + 127) // 128)) AS tile_y
    FROM (SELECT canvas_id, height, unnest(range((width + 127) // 128)) AS tile_x FROM canvases)
),
snapped AS (
    SELECT canvas_id, width, radius + blur AS reach, intensity,
        floor(x + 0.5) AS x, floor(y + 0.5) AS y
    FROM points
)
SELECT canvas_id, tile_x, tile_y, x::BIGINT AS x, y::BIGINT AS y, intensity
FROM snapped JOIN tiles USING (canvas_id)
WHERE x + reach >= 128 * tile_x AND x - reach < least(128 * (tile_x + 1), width)
    AND y + reach >= 128 * tile_y AND y - reach < least(128 * (tile_y + 1), height)
"""

CANVAS_RASTERS = f"""
WITH {CANVAS_POINTS}, {BLENDED_PIXELS} SELECT image AS canvas_id, px, py, alpha FROM pixels
"""


def _interpolate_channel(hex_start: int) -> str:
    low, high = (
        f"('0x' || substr({side}.color, {hex_start}, 2))::INT"
        for side in ("below", "above")
    )
    interpolated = (
        f"{low} + ({high} - {low}) * (t - below.stop) / (above.stop - below.stop)"
    )
    return f"floor(coalesce({interpolated}, {low}, {high}) + 0.5)::INT"


def _build_palettes_sql(default_stops: list[float], default_colors: list[str]) -> str:
    return f"""
WITH listed AS (
    SELECT canvas_id, unnest(gradient, recursive := true), generate_subscripts(gradient, 1) AS place
    FROM canvases
),
usable AS (
    SELECT * FROM listed
    WHERE stop BETWEEN 0 AND 1 AND regexp_full_match(color, '#[0-9a-fA-F]{{6}}')
),
entries AS (
    SELECT * FROM usable
    UNION ALL
    SELECT canvas_id, unnest({default_stops}::DOUBLE[]), unnest({default_colors}), 0
    FROM canvases WHERE canvas_id NOT IN (SELECT canvas_id FROM usable)
),
brackets AS (
    SELECT canvas_id, alpha, t,
        max({{'stop': stop, 'place': place, 'color': color}}) FILTER (stop <= t) AS below,
        min({{'stop': stop, 'place': place, 'color': color}}) FILTER (stop > t) AS above
    FROM (
        SELECT *, (alpha + 0.5::DOUBLE) / 256 AS t
        FROM (SELECT *, unnest(range(256))::INT AS alpha FROM entries)
    )
    GROUP BY canvas_id, alpha, t
)
SELECT canvas_id, alpha,
    {_interpolate_channel(2)} AS r, {_interpolate_channel(4)} AS g, {_interpolate_channel(6)} AS b
FROM brackets
"""


PALETTES = _build_palettes_sql(
    [0.4, 0.6, 0.7, 0.8, 1], ["#0000FF", "#00FFFF", "#00FF00", "#FFFF00", "#FF0000"]
)

COLOURED_CANVASES = f"""
SELECT * FROM ({CANVAS_RASTERS}) JOIN ({PALETTES}) USING (canvas_id, alpha)
"""

CURRENT_HEAT_MAP = f"""
WITH {WRITES},
points AS (
    SELECT 0 AS image, {WORLD_CANVAS}, {pixel_x("longitude")} AS x, {pixel_y("latitude")} AS y,
        {intensity_of("activity", "(SELECT max(activity) FROM latest)")} AS intensity
    FROM latest WHERE activity > 0 AND abs(latitude) < 90 AND abs(longitude) <= 180
),
{BLENDED_PIXELS}
{COLOURED_PIXELS}
"""

VIEWER_IMAGE_SUMMARIES = f"""
WITH {WRITES},
viewers AS (
    FROM (
        SELECT canvas_id, width, height, coalesce(radius, 20) AS radius, coalesce(blur, 20) AS blur,
            coalesce(max_value, 0.75 * peak) AS top, coalesce(min_opacity, 0.0005) AS faintest
        FROM canvases, (SELECT greatest(max(activity), 1)::DOUBLE AS peak FROM latest)
    )
    WHERE radius >= 0 AND blur >= 0 AND top > 0 AND isfinite(top) AND faintest >= 0
        AND isfinite(faintest)
),
points AS (
    SELECT canvas_id AS image, width, height, radius, blur,
        width / 2 + 961 / (2 * pi()) * radians(longitude) AS x,
        height / 2 - 961 / (2 * pi()) * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y,
        least(greatest(activity / top, faintest), 1) AS intensity
    FROM viewers, (FROM latest WHERE activity > 0 AND abs(latitude) < 90 AND abs(longitude) <= 180)
),
{BLENDED_PIXELS},
coloured AS (
    FROM (SELECT image AS canvas_id, px, py, alpha FROM pixels)
    JOIN ({_build_palettes_sql([0, 0.5, 1], ["#114B5F", "#E4FDE1", "#F45B69"])}) USING (canvas_id, alpha)
    UNION ALL SELECT canvas_id, 0, 0, 0, 0, 0, 0 FROM viewers
)
SELECT canvas_id, count(*) - 1 AS lit_pixels, sum(alpha)::BIGINT AS alpha_sum,
    sum(r)::BIGINT AS r_sum, sum(g)::BIGINT AS g_sum, sum(b)::BIGINT AS b_sum,
    sum(px * alpha)::BIGINT AS x_moment, sum(py * alpha)::BIGINT AS y_moment
FROM coloured GROUP BY canvas_id
"""

MINUTE_FRAME_SUMMARIES = f"""
WITH {POSTS},
counts AS (SELECT minute_start AS image, cell_id, count(*) AS n FROM located GROUP BY ALL),
{CELL_POINTS},
{BLENDED_PIXELS}
SELECT image AS minute_start, peak, count(alpha) AS lit_pixels,
    coalesce(sum(alpha), 0)::BIGINT AS alpha_sum, coalesce(max(alpha), 0) AS alpha_max
FROM (SELECT image, max(n) AS peak FROM counts GROUP BY image) LEFT JOIN pixels USING (image)
GROUP BY image, peak
"""

TILE_PIXELS = f"""
WITH {POSTS},
counts AS (
    SELECT zoom, least(floor(n * (lon + 180) / 360), n - 1)::INT AS x,
        floor(n * (0.5 - asinh(tan(radians(lat))) / (2 * pi())))::INT AS y, count(*) AS post_count
    FROM (
        SELECT *, 256 << zoom AS n
        FROM (SELECT lat, lon, unnest(range(7))::INT AS zoom FROM located WHERE abs(lat) <= 85)
    )
    GROUP BY ALL
)
SELECT zoom, x // 256 AS tile_x, y // 256 AS tile_y, x % 256 AS px, y % 256 AS py, post_count,
    {intensity_of("post_count", "max(post_count) OVER (PARTITION BY zoom)")} AS intensity
FROM counts
"""

ALL_DOTS = f"""
WITH {POSTS}
SELECT post_id, cell_id, lat, lon, count(*) OVER (PARTITION BY cell_id) AS n,
    row_number() OVER (PARTITION BY cell_id ORDER BY t, post_id) <= n // 2 AS early
FROM firsts
"""
