"""Explicit schemas for the input tables. Schema inference is never used."""

# One row per post delivery. `ts` is the sender's event time; `received_at` is the ingestion time.
POSTS = """
    post_id BIGINT, user_id BIGINT, ts TIMESTAMP, received_at TIMESTAMP, text STRING, lang STRING,
    geo STRUCT<latitude: DOUBLE, longitude: DOUBLE>, place_id BIGINT
"""

# The raw feed: one JSON payload per line and connection.
FEED_LINES = "line_id BIGINT, conn_id BIGINT, received_at TIMESTAMP, payload STRING"

# Locations formatted as "latitude,longitude".
LOCATION_STRINGS = "post_id BIGINT, location STRING"

# The write log of a current-activity table, whose key `bbid` is a cell id.
REGION_WRITES = """
    write_id BIGINT, bbid INT, latitude DOUBLE, longitude DOUBLE, activity BIGINT,
    written_at TIMESTAMP
"""

# Heat map canvases and the weighted points to render on them.
CANVASES = """
    canvas_id BIGINT, width INT, height INT, radius INT, blur INT, max_value DOUBLE,
    min_opacity DOUBLE, gradient ARRAY<STRUCT<stop: DOUBLE, color: STRING>>
"""
HEAT_POINTS = "canvas_id BIGINT, x DOUBLE, y DOUBLE, activity BIGINT"

# Bounding boxes for the places that posts are tagged with and for location filters.
BOX = "west DOUBLE, south DOUBLE, east DOUBLE, north DOUBLE"
PLACES = f"place_id BIGINT, place_name STRING, kind STRING, {BOX}"
WATCH_BOXES = f"box_id BIGINT, filter_id BIGINT, {BOX}"

# Country polygons as rings of shared, delta-encoded border arcs.
COUNTRIES = (
    "country_id BIGINT, country_name STRING, polygons ARRAY<ARRAY<ARRAY<BIGINT>>>"
)
BORDER_ARCS = "arc_no BIGINT, deltas ARRAY<STRUCT<dx: INT, dy: INT>>"

STOP_WORDS = "word STRING, lang STRING"

TABLE_SCHEMAS = {
    "posts": POSTS,
    "feed_lines": FEED_LINES,
    "location_strings": LOCATION_STRINGS,
    "region_writes": REGION_WRITES,
    "canvases": CANVASES,
    "heat_points": HEAT_POINTS,
    "places": PLACES,
    "watch_boxes": WATCH_BOXES,
    "countries": COUNTRIES,
    "border_arcs": BORDER_ARCS,
    "stop_words": STOP_WORDS,
}
