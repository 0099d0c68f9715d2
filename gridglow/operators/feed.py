"""Parse the raw JSON feed: classify each line and extract its fields as typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get_json_object,
    greatest,
    isnull,
    lit,
    struct,
    timestamp_millis,
    try_divide,
    try_sum,
    when,
)
from pyspark.sql.types import StructField, StructType, VariantType

from gridglow.functions import strict_json
from gridglow.functions.strict_json import (
    as_integer,
    as_number,
    as_string,
    is_object,
    get_scalar_field,
)
from gridglow.functions.ticks import arrival_minute

# Fields are read as variants and cast individually, so a type mismatch affects only that field.
PAYLOAD_FIELDS = (
    "post_id",
    "user_id",
    "place_id",
    "ts_ms",
    "text",
    "lang",
    "geo",
    "delete",
    "limit",
)

# Epoch milliseconds of the first and last instant of the years 1 to 9999.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def parse_feed(lines: DataFrame, fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """Add each line's ``kind`` and typed columns. Supports batch and streaming DataFrames.

    ``post`` lines populate the columns of the posts table. ``withdrawn_id`` is the post that a
    delete notice refers to, and ``withheld`` is the running total in a limit notice. The other kinds
    are ``notice``, ``keep_alive`` (blank), ``malformed`` (not a single JSON object) and ``invalid``.

    Only the given top-level ``fields`` are parsed; the others are treated as missing. For duplicate
    keys the last value is used. As a side effect, this enables the session config that allows them.
    """
    lines.sparkSession.conf.set(strict_json.ALLOW_DUPLICATE_KEYS_KEY, "true")
    schema = StructType([StructField(name, VariantType()) for name in fields])
    # Using a generator stops Spark from inlining the parser into every downstream filter.
    parse_once = explode(array(strict_json.parse_with_sentinel("payload", schema)))
    wrapped = lines.withColumn("sealed", parse_once)
    parsed = wrapped.withColumn(
        "body", strict_json.unwrap_if_valid("sealed", "payload")
    )

    null_variant = lit(None).cast("variant")
    body = {
        name: col("body")[name] if name in fields else null_variant
        for name in PAYLOAD_FIELDS
    }
    is_post = col("post_id").isNotNull()
    created_ms = as_integer(body["ts_ms"])
    post_columns = {
        "user_id": as_integer(body["user_id"]),
        "ts": when(
            created_ms.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS),
            timestamp_millis(created_ms),
        ),
        "text": as_string(body["text"]),
        "lang": as_string(body["lang"]),
        "geo": struct(
            *(
                _parse_coordinate(body["geo"], name)
                for name in ("latitude", "longitude")
            )
        ),
        "place_id": as_integer(body["place_id"]),
    }
    kind = (
        when(isnull("payload") | col("payload").rlike(r"\A\s*+\z"), "keep_alive")
        .when(isnull("body"), "malformed")
        .when(is_post, "post")
        .when(is_object(body["delete"]) | is_object(body["limit"]), "notice")
        .otherwise("invalid")
    )
    return (
        parsed.withColumn("post_id", as_integer(body["post_id"]))
        .withColumns(
            {
                **{name: when(is_post, value) for name, value in post_columns.items()},
                "kind": kind,
                "withdrawn_id": when(
                    ~is_post, as_integer(get_scalar_field(body["delete"], "post_id"))
                ),
                "withheld": as_integer(get_scalar_field(body["limit"], "track")),
            }
        )
        .drop("sealed", "body")
    )


def parse_feed_locations(lines: DataFrame) -> DataFrame:
    """Return only the columns the live map needs: ``received_at`` and, for posts, ``geo``."""
    return parse_feed(lines, ["post_id", "geo"]).select("received_at", "geo")


def compute_feed_health(lines: DataFrame) -> DataFrame:
    """Count the delivered lines, delivered posts and withheld posts for each connection."""
    total_posts = col("post_count") + col("withheld").cast("double")
    return (
        parse_feed(lines, ["post_id", "limit"])
        .groupBy("conn_id")
        .agg(
            count("*").alias("line_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("post_id").alias("post_count"),
            _total_withheld().alias("withheld"),
        )
        .withColumn("delivered_share", try_divide("post_count", total_posts))
    )


def count_withheld_per_minute(lines: DataFrame) -> DataFrame:
    """Count delivered and withheld posts per minute, and compute a ``correction`` factor.

    The source throttles during peak traffic, which flattens every peak on the map. Multiply a
    minute's activity by its correction factor to estimate the true volume.
    """
    minute_counts = (
        parse_feed(lines, ["post_id", "limit"])
        .groupBy("conn_id", arrival_minute())
        .agg(count("post_id").alias("posts"), _total_withheld().alias("total"))
    )
    # Each window partition has only one row per minute, regardless of the connection's volume.
    preceding_window = (
        Window.partitionBy("conn_id")
        .orderBy("minute_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    increase = col("total") - coalesce(F.max("total").over(preceding_window), lit(0))
    return (
        minute_counts.withColumn("withheld", greatest(increase, lit(0)))
        .groupBy("minute_start")
        .agg(F.sum("posts").alias("post_count"), try_sum("withheld").alias("withheld"))
        .withColumn("correction", 1 + try_divide("withheld", "post_count"))
    )


def _total_withheld() -> Column:
    # Limit notices report a running total per connection, so the maximum is the overall total.
    return greatest(F.max("withheld"), lit(0))


def _parse_coordinate(geo: Column, name: str) -> Column:
    number = as_number(get_scalar_field(geo, name))
    # A variant stores -0.0 as decimal 0, so recover the sign of a zero from the raw JSON.
    raw_number = get_json_object("payload", f"$.geo.{name}").try_cast("double")
    return (
        when(number == 0, coalesce(raw_number, lit(0.0))).otherwise(number).alias(name)
    )
