"""Feed delivery metrics: coverage, delays, outages and arrival-time versus event-time counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    unix_seconds,
    when,
)

from gridglow.distributed.lookups import LookupTable
from gridglow.distributed.ordered import OrderedRows
from gridglow.distributed.workspace import materialize
from gridglow.functions.ticks import (
    DEFAULT_CADENCE,
    MINUTE,
    arrival_minute,
    floor_time,
    seconds_between,
)
from gridglow.operators.posts import location_status

ALLOWED_DELAY = 6
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def build_coverage_report(
    posts: DataFrame, allowed_delay: int = ALLOWED_DELAY
) -> DataFrame:
    """Count total, located, unlocated, invalid, duplicate and late deliveries per minute."""
    status = col("status")
    minute_counts = (
        posts.withColumn("status", location_status())
        .groupBy(arrival_minute())
        .agg(
            count("*").alias("row_count"),
            count_if(status == "located").alias("located_count"),
            count_if(status == "no_location").alias("unlocated_count"),
            count_if(status.isin("incomplete", "invalid")).alias("invalid_count"),
            count_if(seconds_between("ts", "received_at") > allowed_delay).alias(
                "late_count"
            ),
        )
    )
    first_arrivals = posts.groupBy("post_id").agg(
        F.min("received_at").alias("received_at")
    )
    new_post_counts = first_arrivals.groupBy(arrival_minute()).agg(
        count("*").alias("new_posts")
    )
    return minute_counts.join(new_post_counts, "minute_start", "left").select(
        "minute_start",
        "row_count",
        "located_count",
        "unlocated_count",
        "invalid_count",
        (col("row_count") - coalesce("new_posts", lit(0))).alias("repeat_count"),
        "late_count",
        (col("located_count") / col("row_count")).alias("located_share"),
    )


def compare_arrival_and_event_counts(posts: DataFrame) -> DataFrame:
    """Compare each cell's per-minute post count by arrival time and by event (creation) time."""
    minute_starts = array(floor_time("received_at", MINUTE), floor_time("ts", MINUTE))
    return (
        posts.where(isnotnull("ts"))
        .select("cell_id", posexplode(minute_starts).alias("clock", "minute_start"))
        .groupBy("minute_start", "cell_id")
        .agg(
            count_if(col("clock") == 0).alias("by_arrival"),
            count_if(col("clock") == 1).alias("by_creation"),
        )
        .withColumn("difference", col("by_arrival") - col("by_creation"))
    )


def compute_delay_quantiles(posts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Approximate each cell's delivery delay percentiles in seconds, using mergeable sketches."""
    estimates = percentile_approx(
        seconds_between("ts", "received_at"),
        list(QUANTILES.values()),
        round(1 / rank_error),
    )
    return (
        posts.where(isnotnull("ts"))
        .groupBy("cell_id")
        .agg(count("*").alias("post_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_arrival_gaps(
    posts: DataFrame, threshold_seconds: int = DEFAULT_CADENCE.refresh
) -> DataFrame:
    """Find feed-wide gaps in arrivals, with the ``backlog_count`` of posts created during each.

    A backlog indicates an outage; a gap without one just means that nothing was posted.
    """
    gaps = materialize(_find_gap_intervals(posts, threshold_seconds))
    backlog = (
        _join_posts_to_gaps(posts, gaps, threshold_seconds).groupBy("gap_start").count()
    )
    return (
        gaps.join(backlog, "gap_start", "left")
        .withColumn("backlog_count", coalesce("count", lit(0)))
        .drop("count")
    )


def _find_gap_intervals(posts: DataFrame, threshold_seconds: int) -> DataFrame:
    # A qualifying gap cannot fit inside one period, so only its first and last arrivals matter.
    period_bounds = posts.groupBy(floor_time("received_at", threshold_seconds)).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return (
        OrderedRows.sort(period_bounds.select("first", "last"), "first")
        .with_previous("before", "last")
        .rows.select(
            col("before.last").alias("gap_start"), col("first").alias("gap_end")
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(col("gap_seconds") > threshold_seconds)
    )


def _join_posts_to_gaps(
    posts: DataFrame, gaps: DataFrame, threshold_seconds: int
) -> DataFrame:
    """Match posts to the gap in which they were created, using an equi-join on time buckets.

    Short gaps use narrow buckets and long gaps use wide ones, which limits both the number of
    buckets per gap and the number of gaps per bucket.
    """
    narrow_width = 20 * threshold_seconds
    long_gap_seconds = 1_000 * threshold_seconds
    wide_width = 20_000 * threshold_seconds

    def time_bucket(time_col: str) -> Column:
        return floor(unix_seconds(time_col) / col("slot_width"))

    bucketed_gaps = gaps.withColumn(
        "slot_width",
        when(col("gap_seconds") < long_gap_seconds, narrow_width).otherwise(wide_width),
    ).withColumn(
        "slot", explode(sequence(time_bucket("gap_start"), time_bucket("gap_end")))
    )
    delayed_posts = (
        posts.select("ts", "received_at")
        .where(col("ts") < col("received_at"))
        .withColumn("slot_width", explode(lit([narrow_width, wide_width])))
        .withColumn("slot", time_bucket("ts"))
    )
    created_at = col("ts")
    gap_end = col("gap_end")
    return (
        LookupTable(bucketed_gaps, ["slot_width", "slot"])
        .join(delayed_posts)
        .where(
            (created_at > col("gap_start"))
            & (created_at < gap_end)
            & (col("received_at") >= gap_end)
        )
    )
