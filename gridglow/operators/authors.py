"""Author analytics: distinct counts, stationary sources and movement between posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    when,
)

from gridglow.distributed.ordered import OrderedRows
from gridglow.distributed.workspace import materialize
from gridglow.functions.columns import clamp
from gridglow.functions.geo import distance_km
from gridglow.functions.ticks import (
    HOUR,
    DEFAULT_CADENCE,
    MINUTE,
    Cadence,
    floor_time,
    period_index,
    seconds_between,
)

TICKS_PER_MASK = 62
# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def count_distinct_authors(
    posts: DataFrame, cadence: Cadence = DEFAULT_CADENCE
) -> DataFrame:
    """Return ``activity`` and the exact number of distinct ``authors`` per cell and tick.

    The ticks at which a post counts are encoded as bitmasks, one per block of ticks. A bitwise OR
    of each author's masks deduplicates them without exploding every post into all its windows.
    """

    def mask_before(tick: Column) -> Column:
        num_bits = clamp(tick - col("stretch"), 0, TICKS_PER_MASK).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), num_bits) - 1

    first_tick = col("first_tick")
    block_size = lit(TICKS_PER_MASK)
    block_starts = sequence(
        first_tick - pmod(first_tick, block_size),
        first_tick + cadence.panes - 1,
        block_size,
    )
    masks = (
        posts.withColumn("first_tick", period_index("received_at", cadence.refresh) + 1)
        .withColumn("stretch", explode(block_starts))
        .withColumn(
            "mask", mask_before(first_tick + cadence.panes) - mask_before(first_tick)
        )
    )
    group_keys = ["cell_id", "stretch", "mask"]
    post_counts = masks.groupBy(*group_keys).agg(
        count("*").alias("posts"), lit(0).alias("people")
    )
    author_counts = (
        masks.where(isnotnull("user_id"))
        .groupBy("cell_id", "stretch", "user_id")
        .agg(bit_or("mask").alias("mask"))
        .groupBy(*group_keys)
        .agg(lit(0).alias("posts"), count("*").alias("people"))
    )
    as_of = timestamp_seconds((col("stretch") + col("bit")) * cadence.refresh)
    return (
        post_counts.unionByName(author_counts)
        .withColumn("bit", explode(sequence(lit(0), lit(TICKS_PER_MASK - 1))))
        .where(bit_get("mask", "bit") == 1)
        .groupBy("cell_id", as_of.alias("as_of"))
        .agg(F.sum("posts").alias("activity"), F.sum("people").alias("authors"))
    )


def find_stationary_sources(
    posts: DataFrame, min_posts: int = 3, min_percent: int = 80
) -> DataFrame:
    """Find accounts that send at least ``min_percent`` of their distinct posts from one point.

    ``cell_share`` is the fraction of the cell's posts that the account sent from that exact point.
    """
    # Adding 0 normalizes -0.0 to 0.0.
    point_cols = [(col(name) + 0.0).alias(name) for name in ("lat", "lon")]
    point_counts = materialize(
        posts.groupBy("user_id", *point_cols, "cell_id").agg(
            count("*").alias("point_count")
        )
    )
    cell_totals = point_counts.groupBy("cell_id").agg(
        F.sum("point_count").alias("cell_posts")
    )
    top_point = F.max(struct("point_count", "lat", "lon", "cell_id"))
    post_count = col("post_count")
    point_count = col("point_count")
    return (
        point_counts.where(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(F.sum("point_count").alias("post_count"), top_point.alias("favourite"))
        .select("user_id", "post_count", "favourite.*")
        .where(
            (post_count >= min_posts) & (100 * point_count >= min_percent * post_count)
        )
        .join(cell_totals, "cell_id")
        .withColumn("cell_share", point_count / col("cell_posts"))
        .select(
            "user_id",
            "lat",
            "lon",
            "cell_id",
            "post_count",
            "point_count",
            "cell_share",
        )
    )


def with_previous_post(posts: DataFrame, *columns: str) -> DataFrame:
    """Add a ``before`` struct with the ``ts`` and ``columns`` of the author's previous post.

    Expects deduplicated posts and orders them by creation time. Posts with a null ``ts`` or
    ``user_id`` are dropped, as is each author's first post.
    """
    valid_posts = posts.select("user_id", "ts", "post_id", *columns).dropna(
        subset=["user_id", "ts"]
    )
    # The sort samples its input before reading it, so materialize it to avoid computing it twice.
    ordered = OrderedRows.sort(materialize(valid_posts), "user_id", "ts", "post_id")
    lagged = ordered.with_previous("before", "user_id", "ts", *columns).rows
    return lagged.where(col("before.user_id") == col("user_id"))


def compute_cell_flows(posts: DataFrame) -> DataFrame:
    """Aggregate cell-to-cell moves between each author's consecutive distinct posts."""
    origin = col("before.cell_id")
    destination = col("cell_id")
    return (
        with_previous_post(posts, "cell_id")
        .where(origin != destination)
        .groupBy(origin.alias("from_cell_id"), destination.alias("to_cell_id"))
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("authors"),
            avg(seconds_between("before.ts", "ts")).alias("mean_seconds"),
        )
    )


def detect_impossible_travel(
    posts: DataFrame, max_kmh: float = 1000, tolerance_km: float = 100
) -> DataFrame:
    """Find authors with consecutive posts too far apart for ``max_kmh`` and ``tolerance_km``.

    This indicates spoofed coordinates or a shared account, so their activity is unreliable.
    """
    km = col("km")
    is_jump = km > tolerance_km + max_kmh * seconds_between("before.ts", "ts") / HOUR
    return (
        with_previous_post(posts, "lat", "lon")
        .withColumn("km", distance_km("before.lat", "before.lon", "lat", "lon"))
        .groupBy("user_id")
        .agg(
            count("*").alias("steps"),
            count_if(is_jump).alias("jumps"),
            F.max(when(is_jump, km)).alias("longest_jump_km"),
        )
        .where(col("jumps") > 0)
    )


def build_author_sketches(posts: DataFrame, period: int = 5 * MINUTE) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of authors per cell and period, for storage and merging."""
    return (
        posts.where(isnotnull("user_id"))
        .groupBy("cell_id", floor_time("received_at", period).alias("period_start"))
        .agg(
            count("*").alias("post_count"),
            hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"),
        )
    )


def roll_up_sketches(sketches: DataFrame, period: int) -> DataFrame:
    """Merge sketches into a coarser ``period``, which must be a multiple of the input period."""
    period_start = floor_time("period_start", period).alias("period_start")
    return sketches.groupBy("cell_id", period_start).agg(
        F.sum("post_count").alias("post_count"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_authors(sketches: DataFrame) -> DataFrame:
    """Estimate each cell's per-period ``authors`` and cumulative ``authors_so_far``."""
    cumulative_window = (
        Window.partitionBy("cell_id")
        .orderBy("period_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    estimates = {
        "authors": hll_sketch_estimate("sketch"),
        "authors_so_far": hll_sketch_estimate(
            hll_union_agg("sketch").over(cumulative_window)
        ),
    }
    return sketches.withColumns(estimates).drop("sketch")
