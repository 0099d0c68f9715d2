"""Tests for the skew-resistant primitives, with thresholds lowered to exercise large-data paths."""

import random
from itertools import accumulate, pairwise
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, unix_seconds

from gridglow.distributed import proximity
from gridglow.distributed.components import connected_components
from gridglow.distributed.lookups import (
    BROADCAST_SETTING,
    HOT_KEY_SETTING,
    LookupTable,
    join_skewed,
    join_summary,
)
from gridglow.distributed.ordered import CHUNK_COL, OrderedRows
from gridglow.distributed.workspace import new_scratch_path, get_scratch_dir
from gridglow.functions.geo import chord_length, unit_vector
from gridglow.operators.gatherings import (
    find_density_clusters,
    count_recent_nearby_posts,
)
from gridglow.operators.posts import drop_unlocated
from tests import brute_force
from tests.rows import make_df, make_post, collect_sorted_tuples


def test_running_total_lag_and_lead_span_chunks(spark):
    values = [random.Random(n).randrange(-5, 6) for n in range(200)]
    df = spark.createDataFrame(list(enumerate(values)), "position INT, value INT")
    ordered = (
        OrderedRows.sort(df, "position")
        .with_running_total("total", col("value"))
        .with_previous("before", "value")
        .with_next("after", "value")
    )
    expected = zip(range(200), accumulate(values), [None, *values], [*values[1:], None])
    actual = collect_sorted_tuples(
        ordered.rows, "position", "total", "before.value", "after.value"
    )
    assert actual == list(expected)


def test_with_previous_skips_chunks_emptied_by_filter(spark):
    endpoints = OrderedRows.sort(spark.range(100), "id").where(col("id").isin(0, 99))
    result_df = endpoints.with_previous("before", "id").rows
    assert collect_sorted_tuples(result_df, "id", "before.id") == [(0, None), (99, 0)]


def test_duplicate_sort_keys_are_spread_across_chunks(spark):
    duplicates_df = spark.range(4000, numPartitions=8).select(lit(7).alias("key"))
    chunk_sizes_df = (
        OrderedRows.sort(duplicates_df, "key").chunked.groupBy(CHUNK_COL).count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] <= 1500


def make_graphs():
    rng = random.Random(5)
    shuffled_nodes = rng.sample(range(-300, 300), 600)
    return {
        "sorted chain": list(pairwise(range(600))),
        "shuffled chain": rng.sample(list(pairwise(shuffled_nodes)), 599),
        "hub and debris": [(999, n) for n in range(200)]
        + [(rng.randrange(150, 700), rng.randrange(150, 700)) for _ in range(300)]
        + [(-1, -1)],
    }


@pytest.mark.parametrize("shape", make_graphs())
def test_connected_components_across_partitions(spark, configure, shape):
    configure(HOT_KEY_SETTING, "100")
    edges = make_graphs()[shape]
    edges_df = spark.createDataFrame(edges, "node BIGINT, other BIGINT")
    components_df = connected_components(edges_df)
    assert collect_sorted_tuples(components_df) == sorted(
        brute_force.components(edges).items()
    )


def make_skewed_points(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return skewed points and their arrival times in whole seconds.

    Includes one hot point, a dense square, and clusters at the North Pole and on the date line.
    """
    rng = np.random.default_rng(seed)
    on_date_line = rng.normal((0, 0), 0.002, (150, 2))
    on_date_line[:, 1] = on_date_line[:, 1] % 360 - 180
    points = [
        np.tile((10.001, 20.001), (700, 1)),
        rng.uniform((10, 20), (10.006, 20.006), (1200, 2)),
        rng.uniform((89.996, -180), (90, 180), (150, 2)),
        on_date_line,
    ]
    return np.vstack(points), rng.integers(-70, 70, 2200)


def make_posts_df(spark, points, seconds):
    rows = zip(points.tolist(), seconds.tolist())
    return drop_unlocated(
        make_df(spark, [make_post(n, t, tuple(p)) for n, (p, t) in enumerate(rows)])
    )


def count_trailing_neighbours(points, seconds) -> np.ndarray:
    age = seconds[:, None] - seconds
    return (
        (brute_force.distances_km(points, points) <= 0.25) & (age >= 0) & (age <= 60)
    ).sum(1)


def test_nearby_counts_match_brute_force_on_skewed_data(spark, configure):
    configure(HOT_KEY_SETTING, "3")
    points, seconds = make_skewed_points(1)
    counts_df = count_recent_nearby_posts(make_posts_df(spark, points, seconds))
    assert collect_sorted_tuples(counts_df) == list(
        enumerate(count_trailing_neighbours(points, seconds) - 1)
    )


def test_range_search_splits_oversized_bucket(spark):
    points, seconds = make_skewed_points(2)
    sites_df = make_posts_df(spark, points, seconds).withColumns(
        unit_vector()
        | {"t": unix_seconds("received_at"), "weight": lit(1).cast("long")}
    )
    sites_df = sites_df.select(
        "post_id", "x", "y", "z", "t", "weight", lit(0).alias("bucket")
    )
    search = proximity.RangeSearch(chord_length(0.25), lookback=60, task_size=500)
    weights_df = search.weights(sites_df.drop("weight"), sites_df, ["bucket"])
    totals_df = weights_df.groupBy("post_id").agg(F.sum("weight").alias("total"))
    assert collect_sorted_tuples(totals_df) == list(
        enumerate(count_trailing_neighbours(points, seconds))
    )


@pytest.mark.parametrize(
    ("radius_km", "min_neighbours"), [(0.02, 2), (0.03, 6), (1.0, 4)]
)
def test_clusters_match_dbscan_on_skewed_data(
    spark, configure, radius_km, min_neighbours
):
    configure(HOT_KEY_SETTING, "100")
    points, seconds = make_skewed_points(3)
    clusters_df = find_density_clusters(
        make_posts_df(spark, points, seconds), radius_km, min_neighbours
    )
    assert collect_sorted_tuples(clusters_df) == brute_force.dbscan(
        points, radius_km, min_neighbours
    )


def test_clusters_match_dbscan_when_gaps_are_near_radius(spark):
    rng = np.random.default_rng(4)
    centres = np.column_stack(
        [np.zeros(60), np.cumsum(rng.uniform(0.0095, 0.0115, 60))]
    )
    points = np.repeat(centres, 20, axis=0) + rng.uniform(-0.0008, 0.0008, (1200, 2))
    expected = brute_force.dbscan(points, 1.0, 4)
    assert 10 < len({cluster for _, _, cluster in expected}) < 50
    assert (
        collect_sorted_tuples(
            find_density_clusters(make_posts_df(spark, points, np.zeros(1200)))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(4000, "BroadcastHashJoin"), (3000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, capsys, limit, join
):
    configure(BROADCAST_SETTING, str(limit))
    lookup_df = spark.range(10).withColumn("entries", lit(["x" * 100] * 3))
    joined_df = LookupTable(lookup_df, ["id"]).join(spark.range(5, 100))
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert joined_df.count() == 5


def test_join_summary_spreads_hot_key_across_partitions(spark, configure):
    configure(HOT_KEY_SETTING, "50")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(3000).withColumn("key", least("id", lit(10)))
    summary_df = df.where("key > 0").groupBy("key").count()
    joined_df = join_summary(df, summary_df, ["key"], row_count="count", how="left")
    expected = [
        (0, None),
        *[(n, 1) for n in range(1, 10)],
        *[(n, 2990) for n in range(10, 3000)],
    ]
    assert collect_sorted_tuples(joined_df, "id", "count") == expected
    assert max(
        collect_sorted_tuples(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (1500,)


def test_join_skewed_spreads_hot_key_across_partitions(spark, configure):
    configure(HOT_KEY_SETTING, "100")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = spark.range(2000).withColumn("key", least("id", lit(2)))
    small_df = make_df(
        spark, [(1, "a"), (2, "b"), (2, "c"), (3, "d")], "key BIGINT, name STRING"
    )
    joined_df = join_skewed(small_df, skewed_df, ["key"])
    expected = [("a", 1), *[(name, n) for name in "bc" for n in range(2, 2000)]]
    assert collect_sorted_tuples(joined_df, "name", "id") == expected
    assert max(
        collect_sorted_tuples(joined_df.groupBy(spark_partition_id()).count(), "count")
    ) < (2000,)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
