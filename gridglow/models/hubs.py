"""Find activity hubs by clustering post locations with spherical k-means.

The initial clustering runs on points pre-aggregated to a fine grid, which bounds its input size.
The centroids are then refined on the raw points, which usually takes one or two iterations. Each
iteration collects only one row per hub to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, desc, expr

from gridglow.distributed.workspace import materialize
from gridglow.functions.geo import AXES, unit_vector
from gridglow.functions.grid import WORLD_GRID, Grid

SUMMARY_GRID = Grid(0.5)
# Positions within this squared distance (under 1 mm on the ground) are treated as equal.
SQUARED_DISTANCE_EPSILON = 1e-22


@dataclass(frozen=True)
class ClusterAssignment:
    """Hubs as unit vectors, with the count and vector sum of the posts assigned to each."""

    hubs: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    squared_distance: float

    def centred(self) -> np.ndarray:
        """Return the mean direction of each hub's posts, or the hub itself if that is undefined."""
        norms = np.linalg.norm(self.sums, axis=1, keepdims=True)
        return np.divide(self.sums, norms, out=self.hubs.copy(), where=norms > 1e-9)


def find_activity_hubs(
    points: DataFrame, num_hubs: int = 20, tolerance: float = 0.4, seed: int = 1
) -> DataFrame:
    """Return up to ``num_hubs`` hubs, each within ``tolerance`` degrees of its cluster's mean.

    The hubs fit the points at least as well as the centers of the busiest world grid cells.
    """
    vectors = points.select("lat", "lon").withColumns(unit_vector())
    keys = [WORLD_GRID.locate().alias("cell_id"), SUMMARY_GRID.locate().alias("part")]
    means = [avg(axis).alias(axis) for axis in AXES]
    summary = materialize(
        vectors.groupBy(*keys).agg(F.count("*").alias("weight"), *means)
    )

    centers = _get_top_cell_centers(summary, num_hubs)
    counts = np.zeros(0, dtype=np.int64)
    if len(centers):
        inits = (
            [centers, _fit_kmeans(summary, num_hubs, seed)]
            if num_hubs > 1
            else [centers]
        )
        best = min(
            (_assign_to_hubs(vectors, init) for init in inits),
            key=lambda a: a.squared_distance,
        )
        refined = _refine_centroids(vectors, best, num_hubs, tolerance)
        centers, counts = refined.hubs, refined.counts

    sort_order = np.argsort(-counts, kind="stable")
    x, y, z = centers[sort_order].T
    table = {
        "hub_id": np.arange(len(counts), dtype=np.int32),
        "hub_lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
        "hub_lon": np.degrees(np.arctan2(y, x)),
        "post_count": counts[sort_order],
    }
    return points.sparkSession.createDataFrame(pa.table(table))


def _get_top_cell_centers(summary: DataFrame, count: int) -> np.ndarray:
    cells = summary.groupBy("cell_id").agg(F.sum("weight").alias("weight"))
    top_cells = cells.orderBy(desc("weight"), "cell_id").limit(count)
    centers = top_cells.withColumns(unit_vector(*WORLD_GRID.center().values()))
    return _collect_vectors(centers)


def _fit_kmeans(summary: DataFrame, k: int, seed: int) -> np.ndarray:
    features = summary.withColumn("features", array_to_vector(array(*AXES)))
    kmeans = KMeans(
        k=k, distanceMeasure="cosine", weightCol="weight", tol=1e-6, seed=seed
    )
    return np.array(kmeans.fit(features).clusterCenters())


def _refine_centroids(
    vectors: DataFrame, current: ClusterAssignment, num_hubs: int, tolerance: float
) -> ClusterAssignment:
    """Run Lloyd's algorithm, reseeding empty clusters with the points farthest from any hub.

    The loop terminates because every iteration that changes a hub reduces the squared distance.
    """
    while True:
        non_empty = current.counts > 0
        centroids = current.centred()[non_empty]
        new_hubs = _find_farthest_points(vectors, centroids, num_hubs - len(centroids))
        min_cosine = np.sum(centroids * current.hubs[non_empty], axis=1).min()
        if (
            non_empty.all()
            and not len(new_hubs)
            and min_cosine >= math.cos(math.radians(tolerance))
        ):
            return current
        current = _assign_to_hubs(vectors, np.vstack([centroids, new_hubs]))


def _nearest_hub(hubs: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest hub and its ``hub`` index."""
    # Build one SQL expression instead of hundreds of Column objects, each of which is a JVM call.
    candidates = []
    for index, hub in enumerate(hubs.tolist()):
        distance = " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(AXES, hub)
        )
        candidates.append(f"named_struct('distance', {distance}, 'hub', {index})")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _assign_to_hubs(vectors: DataFrame, hubs: np.ndarray) -> ClusterAssignment:
    totals = (
        vectors.withColumn("nearest", _nearest_hub(hubs))
        .groupBy("nearest.hub")
        .agg(F.count("*"), F.sum("nearest.distance"), *map(F.sum, AXES))
    )
    counts = np.zeros(len(hubs), dtype=np.int64)
    sums = np.zeros_like(hubs)
    squared_distance = 0.0
    for hub, count, distance, *vector in totals.collect():
        counts[hub], sums[hub] = count, vector
        squared_distance += distance
    return ClusterAssignment(hubs, counts, sums, squared_distance)


def _find_farthest_points(
    vectors: DataFrame, hubs: np.ndarray, count: int
) -> np.ndarray:
    if count == 0:
        return np.zeros((0, len(AXES)))
    distances = vectors.select(*AXES, _nearest_hub(hubs)["distance"].alias("distance"))
    candidates = distances.where(col("distance") > SQUARED_DISTANCE_EPSILON).distinct()
    return _collect_vectors(candidates.orderBy(desc("distance"), *AXES).limit(count))


def _collect_vectors(small_df: DataFrame) -> np.ndarray:
    return np.array(small_df.select(*AXES).collect(), dtype=float).reshape(
        -1, len(AXES)
    )
