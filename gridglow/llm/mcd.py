"""Minimum covariance determinant (MCD) estimates for many groups of points at once.

The estimate is the mean and covariance of the fraction of a group's points whose covariance has the
smallest determinant, which makes it robust to outliers. The search follows Rousseeuw and
Van Driessen, "A fast algorithm for the minimum covariance determinant estimator", 1999. Random
starts are evaluated on a sample. The best is then refined on all points with concentration steps
(C-steps), which refit on the nearest points until the determinant stops decreasing. Each step is a
single aggregation, so groups can be of any size.

The identity matrix is added to every covariance (Boudt et al., "The minimum regularized covariance
determinant estimator", 2020). Scale each coordinate so that a difference of 1 is normal variation.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)

from gridglow.distributed.lookups import LookupTable

ESTIMATES_SCHEMA = """
    group STRING, center ARRAY<DOUBLE>, whitening ARRAY<DOUBLE>, radius DOUBLE, log_det DOUBLE,
    gain DOUBLE
"""
# Summing points in shells (distance buckets) near the previous radius finds the next without a sort.
SHELLS_PER_DOUBLING = 16
CONVERGENCE_TOLERANCE = 0.01
REWEIGHTING_QUANTILE = 0.975


@dataclass(frozen=True)
class McdConfig:
    """MCD search settings. ``support`` is the fraction of points fitted; the rest may be outliers."""

    support: float = 0.6
    starts: int = 8
    start_sample: int = 1_500
    max_steps: int = 20


def fit_mcd(
    points: DataFrame, dimensions: int, config: McdConfig = McdConfig()
) -> LookupTable:
    """Fit one reweighted estimate per ``group`` to the ``point`` arrays, scanning them many times."""
    group_sizes = LookupTable(points.groupBy("group").count(), ["group"])
    is_sampled = pmod(xxhash64("point"), col("count")) < config.start_sample

    def initialize(sample: pa.Table) -> pa.Table:
        return _fit_initial_estimate(sample, config)

    def concentrate(shells: pa.Table) -> pa.Table:
        return _fit_inner_shells(shells, config.support)

    def reweight(shells: pa.Table) -> pa.Table:
        return _build_estimate(
            shells, _to_matrix(shells["moments"])[0], REWEIGHTING_QUANTILE, radius=0.0
        )

    samples = (
        group_sizes.join(points)
        .where(is_sampled)
        .select("group", "point")
        .groupBy("group")
    )
    estimates = LookupTable(
        samples.applyInArrow(initialize, ESTIMATES_SCHEMA), ["group"]
    )
    relative_distance = least(
        greatest(col("distance") / col("radius"), lit(0.5)), lit(2.0)
    )
    shell = ceil(SHELLS_PER_DOUBLING * log2(relative_distance))
    for _ in range(config.max_steps):
        estimates = _refit(points, dimensions, estimates, shell, concentrate)
        if not estimates.table.where(F.abs("gain") > CONVERGENCE_TOLERANCE).count():
            break
    inlier_shell = when(
        col("distance") <= chi2_quantile(REWEIGHTING_QUANTILE, dimensions), 0
    )
    return _refit(points, dimensions, estimates, inlier_shell, reweight)


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from the estimate joined to its row."""
    whitened = (
        " + ".join(
            f"whitening[{row * dimensions + i}] * (point[{i}] - center[{i}])"
            for i in range(row + 1)
        )
        for row in range(dimensions)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def chi2_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi2_cdf(middle, dof) < probability else (low, middle)
        )
    return high


def _chi2_cdf(value: float, dof: int) -> float:
    shape, half_value = dof / 2, value / 2
    series = 1 + np.cumprod(half_value / (shape + np.arange(1, 1000))).sum()
    return (
        math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
        * series
    )


def _refit(
    points: DataFrame,
    dimensions: int,
    estimates: LookupTable,
    shell: Column,
    fit_group: Callable[[pa.Table], pa.Table],
) -> LookupTable:
    """Aggregate the points' moments by group and ``shell``, then run ``fit_group`` on each group."""
    terms = ["1D", *(f"point[{i}]" for i in range(dimensions))]
    sum_exprs = (
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(len(terms)))
    )
    shells = (
        estimates.join(points)
        .withColumn("distance", squared_distance(dimensions))
        .groupBy("group", shell.alias("shell"))
        .agg(
            expr(f"array({', '.join(sum_exprs)})").alias("moments"),
            F.max("distance").alias("distance"),
            F.max("log_det").alias("before"),
        )
        .where(isnotnull("shell"))
    )
    return LookupTable(
        shells.groupBy("group").applyInArrow(fit_group, ESTIMATES_SCHEMA), ["group"]
    )


def _fit_initial_estimate(sample: pa.Table, config: McdConfig) -> pa.Table:
    points = np.unique(_to_matrix(sample["point"]), axis=0)
    (n_points, dimensions), rng = points.shape, np.random.default_rng(0)
    support_size = math.ceil(config.support * n_points)
    candidates = []
    for _ in range(config.starts):
        subset = points[rng.permutation(n_points)[: dimensions + 1]]
        for _ in range(4):
            covariance = np.cov(subset.T, bias=True) + np.eye(dimensions)
            distances = _squared_mahalanobis(
                points, subset.mean(axis=0), _whitening_matrix(covariance)
            )
            subset = points[np.argsort(distances, kind="stable")[:support_size]]
        candidates.append((np.linalg.slogdet(covariance)[1], subset))
    best_subset = min(candidates, key=lambda candidate: candidate[0])[1]
    terms = np.column_stack([np.ones(len(best_subset)), best_subset])
    moments = (terms.T @ terms)[np.tril_indices(dimensions + 1)]
    radius = _squared_mahalanobis(
        best_subset, *_solve_center_and_whitening(moments, config.support)
    ).max()
    return _build_estimate(sample, moments, config.support, radius)


def _fit_inner_shells(shells: pa.Table, support: float) -> pa.Table:
    """Fit an estimate to the nearest points, giving the boundary shell a fractional weight."""
    shells = shells.sort_by("shell")
    moments = _to_matrix(shells["moments"])
    counts = moments[:, 0]
    weights = np.clip(
        (math.ceil(support * counts.sum()) - counts.cumsum() + counts) / counts, 0, 1
    )
    radius = shells["distance"].to_numpy()[weights > 0][-1]
    return _build_estimate(shells, weights @ moments, support, radius)


def _build_estimate(
    source: pa.Table, moments: np.ndarray, fraction: float, radius: float
) -> pa.Table:
    center, whitening = _solve_center_and_whitening(moments, fraction)
    log_det = -2 * np.log(whitening.diagonal()).sum()
    prev_log_det = (
        source["before"][0].as_py() if "before" in source.column_names else math.inf
    )
    return pa.table(
        {
            "group": source["group"][:1],
            "center": [center],
            "whitening": [whitening.ravel()],
            "radius": [max(radius, 1e-9)],
            "log_det": [log_det],
            "gain": [prev_log_det - log_det],
        }
    )


def _solve_center_and_whitening(
    moments: np.ndarray, fraction: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the center and whitening matrix from the innermost ``fraction`` of points' moments."""
    matrix_size = math.isqrt(2 * len(moments))
    means = np.empty((matrix_size, matrix_size))
    means[np.tril_indices(matrix_size)] = means.T[np.tril_indices(matrix_size)] = (
        moments / moments[0]
    )
    center, dimensions = means[0, 1:], matrix_size - 1
    # Truncating a normal distribution shrinks its covariance; the consistency factor corrects this.
    consistency_factor = fraction / _chi2_cdf(
        chi2_quantile(fraction, dimensions), dimensions + 2
    )
    covariance = consistency_factor * (means[1:, 1:] - np.outer(center, center))
    return center, _whitening_matrix(covariance + np.eye(dimensions))


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(covariance))


def _squared_mahalanobis(
    points: np.ndarray, center: np.ndarray, whitening: np.ndarray
) -> np.ndarray:
    return (((points - center) @ whitening.T) ** 2).sum(axis=1)


def _to_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    return arrays.combine_chunks().flatten().to_numpy().reshape(len(arrays), -1)
