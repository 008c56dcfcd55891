"""Minimum covariance determinant (MCD) estimates for any number of groups of any size.

The estimate is the mean and covariance of the half of a group whose covariance has the smallest
determinant. It is approximated with the concentration steps (C-steps) of Rousseeuw and Van Driessen
(1999): compute each point's distance from the current estimate, then refit on the closest half.

Each step is one aggregation over all points that sums their moments per group and narrow distance
bin ("shell"). The closest half is then selected from a few hundred shells, so no task ever holds an
entire group in memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    median,
    min_by,
    rint,
    struct,
)

from siltworks.llm.workspace import Workspace
from siltworks.operators.joins import lookup_join

_SHELLS_PER_DOUBLING = 16
_INLIER_FRACTION = 0.975
_CONVERGENCE_TOLERANCE = 0.01
_ESTIMATE_SCHEMA = (
    "group string, start string, size long, center array<double>, whitening array<double>, "
    "log_determinant double, gain double"
)

# Maps (shell indices, shell sizes, dimensions) to (shell weights, covariance consistency factor).
_ShellSelector = Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, float]]


def chi_square_quantile(probability: float, freedom: int) -> float:
    """Approximate a chi-square quantile with ``freedom`` degrees of freedom (Wilson-Hilferty)."""
    return freedom * _wilson_hilferty_distribution(freedom).inv_cdf(probability) ** 3


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from the estimate in the same row."""
    whitened_coords = (
        " + ".join(
            f"whitening[{row * dimensions + column}] * (point[{column}] - center[{column}])"
            for column in range(row + 1)
        )
        for row in range(dimensions)
    )
    return expr(" + ".join(f"pow({coord}, 2)" for coord in whitened_coords))


def fit_mcd(
    points_df: DataFrame,
    std_floors: Sequence[float],
    workspace: Workspace,
    min_size: int,
    max_steps: int,
) -> DataFrame:
    """Fit a reweighted MCD estimate of ``point`` for each ``group`` of at least ``min_size`` rows.

    Returns ``group``, ``size``, ``center`` and ``whitening``, the inverse Cholesky factor of the
    covariance in row-major order. ``std_floors`` are per-axis standard deviations whose squares are
    added to the diagonal, keeping the covariance nonsingular when most points share a value. Each
    group is initialized from both its median and its mean, and the fit with the smaller determinant
    is kept.
    """
    estimates_df = workspace.stage(
        _initialize_estimates(points_df, std_floors).filter(col("size") >= min_size)
    )
    for _ in range(max_steps):
        estimates_df = workspace.stage(
            _refit_estimates(points_df, estimates_df, std_floors, _select_closest_half)
        )
        if estimates_df.filter(col("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    best_estimate = min_by(struct("*"), struct("log_determinant", "start")).alias(
        "best"
    )
    best_df = estimates_df.groupBy("group").agg(best_estimate).select("best.*")
    # Many outliers inflate the half-sample covariance, which takes two reweighting steps to correct.
    for _ in range(2):
        best_df = _refit_estimates(points_df, best_df, std_floors, _select_inliers)
    return best_df.select("group", "size", "center", "whitening")


def _initialize_estimates(
    points_df: DataFrame, std_floors: Sequence[float]
) -> DataFrame:
    """Build two initial estimates per group, centered on the median and on the mean.

    Medians are computed on rounded values to keep the aggregation state small.
    """
    axes = range(len(std_floors))
    medians = [
        median(rint(col("point")[i] * 8 / std_floors[i])) * std_floors[i] / 8
        for i in axes
    ]
    means = [avg(col("point")[i]) for i in axes]
    centers = create_map(lit("median"), array(*medians), lit("mean"), array(*means))
    groups_df = points_df.groupBy("group").agg(
        count("*").alias("size"), centers.alias("centers")
    )
    return groups_df.select(
        "group",
        "size",
        explode("centers").alias("start", "center"),
        lit(np.diag(1 / np.array(std_floors)).ravel().tolist()).alias("whitening"),
        lit(math.inf).alias("log_determinant"),
    )


def _refit_estimates(
    points_df: DataFrame,
    estimates_df: DataFrame,
    std_floors: Sequence[float],
    selector: _ShellSelector,
) -> DataFrame:
    terms = ["1D", *(f"point[{axis}]" for axis in range(len(std_floors)))]
    moment_sums = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.tril_indices(len(terms)))
    )
    squared_distance = greatest(
        squared_mahalanobis_distance(len(std_floors)), lit(1e-3)
    )
    shell = floor(log2(squared_distance) * _SHELLS_PER_DOUBLING).alias("shell")
    shells_df = (
        lookup_join(points_df, estimates_df, "group", "inner")
        .groupBy("group", "start", "log_determinant", shell)
        .agg(expr(f"array({moment_sums}) AS moments"))
    )
    refitted_df = shells_df.groupBy("group", "start").applyInArrow(
        lambda group_shells: _estimate_from_shells(
            group_shells, np.array(std_floors), selector
        ),
        _ESTIMATE_SCHEMA,
    )
    return refitted_df.coalesce(points_df.sparkSession.sparkContext.defaultParallelism)


def _estimate_from_shells(
    shells: pa.Table, std_floors: np.ndarray, selector: _ShellSelector
) -> pa.Table:
    shells = shells.sort_by("shell")
    moments = np.stack(shells["moments"].to_numpy())
    weights, consistency = selector(
        shells["shell"].to_numpy(), moments[:, 0], len(std_floors)
    )

    moment_matrix = np.zeros((len(std_floors) + 1,) * 2)
    lower_indices = np.tril_indices(len(moment_matrix))
    moment_matrix[lower_indices] = moment_matrix.T[lower_indices] = (
        weights @ moments / (weights @ moments[:, 0])
    )
    center = moment_matrix[0, 1:]
    covariance = consistency * (
        moment_matrix[1:, 1:] - np.outer(center, center)
    ) + np.diag(std_floors**2)
    cholesky_factor = np.linalg.cholesky(covariance)
    log_determinant = 2 * np.log(np.diag(cholesky_factor)).sum()
    return pa.table(
        {
            "group": shells["group"][:1],
            "start": shells["start"][:1],
            "size": [round(moments[:, 0].sum())],
            "center": [center],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "gain": [shells["log_determinant"][0].as_py() - log_determinant],
        }
    )


def _select_closest_half(
    _: np.ndarray, sizes: np.ndarray, freedom: int
) -> tuple[np.ndarray, float]:
    """Select the closest half of the points, giving the boundary shell a fractional weight."""
    support_size = min((sizes.sum() + freedom + 1) // 2, _INLIER_FRACTION * sizes.sum())
    weights = np.clip((support_size - (np.cumsum(sizes) - sizes)) / sizes, 0, 1)
    return weights, _consistency_factor(support_size / sizes.sum(), freedom)


def _select_inliers(
    shells: np.ndarray, _: np.ndarray, freedom: int
) -> tuple[np.ndarray, float]:
    cutoff = (
        math.log2(chi_square_quantile(_INLIER_FRACTION, freedom)) * _SHELLS_PER_DOUBLING
    )
    return (shells <= max(cutoff, shells[0])).astype(float), _consistency_factor(
        _INLIER_FRACTION, freedom
    )


def _consistency_factor(fraction: float, freedom: int) -> float:
    """Return the correction for a covariance fitted on the central ``fraction`` of normal data."""
    scaled_quantile = chi_square_quantile(fraction, freedom) / (freedom + 2)
    return fraction / _wilson_hilferty_distribution(freedom + 2).cdf(
        scaled_quantile ** (1 / 3)
    )


def _wilson_hilferty_distribution(freedom: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * freedom), math.sqrt(2 / (9 * freedom)))
