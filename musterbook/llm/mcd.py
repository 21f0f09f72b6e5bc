"""Minimum covariance determinant (MCD) estimates for many groups of vectors at once.

A group's estimate is the mean and covariance of the fixed-size subset of its vectors with the smallest covariance
determinant. It is found by concentration steps (C-steps; Rousseeuw and Van Driessen, 1999) from a few deterministic
initial estimates: select the vectors closest to the current estimate, refit, and stop when the determinant no longer
decreases. A floor is added to each variance, as in the regularized MCD (Boudt et al., 2020), because a feature that
is 0 for most of a group would make the determinant 0.

Groups are never sampled or collected. Each step is one aggregation that sums each group's moments in narrow distance
bins, and the closest subset is then taken from those bins. The bin at the cutoff is weighted proportionally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    flatten,
    least,
    lit,
    log2,
    percentile,
    sort_array,
    struct,
)

from musterbook.llm.frames import broadcast_if_small, derive
from musterbook.operators.joins import lookup
from musterbook.operators.shaping import explode_variants, union_all
from musterbook.sources.scratch import materialize

_DISTANCE_BINS_PER_DOUBLING = 16
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_ITERATIONS = 50
_REWEIGHTING_QUANTILE = 0.975
# Interquartile range of the standard normal distribution.
_STANDARD_NORMAL_IQR = 1.349


def chi_square_cdf(value: float, dof: int) -> float:
    """Return P(X <= value) for ``dof`` degrees of freedom, using the series for the incomplete gamma function."""
    powers = (dof / 2 + n for n in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_mahalanobis_distance(vector: Sequence[Column]) -> Column:
    """Return a vector's squared Mahalanobis distance from the estimate in the ``centre`` and ``precision`` columns."""
    dimensions = len(vector)
    delta = [value - col("centre")[i] for i, value in enumerate(vector)]
    pairs = combinations_with_replacement(range(dimensions), 2)
    return sum(
        col("precision")[i * dimensions + j]
        * delta[i]
        * delta[j]
        * (1 if i == j else 2)
        for i, j in pairs
    )


def max_estimate_row_bytes(dimensions: int) -> int:
    """Return an upper bound on the size of one estimate row, in bytes."""
    return 8 * (dimensions**2 + dimensions + 12)


def fit_mcd(
    points: DataFrame, std_floors: dict[str, float], support_fraction: float = 0.75
) -> DataFrame:
    """Fit a reweighted MCD per group and return ``group``, ``centre`` and ``precision`` (row-major inverse covariance).

    Args:
        points: a materialized DataFrame with a numeric ``group`` and the feature columns. It is read once per step.
        std_floors: maps each feature column to a standard deviation whose square is added to its variance.
        support_fraction: the fraction of each group used for the raw estimate. The rest may be arbitrary outliers.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("the support must be at least a half and less than all")
    vector = [col(name) for name in std_floors]
    noise = np.square(list(std_floors.values()))
    distance = squared_mahalanobis_distance(vector)
    moments = array(
        *(
            F.sum(a * b)
            for a, b in combinations_with_replacement([lit(1.0), *vector], 2)
        )
    )

    def refit(
        estimates: DataFrame,
        count: int,
        fraction: float,
        quantile: float,
        cutoff: float = math.inf,
    ) -> DataFrame:
        df = lookup(
            points,
            broadcast_if_small(estimates, count, max_estimate_row_bytes(len(vector))),
            "group",
            "inner",
        )
        df = df.withColumn("_distance", distance)
        bins = _aggregate_bin_moments(
            df if cutoff == math.inf else df.filter(col("_distance") <= cutoff), moments
        )
        estimator = partial(
            _estimate_from_moments,
            noise,
            fraction,
            _consistency_factor(quantile, len(vector)),
        )
        fitted = derive(
            bins,
            [col("rings")],
            "centre array<double>, precision array<double>, cost double",
            estimator,
        )
        return materialize(fitted.drop("rings"))

    active_df = materialize(_initial_estimates(points, vector, noise))
    history = []
    num_active = num_initial = active_df.count()
    while not history or num_active and len(history) < _MAX_ITERATIONS:
        history.append(refit(active_df, num_active, support_fraction, support_fraction))
        active_df = (
            history[-1]
            .filter(col("last_cost") - col("cost") > _CONVERGENCE_TOLERANCE)
            .drop("last_cost")
        )
        num_active = active_df.count()

    best = F.min(struct("cost", "start", "centre", "precision")).alias("best")
    raw_estimates = (
        union_all(history).groupBy("group").agg(best).select("group", "best.*")
    )
    cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, len(vector))
    return refit(raw_estimates, num_initial, 1.0, _REWEIGHTING_QUANTILE, cutoff).select(
        "group", "centre", "precision"
    )


def _initial_estimates(
    points: DataFrame, vector: Sequence[Column], noise: np.ndarray
) -> DataFrame:
    """Build three diagonal estimates per group: median with IQR, median with variance floors, mean with variance."""
    quartiles = [percentile(value, [0.25, 0.5, 0.75]) for value in vector]

    def build_estimate(
        start_id: int, centre: Sequence[Column], variances: Sequence[Column]
    ) -> dict[str, Column]:
        inverses = [
            1 / (variance + float(floor)) for variance, floor in zip(variances, noise)
        ]
        entries = (
            inverse if i == j else lit(0.0)
            for i, inverse in enumerate(inverses)
            for j in range(len(vector))
        )
        fields = {"centre": array(*centre), "precision": array(*entries)}
        return {"start": lit(start_id), "cost": lit(math.inf), **fields}

    medians = [q[1] for q in quartiles]
    estimates = explode_variants(
        build_estimate(
            0, medians, [((q[2] - q[0]) / _STANDARD_NORMAL_IQR) ** 2 for q in quartiles]
        ),
        build_estimate(1, medians, [lit(0.0)] * len(vector)),
        build_estimate(
            2, [avg(x) for x in vector], [avg(x * x) - avg(x) ** 2 for x in vector]
        ),
    )
    return points.groupBy("group").agg(estimates)


def _aggregate_bin_moments(df: DataFrame, moments: Column) -> DataFrame:
    """Sum the zeroth, first and second moments per distance bin for each estimate, ordered by increasing distance."""
    bin_index = F.floor(
        _DISTANCE_BINS_PER_DOUBLING
        * log2(least(col("_distance"), lit(2.0**20)) + 2.0**-10)
    )
    bins = df.groupBy("group", "start", "cost", bin_index.alias("ring")).agg(
        moments.alias("sums")
    )
    sorted_moments = flatten(sort_array(collect_list(struct("ring", "sums")))["sums"])
    return bins.groupBy("group", "start", col("cost").alias("last_cost")).agg(
        sorted_moments.alias("rings")
    )


def _consistency_factor(quantile: float, dimensions: int) -> float:
    """Return the factor that corrects the covariance of a normal distribution truncated at this distance quantile."""
    return quantile / chi_square_cdf(
        chi_square_quantile(quantile, dimensions), dimensions + 2
    )


def _estimate_from_moments(
    noise: np.ndarray, share: float, consistency: float, groups: pa.Array
) -> list[pa.Array]:
    """Estimate centre, precision and log determinant from the binned moments of the closest ``share`` of each group."""
    upper_indices = np.triu_indices(len(noise) + 1)
    results = []
    for group in groups:
        bin_moments = group.values.to_numpy().reshape(-1, len(upper_indices[0]))
        counts = bin_moments[:, 0]
        support_size = math.ceil(share * counts.sum())
        weights = np.clip((support_size - (counts.cumsum() - counts)) / counts, 0, 1)
        moments = np.zeros((len(noise) + 1,) * 2)
        moments[upper_indices] = moments.T[upper_indices] = (
            weights @ bin_moments / support_size
        )
        centre = moments[0, 1:]
        covariance = consistency * (
            moments[1:, 1:] - np.outer(centre, centre)
        ) + np.diag(noise)
        results.append(
            (
                centre,
                np.linalg.inv(covariance).ravel(),
                np.linalg.slogdet(covariance)[1],
            )
        )
    return [pa.array(values) for values in zip(*results)]
