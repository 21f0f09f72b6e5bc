"""Deterministic k-means.

MLlib's k-means initializes from a sample, so its result depends on the input partitioning and can have fewer
clusters than requested. Here initialization depends only on the data. One run starts from a baseline clustering
supplied by the caller, so the result is never worse than that baseline.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    get,
    posexplode,
    struct,
    xxhash64,
)

from musterbook.functions.literals import typed_literal
from musterbook.operators.aggregates import summarize, sum_if
from musterbook.sources.scratch import materialize

Centres = list[tuple[float, ...]]

_CENTRES = "array<array<double>>"


@dataclass(frozen=True)
class _ClusteringResult:
    """The result of assigning each point to the nearest of ``centres``.

    Attributes:
        means: the mean of each non-empty cluster.
        explained: the sum of squares explained by the means. Higher values indicate tighter clusters.
        moved: the fraction of rows reassigned to a different cluster.
    """

    centres: Centres
    means: Centres
    explained: float
    moved: float


def _squared_distances(feature_cols: Sequence[str], centres: Column, k: int) -> Column:
    # Unrolled per centre, because a higher-order function would be interpreted rather than compiled.
    point = [col(feature) for feature in feature_cols]
    distances = (
        sum((value - centres[cluster][dim]) ** 2 for dim, value in enumerate(point))
        for cluster in range(k)
    )
    return array(*distances).cast("array<double>")


def _nearest_centre_index(
    feature_cols: Sequence[str], centres: Column, k: int
) -> Column:
    distances = _squared_distances(feature_cols, centres, k)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return the cluster ID of the row's nearest centre. Centres are numbered from 0 in sorted order."""
    cluster_ids = typed_literal(
        [sorted(centres).index(centre) for centre in centres], "array<int>"
    )
    return get(
        cluster_ids,
        _nearest_centre_index(
            feature_cols, typed_literal(centres, _CENTRES), len(centres)
        ),
    )


def _weighted_mean(feature_cols: Sequence[str]) -> Column:
    # Round, because the last bits of a floating-point sum depend on the order in which rows are added.
    return array(
        *(
            F.round(F.sum(col(feature) * col("weight")) / F.sum("weight"), 12)
            for feature in feature_cols
        )
    )


def _build_clustering_result(
    centres: Centres, clusters: list[Row]
) -> _ClusteringResult:
    explained = sum(
        cluster.size * value**2 for cluster in clusters for value in cluster.mean
    )
    moved_fraction = sum(cluster.moved for cluster in clusters) / sum(
        cluster.size for cluster in clusters
    )
    return _ClusteringResult(
        centres,
        [tuple(cluster.mean) for cluster in clusters],
        explained,
        moved_fraction,
    )


class _LloydIteration:
    """Runs one iteration of Lloyd's algorithm for several (old, new) pairs of centres in a single aggregation."""

    def __init__(self, points_df: DataFrame, feature_cols: Sequence[str], k: int):
        self._points = points_df
        self._groups = {
            "old": _nearest_centre_index(feature_cols, col("step")[0], k),
            "new": _nearest_centre_index(feature_cols, col("step")[1], k),
        }
        moved_count = sum_if(col("old") != col("new"), "weight")
        self._measures = {
            "mean": _weighted_mean(feature_cols),
            "size": F.sum("weight"),
            "moved": moved_count,
        }

    def run(self, steps: list[tuple[Centres, Centres]]) -> list[_ClusteringResult]:
        exploded_steps = posexplode(
            typed_literal(steps, f"array<array<{_CENTRES}>>")
        ).alias("start", "step")
        assigned_df = self._points.select("*", exploded_steps).withColumns(self._groups)
        clusters = sorted(
            summarize(assigned_df, ["start", "new"], **self._measures).collect()
        )
        return [
            _build_clustering_result(
                new, [cluster for cluster in clusters if cluster.start == i]
            )
            for i, (_, new) in enumerate(steps)
        ]


def _reseed_empty_clusters(
    points_df: DataFrame, feature_cols: Sequence[str], centres: Centres, k: int
) -> Centres:
    """Reseed each empty cluster with the point that is farthest from its nearest centre."""
    while len(centres) < k:
        min_squared_distance = array_min(
            _squared_distances(
                feature_cols, typed_literal(centres, _CENTRES), len(centres)
            )
        )
        (farthest,) = points_df.agg(
            F.max(struct(min_squared_distance, *feature_cols))
        ).first()
        centres = [*centres, farthest[1:]]
    return centres


def fit_kmeans(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    baseline: Column,
    restarts: int = 5,
    tolerance: float = 0.02,
) -> Centres:
    """Fit ``k`` centres with Lloyd's algorithm, or return the distinct points if there are at most ``k``.

    Each iteration is one aggregation over the distinct points that advances all runs and returns ``k`` rows for each.

    Args:
        baseline: an expression over ``feature_cols`` that assigns the rows to at most ``k`` initial clusters.
        restarts: the number of additional runs, initialized from points selected by hash.
        tolerance: the fraction of rows that may end up nearer to another cluster's mean than to their own.
    """
    points_df = materialize(summarize(df, feature_cols, weight=count("*")))
    seeds = [
        tuple(row)
        for row in points_df.select(*feature_cols)
        .orderBy(xxhash64(*feature_cols), *feature_cols)
        .take(k * restarts + k + 1)
    ]
    if len(seeds) <= k:
        return seeds

    baseline_means = sorted(
        tuple(row.mean)
        for row in summarize(
            points_df, [baseline], mean=_weighted_mean(feature_cols)
        ).collect()
    )
    initial_centres = [
        _reseed_empty_clusters(points_df, feature_cols, baseline_means, k),
        *(seeds[i : i + k] for i in range(0, len(seeds) - k - 1, k)),
    ]
    iteration = _LloydIteration(points_df, feature_cols, k)
    results = iteration.run([(centres, centres) for centres in initial_centres])
    while True:
        next_results = iteration.run(
            [
                (
                    result.centres,
                    _reseed_empty_clusters(points_df, feature_cols, result.means, k),
                )
                for result in results
            ]
        )
        best, successor = max(
            zip(results, next_results), key=lambda pair: pair[0].explained
        )
        if len(best.means) == k and successor.moved <= tolerance:
            return best.centres
        results = next_results
