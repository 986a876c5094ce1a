"""Weighted k-means that fits multiple values of k in shared scans.

MLlib's estimator runs one initialisation per fit, ignores weights during initialisation, and does
not accept initial centres, so ten restarts for ten values of k would take a hundred full fits. Here
the restarts run on a small weighted sample (a lightweight coreset; Bachem, Lucic & Krause 2018),
and Spark runs Lloyd's iterations over all points from the best result for each k until convergence.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import index_of_max, ratio_or_zero, sum_columns
from cohortsmith.functions.randomness import DEFAULT_SEED, random_fraction
from cohortsmith.operators.points import (
    WEIGHT,
    ConvergenceError,
    WeightedPoints,
    squared_distances,
)
from cohortsmith.runtime import create_small_dataframe

NUM_INITS = 10
CORESET_SIZE = 3000
MAX_ITERATIONS = 300
# The fit has converged when another iteration would reassign at most this fraction of the weight.
SETTLED_SHARE = 0.001
_NUM_CANDIDATES = 3
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class KMeansResult:
    """Cluster centres in ascending coordinate order, and the within-cluster sum of squares."""

    columns: tuple[str, ...]
    centres: np.ndarray
    wcss: float

    def label(self) -> Column:
        """Return the index of the nearest centre, or null if a coordinate is missing."""
        if not len(self.centres):
            return F.lit(None).cast("int")
        neg_distances = F.array(
            *(-_squared_distance_expr(self.columns, centre) for centre in self.centres)
        )
        return F.when(
            ~F.isnan(sum_columns(map(F.col, self.columns))), index_of_max(neg_distances)
        )


def argsort_centres(centres: np.ndarray) -> np.ndarray:
    """Return indices that sort centres lexicographically, ignoring floating-point noise."""
    return np.lexsort(np.round(centres, 12).T[::-1])


def _squared_distance_expr(columns: Sequence[str], centre: Iterable[float]) -> Column:
    diffs = (F.col(name) - float(value) for name, value in zip(columns, centre))
    return sum_columns(diff * diff for diff in diffs)


def _find_nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it."""
    distances = squared_distances(centres, points)
    return distances.argmin(axis=0), distances.min(axis=0)


class _AssignmentStats(NamedTuple):
    """Statistics from assigning points to their nearest ``centres``.

    ``moved`` is the total weight of the points whose label changed since the previous iteration.
    """

    centres: np.ndarray
    cost: float
    moved: float
    weights: np.ndarray
    coordinate_sums: np.ndarray

    @staticmethod
    def sums(
        points: np.ndarray,
        weights: np.ndarray,
        centres: np.ndarray,
        before: np.ndarray | None,
    ) -> np.ndarray:
        """Return the statistics as a flat array that can be summed across blocks of points."""
        labels, sq_distances = _find_nearest_centres(points, centres)
        reassigned_weight = (
            0
            if before is None
            else weights[labels != _find_nearest_centres(points, before)[0]].sum()
        )
        terms = [weights, *(points.T * weights)]
        per_cluster = [np.bincount(labels, term, len(centres)) for term in terms]
        return np.concatenate(
            [[weights @ sq_distances, reassigned_weight], *per_cluster]
        )

    @staticmethod
    def length(centres: np.ndarray) -> int:
        return 2 + len(centres) + centres.size

    @classmethod
    def unpack(cls, centres: np.ndarray, sums: np.ndarray) -> _AssignmentStats:
        per_cluster = sums[2:].reshape(-1, len(centres))
        return cls(centres, float(sums[0]), sums[1], per_cluster[0], per_cluster[1:].T)

    @property
    def means(self) -> np.ndarray:
        """The weighted means of the non-empty clusters."""
        non_empty = self.weights > 0
        return self.coordinate_sums[non_empty] / self.weights[non_empty, None]


class _Coreset:
    """A sample of about ``CORESET_SIZE`` points, reweighted to estimate the full dataset's cost."""

    def __init__(self, points: WeightedPoints, seed: int):
        frame, weight = points.frame, F.col(WEIGHT)
        sums = points.sum(
            lambda block, weights: np.append(weights @ block, weights.sum())
        )
        mean = sums[:-1] / sums[-1]
        total_weight = float(sums[-1])
        sum_squares = points.sum(
            lambda block, weights: weights @ np.square(block - mean)
        )
        cost = weight * _squared_distance_expr(points.columns, mean)
        total_cost = float(sum_squares.sum())
        # Sample a third by weight, a third by weighted squared distance, and a third uniformly.
        importance = (
            weight / total_weight
            + ratio_or_zero(cost, F.lit(total_cost))
            + 1 / points.size
        )
        probability = F.least(importance * (CORESET_SIZE / 3), F.lit(1.0))
        sampled_df = frame.where(
            random_fraction(seed, "coreset", *points.columns) < probability
        )
        table = sampled_df.select(
            *points.columns, (weight / probability).alias(WEIGHT)
        ).toArrow()
        sample = table.to_pandas().to_numpy()
        self.points = sample[:, :-1]
        self.weights = sample[:, -1]
        self._seed = seed
        self._random = np.random.default_rng(seed)

    def complete(self, centres: np.ndarray, k: int) -> np.ndarray:
        """Add centres by greedy k-means++ until there are ``k``."""
        while len(centres) < k:
            _, sq_distances = _find_nearest_centres(self.points, centres)
            candidates = self._draw(_NUM_CANDIDATES, self.weights * sq_distances)
            new_sq_distances = np.minimum(
                squared_distances(candidates, self.points), sq_distances
            )
            centres = np.vstack(
                [centres, candidates[(new_sq_distances @ self.weights).argmin()]]
            )
        return centres

    def best_start(self, k: int, starts: int) -> np.ndarray:
        """Return the best centres from ``starts`` runs on the sample, seeded separately per k."""
        self._random = np.random.default_rng([self._seed, k])
        best = min(
            (self._local_optimum(k) for _ in range(starts)),
            key=lambda stats: stats.cost,
        )
        return self.complete(best.means, k)

    def _draw(self, count: int, weights: np.ndarray) -> np.ndarray:
        return self._random.choice(self.points, count, p=weights / weights.sum())

    def _local_optimum(self, k: int) -> _AssignmentStats:
        means = self._draw(1, self.weights)
        previous_cost = np.inf
        while True:
            centres = self.complete(means, k)
            stats = _AssignmentStats.unpack(
                centres, _AssignmentStats.sums(self.points, self.weights, centres, None)
            )
            if stats.cost >= previous_cost * (1 - _MIN_IMPROVEMENT):
                return stats
            means, previous_cost = stats.means, stats.cost


def _compute_assignment_stats(
    points: WeightedPoints,
    centres: Mapping[int, np.ndarray],
    before: Mapping[int, np.ndarray],
) -> dict[int, _AssignmentStats]:
    """Compute assignment statistics over all points for every k in one Spark job."""

    def compute_block_stats(block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        stats = [
            _AssignmentStats.sums(block, weights, centres[k], before.get(k))
            for k in centres
        ]
        return np.concatenate(stats)

    end_offsets = np.cumsum(
        [_AssignmentStats.length(k_centres) for k_centres in centres.values()]
    )
    parts = np.split(points.sum(compute_block_stats), end_offsets[:-1])
    return {
        k: _AssignmentStats.unpack(centres[k], part) for k, part in zip(centres, parts)
    }


def _run_lloyd_iterations(
    points: WeightedPoints, coreset: _Coreset, starts: Mapping[int, np.ndarray]
) -> dict[int, KMeansResult]:
    """Run Lloyd's iterations over all points until the assignments converge for every k."""
    active = _compute_assignment_stats(points, starts, before={})
    converged = {}
    for _ in range(MAX_ITERATIONS):
        means = {k: coreset.complete(stats.means, k) for k, stats in active.items()}
        previous_centres = {k: stats.centres for k, stats in active.items()}
        for k, updated in _compute_assignment_stats(
            points, means, previous_centres
        ).items():
            current = active.pop(k)
            within_tolerance = updated.moved <= SETTLED_SHARE * current.weights.sum()
            if within_tolerance and current.weights.all():
                # If no points were reassigned, the new means give the same labels at a lower cost.
                final = current if updated.moved else updated
                sorted_centres = final.centres[argsort_centres(means[k])]
                converged[k] = KMeansResult(points.columns, sorted_centres, final.cost)
            else:
                active[k] = updated
        if not active:
            return converged
    raise ConvergenceError(f"k-means has not settled after {MAX_ITERATIONS} iterations")


def fit_kmeans(
    points: WeightedPoints,
    ks: Iterable[int],
    seed: int = DEFAULT_SEED,
    starts: int = NUM_INITS,
) -> dict[int, KMeansResult]:
    """Fit k-means for each k, ensuring that WCSS does not increase with k.

    With k or fewer distinct points, those points are the centres.
    """
    ks = sorted(ks)
    if not 1 <= ks[0] <= ks[-1] <= CORESET_SIZE // 10:
        raise ValueError(f"k must be from 1 to {CORESET_SIZE // 10}")
    if not points.size:
        empty_centres = np.empty((0, len(points.columns)))
        return dict.fromkeys(ks, KMeansResult(points.columns, empty_centres, 0.0))
    with points.cached():
        coreset = _Coreset(points, seed)
        initial_centres = {
            k: coreset.best_start(k, starts) for k in ks if k < points.size
        }
        fits = (
            _run_lloyd_iterations(points, coreset, initial_centres)
            if initial_centres
            else {}
        )
        for previous_k, k in pairwise(initial_centres):
            if fits[k].wcss > fits[previous_k].wcss:
                fits |= _run_lloyd_iterations(
                    points, coreset, {k: coreset.complete(fits[previous_k].centres, k)}
                )
    exact_fit = KMeansResult(
        points.columns, coreset.points[argsort_centres(coreset.points)], 0.0
    )
    return {k: fits.get(k, exact_fit) for k in ks}


def add_kmeans_labels(
    frame: DataFrame,
    columns: Sequence[str],
    labels: Mapping[str, int],
    seed: int = DEFAULT_SEED,
    starts: int = NUM_INITS,
) -> DataFrame:
    """Add a cluster label column for each column name and k in ``labels``."""
    fits = fit_kmeans(WeightedPoints.of(frame, columns), labels.values(), seed, starts)
    return frame.withColumns({name: fits[k].label() for name, k in labels.items()})


def find_elbow(costs: Sequence[float]) -> int:
    """Return the smallest k (1-based) whose cost is farthest below the line joining the endpoints."""
    return 1 + int(np.argmax(np.linspace(costs[0], costs[-1], len(costs)) - costs))


def compute_elbow_curve(
    frame: DataFrame,
    columns: Sequence[str],
    ks: Iterable[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``(k, centres, wcss)`` for each k, or no rows if the input is empty."""
    fits = fit_kmeans(WeightedPoints.of(frame, columns), ks, seed)
    rows = (
        (k, fit.centres.tolist(), fit.wcss)
        for k, fit in fits.items()
        if len(fit.centres)
    )
    return create_small_dataframe(
        frame.sparkSession, rows, "k int, centres array<array<double>>, wcss double"
    )
