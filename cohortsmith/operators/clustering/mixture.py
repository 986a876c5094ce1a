"""Gaussian mixtures with full covariances, fitted by expectation-maximisation (EM).

MLlib's implementation has no variance floor and fails when a feature is constant within a
component, such as spending among non-paying users. Here each iteration aggregates the components'
moments in one scan, and a small regularisation constant is added to every variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import index_of_max, sum_columns
from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators.clustering.kmeans import argsort_centres, fit_kmeans
from cohortsmith.operators.points import (
    ConvergenceError,
    WeightedPoints,
    squared_distances,
)

VARIANCE_FLOOR = 1e-6
TOLERANCE = 1e-3
MAX_ITERATIONS = 200


class GaussianComponent(NamedTuple):
    """A mixture component under which ``whitening @ (x - mean)`` is standard normal.

    ``log_peak`` is the log density at the mean plus the log of the mixing weight.
    """

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float


@dataclass(frozen=True)
class Mixture:
    """A fitted Gaussian mixture with components sorted by ascending mean.

    It has fewer than ``k`` components only if the input has fewer than ``k`` distinct points.
    """

    columns: tuple[str, ...]
    k: int
    components: list[GaussianComponent]

    def _log_densities(self) -> Iterator[Column]:
        for mean, whitening, log_peak in self.components:
            offsets = [
                F.col(name) - centre
                for name, centre in zip(self.columns, mean.tolist())
            ]
            whitened = (
                sum_columns(offset * factor for offset, factor in zip(offsets, row))
                for row in whitening.tolist()
            )
            yield log_peak - sum_columns(value * value for value in whitened) / 2

    def assign(self, frame: DataFrame) -> DataFrame:
        """Add ``memberships`` (``k`` posterior probabilities) and the most likely ``cluster``."""
        padding = [F.lit(-np.inf)] * (self.k - len(self.components))
        log_densities = F.col("_log_densities")
        densities = [
            F.exp(log_densities[index] - F.array_max(log_densities))
            for index in range(self.k)
        ]
        return (
            frame.withColumn(
                "_log_densities", F.array(*self._log_densities(), *padding)
            )
            .withColumn(
                "memberships",
                F.array(*(density / sum_columns(densities) for density in densities)),
            )
            .withColumn("cluster", index_of_max(F.col("memberships")))
            .drop("_log_densities")
        )


def _compute_weighted_moments(
    points: np.ndarray, weights: np.ndarray, origins: list[np.ndarray]
) -> np.ndarray:
    """Return each component's weighted sum of outer products of ``(1, x - origin)``, flattened."""
    augmented = [
        np.column_stack([np.ones(len(points)), points - origin]) for origin in origins
    ]
    return np.array(
        [(matrix.T * weight) @ matrix for matrix, weight in zip(augmented, weights)]
    ).ravel()


def _estimate_components(
    sums: np.ndarray, origins: list[np.ndarray]
) -> list[GaussianComponent]:
    """Estimate component parameters from the output of :func:`_compute_weighted_moments`."""
    num_features = len(origins[0])
    moments = sums.reshape(len(origins), num_features + 1, num_features + 1)
    weights = np.maximum(moments[:, 0, 0], np.finfo(float).tiny)
    components = []
    for weight, moment, origin in zip(weights, moments, origins):
        shift = moment[0, 1:] / weight
        covariance = moment[1:, 1:] / weight - np.outer(shift, shift)
        cholesky = np.linalg.cholesky(
            covariance + VARIANCE_FLOOR * np.eye(num_features)
        )
        log_normaliser = (
            np.log(np.diag(cholesky)).sum() + num_features * np.log(2 * np.pi) / 2
        )
        log_peak = np.log(weight) - np.log(weights.sum()) - log_normaliser
        components.append(
            GaussianComponent(origin + shift, np.linalg.inv(cholesky), float(log_peak))
        )
    return components


def _init_components(
    points: WeightedPoints, centres: np.ndarray
) -> list[GaussianComponent]:
    def compute_block_stats(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        labels = squared_distances(centres, coordinates).argmin(axis=0)
        return _compute_weighted_moments(
            coordinates, np.eye(len(centres))[:, labels] * weights, list(centres)
        )

    return _estimate_components(points.sum(compute_block_stats), list(centres))


def _run_em_step(
    points: WeightedPoints, components: list[GaussianComponent]
) -> tuple[float, list[GaussianComponent]]:
    """Return the mean log-likelihood under ``components`` and the updated components."""
    means = [component.mean for component in components]

    def compute_block_stats(coordinates: np.ndarray, weights: np.ndarray) -> np.ndarray:
        log_joint = np.array(
            [
                log_peak - np.square(whitening @ (coordinates - mean).T).sum(axis=0) / 2
                for mean, whitening, log_peak in components
            ]
        )
        log_marginal = np.logaddexp.reduce(log_joint, axis=0)
        weighted_posteriors = np.exp(log_joint - log_marginal) * weights
        return np.r_[
            weights @ log_marginal,
            weights.sum(),
            _compute_weighted_moments(coordinates, weighted_posteriors, means),
        ]

    sums = points.sum(compute_block_stats)
    return sums[0] / sums[1], _estimate_components(sums[2:], means)


def fit_mixture(points: WeightedPoints, k: int, seed: int = DEFAULT_SEED) -> Mixture:
    """Fit a Gaussian mixture by EM, initialised from k-means.

    A fit has converged when the next two iterations each change the mean log-likelihood by less
    than ``TOLERANCE``.
    """
    if not points.size:
        return Mixture(points.columns, k, [])
    with points.cached():
        fits = [_init_components(points, fit_kmeans(points, [k], seed)[k].centres)]
        log_likelihoods = []
        while (
            len(log_likelihoods) < 3
            or not np.abs(np.diff(log_likelihoods[-3:])).max() < TOLERANCE
        ):
            if len(log_likelihoods) == MAX_ITERATIONS:
                raise ConvergenceError(
                    f"The mixture has not settled after {MAX_ITERATIONS} steps"
                )
            log_likelihood, updated_fit = _run_em_step(points, fits[-1])
            log_likelihoods.append(log_likelihood)
            fits.append(updated_fit)
    # The last three log-likelihoods belong to fits[-4:-1]; convergence was verified for the first.
    converged_fit, next_fit = fits[-4:-2]
    order = argsort_centres(np.array([component.mean for component in next_fit]))
    return Mixture(points.columns, k, [converged_fit[index] for index in order])
