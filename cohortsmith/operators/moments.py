"""Statistics derived from means and covariances: correlation, multicollinearity and PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import steady, sum_columns
from cohortsmith.runtime import create_small_dataframe

MAX_INFLATION = 1e12
_EIGENVALUE_TOLERANCE = 1e-13
_LOADING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Moments:
    """Count, means and population covariance of the rows with no missing features."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, frame: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute moments in two passes, centring first to avoid precision loss with large means.

        Means are clamped to each column's range, so a constant column has a variance of exactly 0.
        """
        complete_df = frame.select(
            *(F.col(name).cast("double") for name in columns)
        ).dropna()
        mean_exprs = (
            F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))
            for name in columns
        )
        count, *means = complete_df.agg(F.count("*"), *mean_exprs).first()
        covariance = np.zeros((len(columns), len(columns)))
        if not count:
            return cls(0, np.zeros(len(columns)), covariance)
        centred = [F.col(name) - mean for name, mean in zip(columns, means)]
        upper_indices = np.triu_indices(len(columns))
        cross_products = complete_df.agg(
            *(F.sum(centred[i] * centred[j]) for i, j in zip(*upper_indices))
        ).first()
        covariance[upper_indices] = covariance.T[upper_indices] = (
            np.array(cross_products) / count
        )
        return cls(count, np.array(means), covariance)

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the columns with non-zero variance."""
        return np.diag(self.covariance) > 0

    def rescaled(self) -> Moments:
        """Return the moments after scaling each non-constant column to unit variance."""
        std = np.where(self.varies, np.sqrt(np.diag(self.covariance)), 1.0)
        correlation = np.clip(self.covariance / np.outer(std, std), -1, 1)
        np.fill_diagonal(correlation, self.varies)
        return replace(self, mean=self.mean / std, covariance=correlation)

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariance eigenvalues in descending order and the unit eigenvectors as rows.

        Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
        """
        eigenvalues, eigenvectors = np.linalg.eigh(self.covariance)
        axes = eigenvectors.T[::-1]
        dominant_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1)[:, None], axis=1
        )
        return np.maximum(eigenvalues[::-1], 0), axes * np.sign(dominant_loadings)


def correlation_matrix(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair; null if either is constant."""
    moments = Moments.of(frame, columns).rescaled()
    is_defined = np.outer(moments.varies, moments.varies)
    rows = (
        (columns[i], columns[j], moments.covariance[i, j] if is_defined[i, j] else None)
        for i, j in product(range(len(columns)), repeat=2)
    )
    schema = "feature_a string, feature_b string, correlation double"
    return create_small_dataframe(frame.sparkSession, rows, schema)


def variance_inflation(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the variance inflation factor (VIF) of each column and of an ``Intercept`` term.

    The VIF is ``1 / (1 - R^2)`` from regressing a column on the others. With correlation matrix C,
    this is ``e' C^-1 e`` for the column's unit vector e. The intercept's VIF is ``1 + m' C^-1 m``
    for the rescaled means m. An infinite VIF, which occurs only when the vector has a component in
    the null space of C, is returned as null, as is any VIF above ``MAX_INFLATION``.
    """
    moments = Moments.of(frame, columns).rescaled()
    variances, axes = moments.principal_axes()
    in_null_space = variances < _EIGENVALUE_TOLERANCE

    def compute_vif(vector: np.ndarray, offset: float) -> float | None:
        loadings = axes @ vector
        if (
            not moments.count
            or (np.abs(loadings[in_null_space]) > _LOADING_TOLERANCE).any()
        ):
            return None
        vif = offset + np.sum(loadings[~in_null_space] ** 2 / variances[~in_null_space])
        return max(1.0, vif) if vif <= MAX_INFLATION else None

    rows = [
        (name, compute_vif(unit_vector, 0.0))
        for name, unit_vector in zip(columns, np.eye(len(columns)))
    ]
    rows.append(("Intercept", compute_vif(moments.mean, 1.0)))
    return create_small_dataframe(
        frame.sparkSession, rows, "feature string, vif double"
    )


def component_names(num_components: int) -> list[str]:
    """Return the principal component column names: ``pc1``, ``pc2`` and so on."""
    return [f"pc{i + 1}" for i in range(num_components)]


def pca_project(
    frame: DataFrame, columns: Sequence[str], num_components: int
) -> DataFrame:
    """Add each row's scores on the top principal components of the centred, unscaled columns."""
    moments = Moments.of(frame, columns)
    means = np.where(moments.varies, [*map(steady, moments.mean)], moments.mean)
    centred = [F.col(name) - mean for name, mean in zip(columns, means.tolist())]
    _, axes = moments.principal_axes()
    score_exprs = {
        name: sum_columns(value * loading for value, loading in zip(centred, axis))
        for name, axis in zip(component_names(num_components), axes.round(10).tolist())
    }
    return frame.withColumns(score_exprs)


def compute_pca_variance(
    frame: DataFrame, columns: Sequence[str], num_components: int
) -> DataFrame:
    """Compute each component's explained variance ratio and the cumulative ratio."""
    variances, _ = Moments.of(frame, columns).principal_axes()
    ratio_pairs = [(None, None)] * len(variances)
    if variances.sum() > 0:
        ratios = variances / variances.sum()
        ratio_pairs = list(zip(ratios, np.minimum(ratios.cumsum(), 1.0)))
    return create_small_dataframe(
        frame.sparkSession,
        [
            (component, *pair)
            for component, pair in enumerate(ratio_pairs[:num_components], start=1)
        ],
        "component int, variance_ratio double, cumulative_ratio double",
    )


def compute_pca_loadings(
    frame: DataFrame, columns: Sequence[str], num_components: int
) -> DataFrame:
    """Compute each column's loadings on the top principal components of the standardised data."""
    moments = Moments.of(frame, columns).rescaled()
    _, axes = moments.principal_axes()
    rows = (
        (component, name, loading if moments.count > 1 else None)
        for component, axis in enumerate(axes[:num_components], start=1)
        for name, loading in zip(columns, axis)
    )
    return create_small_dataframe(
        frame.sparkSession, rows, "component int, feature string, loading double"
    )
