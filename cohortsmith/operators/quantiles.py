"""Exact and approximate quantiles of large columns.

Spark's exact ``percentile`` collects every distinct value in one task. This module computes exact
quantiles from :class:`~cohortsmith.operators.cells.ColumnHistograms` instead, typically in one or
two scans.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.cells import ColumnHistograms
from cohortsmith.operators.relational import aggregate_columns

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def get_quantile_probabilities(num_bins: int) -> list[Fraction]:
    """Return the evenly spaced probabilities ``0, 1/num_bins, ..., 1``."""
    return [Fraction(i, num_bins) for i in range(num_bins + 1)]


def compute_exact_quantiles(
    histograms: ColumnHistograms, probabilities: Sequence[Fraction | float]
) -> dict[str, list[Fraction]]:
    """Compute each column's quantiles by linear interpolation at 0-based positions ``(n - 1) * p``.

    Results are fractions, so a bin edge that equals a data value is not shifted by rounding error.
    Empty columns are omitted.
    """
    positions = {
        name: [Fraction(p) * (int(histogram.rows.sum()) - 1) for p in probabilities]
        for name, histogram in histograms.items()
        if len(histogram)
    }

    def find_bounding_bins(name: str) -> np.ndarray:
        ranks = [
            (math.floor(position), math.ceil(position)) for position in positions[name]
        ]
        return np.searchsorted(
            histograms[name].rows.cumsum().to_numpy(), ranks, side="right"
        )

    def interpolate(name: str) -> list[Fraction]:
        bounds = histograms[name].low.to_numpy()[find_bounding_bins(name)]
        return [
            Fraction(lower) + position % 1 * (Fraction(upper) - Fraction(lower))
            for position, (lower, upper) in zip(positions[name], bounds)
        ]

    while histograms.zoom({name: find_bounding_bins(name) for name in positions}):
        pass
    return {name: interpolate(name) for name in positions}


def compute_quartiles(
    histograms: ColumnHistograms,
) -> dict[str, tuple[float, float, float]]:
    """Compute each column's exact first quartile, median and third quartile."""
    quartiles = compute_exact_quantiles(histograms, QUARTILES)
    return {name: tuple(map(float, values)) for name, values in quartiles.items()}


def estimate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles in one scan, returning ``(feature, quantile_percent, estimate)`` rows.

    The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = aggregate_columns(
        df,
        columns,
        "feature",
        estimates=lambda name: F.percentile_approx(name, probabilities, accuracy),
    )
    return estimates_df.select("feature", F.posexplode("estimates")).select(
        "feature",
        F.lit(list(percentiles))[F.col("pos")].alias("quantile_percent"),
        F.col("col").alias("estimate"),
    )
