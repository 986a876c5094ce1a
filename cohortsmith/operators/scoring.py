"""RFM-style (recency, frequency, monetary) scoring and grading."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import round_half_even, sum_columns
from cohortsmith.operators.cells import Moments, ColumnHistograms
from cohortsmith.operators.clustering.breaks import fit_natural_breaks
from cohortsmith.operators.quantiles import (
    get_quantile_probabilities,
    compute_exact_quantiles,
)
from cohortsmith.runtime import create_small_dataframe

GRADE_DIGITS = 9
SIGNED_CV_OFFSET = 1e-6
_ZERO_MEAN_TOLERANCE = 1e-12


def _round_down_to_float(edge: Fraction) -> float:
    """Return the largest double <= ``edge``, so that ``>`` comparisons against it stay exact."""
    nearest = float(edge)
    return math.nextafter(nearest, -math.inf) if nearest > edge else nearest


def _bin_index(value: Column, edges: Sequence[Fraction | float]) -> Column | None:
    """Count inner bin edges strictly below ``value``; ``None`` for empty or duplicate edges."""
    if not edges or len(set(edges)) < len(edges):
        return None
    above_edge_flags = (
        (value > _round_down_to_float(edge)).cast("int") for edge in edges[1:-1]
    )
    return sum_columns([F.lit(0), *above_edge_flags])


def filter_above_median(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is strictly above its exact median."""
    (median,) = compute_exact_quantiles(
        ColumnHistograms(df, [column]), [Fraction(1, 2)]
    ).get(column, [0])
    return df.filter(F.col(column) > _round_down_to_float(median))


def compute_quantile_scores(
    df: DataFrame, key: str, score_columns: Mapping[str, str], levels: Sequence[int]
) -> DataFrame:
    """Compute 1-based quantile scores and their sum, one row per key and bin count in ``levels``.

    ``score_columns`` maps each score name to its input column. Bins are right-inclusive quantile
    ranges, so ties get the same score. If a column is too skewed to produce distinct bin edges,
    every row scores 1 for that column.
    """
    histograms = ColumnHistograms(df, list(score_columns.values()))
    score_structs = []
    for num_bins in levels:
        edges = compute_exact_quantiles(
            histograms, get_quantile_probabilities(num_bins)
        )
        score_exprs = []
        for score_name, input_col in score_columns.items():
            index = _bin_index(F.col(input_col), edges.get(input_col, []))
            score_exprs.append(
                (F.lit(1) if index is None else index + 1).alias(score_name)
            )
        score_structs.append(
            F.struct(F.lit(num_bins).alias("levels"), key, *score_exprs)
        )
    scored_df = df.select(F.inline(F.array(*score_structs)))
    return scored_df.withColumn("total_score", sum_columns(map(F.col, score_columns)))


def quantile_grade(
    histograms: ColumnHistograms, column: str, num_grades: int
) -> Column:
    """Bin ``column`` into quantile grades (1 is highest); all null if bin edges are not unique."""
    quantiles = compute_exact_quantiles(
        histograms, get_quantile_probabilities(num_grades)
    ).get(column, [])
    edges = [float(np.round(float(edge), GRADE_DIGITS)) for edge in quantiles]
    index = _bin_index(round_half_even(F.col(column), GRADE_DIGITS), edges)
    return F.lit(None if index is None else num_grades - index).cast("int")


def _has_cv(group: Moments) -> bool:
    return group.count > 1 and abs(group.mean) > _ZERO_MEAN_TOLERANCE


def _signed_cv(group: Moments) -> float:
    return group.sample_std / (group.mean + SIGNED_CV_OFFSET)


def _absolute_cv(group: Moments) -> float:
    return group.sample_std / abs(group.mean)


# Maps each method to its CV function and the function that turns a CV into an unnormalised weight.
WEIGHTING_METHODS: dict[
    str, tuple[Callable[[Moments], float], Callable[[float], float]]
] = {
    "signed": (_signed_cv, lambda cv: cv),
    "sqrt": (_absolute_cv, math.sqrt),
    "log_inverse": (_absolute_cv, lambda cv: 1 / math.log1p(cv)),
}


@dataclass(frozen=True)
class VariationWeighting:
    """Feature weights from coefficients of variation (CV, standard deviation over mean).

    Each feature is clustered independently and weighted using the minimum CV across its clusters.
    Clusters with a single row or a zero mean have no defined CV and are skipped.
    """

    clusters: Mapping[str, Sequence[Moments]]

    @classmethod
    def of(cls, df: DataFrame, cluster_counts: Mapping[str, int]) -> VariationWeighting:
        """Fit optimal natural breaks for each column, using the given number of clusters."""
        histograms = ColumnHistograms(df, list(cluster_counts))
        breaks = fit_natural_breaks(
            histograms, {name: [k] for name, k in cluster_counts.items()}
        )
        return cls({name: breaks[name][k].groups for name, k in cluster_counts.items()})

    def coefficients(self, method: str) -> dict[str, float | None]:
        """Return each feature's minimum CV, or ``None`` if it is undefined for every cluster."""
        cv_fn, _ = WEIGHTING_METHODS[method]
        return {
            name: min(map(cv_fn, filter(_has_cv, groups)), default=None)
            for name, groups in self.clusters.items()
        }

    def weights(self, method: str) -> dict[str, float | None]:
        """Return weights that sum to 1, or all ``None`` if a CV is missing or a divisor is 0."""
        coefficients = self.coefficients(method)
        _, weight_fn = WEIGHTING_METHODS[method]
        if None in coefficients.values():
            return dict.fromkeys(coefficients)
        try:
            raw_weights = {name: weight_fn(cv) for name, cv in coefficients.items()}
            return {
                name: value / sum(raw_weights.values())
                for name, value in raw_weights.items()
            }
        except ZeroDivisionError:
            return dict.fromkeys(coefficients)

    def table(
        self, spark: SparkSession, methods: Sequence[str] = tuple(WEIGHTING_METHODS)
    ) -> DataFrame:
        """Return a DataFrame of ``(method, feature, cv, weight)``."""
        rows = (
            (method, name, cv, self.weights(method)[name])
            for method in methods
            for name, cv in self.coefficients(method).items()
        )
        return create_small_dataframe(
            spark, rows, "method string, feature string, cv double, weight double"
        )
