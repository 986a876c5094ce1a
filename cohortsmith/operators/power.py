"""Power transforms with maximum-likelihood exponents (Box & Cox 1964; Yeo & Johnson 2000).

Both have the form ``(exp(r * s) - 1) / r`` for a log value ``s``. For Box-Cox, ``s = ln x`` and
``r`` is the exponent. For Yeo-Johnson, ``s = sign(x) * ln(1 + |x|)``, and ``r`` is the exponent for
positive values and the exponent minus 2 for negative ones. The same grid search therefore fits
both. Each scan of the value counts evaluates a full grid of exponents for all columns.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import steady
from cohortsmith.operators.relational import nullify_non_finite, unpivot_features
from cohortsmith.operators.scaling import standard_scale
from cohortsmith.runtime import checkpoint_frame, create_small_dataframe

# Search over asinh(exponent) to get fine resolution near 0 while covering a wide range.
_INITIAL_SEARCH_RADIUS = 8.0
_GRID_POINTS = 65
_FINAL_STEP = 3e-4
_MAX_SCANS = 40


class _ScaledTransform(NamedTuple):
    """A power transform, shifted and divided by ``exp(log_scale)`` to prevent overflow."""

    exponent: float
    upper_origin: float
    upper_weight: float
    lower_origin: float
    lower_weight: float
    log_scale: float

    @classmethod
    def over(cls, exponent: float, log_min: float, log_max: float) -> _ScaledTransform:
        """Build a transform with its origin at the end of the log range where it is steepest."""
        log_scale, origin = max(
            ((exponent if bound >= 0 else exponent - 2) * bound, bound)
            for bound in (log_min, log_max)
        )
        crosses_zero = log_min <= 0 <= log_max
        opposite_weight = math.exp(-log_scale) if crosses_zero else 0.0
        if origin >= 0:
            return cls(exponent, origin, 1.0, 0.0, opposite_weight, log_scale)
        return cls(exponent, 0.0, opposite_weight, origin, 1.0, log_scale)


def _apply_power_transform(log_value: Column, exponent: Column) -> Column:
    return F.when(exponent == 0, log_value).otherwise(
        F.try_divide(F.expm1(exponent * log_value), exponent)
    )


def _signed_log(column: str) -> Column:
    return F.signum(column) * F.log1p(F.abs(column))


def _evaluate_transform(transform: _ScaledTransform, log_value: Column) -> Column:
    """Evaluate a transform whose fields are Column expressions."""
    zero = F.lit(0.0)
    upper = _apply_power_transform(
        F.greatest(log_value, zero) - transform.upper_origin, transform.exponent
    )
    lower = _apply_power_transform(
        F.least(log_value, zero) - transform.lower_origin, transform.exponent - 2
    )
    return F.when(
        log_value.isNotNull(),
        transform.upper_weight * upper + transform.lower_weight * lower,
    )


@dataclass
class _ExponentSearch:
    """Grid search state for one column's exponent, given the range and mean of its log values."""

    low: float
    high: float
    mean: float
    centre: float = 0.0
    reach: float = _INITIAL_SEARCH_RADIUS
    finished: bool = False

    def _grid(self) -> np.ndarray:
        return self.centre + np.linspace(-self.reach, self.reach, _GRID_POINTS)

    def curves(self) -> list[_ScaledTransform]:
        return [
            _ScaledTransform.over(math.sinh(point), self.low, self.high)
            for point in self._grid()
        ]

    def advance(self, variances: np.ndarray) -> None:
        """Recentre the grid on the best exponent, and refine it unless that is a boundary point."""
        log_jacobian = [
            (transform.exponent - 1) * self.mean - transform.log_scale
            for transform in self.curves()
        ]
        log_likelihood = (
            log_jacobian - np.log(np.where(variances > 0, variances, np.inf)) / 2
        )
        best_index = int(log_likelihood.argmax())
        step = 2 * self.reach / (_GRID_POINTS - 1)
        self.centre = self._grid()[best_index]
        if best_index in (0, _GRID_POINTS - 1):
            return
        self.reach = step
        if step < _FINAL_STEP:
            left, peak, right = log_likelihood[best_index - 1 : best_index + 2]
            self.centre += (
                step * (right - left) / (2 * ((peak - left) + (peak - right)))
            )
            self.finished = True


def _compute_grid_variances(
    counts_df: DataFrame, searches: Mapping[str, _ExponentSearch]
) -> dict[str, np.ndarray]:
    """Compute each column's variance under every candidate transform in its current grid."""
    grid_df = create_small_dataframe(
        counts_df.sparkSession,
        [
            (name, search.mean, *candidate)
            for name, search in searches.items()
            for candidate in search.curves()
        ],
        "feature string, mean double, "
        + ", ".join(f"{name} double" for name in _ScaledTransform._fields),
    )
    transform = _ScaledTransform(*map(F.col, _ScaledTransform._fields))
    grid_df = grid_df.withColumn(
        "at_mean", _evaluate_transform(transform, F.col("mean"))
    )
    offset, count = F.col("offset"), F.col("count")
    variance = (
        F.sum(count * offset * offset) / F.sum(count)
        - (F.sum(count * offset) / F.sum(count)) ** 2
    )
    variances_pdf = (
        counts_df.join(F.broadcast(grid_df), "feature")
        .withColumn(
            "offset", _evaluate_transform(transform, F.col("value")) - F.col("at_mean")
        )
        .groupBy("feature", "exponent")
        .agg(variance.alias("variance"))
        .toArrow()
        .to_pandas()
        .sort_values("exponent")
    )
    return {
        name: variances_pdf.variance[variances_pdf.feature == name].to_numpy()
        for name in searches
    }


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, value, count)`` rows, checkpointed so a fit scans the input only once."""
    return checkpoint_frame(
        unpivot_features(df, columns).groupBy("feature", "value").count()
    )


def _fit_exponents(counts_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Fit each column's maximum-likelihood exponent from its log value counts; 1 if constant."""
    weighted_mean = F.sum(F.col("value") * F.col("count")) / F.sum("count")
    feature_stats = (
        counts_df.groupBy("feature")
        .agg(F.min("value"), F.max("value"), weighted_mean)
        .collect()
    )
    searches = {
        name: _ExponentSearch(low, high, mean)
        for name, low, high, mean in feature_stats
        if low < high
    }
    for _ in range(_MAX_SCANS):
        active_searches = {
            name: search for name, search in searches.items() if not search.finished
        }
        if not active_searches:
            exponents = {
                name: steady(math.sinh(search.centre))
                for name, search in searches.items()
            }
            return {name: exponents.get(name, 1.0) for name in columns}
        for name, variances in _compute_grid_variances(
            counts_df, active_searches
        ).items():
            active_searches[name].advance(variances)
    raise ArithmeticError(
        f"The likelihood has no clear maximum for {', '.join(active_searches)}"
    )


def box_cox(
    df: DataFrame, columns: Sequence[str], exponents: Mapping[str, float] | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """Apply the Box-Cox transform to ``columns`` and return the result and the exponents.

    Exponents are fitted unless provided. A column whose minimum is not positive is first shifted
    to have a minimum of 1.
    """
    df = nullify_non_finite(df, columns)
    counts_df = _count_values(df, columns)
    min_values = dict.fromkeys(columns, 0.0) | dict(
        counts_df.groupBy("feature").min("value").collect()
    )
    log_exprs, ratio_exprs = {}, []
    for name, min_value in min_values.items():
        shift = 1 - min_value if min_value <= 0 else 0
        log_exprs[name] = F.log(F.col(name) + shift)
        # Dividing by the minimum makes all logs non-negative without changing the optimal exponent.
        ratio_exprs.append(
            F.when(
                F.col("feature") == name, (F.col("value") + shift) / (min_value + shift)
            )
        )
    log_counts_df = counts_df.withColumn("value", F.log(F.coalesce(*ratio_exprs)))
    exponents = dict(exponents or _fit_exponents(log_counts_df, columns))
    transformed_exprs = {
        name: _apply_power_transform(log_exprs[name], F.lit(exponents[name]))
        for name in columns
    }
    return df.withColumns(transformed_exprs), exponents


def yeo_johnson(
    df: DataFrame, columns: Sequence[str], exponents: Mapping[str, float] | None = None
) -> tuple[DataFrame, dict[str, float]]:
    """Apply the Yeo-Johnson transform and return the standardised result and the exponents.

    Exponents are fitted unless provided. Values in ``columns`` may have any sign.
    """
    df = nullify_non_finite(df, columns)
    log_counts_df = _count_values(df, columns).withColumn("value", _signed_log("value"))
    exponents = dict(exponents or _fit_exponents(log_counts_df, columns))
    log_bounds = (
        log_counts_df.groupBy("feature")
        .agg(F.array(F.min("value"), F.max("value")))
        .collect()
    )
    transformed_exprs = {
        name: _evaluate_transform(
            _ScaledTransform(
                *map(F.lit, _ScaledTransform.over(exponents[name], *bounds))
            ),
            _signed_log(name),
        )
        for name, bounds in (
            dict.fromkeys(columns, (0.0, 0.0)) | dict(log_bounds)
        ).items()
    }
    return standard_scale(df.withColumns(transformed_exprs), columns), exponents
