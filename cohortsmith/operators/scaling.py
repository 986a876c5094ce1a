"""Feature scaling.

Each scaler fits a few parameters and applies them as a plain projection. MLlib's scalers are not
used: RobustScaler zeroes out a feature that is mostly zero, and StandardScaler uses the sample
standard deviation (n - 1).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import finite
from cohortsmith.operators.cells import ColumnHistograms
from cohortsmith.operators.quantiles import compute_quartiles
from cohortsmith.operators.relational import nullify_non_finite


def log_scale(
    df: DataFrame, columns: Sequence[str], shifted: Sequence[str] = ()
) -> DataFrame:
    """Replace each column with ``ln(1 + x)``, treating negative values as 0.

    The columns in ``shifted`` first have their minimum subtracted, which preserves value order.
    """
    if shifted:
        min_values = df.agg(*(F.min(finite(F.col(name))) for name in shifted)).first()
        df = df.withColumns(
            {
                name: F.col(name) - min_value
                for name, min_value in zip(shifted, min_values)
            }
        )
    return df.withColumns(
        {
            name: F.when(F.col(name) < 0, 0.0).otherwise(F.log1p(name))
            for name in columns
        }
    )


class ScalerParams(NamedTuple):
    """Parameters for ``(x - centre) / divisor``. ``centre`` is ``None`` if there are no values."""

    centre: float | None = None
    divisor: float = 1.0


def rescale(df: DataFrame, scales: Mapping[str, ScalerParams]) -> DataFrame:
    """Centre and scale each column in ``scales`` using its fitted parameters."""
    return df.withColumns(
        {
            name: (F.col(name) - centre) / divisor
            for name, (centre, divisor) in scales.items()
        }
    )


def fit_standard_scales(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerParams]:
    """Fit the mean and population standard deviation; a constant column gets its value and 1."""
    finite_cols = [finite(F.col(name)) for name in columns]
    agg_exprs = (
        F.array(F.min(x), F.max(x), F.avg(x), F.stddev_pop(x)) for x in finite_cols
    )
    return {
        name: (
            ScalerParams(min_value)
            if min_value == max_value
            else ScalerParams(mean, std)
        )
        for name, (min_value, max_value, mean, std) in zip(
            columns, df.agg(*agg_exprs).first()
        )
    }


def fit_robust_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit the exact median and interquartile range (IQR), using a divisor of 1 if the IQR is 0."""
    quartiles = compute_quartiles(ColumnHistograms(df, columns))
    scales = {
        name: ScalerParams(median, (q3 - q1) or 1.0)
        for name, (q1, median, q3) in quartiles.items()
    }
    return dict.fromkeys(columns, ScalerParams()) | scales


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardise ``columns`` using the parameters from :func:`fit_standard_scales`."""
    return rescale(nullify_non_finite(df, columns), fit_standard_scales(df, columns))


def robust_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale ``columns`` using the parameters from :func:`fit_robust_scales`."""
    return rescale(df, fit_robust_scales(df, columns))


def weight_features(df: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Multiply each named column by its weight."""
    return df.withColumns(
        {name: F.col(name) * weight for name, weight in weights.items()}
    )
