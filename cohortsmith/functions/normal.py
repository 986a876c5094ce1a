"""Standard normal distribution functions, which Spark SQL does not provide."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import polynomial

# Numerator and denominator of Hart's (1968) rational approximation of the normal tail.
_TAIL_COEFFICIENTS = (
    (
        3.52624965998911e-02,
        0.700383064443688,
        6.37396220353165,
        33.912866078383,
        112.079291497871,
        221.213596169931,
        220.206867912376,
    ),
    (
        8.83883476483184e-02,
        1.75566716318264,
        16.064177579207,
        86.7807322029461,
        296.564248779674,
        637.333633378831,
        793.826512519948,
        440.413735824752,
    ),
)
_TAIL_CUTOFF = 40.0

# Acklam's rational approximations of the normal quantile, for the central region and the tails.
_CENTRAL_QUANTILE_COEFFICIENTS = (
    (
        -3.969683028665376e01,
        2.209460984245205e02,
        -2.759285104469687e02,
        1.383577518672690e02,
        -3.066479806614716e01,
        2.506628277459239e00,
    ),
    (
        -5.447609879822406e01,
        1.615858368580409e02,
        -1.556989798598866e02,
        6.680131188771972e01,
        -1.328068155288572e01,
        1.0,
    ),
)
_TAIL_QUANTILE_COEFFICIENTS = (
    (
        -7.784894002430293e-03,
        -3.223964580411365e-01,
        -2.400758277161838e00,
        -2.549732539343734e00,
        4.374664141464968e00,
        2.938163982698783e00,
    ),
    (
        7.784695709041462e-03,
        3.224671290700398e-01,
        2.445134137142996e00,
        3.754408661907416e00,
        1.0,
    ),
)
_TAIL_PROBABILITY = 0.02425


def _evaluate_rational(
    x: Column, coefficients: tuple[tuple[float, ...], tuple[float, ...]]
) -> Column:
    numerator, denominator = coefficients
    return polynomial(x, numerator) / polynomial(x, denominator)


def normal_density(z: Column) -> Column:
    """Evaluate the standard normal PDF at ``z``."""
    return F.exp(z * z * -0.5) / math.sqrt(2 * math.pi)


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal CDF at ``z``, with an absolute error below 1e-14."""
    abs_z = F.when(F.abs(z) > _TAIL_CUTOFF, _TAIL_CUTOFF).otherwise(F.abs(z))
    tail_prob = F.exp(abs_z * abs_z * -0.5) * _evaluate_rational(
        abs_z, _TAIL_COEFFICIENTS
    )
    return F.when(z > 0, 1 - tail_prob).otherwise(tail_prob)


def normal_quantile(probability: Column) -> Column:
    """Evaluate the inverse of :func:`normal_cdf`, with a relative error below 1.2e-9."""
    offset = probability - 0.5
    tail_prob = F.least(probability, 1 - probability)
    tail_z = -F.signum(offset) * _evaluate_rational(
        F.sqrt(F.log(tail_prob) * -2), _TAIL_QUANTILE_COEFFICIENTS
    )
    central_z = offset * _evaluate_rational(
        offset * offset, _CENTRAL_QUANTILE_COEFFICIENTS
    )
    return F.when(tail_prob < _TAIL_PROBABILITY, tail_z).otherwise(central_z)
