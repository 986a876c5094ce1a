"""Numeric helper functions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def weighted_sum(weights: Mapping[str, float | None]) -> Column:
    """Return the weighted sum of the named columns, or null if any weight is ``None``."""
    return sum_columns(
        F.col(name) * F.lit(weight).cast("double") for name, weight in weights.items()
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 on division by zero or null input."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def round_half_even(value: Column, digits: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and can differ near ties.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale


def steady(parameter: float) -> float:
    """Round a fitted parameter to ten significant digits to remove summation-order noise."""
    return float(f"{parameter:.10g}")


def finite(value: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit integer with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def ceiling_bucket(value: Column, bounds: Iterable[int]) -> Column:
    """Return the smallest bound that is at least ``value``, or null if there is none."""
    first, *rest = sorted(bounds)
    bucket = F.when(value <= first, first)
    for bound in rest:
        bucket = bucket.when(value <= bound, bound)
    return bucket


def index_of_max(values: Column) -> Column:
    """Return the 0-based argmax of an array, taking the first index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` by Horner's method, highest-degree coefficient first."""
    return reduce(
        lambda acc, coeff: acc * x + coeff, coefficients[1:], F.lit(coefficients[0])
    )
