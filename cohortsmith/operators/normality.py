"""Distributed normality tests that run on the full dataset without sampling.

Both tests need each value's rank. Rows are first aggregated into value counts, which are ranked
with :func:`~cohortsmith.operators.ranking.running_total`. Only a few aggregates per feature are
collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortsmith.functions.normal import normal_cdf, normal_quantile
from cohortsmith.operators.ranking import running_total
from cohortsmith.operators.relational import expand_counts, unpivot_features
from cohortsmith.runtime import broadcast_if_small, create_small_dataframe

SHAPIRO_MAX_USERS = 5000

# Polynomials from Royston (1992), highest degree first. The first two correct the outermost
# Shapiro-Wilk coefficients; the others give the null distribution of W for n < 12 and n >= 12.
_END_CORRECTIONS = (
    (-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0.0),
    (-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0.0),
)
_SMALL_SHIFT = (0.459, -2.273)
_SMALL_MEAN = (-0.0006714, 0.025054, -0.39978, 0.544)
_SMALL_LOG_STD = (-0.0020322, 0.062767, -0.77857, 1.3822)
_LARGE_MEAN = (0.0038915, -0.083751, -0.31082, -1.5861)
_LARGE_LOG_STD = (0.0030302, -0.082676, -0.4803)


def _rank_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each feature's distinct values with their z-score, count and cumulative count."""
    values_df = unpivot_features(df, columns)
    value = F.col("value")
    stats_df = values_df.groupBy("feature").agg(
        F.avg(value).alias("mean"),
        F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("std"),
    )
    ranked_df = running_total(
        values_df.groupBy("feature", value).count(), "count", [value], ["feature"]
    )
    z = F.zeroifnull(F.try_divide(value - F.col("mean"), F.col("std")))
    return ranked_df.join(broadcast_if_small(stats_df), "feature").withColumn("z", z)


def kolmogorov_p_value(statistic: float, n: int) -> float:
    """Return the two-sided Kolmogorov-Smirnov p-value, with Stephens' small-sample correction."""
    scaled = statistic * (math.sqrt(n) + 0.12 + 0.11 / math.sqrt(n))
    if scaled < 0.1:
        return 1.0
    series_sum = sum(
        (-1) ** (k - 1) * math.exp(-2 * (k * scaled) ** 2) for k in range(1, 101)
    )
    return min(1.0, max(0.0, 2 * series_sum))


def run_ks_test(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run a Kolmogorov-Smirnov test against N(0, 1) on each column, both raw and standardised."""
    n = F.col("group_total")
    cumulative_count = F.col("running_total")

    def compute_ks_statistic(column: str) -> Column:
        expected_cdf = normal_cdf(F.col(column))
        previous_ecdf = (cumulative_count - F.col("count")) / n
        return F.max(
            F.greatest(
                cumulative_count / n - expected_cdf, expected_cdf - previous_ecdf
            )
        )

    stats_df = (
        _rank_values(df, columns)
        .groupBy("feature")
        .agg(F.max(n), compute_ks_statistic("value"), compute_ks_statistic("z"))
    )
    stats_by_feature = {feature: stats for feature, *stats in stats_df.collect()}
    rows = []
    for name in columns:
        sample_size, *statistics = stats_by_feature.get(name, (0, None, None))
        for standardised, statistic in zip((False, True), statistics):
            p_value = (
                kolmogorov_p_value(statistic, sample_size) if sample_size else None
            )
            rows.append((name, standardised, sample_size, statistic, p_value))
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "feature string, standardised boolean, users bigint, statistic double, p_value double",
    )


def _shapiro_w(stats: Row) -> float:
    """Compute W from a feature's aggregates, with Royston's coefficients at the outermost ranks."""
    n = stats.users
    num_tail_pairs = 0 if n == 3 else 1 if n <= 5 else 2
    tail_scores = np.array(
        [-NormalDist().inv_cdf((i + 0.625) / (n + 0.25)) for i in range(num_tail_pairs)]
    )
    tail_ranges = np.array(stats.end_spans[:num_tail_pairs])
    corrections = [
        np.polyval(polynomial, n**-0.5)
        for polynomial in _END_CORRECTIONS[:num_tail_pairs]
    ]
    tail_coeffs = tail_scores / math.sqrt(stats.score_squares) + corrections
    inner_scale = math.sqrt(
        (1 - 2 * tail_coeffs @ tail_coeffs)
        / (stats.score_squares - 2 * tail_scores @ tail_scores)
    )
    weighted_sum = (
        inner_scale * (stats.score_products - tail_scores @ tail_ranges)
        + tail_coeffs @ tail_ranges
    )
    return min(1.0, float(weighted_sum**2 / n))


def shapiro_p_value(w: float, n: int) -> float | None:
    """Return Royston's approximate p-value, or ``None`` if ``n`` exceeds its valid range."""
    if n > SHAPIRO_MAX_USERS:
        return None
    if w == 1:
        return 1.0
    if n == 3:
        return max(0.0, 6 / math.pi * math.asin(math.sqrt(w)) - 2)
    if n <= 11:
        shifted_log = np.polyval(_SMALL_SHIFT, n) - math.log1p(-w)
        if shifted_log <= 0:
            return 0.0
        transformed_w = -math.log(shifted_log)
        x = n
        mean_poly = _SMALL_MEAN
        log_std_poly = _SMALL_LOG_STD
    else:
        transformed_w = math.log1p(-w)
        x = math.log(n)
        mean_poly = _LARGE_MEAN
        log_std_poly = _LARGE_LOG_STD
    z = (transformed_w - np.polyval(mean_poly, x)) / math.exp(
        np.polyval(log_std_poly, x)
    )
    return math.erfc(z / math.sqrt(2)) / 2


def run_shapiro_wilk_test(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's Shapiro-Wilk W statistic and p-value.

    Both are null if the column is constant or has fewer than three values.
    """
    ranked_df = _rank_values(df, columns).drop("value", "mean", "std")
    expanded_df = expand_counts(ranked_df, "count", "tie", df.count() * len(columns))
    n, z = F.col("group_total"), F.col("z")
    rank = F.col("running_total") - F.col("tie")
    score = F.col("score")
    tail_ranges = (
        F.max(F.when(rank == n + 1 - k, z)) - F.max(F.when(rank == k, z))
        for k in (1, 2)
    )
    stats_df = (
        expanded_df.withColumn("score", normal_quantile((rank - 0.375) / (n + 0.25)))
        .groupBy("feature")
        .agg(
            F.count("*").alias("users"),
            (F.max(z) > 0).alias("varies"),
            F.sum(score * score).alias("score_squares"),
            F.sum(score * z).alias("score_products"),
            F.array(*tail_ranges).alias("end_spans"),
        )
    )
    results = {name: (name, 0, None, None) for name in columns}
    for row in stats_df.collect():
        w = _shapiro_w(row) if row.varies and row.users >= 3 else None
        p_value = None if w is None else shapiro_p_value(w, row.users)
        results[row.feature] = (row.feature, row.users, w, p_value)
    return create_small_dataframe(
        df.sparkSession,
        results.values(),
        "feature string, users bigint, w double, p_value double",
    )
