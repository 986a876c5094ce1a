"""Univariate distributions: summary statistics, histograms, density curves and box plots.

Null and non-finite values are ignored. Most functions scan their input twice, so cache or
checkpoint it first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.normal import normal_density
from cohortsmith.functions.numeric import (
    finite,
    percent,
    ratio_or_zero,
    round_half_even,
)
from cohortsmith.operators.cells import ColumnHistograms, pool
from cohortsmith.operators.quantiles import compute_quartiles
from cohortsmith.operators.relational import (
    unpivot_features,
    join_null_safe,
    aggregate_columns,
    select_numeric_columns,
    union_by_name,
)
from cohortsmith.runtime import broadcast_if_small, create_small_dataframe

WHISKER_IQR_MULTIPLIER = 1.5
MIN_DENSITY = 1e-12


def describe(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    return _build_summary_table(frame.sparkSession, ColumnHistograms(frame, columns))


def _build_summary_table(
    spark: SparkSession, histograms: ColumnHistograms
) -> DataFrame:
    quartiles = compute_quartiles(histograms)

    def summarise_column(name: str) -> tuple:
        if name not in quartiles:
            return name, 0, *[None] * 7
        stats = pool(histograms[name])
        min_value = histograms[name].low.min()
        max_value = histograms[name].high.max()
        return (
            name,
            stats.count,
            stats.mean,
            stats.sample_std,
            min_value,
            *quartiles[name],
            max_value,
        )

    return create_small_dataframe(
        spark,
        map(summarise_column, histograms),
        "feature string, users bigint, mean double, std double, min_value double, "
        "q1 double, median double, q3 double, max_value double",
    )


def skewness(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's population and sample-adjusted skewness; null for constant columns."""
    values = frame.select(*(finite(F.col(name)).alias(name) for name in columns))
    stats = aggregate_columns(
        values,
        columns,
        "feature",
        users=F.count,
        population_skewness=lambda name: F.when(
            F.min(name) < F.max(name), F.skewness(name)
        ),
        nonpositive_users=lambda name: F.count_if(F.col(name) <= 0),
    )
    num_users = F.col("users").cast("double")
    correction = F.when(
        num_users > 2, F.sqrt(num_users * (num_users - 1)) / (num_users - 2)
    )
    return stats.select(
        "feature",
        "users",
        "population_skewness",
        (F.col("population_skewness") * correction).alias("adjusted_skewness"),
        "nonpositive_users",
    )


def profile_numeric_columns(
    tables: Mapping[str, DataFrame], exclude: str | None = None
) -> DataFrame:
    """Return :func:`describe` statistics and skewness for each numeric column.

    Columns whose name contains ``exclude`` are skipped. Nulls and NaNs count toward ``null_count``.
    Infinite values count toward ``value_count`` but are excluded from the statistics.
    """
    spark = next(iter(tables.values())).sparkSession
    column_mapping, frames = [], [
        create_small_dataframe(spark, [], "feature string, value double")
    ]
    for table, frame in tables.items():
        numeric_df = select_numeric_columns(frame, exclude)
        if keys := [
            f"c{len(column_mapping) + index}"
            for index in range(len(numeric_df.columns))
        ]:
            column_mapping += [
                (key, table, column) for key, column in zip(keys, numeric_df.columns)
            ]
            frames.append(numeric_df.toDF(*keys).unpivot([], keys, "feature", "value"))
    values = union_by_name(frames)
    finite_value = finite(F.col("value"))
    is_missing = F.col("value").isNull() | F.isnan("value")
    counts = values.groupBy("feature").agg(
        F.count_if(~is_missing).alias("value_count"),
        F.count_if(is_missing).alias("null_count"),
        F.when(
            F.min(finite_value) < F.max(finite_value), F.skewness(finite_value)
        ).alias("skewness"),
    )
    summary = _build_summary_table(
        spark, ColumnHistograms.of_values(values, [key for key, _, _ in column_mapping])
    )
    mapping_df = create_small_dataframe(
        spark, column_mapping, "feature string, table_name string, column_name string"
    )
    profile = mapping_df.join(summary, "feature").join(counts, "feature", "left")
    count_columns = ["value_count", "null_count"]
    return profile.fillna(0, count_columns).select(
        "table_name", "column_name", *count_columns, *summary.columns[2:], "skewness"
    )


def count_above_thresholds(
    frame: DataFrame, thresholds: Mapping[str, float]
) -> DataFrame:
    """Return the number and percentage of rows in which each column exceeds its threshold."""

    def count_above(name: str) -> Column:
        return F.count_if(finite(F.col(name)) > thresholds[name])

    return aggregate_columns(
        frame,
        list(thresholds),
        "feature",
        threshold=lambda name: F.lit(float(thresholds[name])),
        users_above=count_above,
        percent_above=lambda name: percent(count_above(name), F.count("*")),
    )


def histogram(
    frame: DataFrame,
    columns: Sequence[str],
    bins: int,
    by: Sequence[str] = (),
    empty_bins: bool = False,
) -> DataFrame:
    """Count values in ``bins`` equal-width bins between each column's minimum and maximum.

    A constant column has only bin 0. All ``by`` groups share the same bin edges for a column.
    Empty bins are included only if ``empty_bins`` is set or ``by`` is empty.
    """
    values = unpivot_features(frame, columns, by)
    value = F.col("value")
    low = F.col("low")
    span = F.col("span")
    ranges = broadcast_if_small(
        values.groupBy("feature").agg(
            F.min(value).alias("low"), (F.max(value) - F.min(value)).alias("span")
        )
    )
    # Round first so floating-point error cannot put a value on a bin edge into the lower bin.
    bin_index = F.floor(round_half_even(ratio_or_zero(bins * (value - low), span), 9))
    binned_df = values.join(ranges, "feature").withColumn(
        "bin", F.least(bin_index, F.lit(bins - 1)).cast("int")
    )
    if empty_bins or not by:
        groups = (
            ranges.join(values.drop("value").distinct(), "feature") if by else ranges
        )
        all_bins = F.sequence(F.lit(0), F.when(span > 0, bins - 1).otherwise(0))
        binned_df = union_by_name(
            [binned_df, groups.withColumn("bin", F.explode(all_bins))]
        )
    return (
        binned_df.groupBy("feature", *by, "bin", low, span)
        .agg(F.count(value).alias("users"))
        .select(
            "feature",
            *by,
            "bin",
            (low + span * F.col("bin") / bins).alias("lower_edge"),
            (low + span * (F.col("bin") + 1) / bins).alias("upper_edge"),
            "users",
        )
    )


def estimate_density_curve(
    frame: DataFrame,
    columns: Sequence[str],
    grid_size: int = 200,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth on a uniform grid over each group's range.

    Duplicate values are aggregated first, so the kernel is evaluated once per distinct value and
    grid point. Constant columns and groups produce no rows.
    """
    group_keys = ["feature", *by]
    values = unpivot_features(frame, columns, by)
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    group_stats = values.groupBy(*group_keys).agg(
        F.count("*").alias("users"),
        F.min(value).alias("low"),
        (F.max(value) - F.min(value)).alias("span"),
        (F.stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
    )
    non_constant_groups = broadcast_if_small(group_stats.filter(F.col("span") > 0))
    kernel = normal_density((F.col("x") - value) / bandwidth) / bandwidth
    density = F.sum(kernel * F.col("count") / F.col("users"))
    return (
        join_null_safe(
            values.groupBy(*group_keys, value).count(), non_constant_groups, group_keys
        )
        .withColumn("grid_point", F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1))))
        .withColumn(
            "x", F.col("low") + F.col("span") * F.col("grid_point") / (grid_size - 1)
        )
        .groupBy(*group_keys, "grid_point", "x")
        .agg(F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
    )


def box_summary(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return box plot statistics for each column: quartiles, whiskers and outlier count."""
    quartiles = compute_quartiles(ColumnHistograms(frame, columns))

    def get_quartile(name: str, index: int) -> Column:
        return F.lit(quartiles[name][index] if name in quartiles else None).cast(
            "double"
        )

    def is_inlier(name: str) -> Column:
        q1 = get_quartile(name, 0)
        q3 = get_quartile(name, 2)
        margin = (q3 - q1) * WHISKER_IQR_MULTIPLIER
        return F.col(name).between(q1 - margin, q3 + margin)

    finite_columns = (
        F.when(finite(F.col(name)).isNotNull(), F.col(name)).alias(name)
        for name in columns
    )
    return aggregate_columns(
        frame.select(*finite_columns),
        columns,
        "feature",
        users=F.count,
        q1=lambda name: get_quartile(name, 0),
        median=lambda name: get_quartile(name, 1),
        q3=lambda name: get_quartile(name, 2),
        lower_whisker=lambda name: F.min(F.when(is_inlier(name), F.col(name))),
        upper_whisker=lambda name: F.max(F.when(is_inlier(name), F.col(name))),
        outliers=lambda name: F.count_if(~is_inlier(name)),
        max_value=F.max,
    )
