"""Jobs that profile the feature tables for exploratory analysis and charts."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.operators import (
    distributions,
    moments,
    normality,
    power,
    quantiles,
    scaling,
)
from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES, VOTE_LIMIT
from cohortsmith.operators.relational import union_with_label
from cohortsmith.plans.features import spaces
from cohortsmith.plans.features.spaces import SKEWED_FEATURES, read_box_cox_space
from cohortsmith.plans.inputs import (
    behaviour_table,
    ptf_table,
    read_behaviour,
    read_vote_totals,
)
from cohortsmith.runtime import map_concurrently, checkpoint_frame

# Quintile boundaries, quartiles and the 99th percentile.
REPORTED_PERCENTS = (20, 25, 40, 50, 60, 75, 80, 99)

# Box-Cox values above which a user's votes, blocks or reports are considered non-negligible.
FEATURE_THRESHOLDS = {
    "total_votes_count": 0.04,
    "block_count": 0.01,
    "report_count": 0.01,
}


def _profile_by_stage(
    spark: SparkSession,
    stages: Mapping[str, DataFrame],
    measure: Callable[..., DataFrame],
    *arguments: object,
) -> DataFrame:
    profiles = map_concurrently(
        spark, lambda df: measure(df, *arguments), stages.values()
    )
    return union_with_label(dict(zip(stages, profiles)), "stage")


def _build_ptf_stages(
    spark: SparkSession, source: str, features: str | None
) -> dict[str, DataFrame]:
    ptf = ptf_table(spark, source, features)
    return {"raw": ptf, "log": scaling.log_scale(ptf, PTF_FEATURES)}


def _build_behaviour_stages(
    spark: SparkSession, source: str, features: str | None
) -> dict[str, DataFrame]:
    raw = behaviour_table(spark, source, features)
    return {
        "raw": raw,
        "log": spaces.build_log_space(raw),
        "box_cox": spaces.build_box_cox_space(raw),
    }


def feature_summary(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each behaviour feature."""
    return distributions.describe(
        behaviour_table(spark, source, features), BEHAVIOUR_FEATURES
    )


def scaled_feature_summary(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Summarise the robust-scaled PTF features to check their scales before clustering."""
    return distributions.describe(
        spaces.read_robust_space(spark, source, features), PTF_FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate quantiles of the behaviour features in the same pass that builds them."""
    behaviour = read_behaviour(spark, source)
    return quantiles.estimate_quantiles(
        behaviour, BEHAVIOUR_FEATURES, REPORTED_PERCENTS
    )


def feature_skewness(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute the skewness of the PTF features before and after the log transform."""
    stages = _build_ptf_stages(spark, source, features)
    return _profile_by_stage(
        spark, stages, distributions.skewness, PTF_FEATURES
    ).select(
        "feature",
        "stage",
        "population_skewness",
        "adjusted_skewness",
        "nonpositive_users",
    )


def behaviour_skewness(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute the skewness of all behaviour features at the raw, log and Box-Cox stages."""
    stages = _build_behaviour_stages(spark, source, features)
    stats = _profile_by_stage(spark, stages, distributions.skewness, BEHAVIOUR_FEATURES)
    return stats.select(
        "feature", "stage", "users", F.col("population_skewness").alias("skewness")
    )


def transform_comparison(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compare skewness across five transform stages for the skewed behaviour features."""
    stages = _build_behaviour_stages(spark, source, features)
    box_cox = stages["box_cox"]
    stages["sqrt"] = box_cox.withColumns(
        {name: F.sqrt(name) for name in SKEWED_FEATURES}
    )
    stages["yeo_johnson"], _ = power.yeo_johnson(box_cox, SKEWED_FEATURES)
    stats = _profile_by_stage(spark, stages, distributions.skewness, SKEWED_FEATURES)
    return stats.select(
        "feature", "stage", "users", F.col("population_skewness").alias("skewness")
    )


def feature_histograms(
    spark: SparkSession, source: str, bins: int = 50, features: str | None = None
) -> DataFrame:
    """Compute histograms of the PTF features before and after the log transform."""
    stages = _build_ptf_stages(spark, source, features)
    counts = _profile_by_stage(
        spark, stages, distributions.histogram, PTF_FEATURES, bins
    )
    return counts.select("feature", "stage", "bin", "lower_edge", "upper_edge", "users")


def behaviour_histograms(
    spark: SparkSession, source: str, bins: int = 30, features: str | None = None
) -> DataFrame:
    """Compute histograms of the transformed behaviour features."""
    transformed = read_box_cox_space(spark, source, features)
    return distributions.histogram(transformed, BEHAVIOUR_FEATURES, bins)


def density_curves(
    spark: SparkSession, source: str, points: int = 200, features: str | None = None
) -> DataFrame:
    """Estimate density curves for the log-transformed PTF features."""
    log_scaled = _build_ptf_stages(spark, source, features)["log"]
    return distributions.estimate_density_curve(log_scaled, PTF_FEATURES, points)


def vote_box_summary(
    spark: SparkSession, source: str, vote_limit: int = VOTE_LIMIT
) -> DataFrame:
    """Compute box plot statistics for votes per user, with and without outliers."""
    totals = checkpoint_frame(
        read_vote_totals(spark, source).select("total_votes_count")
    )
    stages = {
        "all": totals,
        "kept": totals.filter(F.col("total_votes_count") <= vote_limit),
    }
    return _profile_by_stage(
        spark, stages, distributions.box_summary, totals.columns
    ).drop("feature")


def transformed_box_summary(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute box plot statistics for the skewed behaviour features after transformation."""
    return distributions.box_summary(
        read_box_cox_space(spark, source, features), SKEWED_FEATURES
    )


def transformed_feature_shares(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Count users above the near-zero thresholds for transformed votes, blocks and reports."""
    return distributions.count_above_thresholds(
        read_box_cox_space(spark, source, features), FEATURE_THRESHOLDS
    )


def correlation_matrix(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute the correlation matrix of the behaviour features."""
    return moments.correlation_matrix(
        behaviour_table(spark, source, features), BEHAVIOUR_FEATURES
    )


def variance_inflation(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute variance inflation factors for the raw and transformed behaviour features."""
    raw = behaviour_table(spark, source, features)
    stages = {"raw": raw, "transformed": spaces.build_box_cox_space(raw)}
    return _profile_by_stage(
        spark, stages, moments.variance_inflation, BEHAVIOUR_FEATURES
    )


def ks_normality(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on each transformed behaviour feature."""
    transformed = read_box_cox_space(spark, source, features)
    return normality.run_ks_test(transformed, BEHAVIOUR_FEATURES)


def shapiro_normality(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Run the Shapiro-Wilk test on each transformed behaviour feature, over all users."""
    return normality.run_shapiro_wilk_test(
        read_box_cox_space(spark, source, features), BEHAVIOUR_FEATURES
    )


def pca_projection(
    spark: SparkSession, source: str, components: int = 4, features: str | None = None
) -> DataFrame:
    """Project users' transformed behaviour features onto the top principal components."""
    transformed = read_box_cox_space(spark, source, features)
    users = moments.pca_project(transformed, BEHAVIOUR_FEATURES, components)
    return users.drop(*BEHAVIOUR_FEATURES)


def pca_variance(
    spark: SparkSession, source: str, components: int = 6, features: str | None = None
) -> DataFrame:
    """Compute explained variance per principal component of the transformed behaviour features."""
    transformed = read_box_cox_space(spark, source, features)
    return moments.compute_pca_variance(transformed, BEHAVIOUR_FEATURES, components)


def pca_loadings(
    spark: SparkSession, source: str, components: int = 2, features: str | None = None
) -> DataFrame:
    """Compute loadings for the top principal components of the standardised behaviour features."""
    transformed = read_box_cox_space(spark, source, features)
    return moments.compute_pca_loadings(transformed, BEHAVIOUR_FEATURES, components)
