"""Feature spaces for comparing users. Each expects a checkpointed or stored feature table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.operators import power, scaling
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES
from cohortsmith.plans.inputs import behaviour_table, ptf_table, read_labels
from cohortsmith.runtime import checkpoint_to_parquet

# Maps each scaled component of the PTF score to its source feature.
SCORE_COMPONENTS = {"t": "total_using_days", "f": "request_count", "p": "point_sum"}

# Behaviour features that remain skewed after the log transform.
SKEWED_FEATURES = ("total_votes_count", "block_count", "report_count")

# PPF stands for pending votes, purchases and friends. These are the chosen default weights.
PPF_WEIGHTS = {
    "pending_votes_count": 0.655,
    "purchase_count": 0.21,
    "friend_count": 0.133,
}
DEFAULT_PPF_WEIGHTS = tuple(PPF_WEIGHTS.values())


def build_robust_space(ptf_df: DataFrame) -> DataFrame:
    """Log-transform the PTF features and scale them by median and interquartile range."""
    return scaling.robust_scale(scaling.log_scale(ptf_df, PTF_FEATURES), PTF_FEATURES)


def add_log_components(ptf_df: DataFrame) -> DataFrame:
    """Add ``t``, ``f`` and ``p`` as log-transformed copies of their source features."""
    components_df = ptf_df.withColumns(
        {name: F.col(feature) for name, feature in SCORE_COMPONENTS.items()}
    )
    return scaling.log_scale(components_df, list(SCORE_COMPONENTS))


def fit_score_scales(ptf_df: DataFrame) -> dict[str, scaling.ScalerParams]:
    """Fit standard scaling parameters for ``t`` and ``f``, and robust ones for ``p``."""
    log_df = add_log_components(ptf_df)
    return scaling.fit_standard_scales(log_df, ["t", "f"]) | scaling.fit_robust_scales(
        log_df, ["p"]
    )


def build_score_space(
    ptf_df: DataFrame, scales: Mapping[str, scaling.ScalerParams] | None = None
) -> DataFrame:
    """Add ``t``, ``f`` and ``p``, scaled with ``scales`` (default: :func:`fit_score_scales`)."""
    return scaling.rescale(
        add_log_components(ptf_df), scales or fit_score_scales(ptf_df)
    )


def build_log_space(behaviour_df: DataFrame) -> DataFrame:
    """Log-transform behaviour features. ``pending_chat`` can be negative and is shifted first."""
    return scaling.log_scale(behaviour_df, BEHAVIOUR_FEATURES, shifted=["pending_chat"])


def build_box_cox_space(behaviour_df: DataFrame) -> DataFrame:
    """Apply :func:`build_log_space`, then a Box-Cox transform to the skewed features."""
    transformed_df, _ = power.box_cox(build_log_space(behaviour_df), SKEWED_FEATURES)
    return transformed_df


def build_ppf_space(
    behaviour_df: DataFrame, weights: Sequence[float] = DEFAULT_PPF_WEIGHTS
) -> DataFrame:
    """Log-transform and weight the three PPF features."""
    log_df = scaling.log_scale(
        behaviour_df.select("user_id", *PPF_WEIGHTS), list(PPF_WEIGHTS)
    )
    return scaling.weight_features(log_df, dict(zip(PPF_WEIGHTS, weights, strict=True)))


def read_robust_space(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Load the PTF features and apply :func:`build_robust_space`."""
    return build_robust_space(ptf_table(spark, source, features, cutoff))


def read_labelled_robust_space(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Inner join :func:`read_robust_space` with the stored PTF ``segment`` labels."""
    labels_df = read_labels(spark, source, "ptf_segment")
    return checkpoint_to_parquet(
        read_robust_space(spark, source, features, cutoff).join(labels_df, "user_id")
    )


def read_box_cox_space(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Load the behaviour features and apply :func:`build_box_cox_space`."""
    return build_box_cox_space(behaviour_table(spark, source, features, cutoff))
