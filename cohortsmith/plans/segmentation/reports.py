"""Summary reports for segmentation results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import round_half_even
from cohortsmith.operators.clustering.silhouette import mean_silhouette
from cohortsmith.operators.relational import alias_columns
from cohortsmith.operators.sampling import sample_exact
from cohortsmith.plans.features.spaces import SCORE_COMPONENTS


def profile_segments(
    users: DataFrame,
    labels: Sequence[str],
    columns: Sequence[str] = (),
    digits: int | None = None,
) -> DataFrame:
    """Compute each segment's ``users`` count and a ``mean_<column>`` for each of ``columns``."""
    means = {f"mean_{name}": F.avg(name) for name in columns}
    if digits is not None:
        means = {name: round_half_even(mean, digits) for name, mean in means.items()}
    return users.groupBy(*labels).agg(
        F.count("*").alias("users"), *alias_columns(means)
    )


def profile_scores(scored: DataFrame, label: str) -> DataFrame:
    """Compute each grade or tier's size and its mean score and components, to four decimals."""
    graded = scored.filter(F.col(label).isNotNull()).withColumnRenamed(
        "ptf_score", "score"
    )
    return profile_segments(graded, [label], ["score", *SCORE_COMPONENTS], digits=4)


def unpivot_cluster_labels(
    users: DataFrame, labels: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the label columns into ``(clustering, cluster)`` rows, keeping ``columns``."""
    return users.unpivot(list(columns), list(labels), "clustering", "cluster")


def compute_sampled_silhouette(
    users: DataFrame,
    labels: Sequence[str],
    columns: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Compute the mean silhouette score per label column on one sample of ``size`` users."""
    sample = unpivot_cluster_labels(
        sample_exact(users, "user_id", size, seed), labels, columns
    )
    return mean_silhouette(sample, columns, "cluster", by=["clustering"])
