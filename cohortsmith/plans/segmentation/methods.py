"""Segmentation methods that add scores or labels to a checkpointed or stored user table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import weighted_sum
from cohortsmith.operators import moments, scoring
from cohortsmith.operators.cells import ColumnHistograms
from cohortsmith.operators.clustering.breaks import fit_natural_breaks
from cohortsmith.operators.clustering.kmeans import add_kmeans_labels
from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES
from cohortsmith.operators.relational import union_by_name
from cohortsmith.operators.scaling import ScalerParams
from cohortsmith.plans.features import spaces
from cohortsmith.runtime import map_concurrently, checkpoint_to_parquet

# Maps each quantile score column to its source feature.
QUANTILE_SCORES = {
    "days_score": "total_using_days",
    "point_score": "point_sum",
    "request_score": "request_count",
}

# Default cluster counts, chosen from the elbow curves and the silhouette sweep.
DEFAULT_ROBUST_K = 4
PAYER_K_BY_LEVELS = {3: 6, 5: 4}
VARIATION_GROUPS = (4, 4, 2)
DEFAULT_BEHAVIOUR_KS = (3, 4)
NUM_TIERS = 4
NUM_GRADES = 6

# The three scores form a small discrete grid: k-means has many local optima, but restarts are cheap.
PAYER_NUM_INITS = 100


def assign_robust_clusters(
    ptf: DataFrame, seed: int, k: int = DEFAULT_ROBUST_K
) -> DataFrame:
    """Robust-scale the PTF features and add a k-means ``cluster`` column."""
    return add_kmeans_labels(
        spaces.build_robust_space(ptf), PTF_FEATURES, {"cluster": k}, seed
    )


def quantile_scores(ptf: DataFrame, levels: Sequence[int] = (3, 5)) -> DataFrame:
    """Compute each user's three quantile scores on each scale in ``levels``."""
    return scoring.compute_quantile_scores(ptf, "user_id", QUANTILE_SCORES, levels)


def compute_payer_scores(ptf: DataFrame, levels: Sequence[int] = (3, 5)) -> DataFrame:
    """Compute :func:`quantile_scores` for users above the median ``point_sum`` (usually 0)."""
    return quantile_scores(scoring.filter_above_median(ptf, "point_sum"), levels)


def assign_payer_clusters(
    ptf: DataFrame, seed: int, k_by_levels: Mapping[int, int]
) -> DataFrame:
    """Score payers and add a k-means ``cluster`` per scale, with ids ordered by spending first."""
    scores = compute_payer_scores(ptf, list(k_by_levels)).drop("total_score")

    def cluster_scores(num_levels: int) -> DataFrame:
        return add_kmeans_labels(
            scores.filter(F.col("levels") == num_levels),
            ["point_score", "days_score", "request_score"],
            {"cluster": k_by_levels[num_levels]},
            seed,
            PAYER_NUM_INITS,
        )

    return union_by_name(
        map_concurrently(ptf.sparkSession, cluster_scores, k_by_levels)
    )


def compute_component_variation(
    scaled: DataFrame, groups: Sequence[int]
) -> scoring.VariationWeighting:
    """Compute the variation of ``t``, ``f`` and ``p``, using the bin counts in ``groups``."""
    return scoring.VariationWeighting.of(
        scaled, dict(zip(spaces.SCORE_COMPONENTS, groups, strict=True))
    )


def compute_ptf_scores(
    ptf: DataFrame,
    method: str,
    groups: Sequence[int] = VARIATION_GROUPS,
    scaler_params: Mapping[str, ScalerParams] | None = None,
) -> tuple[DataFrame, scoring.VariationWeighting]:
    """Add ``t``, ``f``, ``p`` and their weighted sum ``ptf_score``; also return the weighting."""
    scaled = spaces.build_score_space(ptf, scaler_params)
    variation = compute_component_variation(scaled, groups)
    score = weighted_sum(variation.weights(method))
    return checkpoint_to_parquet(scaled.withColumn("ptf_score", score)), variation


def add_tiers(scored: DataFrame, **k_by_column: int) -> DataFrame:
    """Bin ``ptf_score`` by natural breaks, adding one tier column per ``name=k`` argument."""
    histograms = ColumnHistograms(scored, ["ptf_score"])
    breaks = fit_natural_breaks(histograms, {"ptf_score": list(k_by_column.values())})[
        "ptf_score"
    ]
    score = F.col("ptf_score")
    return scored.withColumns(
        {name: breaks[k].label(score) for name, k in k_by_column.items()}
    )


def add_quantile_grade(scored: DataFrame) -> DataFrame:
    """Add ``quantile_grade``, the sextile of ``ptf_score`` in descending order."""
    grade = scoring.quantile_grade(
        ColumnHistograms(scored, ["ptf_score"]), "ptf_score", NUM_GRADES
    )
    return scored.withColumn("quantile_grade", grade)


def pca_clusters(
    behaviour: DataFrame, labels: Mapping[str, int], seed: int
) -> DataFrame:
    """Transform the behaviour features, then add and cluster their top two principal components."""
    projected = moments.pca_project(
        spaces.build_box_cox_space(behaviour), BEHAVIOUR_FEATURES, 2
    )
    return add_kmeans_labels(
        checkpoint_to_parquet(projected), moments.component_names(2), labels, seed
    )


def ppf_clusters(
    behaviour: DataFrame, labels: Mapping[str, int], seed: int, weights: Sequence[float]
) -> DataFrame:
    """Multiply the PPF features by ``weights`` and add k-means cluster labels."""
    weighted = spaces.build_ppf_space(behaviour, weights)
    return add_kmeans_labels(weighted, list(spaces.PPF_WEIGHTS), labels, seed)


def get_cluster_label_columns(ks: Sequence[int]) -> dict[str, int]:
    """Return a mapping from label column name to k for each k in ``ks``."""
    return {f"cluster_k{k}": k for k in ks}


class FeatureSpace(NamedTuple):
    """User features, with the elbow curve columns, clustering columns and candidate k values."""

    users: DataFrame
    curve_columns: Sequence[str]
    columns: Sequence[str]
    ks: range


def get_space_builders(
    ptf: DataFrame, behaviour: DataFrame, weights: Sequence[float]
) -> dict[str, Callable[[], FeatureSpace]]:
    """Return builders for the three feature spaces where k is chosen by the elbow method."""
    ppf = list(spaces.PPF_WEIGHTS)
    components = moments.component_names(4)

    def apply_pca() -> DataFrame:
        return moments.pca_project(
            spaces.build_box_cox_space(behaviour), BEHAVIOUR_FEATURES, 4
        )

    return {
        "robust": lambda: FeatureSpace(
            spaces.build_robust_space(ptf), PTF_FEATURES, PTF_FEATURES, range(1, 10)
        ),
        "pca": lambda: FeatureSpace(
            checkpoint_to_parquet(apply_pca()), components, components[:2], range(1, 10)
        ),
        "ppf": lambda: FeatureSpace(
            spaces.build_ppf_space(behaviour, weights), ppf, ppf, range(1, 11)
        ),
    }
