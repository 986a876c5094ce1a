"""Jobs that score, grade and cluster users."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.operators.clustering.kmeans import (
    find_elbow,
    fit_kmeans,
    add_kmeans_labels,
)
from cohortsmith.operators.clustering.mixture import fit_mixture
from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES
from cohortsmith.operators.points import WeightedPoints
from cohortsmith.operators.relational import union_with_label
from cohortsmith.plans.features import spaces
from cohortsmith.plans.inputs import behaviour_table, feature_tables, ptf_table
from cohortsmith.plans.segmentation import methods, reports
from cohortsmith.runtime import map_concurrently, checkpoint_to_parquet
from cohortsmith.sources.sinks import JobOutput


def quantile_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Score every new user's days, points and requests on a three- and a five-point scale."""
    scores = methods.quantile_scores(ptf_table(spark, source, features, cutoff))
    JobOutput(spark, output).report(
        total_scores=reports.profile_segments(scores, ["levels", "total_score"])
    )
    return scores


def payer_quantile_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute quantile scores among paying users only, on a three- and a five-point scale."""
    scores = methods.compute_payer_scores(ptf_table(spark, source, features, cutoff))
    totals = reports.profile_segments(scores, ["levels", "total_score"])
    JobOutput(spark, output).report(payer_total_scores=totals)
    return scores


def cv_weights(
    spark: SparkSession,
    source: str,
    groups: Sequence[int] = methods.VARIATION_GROUPS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Derive PTF score weights from coefficients of variation using three formulas."""
    scaled = spaces.build_score_space(ptf_table(spark, source, features, cutoff))
    return methods.compute_component_variation(scaled, groups).table(spark)


def segment_robust_kmeans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = methods.DEFAULT_ROBUST_K,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Cluster new users by k-means on their robust-scaled PTF features."""
    users = methods.assign_robust_clusters(
        ptf_table(spark, source, features, cutoff), seed, k
    )
    silhouette = reports.compute_sampled_silhouette(
        users, ["cluster"], PTF_FEATURES, 10_000, seed
    )
    profile = reports.profile_segments(users, ["cluster"], PTF_FEATURES)
    JobOutput(spark, output).report(
        kmeans_profile=profile, kmeans_silhouette=silhouette
    )
    return users


def segment_robust_mixture(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = methods.DEFAULT_ROBUST_K,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Cluster new users with a Gaussian mixture model, which can fit elongated clusters."""
    scaled = spaces.build_robust_space(ptf_table(spark, source, features, cutoff))
    mixture = fit_mixture(WeightedPoints.of(scaled, PTF_FEATURES), k, seed)
    users = checkpoint_to_parquet(mixture.assign(scaled))
    silhouette = reports.compute_sampled_silhouette(
        users, ["cluster"], PTF_FEATURES, 20_000, seed
    )
    JobOutput(spark, output).report(mixture_silhouette=silhouette)
    return users


def segment_payers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    ks: Sequence[int] = tuple(methods.PAYER_K_BY_LEVELS.values()),
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Cluster paying users on their quantile scores; ``ks`` holds one k per scoring scale."""
    k_by_levels = dict(zip(methods.PAYER_K_BY_LEVELS, ks, strict=True))
    payers = methods.assign_payer_clusters(
        ptf_table(spark, source, features, cutoff), seed, k_by_levels
    )
    JobOutput(spark, output).report(
        payer_sizes=reports.profile_segments(payers, ["levels", "cluster"])
    )
    return payers


def segment_cv_weighted(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    method: str = "sqrt",
    groups: Sequence[int] = methods.VARIATION_GROUPS,
    tiers: int = methods.NUM_TIERS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Assign each new user a PTF score, weighted by coefficients of variation, and a tier."""
    ptf = ptf_table(spark, source, features, cutoff)
    scored, variation = methods.compute_ptf_scores(ptf, method, groups)
    users = methods.add_tiers(scored, tier=tiers)
    JobOutput(spark, output).report(
        score_weights=variation.table(spark, [method]),
        tier_profile=reports.profile_scores(users, "tier"),
    )
    return users.drop(*spaces.SCORE_COMPONENTS)


def segment_cv_signed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    groups: Sequence[int] = methods.VARIATION_GROUPS,
    tiers: int = methods.NUM_TIERS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Score new users with signed weights, and grade them by sextile and by natural breaks."""
    scored, _ = methods.compute_ptf_scores(
        ptf_table(spark, source, features, cutoff), "signed", groups
    )
    users = methods.add_tiers(
        methods.add_quantile_grade(scored), kmeans_grade=methods.NUM_GRADES, tier=tiers
    )
    labels = ["quantile_grade", "kmeans_grade", "tier"]
    profiles = {
        f"signed_{label}_profile": reports.profile_scores(users, label)
        for label in labels
    }
    JobOutput(spark, output).report(**profiles)
    return users.select("user_id", "ptf_score", *labels)


def segment_pca(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    ks: Sequence[int] = methods.DEFAULT_BEHAVIOUR_KS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Cluster users on the top two behaviour principal components, for each k in ``ks``."""
    labels = methods.get_cluster_label_columns(ks)
    users = methods.pca_clusters(
        behaviour_table(spark, source, features, cutoff), labels, seed
    )
    unpivoted = reports.unpivot_cluster_labels(users, labels, [])
    JobOutput(spark, output).report(
        pca_sizes=reports.profile_segments(unpivoted, ["clustering", "cluster"]),
        pca_silhouette=reports.compute_sampled_silhouette(
            users, labels, BEHAVIOUR_FEATURES, 50_000, seed
        ),
    )
    return users.drop(*BEHAVIOUR_FEATURES)


def segment_ppf(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    ks: Sequence[int] = methods.DEFAULT_BEHAVIOUR_KS,
    weights: Sequence[float] = spaces.DEFAULT_PPF_WEIGHTS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Cluster users on weighted pending votes, purchases and friends, for each k in ``ks``."""
    labels = methods.get_cluster_label_columns(ks)
    behaviour = behaviour_table(spark, source, features, cutoff)
    users = methods.ppf_clusters(behaviour, labels, seed, weights)
    silhouette = reports.compute_sampled_silhouette(
        users, labels, list(spaces.PPF_WEIGHTS), 50_000, seed
    )
    JobOutput(spark, output).report(ppf_silhouette=silhouette)
    return users


def segment_by_elbow(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    robust_k: int | None = None,
    pca_k: int | None = None,
    ppf_k: int | None = None,
    weights: Sequence[float] = spaces.DEFAULT_PPF_WEIGHTS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute each feature space's elbow curve and cluster users at the elbow or a given k."""
    k_overrides = {"robust": robust_k, "pca": pca_k, "ppf": ppf_k}
    builders = methods.get_space_builders(
        *feature_tables(spark, source, features, cutoff), weights
    )

    def cluster_users(name: str) -> DataFrame:
        space = builders[name]()
        models = fit_kmeans(
            WeightedPoints.of(space.users, space.curve_columns), space.ks, seed
        )
        costs = [model.wcss for model in models.values()]
        k = find_elbow(costs) if k_overrides[name] is None else k_overrides[name]
        if k in models and space.columns == space.curve_columns:
            users = space.users.withColumn("cluster", models[k].label())
        else:
            users = add_kmeans_labels(space.users, space.columns, {"cluster": k}, seed)
        elbow_exprs = F.lit(costs).alias("wcss"), F.lit(k).alias("k")
        return users.select(
            "user_id", *elbow_exprs, F.array(*space.columns).alias("point"), "cluster"
        )

    users = union_with_label(
        dict(zip(k_overrides, map_concurrently(spark, cluster_users, k_overrides))),
        "space",
    )
    JobOutput(spark, output).report(
        cluster_sizes=reports.profile_segments(users, ["space", "cluster"])
    )
    return users
