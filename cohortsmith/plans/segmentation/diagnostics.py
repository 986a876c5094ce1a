"""Diagnostics for choosing the number of segments and evaluating existing segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators import distributions, sampling
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.operators.cells import ColumnHistograms
from cohortsmith.operators.clustering.breaks import fit_natural_breaks
from cohortsmith.operators.clustering.kmeans import compute_elbow_curve, fit_kmeans
from cohortsmith.operators.clustering.silhouette import (
    mean_silhouette,
    compute_point_silhouettes,
)
from cohortsmith.operators.features import PTF_FEATURES
from cohortsmith.operators.points import (
    WEIGHT,
    WeightedPoints,
    aggregate_duplicate_points,
)
from cohortsmith.operators.relational import (
    alias_columns,
    union_by_name,
    union_with_label,
)
from cohortsmith.plans.features import spaces
from cohortsmith.plans.inputs import feature_tables, ptf_table, read_labels
from cohortsmith.plans.segmentation import methods, reports
from cohortsmith.runtime import (
    map_concurrently,
    checkpoint_frame,
    create_small_dataframe,
)

STABILITY_SAMPLE_SIZES = (10_000, 20_000, 30_000, 40_000, 100_000)


def elbow_curves(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    weights: Sequence[float] = spaces.DEFAULT_PPF_WEIGHTS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute the within-cluster sum of squares (WCSS) by k for each feature space."""
    builders = methods.get_space_builders(
        *feature_tables(spark, source, features, cutoff), weights
    )

    def compute_curve(name: str) -> DataFrame:
        space = builders[name]()
        return compute_elbow_curve(space.users, space.curve_columns, space.ks, seed)

    return union_with_label(
        dict(zip(builders, map_concurrently(spark, compute_curve, builders))), "space"
    )


def feature_elbow_curves(
    spark: SparkSession,
    source: str,
    max_k: int = 10,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute the minimum WCSS by k for each score component and for the signed score."""
    scored, _ = methods.compute_ptf_scores(
        ptf_table(spark, source, features, cutoff), "signed"
    )
    columns = [*spaces.SCORE_COMPONENTS, "ptf_score"]
    ks_by_column = dict.fromkeys(columns, range(1, max_k + 1))
    curves = fit_natural_breaks(ColumnHistograms(scored, columns), ks_by_column)
    rows = (
        (name, k, breaks.centres, breaks.wcss)
        for name, curve in curves.items()
        for k, breaks in curve.items()
        if breaks.groups
    )
    return create_small_dataframe(
        spark, rows, "feature string, k int, centres array<double>, wcss double"
    )


def silhouette_sweep(
    spark: SparkSession,
    source: str,
    max_k: int = 6,
    seed: int = DEFAULT_SEED,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Cluster payers' quantile scores for each k and compute mean silhouettes over all payers."""
    score_columns = list(methods.QUANTILE_SCORES)
    payers = methods.compute_payer_scores(ptf_table(spark, source, features, cutoff))
    distinct_scores = checkpoint_frame(
        aggregate_duplicate_points(payers, ["levels", *score_columns])
    )

    def sweep_k(num_levels: int) -> DataFrame:
        scores = distinct_scores.filter(F.col("levels") == num_levels)
        points = WeightedPoints.of(scores, score_columns, WEIGHT)
        models = fit_kmeans(points, range(2, max_k + 1), seed, methods.PAYER_NUM_INITS)
        labels = (
            F.struct(F.lit(k).alias("k"), models[k].label().alias("cluster"))
            for k in models
        )
        return scores.select("*", F.inline(F.array(*labels)))

    labelled = checkpoint_frame(
        union_by_name(map_concurrently(spark, sweep_k, methods.PAYER_K_BY_LEVELS))
    )
    silhouettes = mean_silhouette(
        labelled, score_columns, "cluster", ["levels", "k"], WEIGHT
    )
    return labelled.join(silhouettes, ["levels", "k"]).select(
        "levels",
        "k",
        *score_columns,
        F.col(WEIGHT).alias("users"),
        "cluster",
        "silhouette",
    )


def segment_silhouette(
    spark: SparkSession,
    source: str,
    size: int = 10_000,
    seed: int = DEFAULT_SEED,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute each sampled user's silhouette score for their stored PTF segment."""
    labelled = spaces.read_labelled_robust_space(spark, source, features, cutoff)
    sample = sampling.sample_exact(labelled, "user_id", size, seed)
    silhouettes = compute_point_silhouettes(sample, PTF_FEATURES, "segment")
    scored = sample.join(silhouettes, ["segment", *PTF_FEATURES])
    users = checkpoint_frame(scored.select("user_id", "segment", "silhouette"))
    (mean,) = users.agg(F.avg("silhouette")).first()
    return users.withColumn("mean_silhouette", F.lit(mean).cast("double"))


def silhouette_stability(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Measure the stored PTF segments' silhouette stability across bootstrap sample sizes."""
    labelled = spaces.read_labelled_robust_space(spark, source, features, cutoff)
    samples = sampling.draw_bootstrap_samples(
        labelled, "user_id", STABILITY_SAMPLE_SIZES, seed
    )
    silhouettes = mean_silhouette(
        samples, PTF_FEATURES, "segment", ["sample_size"]
    ).drop("points")
    sizes = create_small_dataframe(
        spark, zip(STABILITY_SAMPLE_SIZES), "sample_size int"
    )
    return sizes.join(silhouettes, "sample_size", "left")


def segment_profile(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute the size and feature means of each stored PTF segment and of unlabelled users."""
    short_names = dict(zip(PTF_FEATURES, ["days", "points", "requests"]))
    raw_columns = {short: F.col(name) for name, short in short_names.items()}
    users = spaces.build_robust_space(
        ptf_table(spark, source, features, cutoff).withColumns(raw_columns)
    )
    means = {f"mean_{short}": F.avg(short) for short in short_names.values()}
    means |= {f"scaled_{short}": F.avg(name) for name, short in short_names.items()}
    share = F.col("users") / users.count()
    return (
        users.join(read_labels(spark, source, "ptf_segment"), "user_id", "left")
        .groupBy("segment")
        .agg(F.count("*").alias("users"), *alias_columns(means))
        .select("segment", "users", share.alias("share"), *means)
    )


def grade_profile(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute the size and mean score components of each sextile grade of the signed score."""
    scored, _ = methods.compute_ptf_scores(
        ptf_table(spark, source, features, cutoff), "signed"
    )
    return reports.profile_scores(methods.add_quantile_grade(scored), "quantile_grade")


def segment_score_histogram(
    spark: SparkSession,
    source: str,
    bins: int = 100,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute a histogram of the default PTF score per stored PTF segment, using shared bins."""
    scored, _ = methods.compute_ptf_scores(
        ptf_table(spark, source, features, cutoff), "sqrt"
    )
    labelled = scored.join(read_labels(spark, source, "ptf_segment"), "user_id")
    scores = checkpoint_frame(labelled.select("segment", "ptf_score"))
    return distributions.histogram(scores, ["ptf_score"], bins, by=["segment"]).drop(
        "feature"
    )


def tier_score_histogram(
    spark: SparkSession,
    source: str,
    bins: int = 100,
    tiers: int = methods.NUM_TIERS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute a histogram of the default PTF score per tier on shared bins, keeping empty bins."""
    scored, _ = methods.compute_ptf_scores(
        ptf_table(spark, source, features, cutoff), "sqrt"
    )
    users = methods.add_tiers(scored, tier=tiers)
    counts = distributions.histogram(
        users, ["ptf_score"], bins, by=["tier"], empty_bins=True
    )
    bin_total = F.sum("users").over(Window.partitionBy("bin"))
    return counts.drop("feature").withColumn("bin_users", bin_total)


def tier_score_density(
    spark: SparkSession,
    source: str,
    points: int = 200,
    tiers: int = methods.NUM_TIERS,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Estimate a density curve of the default PTF score for each tier."""
    scored, _ = methods.compute_ptf_scores(
        ptf_table(spark, source, features, cutoff), "sqrt"
    )
    users = methods.add_tiers(scored, tier=tiers)
    return distributions.estimate_density_curve(
        users, ["ptf_score"], points, by=["tier"]
    ).drop("feature")
