"""Classifiers trained on freshly computed cluster labels, and their feature importances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import weighted_sum
from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.operators.classification.base import (
    Model,
    TrainingSet,
    fit_all,
    importance_tables,
)
from cohortsmith.operators.classification.metrics import classification_report
from cohortsmith.operators.classification.validation import CrossValidator
from cohortsmith.operators.clustering.kmeans import add_kmeans_labels
from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES
from cohortsmith.operators.sampling import stratified_split
from cohortsmith.operators.scaling import weight_features
from cohortsmith.plans.inputs import behaviour_table, ptf_table
from cohortsmith.plans.modelling.presets import PRESETS, SHALLOW
from cohortsmith.plans.segmentation import methods
from cohortsmith.plans.segmentation.reports import compute_sampled_silhouette
from cohortsmith.runtime import checkpoint_to_parquet, run_concurrently
from cohortsmith.sources.sinks import JobOutput


def _build_ptf_clusters(ptf: DataFrame, seed: int, k: int) -> DataFrame:
    return checkpoint_to_parquet(methods.assign_robust_clusters(ptf, seed, k))


def _split_behaviour_clusters(behaviour: DataFrame, seed: int, k: int) -> DataFrame:
    users = methods.pca_clusters(behaviour, {"cluster": k}, seed)
    labelled = users.select("user_id", *BEHAVIOUR_FEATURES, "cluster")
    return stratified_split(labelled, "user_id", "cluster", seed=seed)


def ptf_forest_holdout(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    preset: str = "full",
    k: int = methods.DEFAULT_ROBUST_K,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Train a random forest to predict the PTF clusters and evaluate it on a holdout set."""
    clustered = _build_ptf_clusters(ptf_table(spark, source, features, cutoff), seed, k)
    users = stratified_split(clustered, "user_id", "cluster", seed=seed)
    training_set = TrainingSet.of(
        users.filter(~F.col("is_test")), PTF_FEATURES, "cluster"
    )
    forest = PRESETS[preset]["random_forest"].fit(training_set, seed)
    return classification_report(forest.predict(users.filter("is_test")), "cluster")


def ptf_model_importances(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    preset: str = "full",
    k: int = methods.DEFAULT_ROBUST_K,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Compute feature importances for four tree models trained to predict the PTF clusters."""
    users = _build_ptf_clusters(ptf_table(spark, source, features, cutoff), seed, k)
    training_set = TrainingSet.of(users, PTF_FEATURES, "cluster")
    model_names = [
        "decision_tree",
        "random_forest",
        "boosted_trees",
        "leaf_capped_boosting",
    ]
    learners = {name: PRESETS[preset][name] for name in model_names}
    return importance_tables(fit_all(training_set, learners, seed))


def importance_score(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    preset: str = "full",
    k: int = methods.DEFAULT_ROBUST_K,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Score new users on their scaled PTF features, weighted by random forest importances."""
    users = _build_ptf_clusters(ptf_table(spark, source, features, cutoff), seed, k)
    training_set = TrainingSet.of(users, PTF_FEATURES, "cluster")
    forest = PRESETS[preset]["random_forest"].fit(training_set, seed)
    weights = forest.ranked_features()
    return forest.predict(users).select(
        *users.columns,
        "predicted",
        F.lit(weights["total_using_days"]).alias("days_weight"),
        F.lit(weights["point_sum"]).alias("point_weight"),
        F.lit(weights["request_count"]).alias("request_weight"),
        weighted_sum(weights).alias("score"),
    )


def explain_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = methods.DEFAULT_BEHAVIOUR_KS[0],
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Select a shallow model of the behaviour clusters by cross-validated recall, and test it."""
    users = _split_behaviour_clusters(
        behaviour_table(spark, source, features, cutoff), seed, k
    )
    job_output = JobOutput(spark, output)

    def cross_validate() -> dict[str, float]:
        validator = CrossValidator(
            users, BEHAVIOUR_FEATURES, "cluster", SHALLOW, seed=seed
        )
        recalls = dict(
            validator.ranking("recall").select("model", "mean_score").collect()
        )
        return {name: recalls.get(name, 0.0) for name in SHALLOW}

    def refit_models() -> dict[str, Model]:
        training_set = TrainingSet.of(
            users.filter(~F.col("is_test")), BEHAVIOUR_FEATURES, "cluster"
        )
        models = fit_all(training_set, SHALLOW, seed)
        job_output.report(cluster_importances=importance_tables(models))
        return models

    recalls, models = run_concurrently(spark, cross_validate, refit_models)
    best_model_name = max(recalls, key=recalls.get)
    predictions = models[best_model_name].predict(users)
    job_output.report(
        cluster_test=classification_report(predictions.filter("is_test"), "cluster")
    )
    return predictions.select(
        "user_id",
        "cluster",
        "is_test",
        "predicted",
        F.lit(best_model_name).alias("best_model"),
        F.lit(list(recalls.values())).alias("cv_recalls"),
    )


def segment_importance_weighted(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = methods.DEFAULT_BEHAVIOUR_KS[0],
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Recluster users on a random forest's top three features, weighted by importance."""
    users = _split_behaviour_clusters(
        behaviour_table(spark, source, features, cutoff), seed, k
    )
    training_set = TrainingSet.of(
        users.filter(~F.col("is_test")), BEHAVIOUR_FEATURES, "cluster"
    )
    forest = SHALLOW["random_forest"].fit(training_set, seed)
    weights = dict(list(forest.ranked_features().items())[:3])
    top_features = list(weights)
    weighted = weight_features(
        users.withColumnRenamed("cluster", "base_cluster"), weights
    )
    clustered = add_kmeans_labels(weighted, top_features, {"cluster": k}, seed)
    JobOutput(spark, output).report(
        forest_importances=forest.importance_table(),
        forest_test=classification_report(
            forest.predict(users.filter("is_test")), "cluster"
        ),
        weighted_silhouette=compute_sampled_silhouette(
            clustered, ["cluster"], top_features, 50_000, seed
        ),
    )
    return clustered.select(
        "user_id",
        "base_cluster",
        F.lit(top_features).alias("top_features"),
        F.lit(list(weights.values())).alias("weights"),
        F.array(*top_features).alias("point"),
        "cluster",
    )
