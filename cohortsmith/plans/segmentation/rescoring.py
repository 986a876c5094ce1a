"""Fit the PTF tier model once and rescore users against it as new activity arrives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import index_of_max, weighted_sum
from cohortsmith.operators import scaling
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.plans.features import spaces
from cohortsmith.plans.inputs import read_ptf
from cohortsmith.plans.segmentation import methods
from cohortsmith.runtime import checkpoint_to_parquet, create_small_dataframe
from cohortsmith.sources import storage
from cohortsmith.sources.schemas import SchemaError
from cohortsmith.sources.sinks import JobOutput

_MODEL_SCHEMA = (
    "parts array<string>, centres array<double>, divisors array<double>, weights array<double>, "
    "tier_means array<double>"
)


def fit_tier_model(
    ptf: DataFrame, model_path: str, groups: Sequence[int], tiers: int
) -> None:
    """Fit the tier model on ``ptf`` and save its parameters and each user's score and tier."""
    spark = ptf.sparkSession
    scaler_params = spaces.fit_score_scales(ptf)
    scored, variation = methods.compute_ptf_scores(ptf, "sqrt", groups, scaler_params)
    users = methods.add_tiers(scored, tier=tiers)
    tier_means = sorted(
        users.dropna(subset="tier").groupBy("tier").avg("ptf_score").collect()
    )
    weights = [variation.weights("sqrt")[component] for component in scaler_params]
    model_row = (
        list(scaler_params),
        *map(list, zip(*scaler_params.values())),
        weights,
        [mean for _, mean in tier_means],
    )
    fitted_users = users.selectExpr(
        "user_id", "ptf_score AS fitted_score", "tier AS fitted_tier"
    )
    with storage.replacing(spark, model_path) as staging_dir:
        create_small_dataframe(spark, [model_row], _MODEL_SCHEMA).write.parquet(
            storage.join(staging_dir, "parameters")
        )
        fitted_users.write.parquet(storage.join(staging_dir, "users"))


def apply_tier_model(ptf: DataFrame, model_path: str) -> DataFrame:
    """Return each user's score and nearest tier under a saved model, plus their fit-time values."""
    spark = ptf.sparkSession
    if not storage.is_complete(spark, model_path):
        raise SchemaError(f"No tier model is stored in {model_path}")
    model = spark.read.parquet(storage.join(model_path, "parameters")).first()
    scaler_params = dict(
        zip(model.parts, map(scaling.ScalerParams, model.centres, model.divisors))
    )
    scaled = scaling.rescale(spaces.add_log_components(ptf), scaler_params)
    scored = scaled.withColumn(
        "ptf_score", weighted_sum(dict(zip(model.parts, model.weights)))
    )
    negative_distances = F.array(
        *(-F.abs(F.col("ptf_score") - mean) for mean in model.tier_means)
    )
    tier = index_of_max(negative_distances.cast("array<double>")).alias("tier")
    users = scored.join(
        spark.read.parquet(storage.join(model_path, "users")), "user_id", "left"
    )
    return users.select("user_id", "fitted_score", "fitted_tier", "ptf_score", tier)


def rescore_tiers(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fit_date: str = "2023-11-01",
    cutoff: str = NEW_USER_CUTOFF,
    groups: Sequence[int] = methods.VARIATION_GROUPS,
    tiers: int = methods.NUM_TIERS,
    keep_model: bool = False,
) -> DataFrame:
    """Fit the PTF tiers as of a given date, then rescore all users to show tier migration.

    The model is fitted only on activity before ``fit_date``, so newer users have no fitted score.
    With ``keep_model``, skip fitting and score the current tables with the model under ``output``.
    """
    job_output = JobOutput(spark, output)
    model_path = storage.join(job_output.location, "tier_model")
    if not keep_model:
        fit_tier_model(
            checkpoint_to_parquet(read_ptf(spark, source, cutoff, fit_date)),
            model_path,
            groups,
            tiers,
        )
    return job_output.write(
        "rescored_tiers", apply_tier_model(read_ptf(spark, source, cutoff), model_path)
    )
