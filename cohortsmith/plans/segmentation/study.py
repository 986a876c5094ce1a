"""End-to-end segmentation analysis as a single resumable job."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.operators.relational import union_by_name
from cohortsmith.plans.features import spaces
from cohortsmith.plans.inputs import read_behaviour, read_ptf
from cohortsmith.plans.segmentation import methods, reports
from cohortsmith.runtime import map_concurrently
from cohortsmith.sources import schemas, storage
from cohortsmith.sources.ledger import RunLedger
from cohortsmith.sources.sinks import JobOutput
from cohortsmith.sources.tables import compute_input_fingerprint


def _build_ptf_tiers(ptf: DataFrame, tiers: int) -> DataFrame:
    scored, _ = methods.compute_ptf_scores(ptf, "sqrt")
    return methods.add_tiers(scored, ptf_tier=tiers).select(
        "user_id", "ptf_score", "ptf_tier"
    )


def _alias_cluster_column(method: str, users: DataFrame) -> DataFrame:
    return users.select("user_id", F.col("cluster").alias(f"{method}_cluster"))


def _merge_segment_results(
    ptf: DataFrame, behaviour: DataFrame, results: list[DataFrame]
) -> DataFrame:
    """Full outer join on ``user_id``, using a union and aggregation to shuffle only once."""
    unioned = union_by_name(
        [
            ptf.select("user_id", F.lit(True).alias("in_ptf")),
            behaviour.select("user_id", F.lit(True).alias("in_behaviour")),
            *results,
        ]
    )
    agg_exprs = (
        F.max(name).alias(name) for name in unioned.columns if name != "user_id"
    )
    return unioned.groupBy("user_id").agg(*agg_exprs).fillna(False)


def segmentation_study(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
    seed: int = DEFAULT_SEED,
    robust_k: int = methods.DEFAULT_ROBUST_K,
    payer_k: int = methods.PAYER_K_BY_LEVELS[5],
    behaviour_k: int = methods.DEFAULT_BEHAVIOUR_KS[0],
    tiers: int = methods.NUM_TIERS,
    weights: Sequence[float] = spaces.DEFAULT_PPF_WEIGHTS,
) -> DataFrame:
    """Run every segmentation method on the raw tables and return each user's segments.

    Each stage is persisted under ``output``. Rerunning an interrupted job with the same arguments
    reuses the completed stages, unless the input files have changed.
    """
    job_output = JobOutput(spark, output)
    runs_dir = storage.join(job_output.location, "_runs", "segmentation")
    fingerprint = compute_input_fingerprint(spark, source, schemas.RAW_TABLES)
    params = cutoff, seed, robust_k, payer_k, behaviour_k, tiers, tuple(weights)
    ledger = RunLedger(
        spark, runs_dir, source=source, files=fingerprint, choices=params
    )

    def run_stages(**builders: Callable[[], DataFrame]) -> list[DataFrame]:
        def load_or_build(name: str) -> DataFrame:
            if ledger.has(name):
                return job_output.read(name)
            stage_df = job_output.write(name, builders[name]())
            ledger.record(name)
            return stage_df

        return map_concurrently(spark, load_or_build, builders)

    ptf, behaviour = run_stages(
        ptf_features=lambda: read_ptf(spark, source, cutoff),
        behaviour_features=lambda: read_behaviour(spark, source, cutoff),
    )
    k_by_column = {"cluster": behaviour_k}
    payer_k_by_levels = {5: payer_k}
    results = run_stages(
        robust_clusters=lambda: _alias_cluster_column(
            "robust", methods.assign_robust_clusters(ptf, seed, robust_k)
        ),
        payer_clusters=lambda: _alias_cluster_column(
            "payer", methods.assign_payer_clusters(ptf, seed, payer_k_by_levels)
        ),
        ptf_tiers=lambda: _build_ptf_tiers(ptf, tiers),
        pca_clusters=lambda: _alias_cluster_column(
            "pca", methods.pca_clusters(behaviour, k_by_column, seed)
        ),
        ppf_clusters=lambda: _alias_cluster_column(
            "ppf", methods.ppf_clusters(behaviour, k_by_column, seed, weights)
        ),
    )
    (segments,) = run_stages(
        segments=lambda: _merge_segment_results(ptf, behaviour, results)
    )
    job_output.report(
        method_overlap=reports.profile_segments(segments, ["ptf_tier", "ppf_cluster"])
    )
    ledger.close()
    return segments
