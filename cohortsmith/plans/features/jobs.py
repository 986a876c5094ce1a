"""Jobs that build, transform and sample per-user features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators import engagement, power, ranking, sampling
from cohortsmith.operators import features as per_user
from cohortsmith.operators.activity import NEW_USER_CUTOFF, STUDY_SOURCES
from cohortsmith.operators.features import VOTE_LIMIT
from cohortsmith.plans.features import spaces
from cohortsmith.plans.inputs import (
    BEHAVIOUR_TABLE,
    PTF_TABLE,
    behaviour_table,
    ptf_table,
    read_behaviour,
    read_events,
    read_ptf,
    read_vote_totals,
)
from cohortsmith.runtime import checkpoint_frame
from cohortsmith.sources import schemas
from cohortsmith.sources.sinks import JobOutput
from cohortsmith.sources.tables import load_table


def ptf_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Write each new user's points purchased, active days and friend requests sent."""
    return JobOutput(spark, output).write(PTF_TABLE, read_ptf(spark, source, cutoff))


def behaviour_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
    vote_limit: int = VOTE_LIMIT,
) -> DataFrame:
    """Write each new user's vote, purchase, friend, request, block, report and pending counts."""
    behaviour_df = read_behaviour(spark, source, cutoff, vote_limit)
    return JobOutput(spark, output).write(BEHAVIOUR_TABLE, behaviour_df)


def single_event_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of users with exactly one event, which is usually the sign-up."""
    return engagement.single_event_share(read_events(spark, source, STUDY_SOURCES))


def usage_days_ranking(
    spark: SparkSession, source: str, cutoff: str = NEW_USER_CUTOFF
) -> DataFrame:
    """Rank all new users by their number of active days, breaking ties by user ID."""
    usage_days_df = per_user.count_usage_days(
        read_events(spark, source, STUDY_SOURCES), cutoff
    )
    ranked_df = ranking.add_row_numbers(
        usage_days_df, [F.desc("total_using_days"), "user_id"]
    )
    return ranked_df.select(
        *usage_days_df.columns, (F.col("position") + 1).alias("place")
    )


def purchase_features(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate points and purchases per buyer after deduplicating payments."""
    return per_user.build_purchase_features(load_table(spark, source, schemas.PAYMENTS))


def request_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each sender's distinct friend requests."""
    return per_user.count_friend_requests(
        load_table(spark, source, schemas.FRIEND_REQUESTS)
    )


def vote_activity(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
    vote_limit: int = VOTE_LIMIT,
) -> DataFrame:
    """Count each new user's votes, routing users above ``vote_limit`` to an outlier report."""
    totals_df = checkpoint_frame(read_vote_totals(spark, source, cutoff))
    is_outlier = F.col("total_votes_count") > vote_limit
    JobOutput(spark, output).report(vote_outliers=totals_df.filter(is_outlier))
    return totals_df.filter(~is_outlier)


def extreme_voters(spark: SparkSession, source: str, size: int = 5) -> DataFrame:
    """List the users with the highest and lowest vote counts, to help choose the vote limit."""
    totals_df = read_vote_totals(spark, source)
    return ranking.get_top_and_bottom_rows(
        totals_df, "total_votes_count", "user_id", size
    )


def profile_features(
    spark: SparkSession, source: str, cutoff: str = NEW_USER_CUTOFF
) -> DataFrame:
    """Extract friend, block, report and pending counts from new users' profiles."""
    return per_user.build_profile_features(
        load_table(spark, source, schemas.USERS), cutoff
    )


def log_features(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Log-transform the long-tailed behaviour features to reduce their skew."""
    return spaces.build_log_space(behaviour_table(spark, source, features))


def robust_scale(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Log-transform the PTF features and scale them by median and interquartile range."""
    return spaces.read_robust_space(spark, source, features)


def ptf_scale(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Compute the scaled components ``t``, ``f`` and ``p`` of the PTF score."""
    scaled_df = spaces.build_score_space(ptf_table(spark, source, features))
    return scaled_df.select("user_id", *spaces.SCORE_COMPONENTS)


def box_cox_features(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Log-transform behaviour features, apply Box-Cox to skewed ones, and add fitted lambdas."""
    log_df = log_features(spark, source, features)
    transformed_df, lambdas = power.box_cox(log_df, spaces.SKEWED_FEATURES)
    return transformed_df.withColumns(
        {
            "votes_lambda": F.lit(lambdas["total_votes_count"]),
            "block_lambda": F.lit(lambdas["block_count"]),
            "report_lambda": F.lit(lambdas["report_count"]),
        }
    )


def yeo_johnson_features(
    spark: SparkSession, source: str, features: str | None = None
) -> DataFrame:
    """Fit Yeo-Johnson transforms to the Box-Cox features and to raw, signed pending chats."""
    behaviour_df = behaviour_table(spark, source, features)
    behaviour_df = behaviour_df.withColumn("raw_chat", F.col("pending_chat"))
    input_df = spaces.build_box_cox_space(behaviour_df).withColumn(
        "pending_chat", F.col("raw_chat")
    )
    columns = [*spaces.SKEWED_FEATURES, "pending_chat"]
    scaled_df, lambdas = power.yeo_johnson(input_df, columns)
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(lambdas[name]).alias("fitted_lambda"),
            F.col(name).alias("scaled_value"),
        )
        for name in columns
    )
    return scaled_df.select("user_id", F.inline(F.array(*feature_structs)))


def sample_users(
    spark: SparkSession,
    source: str,
    size: int = 10_000,
    seed: int = DEFAULT_SEED,
    features: str | None = None,
) -> DataFrame:
    """Sample an exact number of new users with their PTF features, without replacement."""
    return sampling.sample_exact(
        ptf_table(spark, source, features), "user_id", size, seed
    )


def bootstrap_users(
    spark: SparkSession,
    source: str,
    size: int = 10_000,
    seed: int = DEFAULT_SEED,
    features: str | None = None,
) -> DataFrame:
    """Sample an exact number of new users with their PTF features, with replacement."""
    sample_df = sampling.draw_bootstrap_samples(
        ptf_table(spark, source, features), "user_id", [size], seed
    )
    return sample_df.drop("sample_size")
