"""Per-user features.

Each table is aggregated to one row per user before tables are combined, so high-volume accounts
cannot skew joins. The new-user cutoff uses each user's earliest timestamp, which is computed in the
same aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.dates import is_before
from cohortsmith.functions.parsing import id_count, product_amount
from cohortsmith.operators.activity import NEW_USER_CUTOFF, SIGN_UPS, clean_source
from cohortsmith.operators.engagement import add_day_bitmask
from cohortsmith.operators.relational import (
    SURROGATE_KEY,
    merge_counters,
    alias_columns,
)

# PTF stands for points (purchased), time (active days) and friend requests (sent).
PTF_FEATURES = ("total_using_days", "point_sum", "request_count")

BEHAVIOUR_FEATURES = (
    "total_votes_count",
    "purchase_count",
    "friend_count",
    "pending_votes_count",
    "friend_request_count",
    "block_count",
    "report_count",
    "pending_chat",
)

# Vote counts above this threshold indicate a bot or promotional account.
VOTE_LIMIT = 4000


def aggregate_by_user(
    frame: DataFrame, cutoff: str | None, **aggregations: Column
) -> DataFrame:
    """Aggregate by non-null ``user_id``, excluding users with any row before ``cutoff``, if set."""
    users = (
        frame.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*alias_columns(aggregations), F.min("created_at").alias("_first_time"))
    )
    if cutoff is not None:
        users = users.filter(~is_before(F.col("_first_time"), cutoff))
    return users.drop("_first_time")


def count_usage_days(events: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Count each user's distinct active days as ``total_using_days``; 0 if all timestamps are null."""
    blocks = (
        add_day_bitmask(events)
        .groupBy("user_id", "block")
        .agg(F.bit_or("days").alias("days"), F.min("created_at").alias("created_at"))
    )
    return aggregate_by_user(
        blocks, cutoff, total_using_days=F.zeroifnull(F.sum(F.bit_count("days")))
    )


def select_purchases(payments: DataFrame) -> DataFrame:
    """Select the columns that identify a purchase, replacing the product ID with its ``amount``."""
    amount = product_amount(F.col("productid"))
    return payments.withColumn("amount", amount).drop(SURROGATE_KEY, "productid")


def select_sent_requests(requests: DataFrame) -> DataFrame:
    """Select the columns that identify a friend request, with the sender as ``user_id``."""
    return requests.drop(SURROGATE_KEY).withColumnRenamed("send_user_id", "user_id")


def build_purchase_features(
    payments: DataFrame, cutoff: str | None = None
) -> DataFrame:
    """Compute ``point_sum`` and ``purchase_count`` from each user's deduplicated purchases."""
    return aggregate_by_user(
        select_purchases(payments).distinct(),
        cutoff,
        point_sum=F.zeroifnull(F.sum("amount")),
        purchase_count=F.count("amount"),
    )


def count_friend_requests(requests: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Count each sender's distinct friend requests, both in total and with a non-null timestamp."""
    return aggregate_by_user(
        select_sent_requests(requests).distinct(),
        cutoff,
        request_count=F.count("*"),
        timed_request_count=F.count("created_at"),
    )


def compute_vote_totals(
    votes: DataFrame, question_sets: DataFrame, cutoff: str | None = None
) -> DataFrame:
    """Return votes cast (``create_times``), question pieces served (``join_times``) and their sum."""
    vote_counts = aggregate_by_user(votes, cutoff, create_times=F.count("created_at"))
    set_sizes = question_sets.withColumn(
        "pieces", id_count(F.col("question_piece_id_list"))
    )
    piece_counts = aggregate_by_user(set_sizes, cutoff, join_times=F.sum("pieces"))
    return merge_counters([vote_counts, piece_counts], "user_id").withColumn(
        "total_votes_count", F.col("create_times") + F.col("join_times")
    )


def filter_new_profiles(users: DataFrame, cutoff: str = NEW_USER_CUTOFF) -> DataFrame:
    """Return profiles that have a gender and were not created before ``cutoff``."""
    return clean_source(users, SIGN_UPS).filter(~is_before(F.col("created_at"), cutoff))


def build_profile_features(
    users: DataFrame, cutoff: str = NEW_USER_CUTOFF
) -> DataFrame:
    """Extract friend, block, report and pending counts from new users' profiles."""
    counts = {
        "friend_count": id_count(F.col("friend_id_list")),
        "block_count": id_count(F.col("block_user_id_list")),
        "report_count": F.col("report_count"),
        "pending_chat": F.col("pending_chat"),
        "pending_votes_count": F.col("pending_votes"),
    }
    return filter_new_profiles(users, cutoff).select(
        "user_id", *(F.zeroifnull(count).alias(name) for name, count in counts.items())
    )


def ptf_features(
    events: DataFrame,
    payments: DataFrame,
    requests: DataFrame,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Build PTF features for users with no events in any source before ``cutoff``."""
    return (
        count_usage_days(events, cutoff)
        .join(build_purchase_features(payments), "user_id", "left")
        .join(count_friend_requests(requests), "user_id", "left")
        .select("user_id", *(F.zeroifnull(name).alias(name) for name in PTF_FEATURES))
    )


def build_behaviour_features(
    users: DataFrame,
    requests: DataFrame,
    payments: DataFrame,
    votes: DataFrame,
    question_sets: DataFrame,
    cutoff: str = NEW_USER_CUTOFF,
    vote_limit: int = VOTE_LIMIT,
) -> DataFrame:
    """Build the eight behaviour features. Here ``purchase_count`` is the total points purchased.

    The cutoff applies to each table separately. A user excluded from one table by the cutoff or
    vote limit keeps their features from the other tables, and missing features default to 0.
    """
    vote_totals = compute_vote_totals(votes, question_sets, cutoff).select(
        "user_id", "total_votes_count"
    )
    purchase_features = build_purchase_features(payments, cutoff)
    request_counts = count_friend_requests(requests, cutoff)
    feature_tables = [
        vote_totals.filter(F.col("total_votes_count") <= vote_limit),
        purchase_features.select("user_id", F.col("point_sum").alias("purchase_count")),
        request_counts.select(
            "user_id", F.col("timed_request_count").alias("friend_request_count")
        ),
        build_profile_features(users, cutoff),
    ]
    return merge_counters(feature_tables, "user_id").select(
        "user_id", *BEHAVIOUR_FEATURES
    )
