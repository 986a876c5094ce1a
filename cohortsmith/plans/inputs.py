"""Loaders for the derived inputs shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.dates import is_before
from cohortsmith.operators import features as per_user
from cohortsmith.operators.activity import (
    NEW_USER_CUTOFF,
    STUDY_SOURCES,
    SourceRule,
    table_names,
    get_user_events,
)
from cohortsmith.runtime import map_concurrently, checkpoint_to_parquet
from cohortsmith.sources import schemas
from cohortsmith.sources.tables import load_table, load_tables

PTF_TABLE = "ptf_features"
BEHAVIOUR_TABLE = "behaviour_features"


def read_events(
    spark: SparkSession, source: str, rules: Sequence[SourceRule]
) -> DataFrame:
    """Read ``(user_id, created_at)`` events from the tables referenced by ``rules``."""
    return get_user_events(load_tables(spark, source, table_names(rules)), rules)


def read_ptf(
    spark: SparkSession,
    source: str,
    cutoff: str = NEW_USER_CUTOFF,
    as_of: str | None = None,
) -> DataFrame:
    """Build the PTF features for new users, using only rows created before ``as_of`` if set."""
    tables = load_tables(spark, source, table_names(STUDY_SOURCES))
    events_df = get_user_events(tables, STUDY_SOURCES)
    input_dfs = events_df, tables[schemas.PAYMENTS], tables[schemas.FRIEND_REQUESTS]
    if as_of:
        input_dfs = (
            df.filter(is_before(F.col("created_at"), as_of)) for df in input_dfs
        )
    return per_user.ptf_features(*input_dfs, cutoff)


def read_behaviour(
    spark: SparkSession,
    source: str,
    cutoff: str = NEW_USER_CUTOFF,
    vote_limit: int = per_user.VOTE_LIMIT,
) -> DataFrame:
    """Build the eight behaviour features for new users."""
    names = [
        schemas.USERS,
        schemas.FRIEND_REQUESTS,
        schemas.PAYMENTS,
        schemas.VOTES,
        schemas.QUESTION_SETS,
    ]
    tables = load_tables(spark, source, names)
    return per_user.build_behaviour_features(*tables.values(), cutoff, vote_limit)


def _load_stored_features(
    spark: SparkSession, features: str, name: str, cutoff: str
) -> DataFrame:
    if cutoff != NEW_USER_CUTOFF:
        raise ValueError(
            "Stored features keep the cutoff they were built with; give one, not both"
        )
    return load_table(spark, features, name)


def ptf_table(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Load PTF features from ``features``, or build from ``source`` and checkpoint for reuse."""
    if features:
        return _load_stored_features(spark, features, PTF_TABLE, cutoff)
    return checkpoint_to_parquet(read_ptf(spark, source, cutoff))


def behaviour_table(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Load or build the behaviour features in the same way as :func:`ptf_table`."""
    if features:
        return _load_stored_features(spark, features, BEHAVIOUR_TABLE, cutoff)
    return checkpoint_to_parquet(read_behaviour(spark, source, cutoff))


def feature_tables(
    spark: SparkSession,
    source: str,
    features: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> list[DataFrame]:
    """Run :func:`ptf_table` and :func:`behaviour_table` concurrently and return both results."""
    loaders = ptf_table, behaviour_table
    return map_concurrently(
        spark, lambda loader: loader(spark, source, features, cutoff), loaders
    )


def read_vote_totals(
    spark: SparkSession, source: str, cutoff: str = NEW_USER_CUTOFF
) -> DataFrame:
    """Compute vote counts for new users, including outliers."""
    tables = load_tables(spark, source, [schemas.VOTES, schemas.QUESTION_SETS])
    return per_user.compute_vote_totals(*tables.values(), cutoff)


def read_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Read ``(user_id, segment)`` for users with a non-null label in ``label_col``."""
    labels_df = load_table(spark, source, schemas.SEGMENTS).filter(
        F.col(label_col).isNotNull()
    )
    return labels_df.select("user_id", F.col(label_col).alias("segment"))
