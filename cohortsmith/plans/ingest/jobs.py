"""Jobs that ingest and clean the raw exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.parsing import id_list
from cohortsmith.operators import activity, quality
from cohortsmith.operators.activity import NEW_USER_CUTOFF, SourceRule
from cohortsmith.operators.ranking import sort_with_salt
from cohortsmith.operators.relational import union_with_label, anti_join_keys
from cohortsmith.plans.inputs import read_events
from cohortsmith.runtime import (
    map_concurrently,
    checkpoint_frame,
    checkpoint_to_parquet,
)
from cohortsmith.sources import schemas
from cohortsmith.sources.sinks import JobOutput
from cohortsmith.sources.tables import load_table, load_tables


def load_csv_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    names: Sequence[str] = schemas.RAW_TABLES,
) -> DataFrame:
    """Convert CSV exports to typed Parquet tables, and return control totals for every column.

    All headers are validated before anything is written. ``output`` can then be used as the source
    for any other job.
    """
    exports = load_tables(spark, source, names, formats=["csv"])
    job_output = JobOutput(spark, output)
    control_totals = map_concurrently(
        spark,
        lambda name: quality.compute_control_totals(
            job_output.write(name, exports[name])
        ),
        exports,
    )
    return union_with_label(dict(zip(exports, control_totals)), "table_name")


def attendance_days(spark: SparkSession, source: str) -> DataFrame:
    """Explode the check-in lists into one row per check-in, dropping invalid dates."""
    attendance_df = load_table(spark, source, schemas.ATTENDANCE)
    return activity.clean_source(attendance_df, activity.CHECK_INS).select(
        "user_id", "created_at"
    )


def question_set_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Explode question sets into one row per piece; an empty set gets a row with a null piece."""
    return load_table(spark, source, schemas.QUESTION_SETS).select(
        F.col("id").alias("set_id"),
        "user_id",
        F.explode_outer(id_list(F.col("question_piece_id_list"))).alias(
            "question_piece_id"
        ),
        "created_at",
    )


def clean_friend_requests(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate complete friend requests, key them by sender, and drop the primary key."""
    requests_df = load_table(spark, source, schemas.FRIEND_REQUESTS)
    return activity.clean_source(requests_df, activity.SENT_REQUESTS)


def dedupe_point_history(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate point transactions, ignoring their IDs, and count the occurrences of each."""
    return quality.count_row_occurrences(load_table(spark, source, schemas.POINTS))


def activity_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Sequence[SourceRule] = activity.DASHBOARD_SOURCES,
) -> DataFrame:
    """Clean each source according to its rule, and write their union as one activity log."""
    tables = load_tables(spark, source, activity.table_names(rules))
    return JobOutput(spark, output).write(
        "activity_log", activity.activity_log(tables, rules)
    )


def new_user_log(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Write the events of users with no activity before the cutoff, sorted by timestamp."""
    events_df = checkpoint_to_parquet(
        read_events(spark, source, activity.STUDY_SOURCES)
    )
    existing_users_df = checkpoint_frame(
        activity.get_users_before_cutoff(events_df, cutoff)
    )
    new_user_events_df = anti_join_keys(events_df, existing_users_df, "user_id")
    job_output = JobOutput(spark, output)
    stored_df = job_output.write(
        "new_user_log",
        sort_with_salt(new_user_events_df, F.asc_nulls_last("created_at"), "user_id"),
    )
    job_output.report(
        cutoff_effect=stored_df.agg(
            F.lit(existing_users_df.count()).cast("long").alias("removed_users"),
            F.count("*").alias("remaining_entries"),
        )
    )
    return stored_df


def new_users_per_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Apply the cutoff per timestamped table, write the results, and list the remaining users."""
    names = [name for name in schemas.RAW_TABLES if name != schemas.ATTENDANCE]
    tables = load_tables(spark, source, names)
    job_output = JobOutput(spark, output)

    def write_and_summarise_new_users(name: str) -> DataFrame:
        user_col = schemas.get_user_column(name)
        filtered_df = activity.filter_new_users(tables[name], cutoff, user_col)
        stored_df = job_output.write(f"new_users/{name}", filtered_df)
        return stored_df.groupBy(F.col(user_col).alias("user_id")).agg(
            F.count("*").alias("row_count"), F.min("created_at").alias("first_time")
        )

    summaries = map_concurrently(spark, write_and_summarise_new_users, names)
    return union_with_label(dict(zip(names, summaries)), "table_name")
