"""Build a unified user activity log from the app's source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.dates import is_before
from cohortsmith.functions.parsing import date_list
from cohortsmith.operators.relational import (
    dedupe_ignoring,
    union_with_label,
    anti_join_keys,
)
from cohortsmith.sources import schemas

# Users with no activity before this date count as new.
NEW_USER_CUTOFF = "2023-05-01"


@dataclass(frozen=True)
class SourceRule:
    """Configuration for converting a source table's rows into activity events.

    Attributes:
        table: The source table name.
        user: The column that identifies the acting user.
        required: Rows with a null in any of these columns are dropped.
        complete: Whether to drop rows with a null in any column.
        dedupe: Whether to deduplicate rows on all columns except ``id``.
        dates: A column with a list of dates, exploded into one event per date at midnight.
        keep_dateless: Whether a list with no dates still yields one row, with a null timestamp.
    """

    table: str
    user: str = "user_id"
    required: tuple[str, ...] = ()
    complete: bool = False
    dedupe: bool = False
    dates: str | None = None
    keep_dateless: bool = False


SIGN_UPS = SourceRule(schemas.USERS, user="id", required=("gender",))
CHECK_INS = SourceRule(
    schemas.ATTENDANCE, required=("user_id",), dates="attendance_date_list"
)
SENT_REQUESTS = SourceRule(
    schemas.FRIEND_REQUESTS, user="send_user_id", complete=True, dedupe=True
)

# Activity sources used by the dashboards.
DASHBOARD_SOURCES = (
    SIGN_UPS,
    CHECK_INS,
    SourceRule(schemas.BLOCKS),
    SENT_REQUESTS,
    SourceRule(schemas.PAYMENTS, dedupe=True),
    SourceRule(schemas.POINTS, dedupe=True),
    SourceRule(schemas.TIMELINE_REPORTS, dedupe=True),
    SourceRule(schemas.VOTES, dedupe=True),
    SourceRule(schemas.QUESTION_REPORTS, dedupe=True),
)

# The segmentation study keeps duplicate and incomplete rows, and excludes question reports.
STUDY_SOURCES = (
    SIGN_UPS,
    replace(CHECK_INS, required=("user_id", CHECK_INS.dates), keep_dateless=True),
    SourceRule(schemas.BLOCKS),
    SourceRule(schemas.FRIEND_REQUESTS, user="send_user_id"),
    SourceRule(schemas.PAYMENTS),
    SourceRule(schemas.POINTS),
    SourceRule(schemas.TIMELINE_REPORTS),
    SourceRule(schemas.VOTES),
)


def table_names(rules: Iterable[SourceRule]) -> list[str]:
    """Return the source table name of each rule."""
    return [rule.table for rule in rules]


def clean_source(df: DataFrame, rule: SourceRule) -> DataFrame:
    """Apply ``rule`` to a table, returning ``user_id``, ``created_at`` and the other columns."""
    cleaned_df = df.dropna(subset=list(rule.required)) if rule.required else df
    if rule.complete:
        cleaned_df = cleaned_df.dropna()
    cleaned_df = cleaned_df.withColumnRenamed(rule.user, "user_id")
    if rule.dates:
        explode = F.explode_outer if rule.keep_dateless else F.explode
        event_date = explode(F.array_compact(date_list(F.col(rule.dates))))
        cleaned_df = cleaned_df.withColumn("created_at", event_date).drop(rule.dates)
        cleaned_df = cleaned_df.withColumn(
            "created_at", F.col("created_at").cast("timestamp_ntz")
        )
    return dedupe_ignoring(cleaned_df) if rule.dedupe else cleaned_df


def activity_log(
    tables: Mapping[str, DataFrame], rules: Iterable[SourceRule]
) -> DataFrame:
    """Union the cleaned sources into ``(source, user_id, created_at)`` rows."""
    cleaned_tables = {
        rule.table: clean_source(tables[rule.table], rule).select(
            "user_id", "created_at"
        )
        for rule in rules
    }
    return union_with_label(cleaned_tables, "source")


def get_user_events(
    tables: Mapping[str, DataFrame], rules: Iterable[SourceRule]
) -> DataFrame:
    """Return ``(user_id, created_at)`` events with a non-null user, without deduplicating.

    Use this for distinct counts of users or days, which duplicates do not affect.
    It needs no shuffle, reads few columns, and also supports streaming DataFrames.
    """
    activity_df = activity_log(tables, [replace(rule, dedupe=False) for rule in rules])
    return activity_df.filter(F.col("user_id").isNotNull()).drop("source")


def get_users_before_cutoff(
    df: DataFrame, cutoff: str, user_col: str = "user_id"
) -> DataFrame:
    """Return the distinct users with a row created before ``cutoff``."""
    return (
        df.filter(is_before(F.col("created_at"), cutoff))
        .select(user_col)
        .dropna()
        .distinct()
    )


def filter_new_users(
    df: DataFrame, cutoff: str, user_col: str = "user_id"
) -> DataFrame:
    """Return all rows for users with no activity before ``cutoff``."""
    return anti_join_keys(df, get_users_before_cutoff(df, cutoff, user_col), user_col)
