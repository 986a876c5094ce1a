"""Data quality audit jobs for the raw tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.operators import distributions, features, quality, sales
from cohortsmith.operators.activity import NEW_USER_CUTOFF
from cohortsmith.operators.relational import union_with_label
from cohortsmith.sources import schemas
from cohortsmith.sources.sinks import JobOutput
from cohortsmith.sources.tables import load_table, load_tables

# Format checks for the string columns that other jobs parse, keyed by table.
TEXT_CHECKS = {
    schemas.USERS: {
        "friend_id_list": quality.check_id_list,
        "block_user_id_list": quality.check_id_list,
    },
    schemas.ATTENDANCE: {"attendance_date_list": quality.check_date_list},
    schemas.PAYMENTS: {"productid": quality.check_product},
    schemas.QUESTION_SETS: {"question_piece_id_list": quality.check_id_list},
}


class MalformedDataError(ValueError):
    """Raised when a strict audit finds values that cannot be parsed."""


def _audit_each_table(
    spark: SparkSession, source: str, audit: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = load_tables(spark, source, schemas.RAW_TABLES)
    return union_with_label(
        {name: audit(table) for name, table in tables.items()}, "table_name"
    )


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in every column of every raw table."""
    return _audit_each_table(spark, source, quality.null_counts)


def duplicate_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count duplicate rows in each raw table, both including and excluding the primary key."""
    return _audit_each_table(spark, source, quality.duplicate_counts)


def approx_column_cardinality(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every column in a single scan of each raw table."""
    return _audit_each_table(spark, source, quality.approx_cardinality)


def numeric_profile(
    spark: SparkSession,
    source: str,
    names: Sequence[str] = schemas.RAW_TABLES,
    exclude: str | None = "id",
) -> DataFrame:
    """Profile every numeric column of the given tables, unless its name contains ``exclude``."""
    return distributions.profile_numeric_columns(
        load_tables(spark, source, names), exclude
    )


def malformed_values(
    spark: SparkSession, source: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lists and product ids; with ``strict``, fail if any exist."""
    tables = load_tables(spark, source, TEXT_CHECKS)
    malformed = {
        name: quality.find_malformed_values(tables[name], TEXT_CHECKS[name])
        for name in tables
    }
    job_output = JobOutput(spark, output)
    quarantine = job_output.write(
        "quarantine", union_with_label(malformed, "table_name")
    )
    if strict and (count := quarantine.count()):
        raise MalformedDataError(
            f"{count} malformed values; see {job_output.path('quarantine')}"
        )
    return quarantine


def sales_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate payment rows inflate the daily totals in the sales mart."""
    return sales.audit_duplicate_payments(load_table(spark, source, schemas.PAYMENTS))


def counter_profile(
    spark: SparkSession, source: str, cutoff: str = NEW_USER_CUTOFF
) -> DataFrame:
    """Profile new users' counter columns for cardinality, non-zero values and negative values."""
    profiles = features.filter_new_profiles(
        load_table(spark, source, schemas.USERS), cutoff
    )
    return quality.counter_profile(
        profiles, ["report_count", "pending_chat", "pending_votes"]
    )


def opened_times_counts(spark: SparkSession, source: str) -> DataFrame:
    """Build a frequency table of vote open counts, with shares and cumulative shares."""
    return quality.compute_value_frequencies(
        load_table(spark, source, schemas.VOTES), "opened_times"
    )
