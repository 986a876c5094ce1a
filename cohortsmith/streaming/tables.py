"""Output tables maintained by the streaming and incremental jobs.

Each function opens a table under a job's ``output`` location. Other applications can ``read()`` it
at any time and see a snapshot as of the last completed batch.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cohortsmith.operators.sales import DAILY_SALES_SCHEMA
from cohortsmith.sources import storage
from cohortsmith.sources.upserts import UpsertTable

# Bucket count for new user-keyed tables. Use roughly one bucket per five million users.
BUCKETS_SETTING = "spark.cohortsmith.userBuckets"
DEFAULT_BUCKETS = 16


def _build_user_table(
    spark: SparkSession, location: str, columns_ddl: str, live: str = "true"
) -> UpsertTable:
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    schema = f"user_id bigint, {columns_ddl}"
    return UpsertTable(spark, location, schema, ("user_id",), live, buckets=num_buckets)


def daily_active_users(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of distinct user counts per day."""
    location = storage.join(output, "daily_active_users")
    return UpsertTable(spark, location, "date date, active_users bigint", ("date",))


def active_users(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of distinct user counts per day, week and month."""
    schema = "grain string, period_start date, active_users bigint"
    location = storage.join(output, "active_users")
    return UpsertTable(spark, location, schema, ("grain", "period_start"))


def daily_sales(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of hearts sold and purchases per pack, by day."""
    return UpsertTable(
        spark, storage.join(output, "daily_sales"), DAILY_SALES_SCHEMA, ("date",)
    )


def segment_sales(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of payments, hearts sold and distinct buyers, by month and PTF segment."""
    schema = (
        "month_start date, segment int, payments bigint, revenue bigint, buyers bigint"
    )
    location = storage.join(output, "segment_sales")
    return UpsertTable(spark, location, schema, ("month_start", "segment"))


def user_cohorts(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of each user's first active day and cohort."""
    columns_ddl = "first_day date, cohort_month string"
    return _build_user_table(spark, storage.join(output, "user_cohorts"), columns_ddl)


def retention_calendar(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of each user's active days within the retention window.

    Days are stored as a fixed number of calendar blocks.
    """
    columns_ddl = "first_block int, blocks array<bigint>"
    return _build_user_table(spark, storage.join(output, "first_months"), columns_ddl)


def retention_counts(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of user counts per cohort and retention bucket. Empty buckets are removed."""
    schema = "cohort_month string, horizon int, users bigint"
    location = storage.join(output, "retention_counts")
    return UpsertTable(
        spark, location, schema, ("cohort_month", "horizon"), live="users > 0"
    )


def ptf_features(spark: SparkSession, output: str) -> UpsertTable:
    """Open the table of new users' PTF features. Users active before the cutoff are removed."""
    columns_ddl = "total_using_days bigint, point_sum bigint, request_count bigint, early_days bigint"
    return _build_user_table(
        spark, storage.join(output, "ptf_features"), columns_ddl, live="early_days = 0"
    )
