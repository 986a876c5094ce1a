"""Jobs that build the dashboard marts and their underlying engagement tables.

``marts`` is the location of the CSV marts, and ``tables`` optionally sets a separate location for
the serving tables. If ``database`` is set, the serving tables are also registered in that catalog
database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortsmith.operators import engagement
from cohortsmith.operators.activity import DASHBOARD_SOURCES
from cohortsmith.operators.relational import union_with_label
from cohortsmith.plans.dashboards.refresh import (
    ACTIVE_USER_MARTS,
    DAILY_SALES,
    DAU,
    MART_JOBS,
    RETENTION,
    MartRefresh,
)
from cohortsmith.plans.inputs import read_events, read_labels
from cohortsmith.sources.sinks import JobOutput


def _calendar(spark: SparkSession, source: str) -> DataFrame:
    return engagement.build_activity_calendar(
        read_events(spark, source, DASHBOARD_SOURCES)
    )


def active_user_marts(
    spark: SparkSession,
    source: str,
    marts: str | None = None,
    tables: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh daily, weekly and monthly active users, and return the published rows."""
    refresh = MartRefresh(
        spark, source, marts, tables, ["active_users"], database
    ).run()
    published_by_grain = {
        grain: refresh.published(mart).toDF("period_start", "active_users")
        for grain, mart in ACTIVE_USER_MARTS.items()
    }
    return union_with_label(published_by_grain, "grain")


def daily_sales_mart(
    spark: SparkSession,
    source: str,
    marts: str | None = None,
    tables: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh hearts sold and purchases per pack by day, and return the published rows."""
    refresh = MartRefresh(spark, source, marts, tables, ["daily_sales"], database).run()
    return refresh.published(DAILY_SALES)


def retention_chart(
    spark: SparkSession,
    source: str,
    marts: str | None = None,
    tables: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the monthly cohort retention chart, and return the published rows."""
    refresh = MartRefresh(spark, source, marts, tables, ["retention"], database).run()
    return refresh.published(RETENTION)


def dashboard_refresh(
    spark: SparkSession,
    source: str,
    marts: str | None = None,
    tables: str | None = None,
    database: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Refresh all dashboards, or just the job named in ``only``, and return a status summary."""
    jobs = [only] if only else MART_JOBS
    return MartRefresh(spark, source, marts, tables, jobs, database).run().status()


def dashboard_restart_drill(
    spark: SparkSession,
    source: str,
    marts: str | None = None,
    tables: str | None = None,
) -> DataFrame:
    """Test recovery: stop a refresh after publishing one table, resume, and return its status."""
    interrupted_refresh = MartRefresh(spark, source, marts, tables)
    interrupted_refresh.build()
    interrupted_refresh.publish(only=[DAU])
    return dashboard_refresh(
        spark, source, interrupted_refresh.marts, interrupted_refresh.tables
    )


def user_active_days(spark: SparkSession, source: str) -> DataFrame:
    """List each user's active days, with the user's cohort and each day's age and bucket."""
    return engagement.get_user_active_days(_calendar(spark, source))


def user_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's first active day and the corresponding monthly cohort."""
    return engagement.user_cohorts(read_events(spark, source, DASHBOARD_SOURCES))


def retention_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count retained users for the retention chart, one row per cohort and bucket."""
    return engagement.retention_counts(
        engagement.get_user_horizons(_calendar(spark, source))
    )


def segment_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compare retention between behaviour segments; unlabelled users form a null segment."""
    labels_df = read_labels(spark, source, "behaviour_segment")
    horizons_df = engagement.get_user_horizons(_calendar(spark, source)).join(
        labels_df, "user_id", "left"
    )
    return engagement.retention_counts(horizons_df, by=["segment"])


def approx_active_users(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write one cardinality sketch per day and use them to estimate active users at each grain."""
    sketches_df = engagement.build_daily_user_sketches(
        read_events(spark, source, DASHBOARD_SOURCES)
    )
    stored_df = JobOutput(spark, output).write("daily_user_sketches", sketches_df)
    return engagement.estimate_active_users(stored_df)
