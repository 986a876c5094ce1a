"""Refresh marts incrementally, one batch of raw rows at a time.

``source`` is the path to a single batch, with the same layout as the full tables; tables with no
new rows may be omitted. A batch may contain rows for any date. Earlier batches are never reread,
and replaying a batch or retrying it after a failure is idempotent. Apply batches sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.dates import explode_periods
from cohortsmith.operators import engagement
from cohortsmith.operators.activity import DASHBOARD_SOURCES
from cohortsmith.plans.inputs import read_events
from cohortsmith.runtime import checkpoint_frame
from cohortsmith.sources import storage
from cohortsmith.sources.schemas import SchemaError
from cohortsmith.sources.tables import has_table
from cohortsmith.streaming import tables


def _read_stored_calendar(
    spark: SparkSession, location: str, blocks: set[int]
) -> DataFrame:
    df = spark.read.schema(engagement.CALENDAR_SCHEMA).parquet(location)
    return engagement.merge_calendar(df.filter(F.col("block").isin(blocks)))


def merge_active_users(events: DataFrame, output: str) -> DataFrame:
    """Merge events into the stored activity calendar and recompute only the affected periods."""
    spark = events.sparkSession
    counts_table = tables.active_users(spark, output)
    calendar_path = storage.join(output, "activity_calendar")
    incoming = checkpoint_frame(engagement.build_activity_calendar(events))
    blocks = set(incoming.agg(F.collect_set("block")).first()[0])
    if not blocks:
        return counts_table.read()

    new_activity = incoming
    if storage.exists(spark, calendar_path):
        existing = _read_stored_calendar(
            spark, calendar_path, blocks
        ).withColumnRenamed("days", "stored")
        new_activity = incoming.join(existing, ["user_id", "block"], "left")
        new_activity = new_activity.filter("days & ~coalesce(stored, 0) != 0").drop(
            "stored"
        )
    new_activity.hint("rebalance", "block").write.parquet(
        calendar_path, mode="append", partitionBy="block"
    )

    # Derive periods from the whole batch so a rerun recovers from a failure between the two writes.
    days = engagement.explode_calendar(
        incoming.groupBy("block").agg(F.bit_or("days").alias("days"))
    )
    affected_periods = days.select(explode_periods(F.col("active_day")))
    # No period is longer than a block, so affected periods extend at most into adjacent blocks.
    blocks_to_read = {block + offset for block in blocks for offset in (-1, 0, 1)}
    counts = engagement.count_active_users(
        _read_stored_calendar(spark, calendar_path, blocks_to_read)
    )
    counts_table.upsert(
        counts.join(affected_periods, list(counts_table.keys), "left_semi"),
        counts_table.next_version(),
    )
    return counts_table.read()


def merge_user_cohorts(events: DataFrame, output: str) -> DataFrame:
    """Upsert cohorts for new users and for users with events before their stored first day."""
    cohorts = tables.user_cohorts(events.sparkSession, output)
    version = cohorts.next_version()
    incoming = checkpoint_frame(engagement.user_cohorts(events))
    existing = cohorts.lookup(incoming, version).selectExpr(
        "user_id", "first_day AS stored"
    )
    is_new_or_earlier = F.col("stored").isNull() | (
        F.col("first_day") < F.col("stored")
    )
    joined = incoming.join(existing.hint("merge"), "user_id", "left")
    cohorts.upsert(joined.filter(is_new_or_earlier), version)
    return cohorts.read()


def _read_available_events(spark: SparkSession, source: str) -> DataFrame:
    event_sources = [
        spec for spec in DASHBOARD_SOURCES if has_table(spark, source, spec.table)
    ]
    if not event_sources:
        raise SchemaError(f"The delivery in {source} has none of the activity tables")
    return read_events(spark, source, event_sources)


def incremental_active_users(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Apply one batch to the daily, weekly and monthly active users stored under ``output``."""
    return merge_active_users(_read_available_events(spark, source), output)


def incremental_user_cohorts(
    spark: SparkSession, source: str, output: str
) -> DataFrame:
    """Apply one batch to the first active days and cohorts stored under ``output``."""
    return merge_user_cohorts(_read_available_events(spark, source), output)
