"""Streaming jobs that incrementally update marts and features from incoming Parquet files.

Each job stores its tables and checkpoint under ``output``, so rerunning it with the same location
resumes from the checkpoint. It processes all available data and returns the table's rows, or runs
continuously if ``interval`` is set. Rows may arrive out of order and arbitrarily late: there is no
watermark, and the result always matches the batch job over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.functions.dates import to_day, is_before, period_start
from cohortsmith.functions.parsing import product_amount
from cohortsmith.operators import activity, engagement, features, sales
from cohortsmith.operators.activity import (
    DASHBOARD_SOURCES,
    NEW_USER_CUTOFF,
    STUDY_SOURCES,
)
from cohortsmith.operators.relational import (
    SURROGATE_KEY,
    alias_columns,
    union_with_label,
)
from cohortsmith.plans.inputs import read_labels
from cohortsmith.runtime import (
    checkpoint_frame,
    new_scratch_dir,
    create_small_dataframe,
)
from cohortsmith.sources import schemas, storage
from cohortsmith.sources.tables import stream_table, stream_tables
from cohortsmith.streaming import tables
from cohortsmith.streaming.runner import deduplicate_stream, run_stream


def _read_active_days(spark: SparkSession, source: str) -> DataFrame:
    streams = stream_tables(spark, source, activity.table_names(DASHBOARD_SOURCES))
    events = activity.get_user_events(streams, DASHBOARD_SOURCES)
    return events.select("user_id", to_day(F.col("created_at")).alias("date")).dropna()


def stream_active_users(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain exact daily active user counts."""
    table = tables.daily_active_users(spark, output or new_scratch_dir(spark, "stream"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            batch_df.groupBy("date").agg(F.count("*").alias("active_users")), batch_id
        )

    run_stream(
        deduplicate_stream(_read_active_days(spark, source)),
        table.location,
        write_batch,
        interval,
    )
    return table.read()


def stream_daily_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert updated daily totals into the daily sales mart."""
    table = tables.daily_sales(spark, output or new_scratch_dir(spark, "stream"))
    daily_totals = sales.daily_sales(stream_table(spark, source, schemas.PAYMENTS))
    run_stream(daily_totals, table.location, table.upsert, interval)
    return table.read()


def stream_segment_sales(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain deduplicated monthly sales and buyer counts per stored PTF segment."""
    table = tables.segment_sales(spark, output or new_scratch_dir(spark, "stream"))
    labels = read_labels(spark, source, "ptf_segment")
    payments = (
        sales.filter_pack_payments(stream_table(spark, source, schemas.PAYMENTS))
        .drop(SURROGATE_KEY)
        .withColumn("month_start", period_start(to_day(F.col("created_at")), "month"))
    )
    facts = {"payment": payments, "buyer": payments.select("user_id", "month_start")}
    measures = {
        "payments": F.count_if(F.col("fact") == "payment"),
        "revenue": F.zeroifnull(F.sum(product_amount(F.col("productid")))),
        "buyers": F.count_if(F.col("fact") == "buyer"),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per buyer so that high-volume buyers do not skew the join.
        increments = (
            batch_df.groupBy("user_id", "month_start")
            .agg(*alias_columns(measures))
            .join(labels, "user_id", "left")
            .groupBy(*table.keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        table.add(increments, batch_id)

    run_stream(
        deduplicate_stream(union_with_label(facts, "fact")),
        table.location,
        write_batch,
        interval,
    )
    return table.read()


def stream_retention_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain retention counts, moving users to an earlier cohort if late data requires it.

    Per-user state is a fixed-size bitmap of activity in the user's first months. For each user in
    a batch, the previous retention buckets are decremented and the current ones are incremented.
    """
    output = output or new_scratch_dir(spark, "stream")
    counts_table = tables.retention_counts(spark, output)
    calendar_table = tables.retention_calendar(spark, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_calendar = checkpoint_frame(
            engagement.build_activity_calendar(
                batch_df.withColumnRenamed("date", "created_at")
            )
        )
        previous_calendar = engagement.unpack_retention_window(
            checkpoint_frame(calendar_table.lookup(batch_calendar, before=batch_id))
        )
        updated_state = checkpoint_frame(
            engagement.pack_retention_window(
                batch_calendar.unionByName(previous_calendar)
            )
        )
        calendar_table.upsert(updated_state, batch_id)
        calendars = {
            1: engagement.unpack_retention_window(updated_state),
            -1: previous_calendar,
        }
        horizons = {
            delta: engagement.get_user_horizons(calendar)
            for delta, calendar in calendars.items()
        }
        grouped_deltas = union_with_label(horizons, "users").groupBy(*counts_table.keys)
        counts_table.add(
            grouped_deltas.agg(F.sum("users").alias("users")).filter("users != 0"),
            batch_id,
        )

    run_stream(
        _read_active_days(spark, source), counts_table.location, write_batch, interval
    )
    return counts_table.read()


def stream_dedupe_votes(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append deduplicated votes to a clean table, regardless of how late duplicates arrive."""
    location = storage.join(output or new_scratch_dir(spark, "stream"), "clean_votes")
    data_path = storage.join(location, "rows")
    votes = stream_table(spark, source, schemas.VOTES).drop(SURROGATE_KEY)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.replacing(
            spark, storage.join(data_path, f"batch={batch_id}")
        ) as staging_path:
            batch_df.write.parquet(staging_path)

    run_stream(deduplicate_stream(votes), location, write_batch, interval)
    if not storage.exists(spark, data_path):
        return create_small_dataframe(spark, [], votes.schema.toDDL())
    return spark.read.schema(votes.schema).parquet(data_path).drop("batch")


def stream_ptf_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    cutoff: str = NEW_USER_CUTOFF,
) -> DataFrame:
    """Maintain PTF features for new users, removing users with activity before ``cutoff``."""
    table = tables.ptf_features(spark, output or new_scratch_dir(spark, "stream"))
    streams = stream_tables(spark, source, activity.table_names(STUDY_SOURCES))
    event_time = F.col("created_at")
    fact_type = F.col("fact")
    # The cutoff can fall mid-day, so is_early must be part of the deduplication key.
    active_days = activity.get_user_events(streams, STUDY_SOURCES).select(
        "user_id",
        to_day(event_time).alias("date"),
        is_before(event_time, cutoff).alias("is_early"),
    )
    purchases = features.select_purchases(streams[schemas.PAYMENTS])
    sent_requests = features.select_sent_requests(streams[schemas.FRIEND_REQUESTS])
    facts = {
        "day": active_days,
        "purchase": purchases.select("user_id", F.struct("*").alias("purchase")),
        "request": sent_requests.select("user_id", F.struct("*").alias("request")),
    }
    user_facts = union_with_label(facts, "fact").filter(F.col("user_id").isNotNull())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.groupBy("user_id").agg(
            F.count("date").alias("total_using_days"),
            F.zeroifnull(F.sum("purchase.amount")).alias("point_sum"),
            F.count_if(fact_type == "request").alias("request_count"),
            F.count_if("is_early").alias("early_days"),
        )
        table.add(increments, batch_id)

    run_stream(deduplicate_stream(user_facts), table.location, write_batch, interval)
    return table.read().drop("early_days")
