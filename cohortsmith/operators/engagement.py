"""Active users and cohort retention.

Metrics are derived from the *activity calendar*: one row per user and 32-day block, with a bitmask
of active days. Building it is the only shuffle that grows with the number of events, and Spark
merges the bitmasks map-side, so each task shuffles about a dozen rows per year for even the most
active user. Distinct users are then counted without a distinct aggregation: an active day counts
toward a week, month or retention bucket only if the user's previous active day falls outside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.dates import (
    GRAINS,
    to_day,
    month_label,
    period_start,
    explode_periods,
)
from cohortsmith.functions.numeric import (
    bit_mask,
    ceiling_bucket,
    percent,
    round_half_even,
)

# Upper bounds of the retention buckets, in days since a user's first active day.
HORIZONS = (0, 3, 7, 14, 30, 90, 180)

CALENDAR_SCHEMA = "user_id bigint, block int, days bigint"
BLOCK_DAYS = 32
# Number of blocks needed to cover the last horizon, including the block of the user's first day.
RETENTION_BLOCKS = (BLOCK_DAYS - 1 + HORIZONS[-1]) // BLOCK_DAYS + 1

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14


def _lowest_set_bit(bits: Column) -> Column:
    return F.bit_count(bits.bitwiseAND(-bits) - 1)


def _highest_set_bit(bits: Column) -> Column:
    """Return the index of the highest set bit, or null if no bit is set.

    Adding 0.5 guards against rounding errors in the logarithm at exact powers of two.
    """
    return F.when(bits > 0, F.log2(bits + 0.5).cast("int"))


def _bit_to_date(bit: Column) -> Column:
    return F.date_from_unix_date(F.col("block") * BLOCK_DAYS + bit)


def add_day_bitmask(events: DataFrame) -> DataFrame:
    """Add the ``block`` index and ``days`` bitmask for each event's date."""
    epoch_day = F.unix_date(to_day(F.col("created_at")))
    block = F.floor(epoch_day / BLOCK_DAYS).cast("int")
    return events.withColumns(
        {"block": block, "days": bit_mask(F.pmod(epoch_day, F.lit(BLOCK_DAYS)))}
    )


def merge_calendar(calendar: DataFrame) -> DataFrame:
    """Merge day bitmasks by user and block. Duplicate rows do not affect the result."""
    return calendar.groupBy("user_id", "block").agg(F.bit_or("days").alias("days"))


def build_activity_calendar(events: DataFrame) -> DataFrame:
    """Build ``(user_id, block, days)`` from events with a non-null user ID and timestamp."""
    is_valid = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    return merge_calendar(add_day_bitmask(events.filter(is_valid)))


def pack_retention_window(calendar: DataFrame) -> DataFrame:
    """Return one row per user with ``first_block`` and ``RETENTION_BLOCKS`` bitmasks starting there.

    A user's first day can only move earlier, so the dropped days can never count toward retention.
    """
    first_block = F.min("block").over(Window.partitionBy("user_id"))
    offset = F.col("block") - F.col("first_block")
    blocks = (
        F.bit_or(F.when(offset == i, F.col("days")).otherwise(0))
        for i in range(RETENTION_BLOCKS)
    )
    by_user = calendar.withColumn("first_block", first_block).groupBy(
        "user_id", "first_block"
    )
    return by_user.agg(F.array(*blocks).alias("blocks"))


def unpack_retention_window(packed_df: DataFrame) -> DataFrame:
    """Expand the output of :func:`pack_retention_window` back into calendar rows."""
    blocks = packed_df.select(
        "*", F.posexplode("blocks").alias("place", "days")
    ).filter("days != 0")
    return blocks.selectExpr("user_id", "first_block + place AS block", "days")


def explode_calendar(calendar: DataFrame) -> DataFrame:
    """Explode the calendar into one row per set ``bit``, with its ``active_day``."""
    bits = calendar.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
    )
    return bits.filter(F.getbit("days", "bit") == 1).withColumn(
        "active_day", _bit_to_date(F.col("bit"))
    )


def _build_user_days(calendar: DataFrame) -> DataFrame:
    """Return each ``active_day`` with the user's ``first_day`` and ``previous_day``."""
    user_window = Window.partitionBy("user_id").orderBy("block")
    days = F.col("days")
    blocks = calendar.withColumns(
        {
            "first_day": F.first(_bit_to_date(_lowest_set_bit(days))).over(user_window),
            "previous_day": F.lag(_bit_to_date(_highest_set_bit(days))).over(
                user_window
            ),
        }
    )
    previous_in_block = _bit_to_date(
        _highest_set_bit(days.bitwiseAND(bit_mask(F.col("bit")) - 1))
    )
    return explode_calendar(blocks).withColumn(
        "previous_day", F.coalesce(previous_in_block, "previous_day")
    )


def count_active_users(calendar: DataFrame) -> DataFrame:
    """Return ``(grain, period_start, active_users)`` for each day, week and month with activity."""
    day = F.col("active_day")
    previous_day = F.col("previous_day")
    first_in_period_counts = (
        F.count_if(
            previous_day.isNull() | (previous_day < period_start(day, grain))
        ).alias(grain)
        for grain in GRAINS
    )
    daily_counts = _build_user_days(calendar).groupBy(day).agg(*first_in_period_counts)
    count_for_grain = F.coalesce(
        *(F.when(F.col("grain") == grain, F.col(grain)) for grain in GRAINS)
    )
    return (
        daily_counts.select(explode_periods(day), *GRAINS)
        .groupBy("grain", "period_start")
        .agg(F.sum(count_for_grain).alias("active_users"))
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return ``(date, sketch)`` with a bounded-size HyperLogLog sketch of each day's users."""
    return (
        events.dropna(subset=["user_id", "created_at"])
        .groupBy(to_day(F.col("created_at")).alias("date"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Approximate :func:`count_active_users` from :func:`build_daily_user_sketches` output."""
    return (
        sketches.select(explode_periods(F.col("date")), "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
    )


def user_cohorts(events: DataFrame) -> DataFrame:
    """Return ``(user_id, first_day, cohort_month)`` for each user with a timestamped event."""
    return (
        events.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(to_day(F.min("created_at")).alias("first_day"))
        .withColumn("cohort_month", month_label(F.col("first_day")))
    )


def get_retention_bucket(
    day: Column, first_day: Column, horizons: Sequence[int] = HORIZONS
) -> Column:
    """Return a day's retention bucket: always 0 for the first day, null past the last horizon."""
    return ceiling_bucket(F.datediff(day, first_day), {0, *horizons})


def get_user_active_days(
    calendar: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one row per user and active day, with the cohort, age in days and retention bucket."""
    day = F.col("active_day")
    first_day = F.col("first_day")
    return _build_user_days(calendar).select(
        "user_id",
        day,
        first_day,
        month_label(first_day).alias("cohort_month"),
        F.datediff(day, first_day).alias("age_days"),
        get_retention_bucket(day, first_day, horizons).alias("horizon"),
    )


def get_user_horizons(
    calendar: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return one ``(user_id, cohort_month, horizon)`` row per bucket in which a user was active."""
    first_day = F.col("first_day")
    horizon = get_retention_bucket(F.col("active_day"), first_day, horizons)
    previous_horizon = get_retention_bucket(F.col("previous_day"), first_day, horizons)
    return (
        _build_user_days(calendar)
        .filter(horizon > F.coalesce(previous_horizon, F.lit(-1)))
        .select(
            "user_id",
            month_label(first_day).alias("cohort_month"),
            horizon.alias("horizon"),
        )
    )


def retention_counts(user_horizons: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute user counts and retention per cohort and bucket from :func:`get_user_horizons`."""
    cohort_keys = [*by, "cohort_month"]
    cohort_size = F.max(F.when(F.col("horizon") == 0, F.col("users"))).over(
        Window.partitionBy(*cohort_keys)
    )
    return (
        user_horizons.groupBy(*cohort_keys, "horizon")
        .agg(F.count("*").alias("users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_percent", percent(F.col("users"), F.col("cohort_size")))
    )


def retention_chart(
    calendar: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return each cohort's size and the percentage of users active in each bucket (null if none).

    The buckets are not cumulative. The size column is spelled ``volumn``, as dashboards expect.
    """

    def count_users_at(horizon: int) -> Column:
        return F.sum(F.when(F.col("horizon") == horizon, 1))

    retention_rates = (
        round_half_even(count_users_at(horizon) / count_users_at(0) * 100, 2).alias(
            f"{horizon}days"
        )
        for horizon in sorted(set(horizons) - {0})
    )
    user_horizons = get_user_horizons(calendar, horizons)
    return user_horizons.groupBy("cohort_month").agg(
        count_users_at(0).alias("volumn"), *retention_rates
    )


def single_event_share(events: DataFrame) -> DataFrame:
    """Return the total user count and the number and percentage of users with exactly one event."""
    total_users = F.count("*")
    single_event_users = F.count_if(F.col("count") == 1)
    return (
        events.groupBy("user_id")
        .count()
        .agg(
            total_users.alias("total_users"),
            single_event_users.alias("single_event_users"),
            percent(single_event_users, total_users).alias("single_event_percent"),
        )
    )
