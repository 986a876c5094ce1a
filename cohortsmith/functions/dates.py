"""Calendar period helpers. Timestamps are timezone-naive, so no timezone conversion is applied."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def to_day(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return day if grain == "day" else F.trunc(day, grain)


def explode_periods(day: Column) -> Column:
    """Explode a date into three ``(grain, period_start)`` rows, one per grain."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), period_start(day, grain).alias("period_start")
        )
        for grain in GRAINS
    ]
    return F.inline(F.array(*periods))


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(day.cast("string"), "-", 2)


def is_before(timestamp: Column, cutoff: str) -> Column:
    """Return whether a timestamp is strictly before ``cutoff``, or false if it is null."""
    return timestamp.isNotNull() & (timestamp < F.lit(cutoff).cast("timestamp_ntz"))
