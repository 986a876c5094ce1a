"""Data quality metrics and validation checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import bit_mask, percent
from cohortsmith.functions.parsing import (
    date_list,
    id_count,
    product_amount,
    string_list,
)
from cohortsmith.operators.engagement import SKETCH_PRECISION
from cohortsmith.operators.ranking import running_total
from cohortsmith.operators.relational import (
    SURROGATE_KEY,
    dedupe_ignoring,
    aggregate_columns,
    union_by_name,
)

Check = Callable[[Column], Column]


def null_counts(frame: DataFrame) -> DataFrame:
    """Return the row count and null count for each column."""
    return aggregate_columns(
        frame,
        frame.columns,
        "column_name",
        row_count=lambda name: F.count("*"),
        null_count=lambda name: F.count("*") - F.count(name),
    )


def compute_control_totals(frame: DataFrame) -> DataFrame:
    """Compute per-column control totals for reconciling a load.

    These are the row count, non-null count, total string length and latest timestamp.
    """
    dtypes = dict(frame.dtypes)

    def sum_string_lengths(name: str) -> Column:
        if dtypes[name] != "string":
            return F.lit(None).cast("long")
        return F.zeroifnull(F.sum(F.length(name)))

    def get_latest_timestamp(name: str) -> Column:
        return (
            F.max(name)
            if dtypes[name] == "timestamp_ntz"
            else F.lit(None).cast("timestamp_ntz")
        )

    return aggregate_columns(
        frame,
        frame.columns,
        "column_name",
        row_count=lambda name: F.count("*"),
        filled_count=F.count,
        text_chars=sum_string_lengths,
        latest=get_latest_timestamp,
    )


def approx_cardinality(frame: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column using HyperLogLog."""

    def estimate_distinct_count(name: str) -> Column:
        # Hash first so the sketch accepts any type and does not skip empty strings.
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_PRECISION))

    return aggregate_columns(
        frame, frame.columns, "column_name", distinct_values=estimate_distinct_count
    )


def count_row_occurrences(
    frame: DataFrame, ignored_cols: Sequence[str] = (SURROGATE_KEY,)
) -> DataFrame:
    """Drop ``ignored_cols`` and return each distinct row with its count in ``copies``."""
    content_df = frame.drop(*ignored_cols)
    return content_df.groupBy(*content_df.columns).agg(F.count("*").alias("copies"))


def duplicate_counts(frame: DataFrame, key: str = SURROGATE_KEY) -> DataFrame:
    """Count exact duplicate rows, and duplicates when the surrogate key is ignored.

    Rows with the same integer key are identical, so exact duplicates are counted from the key
    alone. Keys are sequential, so packing 64 consecutive keys into a bitmap reduces shuffle size.
    """
    key_bit = bit_mask(F.col(key).bitwiseAND(63))
    key_counts_df = (
        frame.groupBy(F.shiftright(key, 6))
        .agg(F.count("*").alias("rows"), F.bit_count(F.bit_or(key_bit)).alias("keys"))
        .select("rows", "keys")
    )
    distinct_count_df = dedupe_ignoring(frame, [key]).agg(
        F.count("*").alias("contents")
    )
    row_count = F.zeroifnull(F.sum("rows"))
    return union_by_name([key_counts_df, distinct_count_df]).agg(
        row_count.alias("row_count"),
        (row_count - F.zeroifnull(F.sum("keys"))).alias("exact_repeats"),
        (row_count - F.sum("contents")).alias("repeats_ignoring_id"),
    )


def check_id_list(text: Column) -> Column:
    """Return ``bad_list`` if the text is not a valid list of IDs, otherwise null."""
    return F.when(id_count(text).isNull(), "bad_list")


def check_date_list(text: Column) -> Column:
    """Return ``bad_list`` for an invalid string list, ``bad_date`` for an invalid date, or null."""
    return (
        F.when(F.forall(date_list(text), F.isnotnull), None)
        .when(string_list(text).isNull(), "bad_list")
        .otherwise("bad_date")
    )


def check_product(text: Column) -> Column:
    """Return ``no_amount`` if no amount can be parsed from the product ID, otherwise null."""
    return F.when(product_amount(text).isNull(), "no_amount")


def find_malformed_values(
    frame: DataFrame, checks: Mapping[str, Check], key: str = SURROGATE_KEY
) -> DataFrame:
    """Return distinct ``(key, column_name, problem, raw_value)`` for null or invalid values."""
    check_results = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.isnull(name), "missing")
            .otherwise(check(F.col(name)))
            .alias("problem"),
            F.col(name).alias("raw_value"),
        )
        for name, check in checks.items()
    )
    results_df = frame.select(key, F.inline(F.array(*check_results)))
    return results_df.filter(F.col("problem").isNotNull()).distinct()


def compute_value_frequencies(frame: DataFrame, column: str) -> DataFrame:
    """Compute each value's count, relative frequency and cumulative frequency (nulls last)."""
    counts_df = frame.groupBy(column).agg(F.count("*").alias("records"))
    return running_total(counts_df, "records", [F.asc_nulls_last(column)]).select(
        column,
        "records",
        (F.col("records") / F.col("group_total")).alias("share"),
        (F.col("running_total") / F.col("group_total")).alias("running_share"),
    )


def counter_profile(frame: DataFrame, counter_cols: Sequence[str]) -> DataFrame:
    """Count each counter column's distinct values and users with non-zero or negative values."""
    profile_df = aggregate_columns(
        frame,
        counter_cols,
        "counter",
        users=lambda name: F.count("*"),
        distinct_values=F.count_distinct,
        nonzero_users=lambda name: F.count_if(F.col(name) != 0),
        negative_users=lambda name: F.count_if(F.col(name) < 0),
    )
    return profile_df.withColumn(
        "nonzero_percent", percent(F.col("nonzero_users"), F.col("users"))
    )
