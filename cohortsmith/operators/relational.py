"""Relational helpers for joins, unions, deduplication and reshaping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortsmith.functions.numeric import finite
from cohortsmith.runtime import checkpoint_frame, choose_num_partitions

SURROGATE_KEY = "id"
MAX_BROADCAST_KEYS = 2_000_000
HOT_KEY_FRACTION = 0.001
EXPANSION_CHUNK_SIZE = 10_000


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def select_numeric_columns(df: DataFrame, exclude: str | None = None) -> DataFrame:
    """Select numeric columns as doubles, skipping names that contain the substring ``exclude``."""
    numeric_cols = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    selected_cols = (
        name for name in numeric_cols if not exclude or exclude not in name
    )
    return df.select(
        *(
            F.col(f"`{name.replace('`', '``')}`").cast("double")
            for name in selected_cols
        )
    )


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double, replacing NaN and infinite values with null."""
    return df.withColumns({name: finite(F.col(name)) for name in columns})


def dedupe_ignoring(
    df: DataFrame, ignored_cols: Sequence[str] = (SURROGATE_KEY,)
) -> DataFrame:
    """Drop ``ignored_cols`` and deduplicate the rows, treating nulls as equal."""
    return df.drop(*ignored_cols).distinct()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_by_name`, adding each DataFrame's key as a leading ``label_col``."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(feature, value)`` rows, keeping only finite values."""
    numeric_df = df.select(*id_cols, *(F.col(name).cast("double") for name in columns))
    unpivoted_df = numeric_df.unpivot(list(id_cols), list(columns), "feature", "value")
    return unpivoted_df.filter(finite(F.col("value")).isNotNull())


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    **aggregations: Callable[[str], Column],
) -> DataFrame:
    """Apply ``aggregations`` to each column, returning one row per column named in ``label_col``.

    All aggregates are computed in one scan. Empty input still produces one row per column.
    """
    agg_structs = (
        F.struct(
            F.lit(name).alias(label_col),
            *(agg_fn(name).alias(alias) for alias, agg_fn in aggregations.items()),
        )
        for name in columns
    )
    return df.agg(F.array(*agg_structs).alias("rows")).select(F.inline("rows"))


def merge_counters(dfs: Iterable[DataFrame], join_key: str) -> DataFrame:
    """Full outer join integer counter tables on a unique key, filling missing values with 0.

    Implemented as a union and one aggregation. Spark preserves partitioning shared by all union
    inputs, so tables that were just aggregated by the key are not shuffled again.
    """
    combined_df = union_by_name(df.repartition(join_key) for df in dfs)
    counter_cols = (name for name in combined_df.columns if name != join_key)
    return combined_df.groupBy(join_key).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counter_cols)
    )


def join_null_safe(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left equi-join, treating null keys as equal."""
    key_aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def anti_join_keys(
    df: DataFrame,
    excluded_df: DataFrame,
    join_key: str,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return rows whose ``join_key`` is non-null and not in ``excluded_df``, handling key skew.

    Small exclusion sets are broadcast. Otherwise the hot keys of ``df`` (at most
    ``1 / HOT_KEY_FRACTION``) are handled with a filter, and only the remaining rows are shuffled.
    """
    non_null_df = df.filter(F.col(join_key).isNotNull())
    excluded_df = checkpoint_frame(excluded_df.select(join_key))
    if excluded_df.count() <= max_broadcast_keys:
        return non_null_df.join(F.broadcast(excluded_df), join_key, "left_anti").select(
            *df.columns
        )
    hot_keys = non_null_df.freqItems([join_key], HOT_KEY_FRACTION).first()[0]
    excluded_hot_keys = (
        excluded_df.filter(F.col(join_key).isin(hot_keys))
        .agg(F.collect_set(join_key))
        .first()[0]
    )
    hot_rows_df = non_null_df.filter(
        F.col(join_key).isin(list(set(hot_keys) - set(excluded_hot_keys)))
    )
    return hot_rows_df.unionByName(
        non_null_df.filter(~F.col(join_key).isin(hot_keys)).join(
            excluded_df, join_key, "left_anti"
        )
    )


def expand_counts(
    df: DataFrame, count_col: str, index_col: str, expected_rows: int
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    Large counts are split into chunks and repartitioned before being exploded. Output partitioning
    and order depend only on the input rows and ``expected_rows``. Spark estimates the output to be
    as small as the input, so use a ``merge`` hint when joining it to avoid a broadcast.
    """
    last_index = F.col(count_col) - 1
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), last_index, F.lit(EXPANSION_CHUNK_SIZE)
    )
    chunks_df = df.filter(last_index >= 0).withColumn("_start", F.explode(chunk_starts))
    partitioned_df = chunks_df.repartition(
        choose_num_partitions(expected_rows), *chunks_df.columns
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + (EXPANSION_CHUNK_SIZE - 1), last_index)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*chunks_df.columns)
    return sorted_df.withColumn(index_col, F.explode(indices)).drop("_start")
