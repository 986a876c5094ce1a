"""Row numbers and running totals that avoid moving a whole table or group into one partition.

Rows are range-partitioned and sorted. Each partition is processed independently and then offset by
the total of the preceding partitions, so only one summary row per partition and group is combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.operators.relational import join_null_safe, union_with_label
from cohortsmith.runtime import broadcast_if_small, checkpoint_frame


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding partition and row IDs.

    The result is checkpointed because Spark resamples the range bounds each time it runs the plan.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_exprs = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint_frame(partitioned_df.withColumns(id_exprs))


def _add_partition_offsets(
    partitioned_df: DataFrame, by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's first ``_row`` per partition, weight in preceding partitions, and total."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_range", *by)
        .agg(F.min("_row").alias("_first_row"), F.sum(weight).alias("_weight"))
        .select(
            "_range",
            *by,
            "_first_row",
            F.zeroifnull(F.sum("_weight").over(preceding_window)).alias("_before"),
            F.sum("_weight").over(group_window).alias("_total"),
        )
    )
    return join_null_safe(
        partitioned_df, broadcast_if_small(offsets_df), ["_range", *by]
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, the 0-based row number within each group, and ``group_size``.

    End ``order_by`` with a unique key to make the result deterministic and to let skewed values
    be split across partitions.
    """
    partitioned_df = _add_partition_offsets(
        _range_partition_and_sort(df, [*by, *order_by]), by, F.lit(1)
    )
    position = F.col("_before") + F.col("_row") - F.col("_first_row")
    return partitioned_df.select(
        *df.columns, position.alias("position"), F.col("_total").alias("group_size")
    )


def running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive ``running_total`` of ``weight_col`` in each group, and ``group_total``."""
    partitioned_df = _add_partition_offsets(
        _range_partition_and_sort(df, [*by, *order_by]), by, F.col(weight_col)
    )
    window = Window.partitionBy("_range", *by).orderBy("_row")
    partition_cumsum = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.select(
        *df.columns,
        (F.col("_before") + partition_cumsum).alias("running_total"),
        F.col("_total").alias("group_total"),
    )


def get_top_and_bottom_rows(
    df: DataFrame, value_col: str, key: str, n: int = 5
) -> DataFrame:
    """Return the top and bottom ``n`` rows by descending ``value_col``, then ascending ``key``.

    ``side`` is ``head`` or ``tail``, and ``place`` is the 1-based rank from that end.
    """
    sort_orders = {
        "head": [F.desc(value_col), F.asc(key)],
        "tail": [F.asc(value_col), F.desc(key)],
    }
    dfs_by_side = {
        side: df.orderBy(*order_by)
        .limit(n)
        .select(
            F.row_number().over(Window.orderBy(*order_by)).alias("place"),
            key,
            value_col,
        )
        for side, order_by in sort_orders.items()
    }
    return union_with_label(dfs_by_side, "side")


def sort_with_salt(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort globally, salting with the input partition ID so equal keys can span multiple tasks."""
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.orderBy(*order_by, "_origin").drop("_origin")
