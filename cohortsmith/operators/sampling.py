"""Exact-size samples, splits and folds that are deterministic given a seed and a unique key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import (
    DEFAULT_SEED,
    random_bits,
    random_fraction,
    random_index,
)
from cohortsmith.operators.ranking import add_row_numbers
from cohortsmith.operators.relational import union_with_label
from cohortsmith.runtime import checkpoint_frame, choose_num_partitions

NUM_FOLDS = 5
TEST_FRACTION = 0.2


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer.

    Selects the rows with the lowest seeded random values. A pre-filter reduces the input to
    slightly more than ``size`` rows, so the cost of the final sort does not grow with the input.
    """
    row_count = df.count()
    if row_count <= size:
        return df
    random_value = random_fraction(seed, "sample", key)
    fraction = (size + 6 * math.sqrt(size) + 10) / row_count
    while (
        candidates_df := checkpoint_frame(df.filter(random_value < fraction))
    ).count() < size:
        fraction *= 2
    return candidates_df.orderBy(random_value, key).limit(size)


def draw_bootstrap_samples(
    df: DataFrame, key: str, sizes: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw one independent sample with replacement per ``sample_size``; ``draw`` is 1-based."""
    numbered_df = add_row_numbers(df, [key])
    population_size = max(1, df.count())
    draw_ids_by_size = {
        size: df.sparkSession.range(1, size + 1, 1, choose_num_partitions(size))
        for size in sizes
    }
    draws_df = union_with_label(draw_ids_by_size, "sample_size").select(
        "sample_size",
        F.col("id").cast("int").alias("draw"),
        random_index(population_size, seed, "bootstrap", "sample_size", "id").alias(
            "position"
        ),
    )
    return draws_df.join(numbered_df, "position").select(
        "sample_size", "draw", *df.columns
    )


def _add_random_row_numbers(
    df: DataFrame, key: str, by: Sequence[str], seed: int, salt: str
) -> DataFrame:
    randomised_df = df.withColumn("_ticket", random_bits(seed, salt, key))
    return add_row_numbers(randomised_df, ["_ticket", key], by)


def _round_robin_fold(num_folds: int) -> Column:
    return F.pmod("position", F.lit(num_folds)).cast("int")


def stratified_split(
    df: DataFrame,
    key: str,
    label_col: str,
    test_fraction: float = TEST_FRACTION,
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a random fraction of each class as ``is_test``; give the rest a stratified ``fold``."""
    is_test = F.col("position") < F.round(F.col("group_size") * test_fraction)
    return _add_random_row_numbers(df, key, [label_col], seed, "split").select(
        *df.columns,
        is_test.alias("is_test"),
        F.when(~is_test, _round_robin_fold(num_folds)).alias("fold"),
    )


def assign_random_folds(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    num_folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign rows to random folds. Within each ``by`` group, fold sizes differ by at most 1."""
    numbered_df = _add_random_row_numbers(df, key, by, seed, fold_col)
    return numbered_df.select(*df.columns, _round_robin_fold(num_folds).alias(fold_col))


def assign_ordered_folds(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    num_folds: int = NUM_FOLDS,
    fold_col: str = "fold",
) -> DataFrame:
    """Assign folds by splitting each ``by`` group into contiguous ranges of ``key``."""
    fold = F.expr(f"int(position * {num_folds} div group_size)")
    return add_row_numbers(df, [key], by).select(*df.columns, fold.alias(fold_col))
