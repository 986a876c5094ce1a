"""Class balancing by interpolating between nearest neighbours (SMOTE; Chawla et al. 2002).

Rows are numbered in order of class and features, so each class, and each set of rows with identical
features (a point), is a contiguous range of positions. Samples and neighbours are computed as
positions and joined on position, so heavily duplicated points and tiny classes cause no key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED, random_fraction, random_index
from cohortsmith.operators.classification.neighbours import nearest_neighbours
from cohortsmith.operators.ranking import add_row_numbers
from cohortsmith.operators.relational import (
    expand_counts,
    join_null_safe,
    alias_columns,
    union_by_name,
)
from cohortsmith.runtime import broadcast_if_small, checkpoint_frame

NEIGHBOURS = 5


def _position_ranges(
    numbered_df: DataFrame, group_cols: Sequence[str], prefix: str
) -> DataFrame:
    return numbered_df.groupBy(*group_cols).agg(
        F.min("position").alias(f"{prefix}_start"), F.count("*").alias(f"{prefix}_size")
    )


def _sample_draw_counts(
    classes_df: DataFrame, k: int, seed: int, num_rows: int
) -> DataFrame:
    """Sample source rows and neighbours, and count the draws per ``position`` and ``choice``."""
    start = F.col("class_start")
    size = F.col("class_size")
    num_choices = F.greatest(F.least(size - 1, F.lit(k)), F.lit(1))
    position = start + random_index(size, seed, "source", start, "draw")
    choice = random_index(num_choices, seed, "neighbour", start, "draw")
    draws_df = expand_counts(
        classes_df.select(start, size, "missing"), "missing", "draw", num_rows
    )
    return draws_df.groupBy(position.alias("position"), choice.alias("choice")).count()


def _with_nearby_rows(
    points_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return each point's range and the ``nearby`` row positions at other points, nearest first."""
    start = F.col("point_start")
    size = F.col("point_size")
    first_k_positions = F.sequence(start, start + F.least(size, F.lit(k)) - 1)
    sorted_neighbours = F.array_sort(
        F.collect_list(F.struct("place", first_k_positions.alias("rows")))
    )
    nearby_df = (
        nearest_neighbours(points_df, "point_start", features, "class_start", k)
        .join(points_df, F.col("neighbour") == start)
        .groupBy("point")
        .agg(F.slice(F.flatten(sorted_neighbours["rows"]), 1, k).alias("nearby"))
        .withColumnRenamed("point", "point_start")
    )
    return points_df.select(start, size).join(nearby_df, "point_start", "left")


def _chosen_neighbour() -> Column:
    """Map ``choice`` to a position: rows at the same point (cyclically) first, then nearby rows."""
    size = F.col("point_size")
    choice = F.col("choice")
    duplicate_position = F.col("point_start") + F.pmod(
        F.col("offset") + 1 + choice, size
    )
    nearby_position = F.get("nearby", (choice - (size - 1)).cast("int"))
    return F.when(choice < size - 1, duplicate_position).otherwise(
        F.coalesce(nearby_position, "position")
    )


def _pairs(
    draws_df: DataFrame, members_df: DataFrame, numbered_df: DataFrame
) -> DataFrame:
    """Join each sampled row to its chosen ``neighbour`` row.

    Spark estimates the size of exploded rows from their input and would broadcast them regardless
    of their actual size, so the hints force sort-merge joins.
    """
    neighbours_df = numbered_df.select(
        F.col("position").alias("neighbour_position"), F.struct("*").alias("neighbour")
    )
    return (
        draws_df.join(members_df.hint("merge"), "position")
        .select(
            "position",
            "choice",
            "count",
            _chosen_neighbour().alias("neighbour_position"),
        )
        .join(numbered_df.hint("merge"), "position")
        .join(neighbours_df.hint("merge"), "neighbour_position")
    )


def oversample(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    by: Sequence[str] = (),
    k: int = NEIGHBOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``synthetic`` rows until each class is as large as the majority class in its ``by`` group.

    Each synthetic row is interpolated, by a uniform random fraction ``gap``, between a random row
    of its class (``key``) and one of that row's ``k`` nearest neighbours in the class
    (``neighbour_id``). A single-row class uses that row as its own neighbour. Rows with a missing
    label or feature are dropped.
    """
    class_cols = [*by, label]
    valid_df = df.select(*class_cols, key, *features).dropna(subset=[label, *features])
    numbered_df = add_row_numbers(valid_df, [*class_cols, *features, key]).drop(
        "group_size"
    )
    num_rows = numbered_df.count()

    majority_size = F.max("class_size").over(Window.partitionBy(*by))
    classes_df = _position_ranges(numbered_df, class_cols, "class")
    classes_df = checkpoint_frame(
        classes_df.withColumn("missing", majority_size - F.col("class_size"))
    )
    points_df = _position_ranges(numbered_df, [*class_cols, *features], "point")
    points_df = checkpoint_frame(
        join_null_safe(points_df, broadcast_if_small(classes_df), class_cols)
    )

    members_df = expand_counts(
        _with_nearby_rows(points_df, features, k), "point_size", "offset", num_rows
    )
    members_df = members_df.withColumn(
        "position", F.col("point_start") + F.col("offset")
    )
    pairs_df = _pairs(
        _sample_draw_counts(classes_df, k, seed, num_rows), members_df, numbered_df
    )
    gap = random_fraction(seed, "gap", "position", "choice", "copy")
    neighbour = F.col("neighbour")
    interpolated = {
        name: F.col(name) + gap * (neighbour[name] - F.col(name)) for name in features
    }
    synthetic_df = expand_counts(pairs_df, "count", "copy", num_rows).select(
        *class_cols,
        F.lit(True).alias("synthetic"),
        key,
        *alias_columns({"neighbour_id": neighbour[key], "gap": gap, **interpolated}),
    )
    return union_by_name([synthetic_df, valid_df.withColumn("synthetic", F.lit(False))])
