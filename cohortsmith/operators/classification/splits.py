"""Exact Gini split search for many nodes at once, over every distinct value of every feature.

One aggregation sums the class weights per node, feature and value. Running totals are computed
within narrow value buckets and then across buckets, so no task holds all values of a feature.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.cells import log_bucket
from cohortsmith.operators.classification.base import TrainingSet
from cohortsmith.operators.points import WEIGHT
from cohortsmith.operators.ranking import running_total
from cohortsmith.operators.relational import union_with_label
from cohortsmith.runtime import checkpoint_frame

# Round gains per unit of weight to this many decimals so floating-point error cannot break ties.
GAIN_DECIMALS = 12


class Split(NamedTuple):
    """A split at ``threshold``, with its impurity decrease per unit of weight as ``gain``.

    ``left`` holds the class weights at or below the threshold, and ``right`` those above it.
    ``gain`` is negative if the feature has no valid split.
    """

    feature: int
    threshold: float
    gain: float
    left: np.ndarray
    right: np.ndarray


def union_training_sets(training_sets: Sequence[TrainingSet]) -> DataFrame:
    """Union the points of several training sets into ``(fit, values, class, weight)`` rows."""
    example_dfs = (
        training_set.points.frame.select(
            F.array(*training_set.features).alias("values"),
            training_set.class_index().alias("class"),
            F.col(WEIGHT).alias("weight"),
        )
        for training_set in training_sets
    )
    return union_with_label(dict(enumerate(example_dfs)), "fit")


def bin_thresholds(
    examples_df: DataFrame, num_fits: int, num_features: int, num_bins: int
) -> np.ndarray:
    """Return the upper bin edges per fit and feature, padded with infinity.

    Edges combine ``num_bins`` quantiles of the distinct values with as many user-weighted
    quantiles. A very frequent value therefore uses up no thresholds, and a low-cardinality feature
    keeps all of its values.
    """
    values_df = examples_df.select(
        "fit", "weight", F.posexplode("values").alias("feature", "value")
    )
    counts_df = checkpoint_frame(
        values_df.groupBy("fit", "feature", "value").agg(F.sum("weight").alias("size"))
    )
    combined_df = union_with_label(
        {"users": counts_df, "values": counts_df.withColumn("size", F.lit(1))}, "unit"
    )
    cumulative_df = running_total(
        combined_df, "size", ["value"], ["fit", "feature", "unit"]
    )
    edges_df = cumulative_df.filter(
        f"running_total * {num_bins} % group_total < size * {num_bins}"
    )
    edge_rows = (
        edges_df.groupBy("fit", "feature")
        .agg(F.sort_array(F.collect_set("value")))
        .collect()
    )
    thresholds = np.full(
        (num_fits, num_features, max(len(row[2]) for row in edge_rows)), np.inf
    )
    for fit, feature, edges in edge_rows:
        thresholds[fit, feature, : len(edges)] = edges
    return thresholds


def as_matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def weighted_gini_purity(weights: np.ndarray) -> np.ndarray:
    """Return ``total weight * (1 - Gini impurity)`` for class weights along the first axis."""
    totals = weights.sum(axis=0)
    return np.square(weights).sum(axis=0) / np.where(totals > 0, totals, 1)


def midpoint_thresholds(lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent values, or the lower value if no float lies between them."""
    midpoint = lower / 2 + upper / 2
    return np.where(midpoint < upper, midpoint, lower)


def find_best_splits(
    df: DataFrame, classes: int, min_leaf: int = 1, min_split: int = 2
) -> dict[int, list[Split]]:
    """Return the best split of each feature per ``node``, breaking ties by lowest threshold.

    Each row has a ``node``, feature ``values``, a ``class`` index, a ``weight`` and a ``users``
    count. A split requires at least ``min_split`` users in the node and ``min_leaf`` in each child.
    """
    weight_cols = [f"w{index}" for index in range(classes)]
    sum_cols = ["users", *weight_cols]
    value_stats_df = (
        df.select("*", F.posexplode("values").alias("feature", "value"))
        .groupBy("node", "feature", "value")
        .agg(
            F.sum("users").alias("users"),
            *(
                F.expr(f"sum(if(class = {i}, weight, 0D)) AS w{i}")
                for i in range(classes)
            ),
        )
        # A nullable join key would push a filter down one side of the join, causing a second scan.
        .withColumn("band", F.coalesce(log_bucket(F.col("value")), F.lit(0)))
        .repartition("node", "feature", "band")
    )
    feature_window = "PARTITION BY node, feature"
    preceding_window = f"{feature_window} ORDER BY band ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    band_stats_df = value_stats_df.groupBy("node", "feature", "band").agg(
        F.expr(f"lead(min(value)) OVER ({feature_window} ORDER BY band) AS next_band"),
        *(
            F.expr(
                f"coalesce(sum(sum({x})) OVER ({preceding_window}), 0) AS before_{x}"
            )
            for x in sum_cols
        ),
        *(
            F.expr(f"sum(sum({x})) OVER ({feature_window}) AS all_{x}")
            for x in sum_cols
        ),
    )
    band_window = f"{feature_window}, band ORDER BY value"
    candidates_df = value_stats_df.join(
        band_stats_df.hint("merge"), ["node", "feature", "band"]
    ).selectExpr(
        "*",
        f"coalesce(lead(value) OVER ({band_window}), next_band) AS next",
        *(f"before_{x} + sum({x}) OVER ({band_window}) AS left_{x}" for x in sum_cols),
    )

    def build_purity_sql(terms: list[str]) -> str:
        squares = " + ".join(f"{term} * {term}" for term in terms)
        return f"coalesce(try_divide({squares}, {' + '.join(terms)}), 0)"

    left, parent = ([f"{side}_{x}" for x in weight_cols] for side in ("left", "all"))
    right = [f"greatest(all_{x} - left_{x}, 0)" for x in weight_cols]
    impurity_decrease = f"try_divide({build_purity_sql(left)} + {build_purity_sql(right)} - {build_purity_sql(parent)}, {' + '.join(parent)})"
    min_child_size = "least(left_users, all_users - left_users)"
    is_valid = f"next IS NOT NULL AND {min_child_size} >= {min_leaf} AND all_users >= {min_split}"
    gain = f"if({is_valid}, rint({impurity_decrease} * 1e{GAIN_DECIMALS}) / 1e{GAIN_DECIMALS}, -1)"
    best_split_sql = f"max(({gain}, -value, next, array({', '.join(left)}), array({', '.join(right)})))"

    splits = defaultdict(list)
    split_rows = (
        candidates_df.groupBy("node", "feature").agg(F.expr(best_split_sql)).collect()
    )
    for node, feature, (gain, neg_lower, upper, *stats) in sorted(split_rows):
        midpoint = -neg_lower if upper is None else upper / 2 - neg_lower / 2
        threshold = midpoint if midpoint != upper else -neg_lower
        splits[node].append(Split(feature, threshold, gain, *map(np.array, stats)))
    return splits
