"""Silhouette scores using Euclidean distance. MLlib's evaluator squares it, which inflates scores.

The computation is inherently quadratic in the number of distinct points, so apply it to a sample or
to low-cardinality scores. Point pairs are never materialised as rows. Points are hash-partitioned
into blocks of bounded size, and each task processes a pair of blocks and returns only each point's
sum of distances per cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import ratio_or_zero
from cohortsmith.operators.points import (
    WEIGHT,
    aggregate_duplicate_points,
    squared_distances,
)
from cohortsmith.runtime import checkpoint_frame

BLOCK_POINTS = 4096
_CACHE_BATCH_ROWS = 16
_SUMS_SCHEMA = (
    "_point bigint, _own boolean, _cluster bigint, _distance double, _others bigint"
)


def _sum_cluster_distances(
    tile: pd.DataFrame, columns: list[str], label_col: str
) -> pd.DataFrame:
    """For each point in a pair of blocks, sum distances to the other block's points by cluster."""
    clusters, cluster_index = np.unique(tile[label_col], return_inverse=True)
    cluster_weights = (
        np.eye(len(clusters))[cluster_index] * tile[WEIGHT].to_numpy()[:, None]
    )
    coordinates = tile[columns].to_numpy(float)
    left, right = (
        np.flatnonzero(tile._block == tile[side]) for side in ("_left", "_right")
    )
    right_points = np.asfortranarray(coordinates[right])
    right_weights = cluster_weights[right]
    distance_sums = np.zeros_like(cluster_weights)
    counts = np.zeros_like(cluster_weights)
    right_sums = np.zeros((len(clusters), len(right)))
    for start in range(0, len(left), _CACHE_BATCH_ROWS):
        rows = left[start : start + _CACHE_BATCH_ROWS]
        distances = np.sqrt(squared_distances(coordinates[rows], right_points))
        distance_sums[rows] = distances @ right_weights
        right_sums += cluster_weights[rows].T @ distances
    distance_sums[right] = right_sums.T
    counts[left], counts[right] = right_weights.sum(axis=0), cluster_weights[left].sum(
        axis=0
    )
    point, cluster = np.nonzero(counts)
    return pd.DataFrame(
        {
            "_point": tile._point.to_numpy()[point],
            "_own": cluster_index[point] == cluster,
            "_cluster": clusters[cluster].astype("int64"),
            "_distance": distance_sums[point, cluster],
            "_others": counts[point, cluster].astype("int64"),
        }
    )


def compute_point_silhouettes(
    frame: DataFrame,
    columns: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return each distinct labelled point with its ``weight`` and ``silhouette``, per ``by`` group.

    The silhouette is ``(b - a) / max(a, b)``, where ``a`` is the mean intra-cluster distance and
    ``b`` is the mean distance to the nearest other cluster. It is 0 for a singleton cluster, and
    null if there is no other cluster. Labels must be integers.
    """
    columns = list(columns)
    labelled_df = frame.dropna(subset=[label_col, *columns])
    points = aggregate_duplicate_points(
        labelled_df, [*by, label_col, *columns], weight_col
    )
    points = checkpoint_frame(
        points.withColumn("_point", F.monotonically_increasing_id())
    )
    num_groups, max_group_size = (
        points.groupBy(*by).count().agg(F.count("*"), F.max("count")).first()
    )
    num_blocks = math.ceil((max_group_size or 1) / block_points)
    tile_keys = [*by, "_left", "_right"]
    num_tiles = num_groups * num_blocks * (num_blocks + 1) // 2
    distance_sums = (
        points.withColumn(
            "_block", F.pmod(F.xxhash64(label_col, *columns), F.lit(num_blocks))
        )
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumn("_left", F.least("_block", "_partner"))
        .withColumn("_right", F.greatest("_block", "_partner"))
        .repartition(max(1, num_tiles), *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(
            lambda tile: _sum_cluster_distances(tile, columns, label_col), _SUMS_SCHEMA
        )
    )
    is_own_cluster, mean, a, b = map(F.col, ("_own", "_mean", "_a", "_b"))
    silhouette = F.when(b.isNotNull(), ratio_or_zero(b - a, F.greatest(a, b)))
    scores = (
        distance_sums.groupBy("_point", "_cluster", is_own_cluster)
        .agg(
            F.try_divide(
                F.sum("_distance"), F.sum("_others") - is_own_cluster.cast("int")
            ).alias("_mean")
        )
        .groupBy("_point")
        .agg(
            F.max(F.when(is_own_cluster, mean)).alias("_a"),
            F.min(F.when(~is_own_cluster, mean)).alias("_b"),
        )
        .select("_point", silhouette.alias("silhouette"))
    )
    return points.join(scores, "_point").drop("_point")


def mean_silhouette(
    frame: DataFrame,
    columns: Sequence[str],
    label_col: str,
    by: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return the ``points`` count (including duplicates) and mean ``silhouette`` per ``by`` group."""
    weighted_mean = F.sum(F.col("silhouette") * F.col(WEIGHT)) / F.sum(WEIGHT)
    return (
        compute_point_silhouettes(frame, columns, label_col, by, weight_col)
        .groupBy(*by)
        .agg(
            F.zeroifnull(F.sum(WEIGHT)).alias("points"),
            weighted_mean.alias("silhouette"),
        )
    )
