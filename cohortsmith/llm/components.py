"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join. The minimum is partially aggregated before the
shuffle and Spark can split a skewed join, so a high-degree node never overloads a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.execution import Store, skew_join_aggregate


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min(edges["parent"]).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    joined = skew_join_aggregate(edges, _min_parents(edges, "parent"), "parent", "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = skew_join_aggregate(edges, _min_parents(edges, "node"), "node")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, below)")
    node_stats = endpoints.groupBy("node").agg(
        F.sum("below").alias("parents"), F.min("below").alias("leaf")
    )
    return node_stats.filter("parents > leaf").count() == 0


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to the smallest node in its component. That root node gets no row.

    Every edge must point from a ``node`` to a smaller ``parent``.
    """
    edges = store(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges
