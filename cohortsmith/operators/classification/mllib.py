"""Helpers for preparing input to MLlib tree estimators and inspecting the fitted trees."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.runtime import new_scratch_dir
from cohortsmith.sources import storage

VECTOR_COL = "_vector"
TARGET_COL = "_target"

# Default number of thresholds MLlib evaluates per feature. Learners can override it.
BINS = 256

# The subset of MLlib's saved-model schema that this module reads.
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, gain: double, "
    "leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the features into the dense vector column ``VECTOR_COL``."""
    values = F.array(*(F.col(name).cast("double") for name in feature_cols))
    return array_to_vector(values).alias(VECTOR_COL)


def target_column(class_index: Column, num_classes: int) -> Column:
    """Return class indices as ``TARGET_COL``. The class count metadata saves MLlib a scan."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return class_index.cast("double").alias(TARGET_COL, metadata=metadata)


def extract_tree_nodes(
    spark: SparkSession, ensemble: RandomForestClassificationModel
) -> DataFrame:
    """Return one row per node. PySpark only exposes nodes in saved models, so this writes to scratch.

    ``left`` and ``right`` are -1 for leaves. ``weight`` is the training weight at the node, and
    ``gain`` is the impurity reduction multiplied by that weight.
    """
    model_dir = new_scratch_dir(spark, "trees")
    ensemble.write().session(spark).save(model_dir)
    nodes_df = spark.read.schema(_SAVED_NODES_SCHEMA).parquet(
        storage.join(model_dir, "data")
    )
    stats = F.col("impurityStats")
    weight = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    return nodes_df.select("treeID", "nodeData.*").select(
        F.col("treeID").alias("tree"),
        "id",
        F.col("leftChild").alias("left"),
        F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        stats.alias("stats"),
        weight.alias("weight"),
        (F.col("gain") * weight).alias("gain"),
    )


def summarize_splits(
    splits_df: DataFrame, num_trees: int, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate internal nodes into total gain per tree and feature, and leaf count per tree."""
    gains = np.zeros((num_trees, num_features))
    leaf_counts = np.ones(num_trees, dtype=int)
    totals_df = splits_df.groupBy("tree", "feature").agg(F.sum("gain"), F.count("*"))
    for tree, feature, gain, count in totals_df.collect():
        gains[tree, feature] = gain
        leaf_counts[tree] += count
    return gains, leaf_counts
