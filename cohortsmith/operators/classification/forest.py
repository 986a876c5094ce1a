"""Decision trees and random forests using Gini impurity.

Shallow trees, whose importances become segmentation weights, evaluate every distinct value and are
not pruned. All trees and folds are trained together, with one aggregation per level. Deep trees use
MLlib, which evaluates ``bins`` thresholds per feature and merges leaves with the same prediction.
MLlib builds every node on the driver, so potentially large trees use :mod:`stored_trees` instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import sum_columns
from cohortsmith.functions.randomness import random_bits
from cohortsmith.operators.classification import mllib
from cohortsmith.operators.classification.base import (
    Learner,
    Model,
    TrainingSet,
    shares,
)
from cohortsmith.operators.classification.splits import (
    Split,
    find_best_splits,
    union_training_sets,
)
from cohortsmith.operators.classification.stored_trees import ForestParams, StoredTrees
from cohortsmith.operators.points import WEIGHT
from cohortsmith.operators.relational import expand_counts
from cohortsmith.runtime import map_concurrently, checkpoint_frame

MAX_DEPTH = 30
MAX_SHALLOW_DEPTH = 4
# Deep trees are kept on the driver only up to this worst-case leaf count across all folds.
MAX_DRIVER_LEAVES = 1_000_000
# Leaf limit counting one tree per fold, because MLlib serializes whole trees with every job.
MAX_DRIVER_LEAVES_PER_TREE = 10_000

# Probabilities that a row appears 0, 1, 2, ... times in a bootstrap sample.
_POISSON_PROBABILITIES = [1 / math.e / math.factorial(k) for k in range(16)]


@dataclass
class Node:
    """A tree node with class weights and, for internal nodes, a split and its total impurity gain."""

    stats: np.ndarray
    feature: int = 0
    threshold: float = math.inf
    gain: float = 0.0
    children: Sequence[Node] = ()

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def leaves(self) -> list[Node]:
        """Return the leaves from left to right."""
        return [node for node in self.walk() if not node.children]


def _route_to_children(rows: DataFrame, level_nodes: Sequence[Node]) -> DataFrame:
    """Update each row's ``node`` to its child's index in the next level, dropping rows at leaves."""

    def lookup_by_node(values: Sequence) -> Column:
        return F.lit(np.array(values))[F.col("node").cast("int")]

    child_offsets = np.cumsum([0, *(len(node.children) for node in level_nodes)])
    value = F.col("values")[
        lookup_by_node([node.feature for node in level_nodes]).cast("int")
    ]
    goes_right = (
        value > lookup_by_node([node.threshold for node in level_nodes])
    ).cast("int")
    non_leaf_df = rows.filter(lookup_by_node(np.diff(child_offsets)) > 0)
    return non_leaf_df.withColumn("node", lookup_by_node(child_offsets) + goes_right)


@dataclass(frozen=True)
class DecisionTree(Learner):
    """A decision tree that requires ``min_split`` rows to split and ``min_leaf`` rows per child.

    ``bins`` only applies when ``depth`` exceeds ``MAX_SHALLOW_DEPTH``.
    """

    depth: int = MAX_DEPTH
    min_split: int = 2
    min_leaf: int = 1
    bins: int = mllib.BINS

    def _fit_each(self, training_sets: Sequence[TrainingSet], seed: int) -> list[Model]:
        if self.depth <= MAX_SHALLOW_DEPTH:
            return self._grow_shallow(training_sets, seed)
        spark = training_sets[0].points.frame.sparkSession
        params = self._growth(len(training_sets[0].features), seed)
        max_leaves = sum(min(ts.points.size, 2**self.depth) for ts in training_sets)
        if (
            max_leaves > MAX_DRIVER_LEAVES_PER_TREE
            or params.trees * max_leaves > MAX_DRIVER_LEAVES
        ):
            return map_concurrently(
                spark, lambda ts: StoredForestModel(ts, params), training_sets
            )
        return map_concurrently(
            spark, lambda ts: self._grow_deep(ts, seed), training_sets
        )

    def _growth(self, features: int, seed: int) -> ForestParams:
        limits = self.depth, self.min_split, self.min_leaf, self.bins
        return ForestParams(1, False, features, *limits, seed)

    def _samples(self, examples_df: DataFrame, seed: int) -> tuple[DataFrame, int]:
        """Return the training rows, with the tree ID in ``node``, and the tree count per fit."""
        return (
            examples_df.withColumns({"node": F.col("fit"), "users": F.col("weight")}),
            1,
        )

    def _candidates(self, splits: list[Split], rng: np.random.Generator) -> list[Split]:
        return splits

    def _grow_shallow(
        self, training_sets: Sequence[TrainingSet], seed: int
    ) -> list[Model]:
        samples_df, num_trees = self._samples(union_training_sets(training_sets), seed)
        num_classes = max(len(ts.classes) for ts in training_sets)
        rng = np.random.default_rng(seed)
        level_nodes = roots = [
            Node(np.ones(num_classes)) for _ in range(num_trees * len(training_sets))
        ]
        for depth in range(max(self.depth, 1)):
            for node_id, splits in find_best_splits(
                samples_df, num_classes, self.min_leaf, self.min_split
            ).items():
                node = level_nodes[node_id]
                node.stats = splits[0].left + splits[0].right
                best_split = max(
                    self._candidates(splits, rng), key=lambda split: split.gain
                )
                if best_split.gain > 0 and depth < self.depth:
                    node.feature, node.threshold = (
                        best_split.feature,
                        best_split.threshold,
                    )
                    node.gain = best_split.gain * node.stats.sum()
                    node.children = Node(best_split.left), Node(best_split.right)
            samples_df, level_nodes = _route_to_children(samples_df, level_nodes), [
                child for node in level_nodes for child in node.children
            ]
            if not level_nodes:
                break
        return [
            TreesModel(ts, roots[fit_id * num_trees : (fit_id + 1) * num_trees])
            for fit_id, ts in enumerate(training_sets)
        ]

    def _grow_deep(self, training_set: TrainingSet, seed: int) -> Model:
        # A point can represent several rows, so express the minimum leaf size as a weight fraction.
        leaf_fraction = (self.min_leaf - 0.5) / training_set.size
        limits = (
            {"minWeightFractionPerNode": leaf_fraction}
            if leaf_fraction < 0.5
            else {"maxDepth": 0}
        )
        return self._run_mllib(
            training_set,
            training_set.points.frame,
            numTrees=1,
            bootstrap=False,
            featureSubsetStrategy="all",
            seed=seed,
            **limits,
        )

    def _run_mllib(
        self, training_set: TrainingSet, rows: DataFrame, **params: object
    ) -> Model:
        estimator = RandomForestClassifier(
            featuresCol=mllib.VECTOR_COL,
            labelCol=mllib.TARGET_COL,
            weightCol=WEIGHT,
            maxDepth=self.depth,
            maxBins=self.bins,
        )
        examples_df = rows.select(
            mllib.feature_vector(training_set.features),
            mllib.target_column(training_set.class_index(), len(training_set.classes)),
            WEIGHT,
        )
        model = DeepForestModel(
            training_set, estimator.setParams(**params).fit(examples_df)
        )
        if self.min_split > 2 * self.min_leaf:
            return TreesModel(training_set, model.cut_back(self.min_split))
        return model


@dataclass(frozen=True)
class RandomForest(DecisionTree):
    """Trees trained on bootstrap samples, considering sqrt(feature count) features per split.

    Each row is sampled independently, including duplicates.
    """

    trees: int = 100

    def _growth(self, features: int, seed: int) -> ForestParams:
        params = super()._growth(features, seed)
        return params._replace(
            trees=self.trees, bootstrap=True, candidates=math.ceil(features**0.5)
        )

    def _samples(self, examples_df: DataFrame, seed: int) -> tuple[DataFrame, int]:
        num_trees = self.trees

        def draw_bootstrap_samples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rng = np.random.default_rng(batch["seed"][0].as_py() % 2**64)
                for tree in range(num_trees):
                    users_by_draw_count = rng.multinomial(
                        batch["weight"].to_numpy(), _POISSON_PROBABILITIES
                    )
                    sample = {
                        "node": batch["fit"].to_numpy() * num_trees + tree,
                        "values": batch["values"],
                        "class": batch["class"],
                        "weight": users_by_draw_count
                        @ np.arange(len(_POISSON_PROBABILITIES)),
                        "users": users_by_draw_count[:, 1:].sum(axis=1),
                    }
                    yield pa.record_batch(sample).filter(sample["users"] > 0)

        seeded_df = examples_df.withColumn(
            "seed", random_bits(seed, "bootstrap", *examples_df.columns)
        )
        schema = "node int, values array<double>, class long, weight long, users long"
        return (
            checkpoint_frame(seeded_df.mapInArrow(draw_bootstrap_samples, schema)),
            num_trees,
        )

    def _candidates(self, splits: list[Split], rng: np.random.Generator) -> list[Split]:
        """Return splits for a random feature subset, preferring features with a valid split."""
        shuffled = [splits[feature] for feature in rng.permutation(len(splits))]
        return sorted(shuffled, key=lambda split: split.gain < 0)[
            : math.ceil(len(splits) ** 0.5)
        ]

    def _grow_deep(self, training_set: TrainingSet, seed: int) -> Model:
        expanded_df = expand_counts(
            training_set.points.frame, WEIGHT, "_copy", training_set.size
        )
        return self._run_mllib(
            training_set,
            expanded_df.withColumn(WEIGHT, F.lit(1)),
            numTrees=self.trees,
            featureSubsetStrategy="sqrt",
            minInstancesPerNode=self.min_leaf,
            seed=seed,
        )


class ForestModel(Model):
    """One or more fitted trees. Scores are leaf class probabilities averaged across trees."""

    _splits: tuple[np.ndarray, np.ndarray]

    def gains(self) -> np.ndarray:
        return self._splits[0].sum(axis=0)

    def importances(self) -> np.ndarray:
        """Return feature importances, giving equal weight to every tree with at least one split."""
        return shares(shares(self._splits[0]).sum(axis=0))

    def most_leaves(self) -> int:
        return int(self._splits[1].max())


class TreesModel(ForestModel):
    """Trees small enough to evaluate as Spark SQL expressions."""

    def __init__(self, training_set: TrainingSet, trees: Sequence[Node]):
        super().__init__(training_set)
        self.trees = trees
        gains = np.zeros((len(trees), len(self.features)))
        for tree_gains, tree in zip(gains, trees):
            for node in tree.walk():
                tree_gains[node.feature] += node.gain
        self._splits = gains, np.array([len(tree.leaves()) for tree in trees])

    def leaf(self, tree: int = 0) -> Column:
        """Return each row's leaf index in the given tree, numbered from left to right."""

        def build_leaf_sql(node: Node, leaf_offset: int) -> str:
            if not node.children:
                return str(leaf_offset)
            left, right = node.children
            goes_left = f"`{self.features[node.feature]}` <= {node.threshold!r}D"
            right_offset = leaf_offset + len(left.leaves())
            return f"if({goes_left}, {build_leaf_sql(left, leaf_offset)}, {build_leaf_sql(right, right_offset)})"

        return F.expr(build_leaf_sql(self.trees[tree], 0))

    def score(self, df: DataFrame) -> DataFrame:
        num_classes = len(self.classes)
        leaf_lookups = [
            (
                self.leaf(tree_id),
                shares(np.array([leaf.stats[:num_classes] for leaf in tree.leaves()])),
            )
            for tree_id, tree in enumerate(self.trees)
        ]
        scores = (
            sum_columns(
                F.lit(probs[:, index].copy())[leaf] for leaf, probs in leaf_lookups
            )
            / len(leaf_lookups)
            for index in range(num_classes)
        )
        return df.withColumn("class_scores", F.array(*scores))


class DeepForestModel(ForestModel):
    """A forest backed by a fitted MLlib model."""

    def __init__(
        self, training_set: TrainingSet, mllib_model: RandomForestClassificationModel
    ):
        super().__init__(training_set)
        self._fitted = mllib_model.setPredictionCol("").setRawPredictionCol("")
        self._fitted.setProbabilityCol("_shares")

    @cached_property
    def _splits(self) -> tuple[np.ndarray, np.ndarray]:
        splits_df = mllib.extract_tree_nodes(self.spark, self._fitted).filter(
            F.col("left") >= 0
        )
        return mllib.summarize_splits(
            splits_df, self._fitted.getNumTrees, len(self.features)
        )

    def cut_back(self, min_split: int) -> list[Node]:
        """Return the trees pruned at nodes with weight below ``min_split``, a limit MLlib lacks.

        Greedy splits do not depend on their subtrees, so the limit can be applied after training.
        """
        node_rows = mllib.extract_tree_nodes(self.spark, self._fitted).collect()
        rows_by_node = {(row.tree, row.id): row for row in node_rows}

        def build_subtree(tree: int, node_id: int) -> Node:
            row = rows_by_node[tree, node_id]
            if row.left < 0 or row.weight < min_split:
                return Node(np.array(row.stats))
            children = build_subtree(tree, row.left), build_subtree(tree, row.right)
            return Node(
                np.array(row.stats), row.feature, row.threshold, row.gain, children
            )

        return [build_subtree(tree, 0) for tree in range(self._fitted.getNumTrees)]

    def score(self, df: DataFrame) -> DataFrame:
        scored_df = self._fitted.transform(
            df.select("*", mllib.feature_vector(self.features))
        )
        return scored_df.select(
            *df.columns, vector_to_array("_shares").alias("class_scores")
        )


class StoredForestModel(ForestModel):
    """A forest stored in a distributed table, never fully loaded by the driver or a single task."""

    def __init__(self, training_set: TrainingSet, params: ForestParams):
        super().__init__(training_set)
        self.stored = StoredTrees(training_set, params)

    @cached_property
    def _splits(self) -> tuple[np.ndarray, np.ndarray]:
        return self.stored.summary()

    def score(self, df: DataFrame) -> DataFrame:
        values = (
            F.coalesce(F.col(name).cast("double"), F.lit(math.nan))
            for name in self.features
        )
        return self.stored.score(df, F.array(*values))
