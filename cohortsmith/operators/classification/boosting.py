"""Softmax gradient boosting with second-order splits (Chen & Guestrin 2016) on Spark.

Each round grows one tree per class. One scan per level aggregates gradients by node, feature and
bin across all classes and folds. MLlib only supports binary boosting and would repeat those scans
for each class and fold, requiring twenty times as many in a model comparison.

Gradient histograms stay on the executors; only trees are collected to the driver. Fits with few
distinct points run in parallel, each entirely within one task, to avoid scheduling hundreds of jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import deepcopy
from dataclasses import asdict, dataclass, replace
from functools import partial
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.classification.base import Learner, Model, TrainingSet
from cohortsmith.operators.classification.blocks import cached, materialize_blocks
from cohortsmith.operators.classification.splits import (
    as_matrix,
    bin_thresholds,
    union_training_sets,
)
from cohortsmith.runtime import choose_num_partitions

# Margins are cached after every round and checkpointed at this interval.
ROUNDS_PER_CHECKPOINT = 10
# Limits on input tasks and points per fit for running each fit in a single task.
MAX_TASKS_COLLECTED = 8
MAX_POINTS_COLLECTED = 2**17

_MIN_GAIN = 1e-6


class Round(NamedTuple):
    """One tree per class, each stored as an array row. Node n has children 2n + 1 and 2n + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    @classmethod
    def unsplit(cls, classes: int, depth: int) -> Round:
        """Create single-leaf trees with nodes preallocated up to ``depth``."""
        shape = classes, 2 ** (depth + 1) - 1
        return cls(np.zeros(shape, np.int16), *np.zeros((3, *shape)))

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each point reaches in each tree."""
        is_split = self.gains > 0
        node_ids = np.arange(self.gains.shape[1])
        roots = np.arange(len(is_split))[:, None] * len(node_ids)
        rows = np.arange(len(points))
        # Keep points at their leaf by making it its own left child with an infinite threshold.
        left_children = roots + np.where(is_split, 2 * node_ids + 1, node_ids)
        thresholds = np.where(is_split, self.thresholds, np.inf)
        values = points.T.ravel()
        feature_offsets = self.features.astype(int) * len(rows)
        nodes = roots.repeat(len(rows), axis=1)
        for _ in range(int((is_split * (node_ids + 1)).max()).bit_length()):
            goes_right = values.take(
                feature_offsets.take(nodes) + rows
            ) > thresholds.take(nodes)
            nodes = left_children.take(nodes) + goes_right
        return nodes - roots

    def margins(self, points: np.ndarray) -> np.ndarray:
        """Return this round's margin contribution for each class and point."""
        return np.take_along_axis(self.values, self.leaves(points), axis=1)


# One boosting round per fit, keyed by fit ID.
Rounds = dict[int, Round]


def _init_blocks(
    examples_df: DataFrame, thresholds: np.ndarray, classes: list[int]
) -> RDD:
    """Build per-fit blocks of points with binned features and margins initialized to zero."""

    def build_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        for fit_id in batch["fit"].unique().to_pylist():
            rows = batch.filter(batch["fit"].to_numpy() == fit_id)
            points = np.asfortranarray(as_matrix(rows["values"]))
            one_hot_labels = (
                np.arange(classes[fit_id])[:, None] == rows["class"].to_numpy()
            )
            yield {
                "fit": fit_id,
                "points": points,
                "bins": np.array(
                    list(map(np.searchsorted, thresholds[fit_id], points.T)), "i4"
                ),
                "truth": one_hot_labels,
                "weights": rows["weight"].to_numpy(),
                "margins": np.zeros(one_hot_labels.shape),
            }

    return materialize_blocks(examples_df, build_blocks)


def _merge_blocks(blocks: list[dict]) -> dict:
    """Concatenate the blocks of one fit into a single block."""
    axes = {"points": 0, "bins": 1, "truth": 1, "weights": 0, "margins": 1}
    arrays = {
        name: np.concatenate([block[name] for block in blocks], axes[name])
        for name in axes
    }
    return blocks[0] | arrays


def _update_margins(block: dict, grown: Rounds) -> dict:
    """Return a copy of the block with its fit's latest round added to the margins."""
    return {
        **block,
        "margins": block["margins"] + grown[block["fit"]].margins(block["points"]),
    }


def _gradient_sums(
    blocks: Iterable[dict], growing: Rounds, shape: tuple
) -> Iterator[tuple]:
    """Sum each fit's gradients and Hessians by class, deepest-level node, feature and bin."""
    (width, num_features, num_bins), histograms = shape, {}
    for block in blocks:
        if (fit_id := block["fit"]) not in histograms:
            histograms[fit_id] = np.zeros((2, len(growing[fit_id].gains), *shape))
        exp_margins = np.exp(block["margins"] - block["margins"].max(axis=0))
        probs = exp_margins / exp_margins.sum(axis=0)
        grad_hess = np.array([probs - block["truth"], 2 * probs * (1 - probs)])
        grad_hess *= block["weights"]
        # Points in shallower leaves accumulate in a dummy first row, which is dropped.
        node_offsets = (
            np.maximum(growing[fit_id].leaves(block["points"]) - (width - 2), 0)
            * num_bins
        )
        for tree, feature in np.ndindex(len(node_offsets), num_features):
            bin_indices = node_offsets[tree] + block["bins"][feature]
            for histogram, values in zip(
                histograms[fit_id][:, tree, :, feature], grad_hess[:, tree]
            ):
                histogram += np.bincount(
                    bin_indices, values, (width + 1) * num_bins
                ).reshape(-1, num_bins)[1:]
    return iter(histograms.items())


def _scan_block(block: dict, add_up: Callable, split: Callable) -> list:
    return list(map(split, add_up([block])))


def _scan_cluster(blocks: RDD, fits: int, add_up: Callable, split: Callable) -> list:
    return blocks.mapPartitions(add_up).reduceByKey(add, fits).map(split).collect()


@dataclass(frozen=True)
class _TreeBuilder:
    """Hyperparameters and split logic: the only part of :class:`BoostedTrees` sent to tasks."""

    iterations: int = 100
    depth: int = 6
    learning_rate: float = 0.3
    leaves: int | None = None
    l1: float = 0.0
    l2: float = 1.0
    min_curvature: float = 1.0
    bins: int = 256

    def _leaf(self, grad_hess: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf value and optimal loss reduction for the gradient and Hessian sums."""
        gradient = grad_hess[0] - grad_hess[0].clip(-self.l1, self.l1)
        step = gradient / np.maximum(grad_hess[1] + self.l2, _MIN_GAIN)
        return -self.learning_rate * step, gradient * step

    def _split_level(
        self, trees: Round, histograms: np.ndarray, thresholds: np.ndarray
    ) -> bool:
        """Split one fit's deepest nodes that have enough gain. Return whether any were split."""
        num_classes, width = histograms.shape[1:3]
        left = histograms.cumsum(axis=-1)
        parent = left[..., :1, -1:]
        right = parent - left
        trees.values[:, width - 1 : 2 * width - 1] = self._leaf(parent)[0][..., 0, 0]
        gains = self._leaf(left)[1] + self._leaf(right)[1] - self._leaf(parent)[1]
        gains *= np.minimum(left[1], right[1]) >= self.min_curvature
        # Cast to float32 so that distributed summation order does not affect tie-breaking.
        gains = gains.reshape(num_classes, width, -1).astype(np.float32)
        best_gains = gains.max(axis=-1)
        remaining_splits = (
            (self.leaves or np.inf) - 1 - (trees.gains > 0).sum(axis=1, keepdims=True)
        )
        within_budget = (
            np.argsort(np.argsort(-best_gains, kind="stable")) < remaining_splits
        )
        tree, offset = np.nonzero((best_gains > _MIN_GAIN) & within_budget)
        feature, split_bin = np.unravel_index(
            gains[tree, offset].argmax(axis=-1), thresholds.shape
        )
        node = width - 1 + offset
        trees.features[tree, node], trees.thresholds[tree, node] = (
            feature,
            thresholds[feature, split_bin],
        )
        trees.gains[tree, node] = best_gains[tree, offset]
        for child, child_sums in enumerate((left, right), start=1):
            trees.values[tree, 2 * node + child] = self._leaf(
                child_sums[:, tree, offset, feature, split_bin]
            )[0]
        return bool(len(node))

    def grow_round(
        self, scan: Callable, roots: Rounds, thresholds: np.ndarray
    ) -> Rounds:
        """Grow one round per fit from ``roots``, using ``scan`` to aggregate and split each level."""
        growing = deepcopy(roots)

        def split_nodes(
            fit_histograms: tuple[int, np.ndarray],
        ) -> tuple[int, tuple, bool]:
            fit_id, histograms = fit_histograms
            return (
                fit_id,
                tuple(growing[fit_id]),
                self._split_level(growing[fit_id], histograms, thresholds[fit_id]),
            )

        for level in range(self.depth):
            shape = 2**level, *thresholds.shape[1:]
            results = scan(
                partial(_gradient_sums, growing=growing, shape=shape), split_nodes
            )
            growing = {
                fit_id: roots[fit_id]._make(trees) for fit_id, trees, _ in results
            }
            if not any(did_split for _, _, did_split in results):
                break
        return growing


@dataclass(frozen=True)
class BoostedTrees(_TreeBuilder, Learner):
    """Gradient boosting for ``iterations`` rounds, with trees limited by ``depth`` and ``leaves``.

    ``l1`` and ``l2`` regularize leaf values. ``min_curvature`` is the minimum Hessian sum per leaf;
    the sum shrinks as predictions become confident. Each feature has between ``bins`` and
    ``2 * bins`` thresholds, or one per distinct value if there are fewer.
    """

    def with_leaf_budget(self, leaves: int) -> BoostedTrees:
        """Return a copy with depth capped to fit ``leaves``, skipping the lowest-gain final splits."""
        return replace(
            self, depth=min(self.depth, (leaves - 1).bit_length()), leaves=leaves
        )

    def _boost_by_fit(self, blocks: RDD, roots: Rounds, thresholds: np.ndarray) -> dict:
        """Train all rounds of every fit in a single Spark job."""
        builder = _TreeBuilder(**asdict(self))

        def boost(fit_blocks: Iterable[dict]) -> list[tuple]:
            block, rounds = _merge_blocks(list(fit_blocks)), []
            fit_roots = {block["fit"]: roots[block["fit"]]}
            for _ in range(builder.iterations):
                if rounds:
                    block = _update_margins(block, rounds[-1])
                rounds.append(
                    builder.grow_round(
                        partial(_scan_block, block), fit_roots, thresholds
                    )
                )
            return [tuple(trees_by_fit[block["fit"]]) for trees_by_fit in rounds]

        results = (
            blocks.groupBy(itemgetter("fit"), len(roots)).mapValues(boost).collect()
        )
        return {fit_id: list(map(Round._make, rounds)) for fit_id, rounds in results}

    def _boost_by_level(
        self, blocks: RDD, roots: Rounds, thresholds: np.ndarray
    ) -> dict:
        """Train all fits together, with one Spark job per tree level in each round."""
        builder = _TreeBuilder(**asdict(self))
        cached_rdds = [cached(blocks)]
        rounds = []
        try:
            for iteration in range(1, self.iterations + 1):
                scan = partial(_scan_cluster, cached_rdds[-1], len(roots))
                rounds.append(builder.grow_round(scan, roots, thresholds))
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                cached_rdds.append(
                    cached(
                        cached_rdds[-1].map(partial(_update_margins, grown=rounds[-1]))
                    )
                )
                if not iteration % ROUNDS_PER_CHECKPOINT:
                    cached_rdds[-1].checkpoint()
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return {
            fit_id: [trees_by_fit[fit_id] for trees_by_fit in rounds]
            for fit_id in roots
        }

    def _fit_each(self, training_sets: Sequence[TrainingSet], seed: int) -> list[Model]:
        num_fits = len(training_sets)
        num_features = len(training_sets[0].features)
        class_counts = [len(ts.classes) for ts in training_sets]
        point_counts = [ts.points.size for ts in training_sets]
        num_partitions = choose_num_partitions(sum(point_counts))
        examples_df = union_training_sets(training_sets)
        thresholds = bin_thresholds(examples_df, num_fits, num_features, self.bins)
        blocks = _init_blocks(
            examples_df.coalesce(num_partitions), thresholds, class_counts
        )
        roots = {
            fit_id: Round.unsplit(count, self.depth)
            for fit_id, count in enumerate(class_counts)
        }
        is_small = (
            num_partitions <= MAX_TASKS_COLLECTED
            and max(point_counts) <= MAX_POINTS_COLLECTED
        )
        rounds = (self._boost_by_fit if is_small else self._boost_by_level)(
            blocks, roots, thresholds
        )
        return [
            BoostedModel(ts, rounds[fit_id]) for fit_id, ts in enumerate(training_sets)
        ]


class BoostedModel(Model):
    """A fitted gradient-boosted ensemble. Class scores are raw margins."""

    def __init__(self, training_set: TrainingSet, rounds: list[Round]):
        super().__init__(training_set)
        self.rounds = rounds

    def score(self, df: DataFrame) -> DataFrame:
        rounds = self.rounds

        def predict_margins(values: pa.Array) -> pa.Array:
            points, inverse_indices = np.unique(
                as_matrix(values), axis=0, return_inverse=True
            )
            scores = sum(trees.margins(points) for trees in rounds).T[
                inverse_indices.ravel()
            ]
            offsets = np.arange(len(inverse_indices) + 1) * scores.shape[1]
            return pa.ListArray.from_arrays(offsets, scores.ravel())

        values = F.array(*(F.col(name).cast("double") for name in self.features))
        return df.withColumn(
            "class_scores", F.arrow_udf(predict_margins, "array<double>")(values)
        )

    def gains(self) -> np.ndarray:
        features, _, gains, _ = (np.ravel(field) for field in zip(*self.rounds))
        return np.bincount(features, gains, len(self.features))

    def most_leaves(self) -> int:
        return 1 + int(
            max((trees.gains > 0).sum(axis=1).max() for trees in self.rounds)
        )
