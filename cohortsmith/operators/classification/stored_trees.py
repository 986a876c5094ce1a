"""Deep Gini trees trained, stored and evaluated on the executors (PLANET; Panda et al. 2009).

Large nodes are split by aggregating over binned values. The points of each smaller node are
shuffled to one task, which grows the whole subtree on their exact values and writes it to a table.
The driver holds only the splits above the subtrees; rows are routed to their subtrees for scoring.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import random_bits
from cohortsmith.operators.classification.base import TrainingSet, shares
from cohortsmith.operators.classification.splits import (
    GAIN_DECIMALS,
    as_matrix,
    bin_thresholds,
    midpoint_thresholds,
    weighted_gini_purity,
    union_training_sets,
)
from cohortsmith.runtime import (
    checkpoint_frame,
    checkpoint_to_parquet,
    choose_num_partitions,
)

# Maximum number of distinct points from which a single task grows a subtree.
SUBTREE_POINTS = 2**15

# A tree's top splits, as (feature, threshold) by node. Node n has children 2n and 2n + 1.
TopSplits = dict[int, tuple[int, float]]


class ForestParams(NamedTuple):
    """Forest hyperparameters. ``candidates`` is the number of features sampled for each split."""

    trees: int
    bootstrap: bool
    candidates: int
    depth: int
    min_split: int
    min_leaf: int
    bins: int
    seed: int

    def random(self, *keys: int) -> np.random.Generator:
        """Return a generator seeded by ``seed`` and ``keys``, so repeated scans are deterministic."""
        return np.random.default_rng([key % 2**64 for key in (self.seed, *keys)])

    def may_split(self, stats: np.ndarray) -> np.ndarray:
        """Return which nodes are impure and large enough to split, given weights by class and node."""
        return (np.count_nonzero(stats, axis=0) > 1) & (
            stats.sum(axis=0) >= self.min_split
        )


def _serialize_arrays(*arrays: np.ndarray) -> bytes:
    data = pickle.dumps(arrays)
    return pickle.dumps((pa.compress(data, "zstd", asbytes=True), len(data)))


def _deserialize_arrays(data: pa.BinaryScalar) -> tuple[np.ndarray, ...]:
    return pickle.loads(pa.decompress(*pickle.loads(data.as_py()), "zstd"))


def _row(**values: object) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in values.items()})


def _route_points(
    top_splits: TopSplits, columns: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each node just below ``top_splits`` with the indices of the points that reach it.

    ``columns`` has shape (features, points).
    """
    stack = [(1, np.arange(columns.shape[1]))]
    while stack:
        node, rows = stack.pop()
        if len(rows) and node in top_splits:
            feature, threshold = top_splits[node]
            is_left = columns[feature, rows] <= threshold
            stack += (2 * node, rows[is_left]), (2 * node + 1, rows[~is_left])
        elif len(rows):
            yield node, rows


def _best_feature_splits(
    keys: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    stats: np.ndarray,
    min_leaf: int,
) -> np.ndarray:
    """Return one feature's best gain per node (-1 if none) and the ranks on each side of the split.

    Each key packs a point's node into the high 32 bits and its value's rank into the low 32 bits.
    """
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    nodes = unique_keys >> 32
    ranks = unique_keys & 2**32 - 1
    starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    sizes = np.diff(starts, append=len(unique_keys))
    totals = stats[:, nodes[starts]]
    sums = np.bincount(
        labels * len(unique_keys) + inverse, weights, len(stats) * len(unique_keys)
    )
    sums = sums.reshape(len(stats), -1)
    sums[:, starts[1:]] -= totals[:, :-1]
    left = sums.cumsum(axis=1)
    right = totals.repeat(sizes, axis=1) - left
    gains = (
        weighted_gini_purity(left)
        + weighted_gini_purity(right)
        - weighted_gini_purity(totals).repeat(sizes)
    )
    gains = (gains / totals.sum(axis=0).repeat(sizes)).round(GAIN_DECIMALS)
    gains[np.minimum(left.sum(axis=0), right.sum(axis=0)) < max(min_leaf, 1)] = -1
    ties = np.flatnonzero(gains == np.maximum.reduceat(gains, starts).repeat(sizes))
    best = ties[ties.searchsorted(starts)]
    splits = np.full((3, stats.shape[1]), -1.0)
    splits[:, nodes[best]] = gains[best], ranks[best], ranks.take(best + 1, mode="clip")
    return splits


def _select_splits(
    splits: np.ndarray, candidates: int, rng: np.random.Generator
) -> tuple:
    """Select each node's feature, gain and two ranks from the :func:`_best_feature_splits` results.

    Features that cannot split a node are sampled as its candidates last.
    """
    gains = splits[:, 0]
    is_candidate = (rng.random(gains.shape) + (gains < 0)).argsort(axis=0).argsort(
        axis=0
    ) < candidates
    features = np.where(is_candidate, gains, -1).argmax(axis=0)
    gain, lower_rank, upper_rank = splits[features, :, np.arange(len(features))].T
    return features, gain, lower_rank.astype(int), upper_rank.astype(int)


def _grow_subtree(samples: pa.Table, params: ForestParams, classes: int) -> pa.Table:
    """Grow one node's subtree breadth-first. Sibling nodes are adjacent in the output arrays."""
    tree, root = (samples[name][0].as_py() for name in ("tree", "node"))
    columns, labels, weights = map(
        np.hstack, zip(*map(_deserialize_arrays, samples["data"]))
    )
    values, ranks = np.unique(columns, return_inverse=True)
    ranks = ranks.reshape(columns.shape)
    labels = labels.astype(int)
    rng = params.random(tree, root)
    nodes = np.zeros(len(labels), int)
    levels = []
    gains = np.zeros(len(columns))
    width = 1
    num_nodes = 1
    while width:
        stats = np.bincount(labels * width + nodes, weights, classes * width).reshape(
            classes, -1
        )
        rows = params.may_split(stats)[nodes] & (
            root.bit_length() + len(levels) <= params.depth
        )
        nodes = nodes[rows]
        ranks = ranks[:, rows]
        labels = labels[rows]
        weights = weights[rows]
        splits = np.full((len(columns), 3, width), -1.0)
        for feature_splits, keys in (
            zip(splits, nodes << 32 | ranks) if len(nodes) else ()
        ):
            feature_splits[:] = _best_feature_splits(
                keys, labels, weights, stats, params.min_leaf
            )
        features, gain, lower_rank, upper_rank = _select_splits(
            splits, params.candidates, rng
        )
        is_split = gain > 0
        left_children = 2 * (np.cumsum(is_split) - 1)
        thresholds = (
            midpoint_thresholds(values[lower_rank], values[upper_rank]) * is_split
        )
        leaf_probs = shares(stats.T) * ~is_split[:, None]
        levels.append(
            (
                features.astype(np.int16),
                thresholds,
                (num_nodes + left_children) * is_split,
                leaf_probs,
            )
        )
        gains += np.bincount(
            features, is_split * gain * stats.sum(axis=0), len(columns)
        )
        rows = np.flatnonzero(is_split[nodes])
        nodes = nodes[rows]
        ranks = ranks[:, rows]
        labels = labels[rows]
        weights = weights[rows]
        nodes = left_children[nodes] + (
            ranks[features[nodes], np.arange(len(rows))] > lower_rank[nodes]
        )
        width = 2 * int(is_split.sum())
        num_nodes += width
    data = _serialize_arrays(*map(np.concatenate, zip(*levels)))
    return pa.table(
        _row(tree=tree, node=root, data=data, gains=gains, leaves=(num_nodes + 1) // 2)
    )


def _split_node(histogram: pa.Table, params: ForestParams, classes: int) -> pa.Table:
    """Find the best split of one large node from its histogram by feature, bin and class."""
    tree, node = (histogram[name][0].as_py() for name in ("tree", "node"))
    col_names = "feature", "bin", "class", "weight", "points"
    features, bins, labels, weights, point_counts = (
        histogram[name].to_numpy() for name in col_names
    )
    feature_masks = [features == feature for feature in range(features.max() + 1)]
    stats = np.bincount(labels, weights * feature_masks[0], classes)[:, None]
    splits = [
        _best_feature_splits(
            bins[mask], labels[mask], weights[mask], stats, params.min_leaf
        )
        for mask in feature_masks
    ]
    best_split = _select_splits(
        np.array(splits), params.candidates, params.random(tree, node)
    )
    feature, gain, split_bin, _ = (value.item() for value in best_split)
    gain *= stats.sum() * params.may_split(stats).item()
    child_sizes = [
        point_counts[feature_masks[feature] & mask].sum()
        for mask in (bins <= split_bin, bins > split_bin)
    ]
    return pa.table(
        _row(
            tree=tree,
            node=node,
            feature=feature,
            cut=split_bin,
            gain=gain,
            sides=child_sizes,
        )
    )


def _samples(
    batches: Iterator[pa.RecordBatch],
    params: ForestParams,
    splits_by_tree: list[TopSplits],
) -> Iterator[tuple]:
    """Sample this partition for each tree, yielding ``(tree, node, columns, labels, weights)``."""
    if not (batches := list(batches)):
        return
    points = pa.concat_batches(batches)
    columns = as_matrix(points["values"]).T
    seed = points["seed"][0].as_py()
    labels = points["class"].to_numpy().astype(np.int16)
    user_counts = points["weight"].to_numpy()
    for tree, top_splits in enumerate(splits_by_tree):
        # Poisson bootstrap: each row is drawn Poisson(1) times, so a point of n rows is Poisson(n).
        weights = (
            params.random(tree, 0, seed).poisson(user_counts)
            if params.bootstrap
            else user_counts
        )
        sampled = np.flatnonzero(weights)
        for node, rows in _route_points(top_splits, columns[:, sampled]):
            rows = sampled[rows]
            yield tree, node, columns.take(rows, axis=1), labels[rows], weights[rows]


def _predict_leaf_probabilities(visits: pa.Table, subtree: pa.Table) -> pa.Table:
    """Replace the feature values of points routed to a subtree with their class probabilities."""
    predictions = []
    if len(visits) and len(subtree):
        features, thresholds, left_children, leaf_probs = _deserialize_arrays(
            subtree["data"][0]
        )
        for rows, columns in map(_deserialize_arrays, visits["data"]):
            nodes = np.zeros(len(rows), int)
            active = np.arange(len(rows))
            while len(active := active[left_children[nodes[active]] > 0]):
                current = nodes[active]
                nodes[active] = left_children[current] + ~(
                    columns[features[current], active] <= thresholds[current]
                )
            predictions.append(_serialize_arrays(rows, leaf_probs[nodes]))
    keys = visits.select(["block", "tree"])[: len(predictions)]
    return keys.append_column("data", pa.array(predictions, pa.binary()))


class StoredTrees:
    """A forest fitted to ``training_set``, with subtrees stored in a table in the shared directory."""

    def __init__(self, training_set: TrainingSet, params: ForestParams):
        self._growth = params
        self._classes = len(training_set.classes)
        self._size = training_set.points.size
        self._tops: list[TopSplits] = [{} for _ in range(params.trees)]
        self._top_gains = np.zeros((params.trees, len(training_set.features)))
        examples_df = union_training_sets([training_set])
        examples_df = examples_df.withColumn(
            "seed", random_bits(params.seed, "tree", *examples_df.columns)
        )
        large_leaves = (
            self._grow_tops(examples_df) if self._size > SUBTREE_POINTS else set()
        )
        self.subtrees = checkpoint_frame(self._grow_subtrees(examples_df, large_leaves))

    def _grow_tops(self, examples_df: DataFrame) -> set[tuple[int, int]]:
        """Split all large nodes, and return those that remain leaves."""
        (thresholds,) = bin_thresholds(
            examples_df, 1, self._top_gains.shape[1], self._growth.bins
        )
        large_nodes = {(tree, 1) for tree in range(self._growth.trees)}
        leaves = set()
        while large_nodes:
            splits = self._split_large(examples_df, large_nodes, thresholds).collect()
            large_nodes = set()
            for tree, node, feature, split_bin, gain, child_sizes in sorted(splits):
                if gain <= 0 or node.bit_length() > self._growth.depth:
                    leaves.add((tree, node))
                    continue
                self._tops[tree][node] = feature, float(thresholds[feature, split_bin])
                self._top_gains[tree, feature] += gain
                children = enumerate(child_sizes, start=2 * node)
                large_nodes |= {
                    (tree, child) for child, size in children if size > SUBTREE_POINTS
                }
        return leaves

    def _split_large(
        self, examples_df: DataFrame, large_nodes: set, thresholds: np.ndarray
    ) -> DataFrame:
        params = self._growth
        splits_by_tree = self._tops
        classes = self._classes
        group_cols = ["tree", "node", "feature", "bin", "class"]
        sum_cols = ["weight", "points"]

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, node, columns, labels, weights in _samples(
                batches, params, splits_by_tree
            ):
                for feature, column in (
                    enumerate(columns) if (tree, node) in large_nodes else ()
                ):
                    flat_indices = (
                        thresholds[feature].searchsorted(column) * classes + labels
                    )
                    nonempty = np.flatnonzero(point_counts := np.bincount(flat_indices))
                    totals = (
                        np.bincount(flat_indices, weights)[nonempty].astype(int),
                        point_counts[nonempty],
                    )
                    key_arrays = np.broadcast_arrays(
                        tree, node, feature, *np.divmod(nonempty, classes)
                    )
                    yield pa.record_batch(
                        [*np.array(key_arrays), *totals], [*group_cols, *sum_cols]
                    )

        histograms_df = examples_df.mapInArrow(
            build_histograms,
            ", ".join(f"{name} long" for name in [*group_cols, *sum_cols]),
        )
        histograms_df = histograms_df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return histograms_df.groupBy("tree", "node").applyInArrow(
            lambda histogram: _split_node(histogram, params, classes),
            "tree long, node long, feature long, cut long, gain double, sides array<long>",
        )

    def _grow_subtrees(self, examples_df: DataFrame, large_leaves: set) -> DataFrame:
        params = self._growth
        splits_by_tree = self._tops
        classes = self._classes

        def route_samples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, node, columns, labels, weights in _samples(
                batches, params, splits_by_tree
            ):
                if (tree, node) in large_leaves:
                    weights = np.bincount(labels, weights, classes)
                    columns = np.zeros((len(columns), classes))
                    labels = np.arange(classes)
                yield _row(
                    tree=tree,
                    node=node,
                    data=_serialize_arrays(columns, labels, weights),
                )

        samples_df = examples_df.mapInArrow(
            route_samples, "tree long, node long, data binary"
        )
        samples_df = samples_df.repartition(
            choose_num_partitions(self._size * params.trees), "tree", "node"
        )
        return samples_df.groupBy("tree", "node").applyInArrow(
            lambda samples: _grow_subtree(samples, params, classes),
            "tree long, node long, data binary, gains array<double>, leaves long",
        )

    def summary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the total gain per tree and feature, and the leaf count per tree."""
        gains = self._top_gains.copy()
        leaf_counts = np.zeros(len(self._tops), int)
        gains_df = self.subtrees.select(
            "tree", "leaves", F.posexplode("gains").alias("at", "gain")
        )
        for tree, feature, gain, count in (
            gains_df.groupBy("tree", "at").sum("gain", "leaves").collect()
        ):
            gains[tree, feature] += gain
            leaf_counts[tree] = count
        return gains, leaf_counts

    def score(self, df: DataFrame, values: Column) -> DataFrame:
        """Add ``class_scores``, the mean leaf probabilities for the feature array ``values``."""
        splits_by_tree = self._tops
        classes = self._classes
        keyed_df = df.withColumn("_values", values)
        points_df = checkpoint_frame(keyed_df.select("_values").distinct())
        num_points = points_df.count()
        # Replicate subtrees so each replica scores about as many points as it was trained on.
        num_shards = max(1, math.ceil(num_points / max(self._size, SUBTREE_POINTS)))

        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _row(data=_serialize_arrays(as_matrix(batch["_values"]).T))
                for batch in batches
            )

        def route_to_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, data in zip(batch["block"].to_pylist(), batch["data"]):
                    (columns,) = _deserialize_arrays(data)
                    for tree, top_splits in enumerate(splits_by_tree):
                        for node, rows in _route_points(top_splits, columns):
                            data = _serialize_arrays(rows, columns.take(rows, axis=1))
                            yield _row(tree=tree, node=node, block=block_id, data=data)

        def average_predictions(block: pa.Table, predictions: pa.Table) -> pa.Table:
            (columns,) = _deserialize_arrays(block["data"][0])
            sums = np.zeros((columns.shape[1], classes))
            for rows, leaf_probs in map(
                _deserialize_arrays, predictions.sort_by("tree")["data"]
            ):
                sums[rows] += leaf_probs
            return pa.table(
                {"_values": columns.T.tolist(), "class_scores": shares(sums).tolist()}
            )

        blocks_df = points_df.mapInArrow(serialize_batches, "data binary")
        blocks_df = checkpoint_frame(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        routed_df = blocks_df.mapInArrow(
            route_to_subtrees, "tree long, node long, block long, data binary"
        )
        routed_df = routed_df.withColumn(
            "shard", F.pmod(F.hash("block"), F.lit(num_shards))
        )
        replicas_df = self.subtrees.withColumn(
            "shard", F.explode(F.expr(f"sequence(0, {num_shards - 1})"))
        )
        group_cols = "tree", "node", "shard"
        subtree_groups = routed_df.groupBy(*group_cols).cogroup(
            replicas_df.groupBy(*group_cols)
        )
        predictions_df = subtree_groups.applyInArrow(
            _predict_leaf_probabilities, "block long, tree long, data binary"
        )
        block_groups = blocks_df.groupBy("block").cogroup(
            predictions_df.groupBy("block")
        )
        scores_df = block_groups.applyInArrow(
            average_predictions, "_values array<double>, class_scores array<double>"
        )
        return keyed_df.join(checkpoint_to_parquet(scores_df), "_values", "left").drop(
            "_values"
        )
