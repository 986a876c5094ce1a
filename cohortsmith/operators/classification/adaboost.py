"""Multiclass AdaBoost with decision stumps (SAMME; Zhu et al. 2009), which MLlib lacks.

The samples are sorted once by each feature. Each iteration then runs an exact split search for all
folds together, in two scans without a shuffle. Sample weights are recomputed from the stumps fitted
so far, so no data is rewritten between iterations.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.classification.base import (
    Learner,
    Model,
    TrainingSet,
    shares,
)
from cohortsmith.operators.classification.blocks import cached, materialize_blocks
from cohortsmith.operators.classification.splits import (
    GAIN_DECIMALS,
    Split,
    as_matrix,
    midpoint_thresholds,
    weighted_gini_purity,
    union_training_sets,
)
from cohortsmith.runtime import choose_num_partitions

_EPSILON = 1e-12


class Stump(NamedTuple):
    """Predicts class index ``left`` for values at or below ``threshold``, otherwise ``right``."""

    feature: int
    threshold: float
    left: int
    right: int
    gain: float
    error: float
    vote: float = 1.0


def _build_sorted_blocks(samples_df: DataFrame, num_partitions: int) -> RDD:
    """Build ``(block, id)`` pairs, each with a range of one fit's samples sorted by one feature."""

    def to_blocks(batch: pa.RecordBatch) -> Iterator[dict]:
        fit_ids = batch["fit"].to_numpy()
        features = batch["feature"].to_numpy()
        for fit_id, feature in np.unique([fit_ids, features], axis=1).T.tolist():
            rows = batch.filter((fit_ids == fit_id) & (features == feature))
            yield {
                "key": (fit_id, feature),
                "columns": as_matrix(rows["values"]).T.copy(),
                "labels": rows["class"].to_numpy().astype(np.int16),
                "weights": rows["weight"].to_numpy(),
            }

    # The extra sort keys reduce skew by spreading rows with the same value across partitions.
    sort_cols = "fit", "feature", "value", "values", "class"
    exploded_df = samples_df.select(
        "*", F.posexplode("values").alias("feature", "value")
    )
    sorted_df = exploded_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return materialize_blocks(sorted_df, to_blocks).zipWithUniqueId()


def _cumulative_weights(
    block: dict, stumps: list[Stump], num_classes: int
) -> np.ndarray:
    """Return the per-class cumulative sum of the block's current sample weights."""
    columns = block["columns"]
    labels = block["labels"]
    # Normalize by the known growth of the total weight to avoid overflow.
    log_norm = sum(math.log1p(stump.error * math.expm1(stump.vote)) for stump in stumps)
    log_factors = np.full(len(labels), -float(log_norm))
    for stump in stumps:
        goes_left = columns[stump.feature] <= stump.threshold
        log_factors += stump.vote * (
            goes_left & (labels != stump.left) | ~goes_left & (labels != stump.right)
        )
    weights = block["weights"] * np.exp(log_factors)
    return np.cumsum(weights * (np.arange(num_classes)[:, None] == labels), axis=1)


def _find_best_splits(
    blocks: RDD, stumps: dict[int, list[Stump]], num_classes: int
) -> dict[int, list[Split]]:
    """Return each block's best split per fit in ``stumps``, ordered by feature and threshold."""
    blocks = blocks.filter(lambda pair: pair[0]["key"][0] in stumps)

    def summarise_block(block: dict, block_id: int) -> tuple:
        fit_id, feature = block["key"]
        total = _cumulative_weights(block, stumps[fit_id], num_classes)[:, -1].copy()
        return block["key"], (block_id, block["columns"][feature, 0], total)

    summaries_by_key = defaultdict(list)
    block_context = {}
    for key, result in blocks.map(lambda pair: summarise_block(*pair)).collect():
        summaries_by_key[key].append(result)
    for block_ids, first_values, totals in (
        zip(*summaries) for summaries in summaries_by_key.values()
    ):
        prefix_sums = np.cumsum([np.zeros(num_classes), *totals], axis=0)[..., None]
        for block_id, prefix_sum, next_value in zip(
            block_ids, prefix_sums, [*first_values[1:], np.inf]
        ):
            block_context[block_id] = prefix_sum, prefix_sums[-1], next_value

    def find_block_split(block: dict, block_id: int) -> tuple:
        (fit_id, feature), (prefix_sum, total, next_value) = (
            block["key"],
            block_context[block_id],
        )
        values = np.append(block["columns"][feature], next_value)
        left = prefix_sum + _cumulative_weights(block, stumps[fit_id], num_classes)
        right = np.maximum(total - left, 0)
        gains = (
            (
                weighted_gini_purity(left)
                + weighted_gini_purity(right)
                - weighted_gini_purity(total)
            )
            / total.sum()
        ).round(GAIN_DECIMALS)
        gains[(values[1:] == values[:-1]) | (values[1:] == np.inf)] = -1
        best_idx = gains.argmax()
        child_weights = left[:, best_idx].copy(), right[:, best_idx].copy()
        return fit_id, (
            feature,
            float(midpoint_thresholds(*values[best_idx : best_idx + 2])),
            float(gains[best_idx]),
            *child_weights,
        )

    splits = defaultdict(list)
    for fit_id, result in blocks.map(lambda pair: find_block_split(*pair)).collect():
        splits[fit_id].append(Split(*result))
    return splits


def _select_best_stump(splits: list[Split]) -> Stump:
    """Return the stump with the highest Gini gain, or a weighted-majority stump if none gains."""
    feature, threshold, gain, left, right = max(splits, key=lambda split: split.gain)
    leaf_classes = (
        (left.argmax(), right.argmax()) if gain > 0 else [(left + right).argmax()] * 2
    )
    error = 1 - (left[leaf_classes[0]] + right[leaf_classes[1]]) / (left + right).sum()
    return Stump(
        feature, threshold, *map(int, leaf_classes), max(gain, 0.0), float(error)
    )


@dataclass(frozen=True)
class AdaBoost(Learner):
    """Fits up to ``iterations`` stumps; stops early if one is perfect or no better than chance."""

    iterations: int = 50
    learning_rate: float = 1.0

    def _extend(self, stumps: list[Stump], stump: Stump, num_classes: int) -> bool:
        """Append ``stump`` if it beats chance or is the first; return whether to keep boosting."""
        if _EPSILON <= stump.error <= 1 - 1 / num_classes - _EPSILON:
            odds = (1 - stump.error) / stump.error * (num_classes - 1)
            stumps.append(stump._replace(vote=self.learning_rate * math.log(odds)))
            return True
        if stump.error < _EPSILON or not stumps:
            stumps.append(stump)
        return False

    def _fit_each(self, training_sets: Sequence[TrainingSet], seed: int) -> list[Model]:
        num_partitions = choose_num_partitions(
            sum(training_set.points.size for training_set in training_sets)
        )
        num_classes = [len(training_set.classes) for training_set in training_sets]
        stumps: list[list[Stump]] = [[] for _ in training_sets]
        active_fits = dict(enumerate(stumps))
        blocks = cached(
            _build_sorted_blocks(union_training_sets(training_sets), num_partitions)
        )
        try:
            for _ in range(self.iterations):
                for fit_id, splits in _find_best_splits(
                    blocks, active_fits, max(num_classes)
                ).items():
                    if not self._extend(
                        stumps[fit_id], _select_best_stump(splits), num_classes[fit_id]
                    ):
                        del active_fits[fit_id]
                if not active_fits:
                    break
        finally:
            blocks.unpersist()
        return list(map(AdaBoostModel, training_sets, stumps))


class AdaBoostModel(Model):
    """An ensemble of decision stumps. A class's score is the sum of its weighted votes."""

    def __init__(self, training_set: TrainingSet, stumps: list[Stump]):
        super().__init__(training_set)
        self.stumps = stumps
        self._training_size = training_set.size

    def score(self, df: DataFrame) -> DataFrame:
        def build_vote_sql(stump: Stump, class_idx: int) -> str:
            left, right = (
                stump.vote * (leaf_class == class_idx)
                for leaf_class in (stump.left, stump.right)
            )
            goes_left = f"`{self.features[stump.feature]}` <= {stump.threshold!r}D"
            return f"if({goes_left}, {left!r}D, {right!r}D)"

        scores = (
            F.expr(
                " + ".join(build_vote_sql(stump, class_idx) for stump in self.stumps)
            )
            for class_idx in range(len(self.classes))
        )
        return df.withColumn("class_scores", F.array(*scores))

    def _by_feature(self, weights: list[float]) -> np.ndarray:
        return np.bincount(
            [stump.feature for stump in self.stumps], weights, len(self.features)
        )

    def gains(self) -> np.ndarray:
        return self._by_feature(
            [stump.gain * self._training_size for stump in self.stumps]
        )

    def importances(self) -> np.ndarray:
        """Return each feature's share of the vote weight among stumps with positive gain."""
        return shares(
            self._by_feature([stump.vote * (stump.gain > 0) for stump in self.stumps])
        )

    def most_leaves(self) -> int:
        return 1 + any(stump.gain for stump in self.stumps)
