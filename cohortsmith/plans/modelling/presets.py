"""Hyperparameter presets for five tree models in three sizes. Model order breaks ties."""

from __future__ import annotations

from dataclasses import replace

from cohortsmith.operators.classification.adaboost import AdaBoost
from cohortsmith.operators.classification.base import Learner
from cohortsmith.operators.classification.boosting import BoostedTrees
from cohortsmith.operators.classification.forest import DecisionTree, RandomForest

MAX_LEAVES = 31


def _build_preset(
    tree: DecisionTree, forest: RandomForest, adaboost: AdaBoost, boosted: BoostedTrees
) -> dict[str, Learner]:
    return {
        "decision_tree": tree,
        "random_forest": forest,
        "adaboost": adaboost,
        "boosted_trees": boosted,
        "leaf_capped_boosting": replace(boosted, learning_rate=0.1).with_leaf_budget(
            MAX_LEAVES
        ),
    }


# Small enough to be interpretable.
SHALLOW = _build_preset(
    DecisionTree(depth=2, min_split=30, min_leaf=10),
    RandomForest(trees=10, depth=2, min_split=30, min_leaf=10),
    AdaBoost(iterations=10, learning_rate=0.1),
    BoostedTrees(iterations=10, depth=2, learning_rate=0.1, l1=0.1),
)

# For quick experiments: a model comparison runs much faster than with FULL.
MEDIUM = _build_preset(
    DecisionTree(depth=6, min_leaf=5),
    RandomForest(trees=20, depth=8, min_leaf=2),
    AdaBoost(iterations=30, learning_rate=0.5),
    BoostedTrees(iterations=5, depth=5),
)

# Conventional defaults: fully grown trees, 100 trees per forest, 100 boosting iterations.
FULL = _build_preset(DecisionTree(), RandomForest(), AdaBoost(), BoostedTrees())

PRESETS = {"shallow": SHALLOW, "medium": MEDIUM, "full": FULL}
