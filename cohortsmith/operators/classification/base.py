"""Shared training data representation and base classes for classifiers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import index_of_max
from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators.points import WEIGHT, WeightedPoints
from cohortsmith.operators.relational import union_with_label
from cohortsmith.runtime import map_concurrently, create_small_dataframe

MAX_CLASSES = 100


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows stored as weighted points, prepared once and reused across fits."""

    points: WeightedPoints
    features: tuple[str, ...]
    label: str
    classes: tuple[int, ...]
    size: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        weight_col: str | None = None,
    ) -> TrainingSet:
        """Build a training set. Labels can be any integers; ``weight_col`` holds row counts."""
        single_part_df = df.withColumn("_part", F.lit(0))
        return cls.per_part(
            single_part_df, feature_cols, label_col, "_part", 1, weight_col
        )[0]

    @classmethod
    def per_part(
        cls,
        df: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        part_col: str,
        num_parts: int,
        weight_col: str | None = None,
    ) -> list[TrainingSet]:
        """Build one set per ``part_col`` value in ``range(num_parts)``, checkpointed together."""
        columns = (*feature_cols, label_col)
        points_df = WeightedPoints.of(df, [part_col, *columns], weight_col).frame
        class_counts = points_df.groupBy(part_col, label_col).agg(
            F.count("*"), F.sum(WEIGHT)
        )
        class_counts = sorted(class_counts.limit(num_parts * MAX_CLASSES + 1).collect())
        if len({row[label_col] for row in class_counts}) > MAX_CLASSES:
            raise ValueError(f"{label_col} has more than {MAX_CLASSES} classes")

        def build_training_set(part_id: int) -> TrainingSet:
            part_counts = [row[1:] for row in class_counts if row[part_col] == part_id]
            labels, point_counts, row_counts = (
                zip(*part_counts) if part_counts else [()] * 3
            )
            part_df = points_df.filter(F.col(part_col) == part_id).drop(part_col)
            points = WeightedPoints(part_df, columns, sum(point_counts))
            return cls(
                points,
                tuple(feature_cols),
                label_col,
                tuple(map(int, labels)),
                sum(row_counts),
            )

        return [build_training_set(part_id) for part_id in range(num_parts)]

    def class_index(self) -> Column:
        """Return the zero-based index of each row's label in ``classes``."""
        return (
            F.array_position(F.lit(list(self.classes)), F.col(self.label).cast("int"))
            - 1
        )


def shares(values: np.ndarray) -> np.ndarray:
    """Normalize ``values`` to sum to 1 along the last axis, leaving all-zero slices unchanged."""
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


class Model(ABC):
    """A fitted classifier."""

    def __init__(self, training_set: TrainingSet):
        self.spark = training_set.points.frame.sparkSession
        self.features = training_set.features
        self.classes = training_set.classes

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add ``class_scores``: one score per class, in ascending label order."""

    @abstractmethod
    def gains(self) -> np.ndarray:
        """Return the total impurity or loss reduction from splits on each feature."""

    def importances(self) -> np.ndarray:
        """Return normalized feature importances, or all zeros if the model has no splits."""
        return shares(self.gains())

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``class_scores`` and ``predicted``, the top-scoring class (lowest label on ties)."""
        classes = F.lit(list(self.classes)).cast("array<int>")
        prediction = F.get(classes, index_of_max(F.col("class_scores")))
        return self.score(df).withColumn("predicted", prediction)

    def ranked_features(self) -> dict[str, float]:
        """Return importances by feature, in descending order with ties broken by name."""
        pairs = zip(self.features, self.importances().tolist())
        return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))

    def importance_table(self) -> DataFrame:
        """Return ``(feature, importance, gain, place)`` rows in descending order of importance."""
        gains = dict(zip(self.features, self.gains().tolist()))
        rows = (
            (name, importance, gains[name], rank)
            for rank, (name, importance) in enumerate(
                self.ranked_features().items(), start=1
            )
        )
        schema = "feature string, importance double, gain double, place int"
        return create_small_dataframe(self.spark, rows, schema)

    @abstractmethod
    def most_leaves(self) -> int:
        """Return the leaf count of the model's largest tree."""


class ConstantModel(Model):
    """A model that predicts the only class in the training set, or null if there is none."""

    def score(self, df: DataFrame) -> DataFrame:
        scores = F.array_repeat(F.lit(1.0), len(self.classes))
        return df.withColumn("class_scores", scores)

    def gains(self) -> np.ndarray:
        return np.zeros(len(self.features))

    def most_leaves(self) -> int:
        return 1


class Learner(ABC):
    """An algorithm and its hyperparameters. Learners that compare equal fit identical models."""

    def fit(self, training_set: TrainingSet, seed: int = DEFAULT_SEED) -> Model:
        """Fit a model."""
        return self.fit_each([training_set], seed)[0]

    def fit_each(
        self, training_sets: Sequence[TrainingSet], seed: int = DEFAULT_SEED
    ) -> list[Model]:
        """Fit one model per training set (e.g. per fold). All sets must have the same features."""
        trainable_sets = [ts for ts in training_sets if len(ts.classes) > 1]
        models = iter(self._fit_each(trainable_sets, seed) if trainable_sets else [])
        return [
            next(models) if len(ts.classes) > 1 else ConstantModel(ts)
            for ts in training_sets
        ]

    @abstractmethod
    def _fit_each(self, training_sets: Sequence[TrainingSet], seed: int) -> list[Model]:
        """Fit one model per training set, given at least one set and two or more classes in each."""


def fit_all_to_each(
    training_sets: Sequence[TrainingSet],
    learners: Mapping[str, Learner],
    seed: int = DEFAULT_SEED,
) -> dict[str, list[Model]]:
    """Fit named learners concurrently on every training set. Duplicate learners share models."""
    unique_learners = list(dict.fromkeys(learners.values()))
    spark = training_sets[0].points.frame.sparkSession
    models = map_concurrently(
        spark, lambda learner: learner.fit_each(training_sets, seed), unique_learners
    )
    return {
        name: models[unique_learners.index(learner)]
        for name, learner in learners.items()
    }


def fit_all(
    training_set: TrainingSet, learners: Mapping[str, Learner], seed: int = DEFAULT_SEED
) -> dict[str, Model]:
    """Run :func:`fit_all_to_each` on a single training set."""
    return {
        name: model
        for name, (model,) in fit_all_to_each([training_set], learners, seed).items()
    }


def importance_tables(models: Mapping[str, Model]) -> DataFrame:
    """Union the models' importance tables, with each model's name in a ``model`` column."""
    spark = next(iter(models.values())).spark
    tables = map_concurrently(spark, Model.importance_table, models.values())
    return union_with_label(dict(zip(models, tables)), "model")
