"""Cross-validation and model selection. Folds and models are fitted concurrently."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.functions.randomness import DEFAULT_SEED
from cohortsmith.operators.classification.base import (
    Learner,
    TrainingSet,
    fit_all_to_each,
)
from cohortsmith.operators.classification.metrics import (
    confusion_counts,
    weighted_metrics,
)
from cohortsmith.operators.classification.oversampling import oversample
from cohortsmith.operators.points import WEIGHT, aggregate_duplicate_points
from cohortsmith.operators.relational import union_by_name, union_with_label
from cohortsmith.operators.sampling import NUM_FOLDS
from cohortsmith.runtime import map_concurrently, checkpoint_frame

# Round mean scores to this many decimals so that summation order cannot break ties.
_SCORE_DECIMALS = 13


def _replicate_to_training_folds(df: DataFrame, folds: int) -> DataFrame:
    """Replicate each row to every fold but its own, setting ``fold`` to the fold it trains."""
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(folds - 1)), F.col("fold"))
    return df.withColumn("fold", F.explode(other_folds))


class CrossValidator:
    """Fits each named learner once per ``fold``, training on the rows of the other folds.

    Rows with a null fold are excluded. If ``oversample_key`` (the unique row key) is given, each
    training set is oversampled separately, so held-out rows cannot leak into synthetic ones.

    Attributes:
        confusion: ``users`` per ``model``, ``fold``, true label and ``predicted`` class.
        training_sizes: The number of training rows for each fold.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        learners: Mapping[str, Learner],
        folds: int = NUM_FOLDS,
        seed: int = DEFAULT_SEED,
        oversample_key: str | None = None,
    ):
        self._label, self._names = label, list(learners)
        columns = ["fold", label, *features]
        df = df.filter(F.col("fold").isNotNull())
        points_df = checkpoint_frame(aggregate_duplicate_points(df, columns))
        training_df = _replicate_to_training_folds(points_df, folds)
        if oversample_key:
            replicated_df = _replicate_to_training_folds(df, folds)
            balanced_df = oversample(
                replicated_df, oversample_key, features, label, by=["fold"], seed=seed
            )
            training_df = aggregate_duplicate_points(balanced_df, columns)
        training_sets = TrainingSet.per_part(
            training_df, features, label, "fold", folds, WEIGHT
        )
        self.training_sizes = tuple(training_set.size for training_set in training_sets)
        self._models = fit_all_to_each(training_sets, learners, seed)

        def compute_confusion(model_name: str) -> DataFrame:
            return checkpoint_frame(
                confusion_counts(
                    self.predict(points_df, model_name), label, ["fold"], WEIGHT
                )
            )

        # Score one model at a time, with its folds in parallel, to avoid overloading the driver.
        confusion_dfs = map(compute_confusion, learners)
        self.confusion = union_with_label(dict(zip(learners, confusion_dfs)), "model")

    def predict(self, df: DataFrame, model_name: str) -> DataFrame:
        """Add each row's out-of-fold prediction as the ``predicted`` column."""
        fold_models = self._models[model_name]

        def predict_fold(fold: int) -> DataFrame:
            return fold_models[fold].predict(df.filter(F.col("fold") == fold))

        return union_by_name(
            map_concurrently(df.sparkSession, predict_fold, range(len(fold_models)))
        )

    def fold_scores(self, metric: str) -> DataFrame:
        """Return ``(model, fold, score)`` for non-empty folds, using a support-weighted metric."""
        metrics_df = weighted_metrics(self.confusion, self._label, ["model", "fold"])
        return metrics_df.select("model", "fold", F.col(metric).alias("score"))

    def ranking(self, metric: str) -> DataFrame:
        """Rank the models as ``(model, mean_score, place)``, breaking ties by learner order."""
        learner_order = F.array_position(F.lit(self._names), F.col("model"))
        return (
            self.fold_scores(metric)
            .groupBy("model")
            .agg(F.round(F.avg("score"), _SCORE_DECIMALS).alias("mean_score"))
            .withColumn(
                "place",
                F.row_number().over(
                    Window.orderBy(F.desc("mean_score"), learner_order)
                ),
            )
        )
