"""Classification metrics, all derived from one small table of confusion counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import ratio_or_zero
from cohortsmith.operators.points import WEIGHT, aggregate_duplicate_points
from cohortsmith.runtime import checkpoint_frame

METRICS = ("precision", "recall", "f1")


def confusion_counts(
    predictions_df: DataFrame,
    label_col: str,
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Count ``users`` by group, true label and ``predicted`` class."""
    counts_df = aggregate_duplicate_points(
        predictions_df, [*group_cols, label_col, "predicted"], weight_col
    )
    return counts_df.withColumnRenamed(WEIGHT, "users")


def per_class_metrics(
    confusion_df: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support per true or predicted ``class``, with 0/0 as 0."""
    actual = F.col(label_col)
    predicted = F.col("predicted")
    target_class = F.col("class")

    def count_users_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("users"))))

    support = count_users_if(actual == target_class)
    predicted_count = count_users_if(predicted == target_class)
    true_positives = count_users_if(actual == predicted)
    row_classes = F.array_distinct(F.array_compact(F.array(actual, predicted)))
    return (
        confusion_df.withColumn("class", F.explode(row_classes))
        .groupBy(*group_cols, target_class)
        .agg(
            ratio_or_zero(true_positives, predicted_count).alias("precision"),
            ratio_or_zero(true_positives, support).alias("recall"),
            ratio_or_zero(true_positives * 2, predicted_count + support).alias("f1"),
            support.alias("support"),
        )
    )


def _weighted_mean(measure: str) -> Column:
    return ratio_or_zero(F.sum(F.col(measure) * F.col("support")), F.sum("support"))


def weighted_metrics(
    confusion_df: DataFrame, label_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each metric's support-weighted mean across classes, per group."""
    means = (_weighted_mean(measure).alias(measure) for measure in METRICS)
    return (
        per_class_metrics(confusion_df, label_col, group_cols)
        .groupBy(*group_cols)
        .agg(*means)
    )


def classification_report(predictions_df: DataFrame, label_col: str) -> DataFrame:
    """Return per-class metrics followed by ``accuracy``, ``macro avg`` and ``weighted avg``."""
    metrics_df = checkpoint_frame(
        per_class_metrics(confusion_counts(predictions_df, label_col), label_col)
    )
    aggregators = {
        "accuracy": lambda measure: _weighted_mean("recall"),
        "macro avg": F.avg,
        "weighted avg": _weighted_mean,
    }
    summary_rows = (
        F.struct(
            F.lit(name).alias("label"),
            *(aggregate(measure).alias(measure) for measure in METRICS),
            F.sum("support").alias("support"),
        )
        for name, aggregate in aggregators.items()
    )
    summary_df = metrics_df.agg(F.array(*summary_rows).alias("rows")).select(
        F.inline("rows")
    )
    per_class_df = metrics_df.select(
        F.col("class").cast("string").alias("label"), *METRICS, "support"
    )
    return per_class_df.unionByName(summary_df.filter(F.col("support") > 0))
