"""Tests for deep trees too large for the driver, including a comparison with brute-force split search."""

import numpy as np
import pyarrow as pa
import pytest

from cohortsmith.operators.classification import forest, stored_trees
from cohortsmith.operators.classification.base import TrainingSet
from cohortsmith.operators.classification.forest import DecisionTree, RandomForest
from cohortsmith.operators.classification.validation import CrossValidator
from tests import brute_force


@pytest.fixture
def always_stored(monkeypatch):
    monkeypatch.setattr(forest, "MAX_DRIVER_LEAVES", 0)


def test_large_forest_is_not_built_on_driver(spark, monkeypatch):
    monkeypatch.delattr(forest, "RandomForestClassifier")
    df = spark.range(12_000).selectExpr(
        "id AS x", "id % 7 AS y", "int(id / 4000) AS label"
    )
    model = RandomForest().fit(TrainingSet.of(df, ["x", "y"], "label"))
    assert model.predict(df).where("predicted = label").count() == 12_000
    assert model.ranked_features()["x"] > 0.99


def test_large_decision_tree_is_not_built_on_driver(spark, monkeypatch):
    monkeypatch.delattr(forest, "RandomForestClassifier")
    df = spark.range(12_000).selectExpr(
        "id AS x", "id % 7 AS y", "int(id / 4000) AS label"
    )
    model = DecisionTree().fit(TrainingSet.of(df, ["x", "y"], "label"))
    assert model.predict(df).where("predicted = label").count() == 12_000
    assert model.most_leaves() == 3


@pytest.mark.usefixtures("always_stored")
def test_tree_built_from_subtrees_selects_best_split_at_each_node(spark, monkeypatch):
    monkeypatch.setattr(stored_trees, "SUBTREE_POINTS", 500)
    rng = np.random.default_rng(5)
    x, y = rng.integers(200, size=(2, 2000))
    labels = np.where(x < 80, 3, (x + y + rng.integers(90, size=2000)) // 70 % 3)
    df = spark.createDataFrame(pa.table({"x": x, "y": y, "label": labels}))
    estimator = DecisionTree(depth=6, min_split=40, min_leaf=10)
    model = estimator.fit(TrainingSet.of(df, ["x", "y"], "label"))
    predictions_pdf = model.predict(df).toPandas()
    features_pdf = predictions_pdf[["x", "y"]]
    expected = brute_force.tree_predictions(
        features_pdf, predictions_pdf.label, features_pdf, 6, 40, 10
    )
    assert (predictions_pdf.predicted == expected).all()
    assert len(predictions_pdf) == 2000 and model.stored.subtrees.count() > 3
    expected_gain = (
        np.square(np.stack(predictions_pdf.class_scores)).sum()
        - np.square(np.bincount(labels)).sum() / 2000
    )
    assert model.gains().sum() == pytest.approx(expected_gain)


@pytest.mark.usefixtures("always_stored")
def test_stored_forest_applies_sample_weights_and_scores_edge_cases(spark):
    train_df = spark.createDataFrame(
        [(0, 0, 18_000), (0, 1, 2000)], "x int, label int, rows int"
    )
    model = RandomForest(trees=20).fit(TrainingSet.of(train_df, ["x"], "label", "rows"))
    edge_cases_df = spark.createDataFrame([(None,), (5,), (5,)], "x int")
    scores = [row.class_scores for row in model.predict(edge_cases_df).collect()]
    np.testing.assert_allclose(scores, [[0.9, 0.1]] * 3, atol=0.01)
    assert (
        model.predict(edge_cases_df.limit(0)).collect() == []
        and model.most_leaves() == 1
    )


def test_cross_validation_applies_driver_leaf_limit_across_all_folds(
    spark, monkeypatch
):
    monkeypatch.delattr(forest, "RandomForestClassifier")
    monkeypatch.setattr(forest, "MAX_DRIVER_LEAVES", 150)
    df = spark.range(200).selectExpr(
        "int(id % 2) fold", "id DIV 2 x", "int(id / 50) label"
    )
    estimators = {"tree": DecisionTree(), "forest": RandomForest(trees=9)}
    validator = CrossValidator(df, ["x"], "label", estimators, folds=2)
    scores = dict(validator.ranking("f1").select("model", "mean_score").collect())
    assert scores["tree"] == 1 and scores["forest"] > 0.95
