"""Tests for classification jobs, using the best depth-2 decision tree as an accuracy baseline."""

import numpy as np
import pytest

from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES
from cohortsmith.plans.features import jobs as features
from cohortsmith.plans.features.spaces import read_labelled_robust_space
from cohortsmith.plans.modelling import explanations
from cohortsmith.plans.modelling.presets import SHALLOW
from cohortsmith.plans.profiling.jobs import pca_projection
from cohortsmith.plans.segmentation.jobs import segment_robust_kmeans
from tests import brute_force
from tests.support import to_pandas_by_user, read_report

BEHAVIOUR = list(BEHAVIOUR_FEATURES)
PTF = list(PTF_FEATURES)


@pytest.fixture(scope="module", params=["medium", "clear_cut"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def behaviour(spark, tables):
    return to_pandas_by_user(features.behaviour_features(spark, tables))


@pytest.fixture(scope="module")
def labelled(spark, tables):
    return to_pandas_by_user(read_labelled_robust_space(spark, tables))


def held_out_accuracies(users, feature_cols, label_col="segment"):
    """Return test accuracies for the model, the reference tree and the majority-class baseline."""
    train = users[~users.is_test]
    test = users[users.is_test]
    tree_predictions = brute_force.tree_predictions(
        train[feature_cols], train[label_col], test[feature_cols]
    )
    predictions = test.predicted, tree_predictions, train[label_col].mode()[0]
    assert (
        abs(
            users.groupby(label_col).is_test.sum() - users.groupby(label_col).size() / 5
        )
        < 1
    ).all()
    assert (users.groupby(feature_cols).predicted.nunique() == 1).all()
    return [(test[label_col] == y_pred).mean() for y_pred in predictions]


def cross_validate_tree_f1(users, folds):
    scores = []
    for fold in range(5):
        train = users[folds != fold]
        test = users[folds == fold]
        predictions = brute_force.tree_predictions(train[PTF], train.segment, test[PTF])
        scores.append(brute_force.weighted_f1(test.segment, predictions))
    return np.mean(scores)


def test_importance_score_matches_weights_by_name(spark, tables):
    users = to_pandas_by_user(explanations.importance_score(spark, tables))
    weights = users[["days_weight", "point_weight", "request_weight"]].to_numpy()
    brute_force.assert_near_optimal_kmeans(users[PTF], users.cluster, 4)
    assert (users.predicted == users.cluster).mean() >= 0.95
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    np.testing.assert_allclose(
        users.score, (users[PTF] * weights).sum(axis=1), atol=1e-12
    )


def test_explain_segments_best_model_generalises_to_test_set(spark, tables, tmp_path):
    users = to_pandas_by_user(
        explanations.explain_segments(spark, tables, str(tmp_path))
    )
    users = users.join(to_pandas_by_user(features.box_cox_features(spark, tables)))
    brute_force.assert_near_optimal_kmeans(
        to_pandas_by_user(pca_projection(spark, tables, 2)), users.cluster, 3
    )
    recalls = users.cv_recalls.iloc[0]
    assert set(users.best_model) == {list(SHALLOW)[np.argmax(recalls)]}
    accuracy, tree_accuracy, _ = held_out_accuracies(users, BEHAVIOUR, "cluster")
    assert tree_accuracy - 0.05 <= accuracy == pytest.approx(max(recalls), abs=0.08)
    assert len(read_report(tmp_path, "cluster_importances")) == 40
    assert len(read_report(tmp_path, "cluster_test")) == 6


def test_users_are_reclustered_on_importance_weighted_features(spark, tables, tmp_path):
    users = to_pandas_by_user(
        explanations.segment_importance_weighted(spark, tables, str(tmp_path))
    )
    top_features = list(users.top_features.iloc[0])
    weights = list(users.weights.iloc[0])
    report = read_report(tmp_path, "forest_importances").sort_values("place")
    assert (report.feature[:3].tolist(), report.importance[:3].tolist()) == (
        top_features,
        weights,
    )
    expected = (
        to_pandas_by_user(features.box_cox_features(spark, tables))[top_features]
        * weights
    )
    np.testing.assert_allclose(np.stack(users.point), expected, atol=1e-9)
    brute_force.assert_near_optimal_kmeans(expected, users.cluster, 3)


def test_full_preset_forest_predicts_cluster_labels(spark, tables):
    report = (
        explanations.ptf_forest_holdout(spark, tables).toPandas().set_index("label")
    )
    assert report.f1["accuracy"] > 0.95


@pytest.mark.parametrize(
    "source, features_needed", [("small", 3), ("clear_cut", 2)], indirect=["source"]
)
def test_full_preset_models_use_discriminative_features(spark, source, features_needed):
    users = to_pandas_by_user(segment_robust_kmeans(spark, source))
    required_features = [
        name
        for name in PTF
        if users.groupby([other for other in PTF if other != name])
        .cluster.nunique()
        .max()
        > 1
    ]
    assert len(required_features) == features_needed
    importances = explanations.ptf_model_importances(spark, source).toPandas()
    assert importances.groupby("model").importance.sum().tolist() == pytest.approx(
        [1] * 4
    )
    required_importances = importances[importances.feature.isin(required_features)]
    assert (required_importances.gain > 0).all() and (
        required_importances.importance > 0.05
    ).all()
