"""Tests for classifiers, evaluation metrics and oversampling on synthetic data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext

from cohortsmith.operators.classification import boosting
from cohortsmith.operators.classification.adaboost import AdaBoost
from cohortsmith.operators.classification.base import TrainingSet
from cohortsmith.operators.classification.boosting import BoostedTrees
from cohortsmith.operators.classification.forest import DecisionTree, RandomForest
from cohortsmith.operators.classification.metrics import classification_report
from cohortsmith.operators.classification.neighbours import nearest_neighbours
from cohortsmith.operators.classification.oversampling import oversample
from cohortsmith.operators.classification.validation import CrossValidator
from cohortsmith.plans.modelling.presets import FULL, SHALLOW
from cohortsmith.runtime import map_concurrently
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_tuples

FEATURES = ["noise", "signal", "flat"]


@pytest.fixture
def random():
    return np.random.default_rng(3)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def planted(spark, random):
    """Imbalanced classes (60%, 25%, 15%) determined by one feature, with some label noise."""
    signal = random.integers(100, size=3000)
    label = np.array([-1, 4, 9])[np.searchsorted([59, 84], signal)]
    label[:60] = random.permutation(label[:60])
    noise = random.integers(10, size=3000)
    return table(
        spark, id=range(3000), noise=noise, signal=signal, flat=noise * 0, label=label
    )


@pytest.mark.parametrize("name", SHALLOW)
def test_each_model_ranks_informative_feature_first(planted, name):
    model = SHALLOW[name].fit(
        TrainingSet.of(planted.where("id < 2400"), FEATURES, "label")
    )
    holdout_pdf = model.predict(planted.where("id >= 2400")).toPandas()
    assert (holdout_pdf.predicted == holdout_pdf.label).mean() > 0.8
    importances = model.ranked_features()
    assert list(importances)[0] == "signal" and importances["flat"] == 0
    assert sum(importances.values()) == pytest.approx(1)


@pytest.mark.parametrize("learner", [*SHALLOW.values(), *FULL.values()], ids=repr)
def test_predicts_majority_class_when_features_are_constant(spark, learner):
    df = table(spark, x=[1.0] * 30, label=[5] * 25 + [2] * 5)
    model = learner.fit(TrainingSet.of(df, ["x"], "label"))
    assert set(model.predict(df).toPandas().predicted) == {5}
    assert (model.importances().tolist(), model.most_leaves()) == ([0], 1)


@pytest.mark.parametrize("sizes, leaves", [((10, 20), 2), ((10, 19), 1), ((9, 40), 1)])
def test_min_split_and_min_leaf_count_rows_not_distinct_points(spark, sizes, leaves):
    values = np.repeat([0, 1], sizes)
    training_set = TrainingSet.of(table(spark, x=values, label=values), ["x"], "label")
    model = DecisionTree(depth=2, min_split=30, min_leaf=10).fit(training_set)
    assert model.most_leaves() == leaves
    assert model.gains()[0] == pytest.approx(
        (leaves - 1) * 2 * np.prod(sizes) / sum(sizes)
    )


def test_random_forest_is_independent_of_partitioning(planted):
    baseline_df, repartitioned_df = (
        RandomForest(trees=5, depth=4)
        .fit(TrainingSet.of(df, FEATURES, "label"))
        .predict(planted)
        for df in (planted, planted.repartition(7))
    )
    assert_same_rows(baseline_df, repartitioned_df)


def test_random_forest_preserves_weight_of_duplicate_points(spark):
    label = np.repeat([0, 1], [18_000, 2000])
    df = table(spark, x=np.zeros(len(label)), label=label)
    forest = RandomForest(trees=20).fit(TrainingSet.of(df, ["x"], "label"))
    assert forest.predict(df).first().class_scores == pytest.approx(
        [0.9, 0.1], abs=0.01
    )


@pytest.mark.parametrize("depth", [2, 30])
def test_weighted_point_variance_across_trees_matches_bootstrap(spark, depth):
    df = table(spark, x=[0, 0], label=[0, 1], rows=[45_000, 5_000])
    training_set = TrainingSet.of(df, ["x"], "label", "rows")
    forest = RandomForest(trees=60, depth=depth, min_split=30).fit(training_set)
    stddev = np.std([tree.stats[1] / tree.stats.sum() for tree in forest.trees])
    assert stddev == pytest.approx(np.sqrt(0.1 * 0.9 / 50_000), rel=0.3)


def test_leaf_budget_caps_leaves_per_tree(planted):
    learner = BoostedTrees(iterations=2).with_leaf_budget(7)
    assert (
        2 <= learner.fit(TrainingSet.of(planted, FEATURES, "label")).most_leaves() <= 7
    )


def reference_tree_values(points, gradients, hessians, depth):
    """Return each point's leaf value in an exact greedy second-order tree (L1=0.1, L2=1)."""

    def soft_threshold_gradient(mask):
        return np.sign(gradients[mask].sum()) * max(abs(gradients[mask].sum()) - 0.1, 0)

    def score_leaves(*masks):
        return sum(
            soft_threshold_gradient(mask) ** 2 / (hessians[mask].sum() + 1)
            for mask in masks
        )

    values = np.full(len(points), -soft_threshold_gradient(...) / (hessians.sum() + 1))
    left_masks = (
        column <= threshold
        for column in points.T
        for threshold in np.unique(column)
        if depth
    )
    valid_splits = [
        left
        for left in left_masks
        if min(hessians[left].sum(), hessians[~left].sum()) >= 1
    ]
    best_split = max(
        valid_splits, key=lambda left: score_leaves(left, ~left), default=None
    )
    if (
        best_split is not None
        and score_leaves(best_split, ~best_split) > score_leaves(...) + 1e-6
    ):
        for child in (best_split, ~best_split):
            values[child] = reference_tree_values(
                points[child], gradients[child], hessians[child], depth - 1
            )
    return values


@pytest.mark.parametrize("tasks_collected", [8, 0])
def test_gradient_boosting_matches_reference_implementation(
    planted, monkeypatch, tasks_collected
):
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "MAX_TASKS_COLLECTED", tasks_collected)
    training_set = TrainingSet.of(planted, FEATURES, "label")
    model = BoostedTrees(iterations=5, depth=3, l1=0.1).fit(training_set)
    pdf = model.predict(planted).toPandas()
    points = pdf[FEATURES].to_numpy()
    one_hot_labels = np.equal.outer([-1, 4, 9], pdf.label.to_numpy())
    margins = np.zeros(one_hot_labels.shape)
    for _ in range(5):
        probabilities = np.exp(margins) / np.exp(margins).sum(axis=0)
        for class_margins, p, y in zip(margins, probabilities, one_hot_labels):
            class_margins += 0.3 * reference_tree_values(
                points, p - y, 2 * p * (1 - p), 3
            )
    np.testing.assert_allclose(np.stack(pdf.class_scores), margins.T, atol=1e-9)


def test_boosting_computes_margins_once_per_round(spark, planted, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_margins = boosting.Round.margins

    class CountingRound(boosting.Round):
        def margins(self, points):
            call_count.add(1)
            return original_margins(self, points)

    monkeypatch.setattr(boosting, "Round", CountingRound)
    BoostedTrees(iterations=6, depth=2).fit(TrainingSet.of(planted, FEATURES, "label"))
    assert call_count.value == 5


def test_boosting_job_count_is_independent_of_rounds_on_small_input(spark, planted):
    training_set = TrainingSet.of(planted, FEATURES, "label")
    sc = spark.sparkContext

    def count_jobs(iterations):
        sc.setJobGroup(f"rounds-{iterations}", "")
        assert (
            len(BoostedTrees(iterations=iterations, depth=2).fit(training_set).rounds)
            == iterations
        )
        return len(sc.statusTracker().getJobIdsForGroup(f"rounds-{iterations}"))

    # Adaptive query execution can add or remove a job or two while computing split thresholds.
    short_run_jobs, long_run_jobs = map_concurrently(spark, count_jobs, [1, 12])
    assert long_run_jobs == pytest.approx(short_run_jobs, abs=2)


def test_boosting_splits_on_executors_and_small_and_large_paths_match(
    planted, monkeypatch
):
    split_level = BoostedTrees._split_level

    def split_on_executor_only(*args):
        return (
            split_level(*args)
            if TaskContext.get()
            else pytest.fail("split on the driver")
        )

    monkeypatch.setattr(boosting._TreeBuilder, "_split_level", split_on_executor_only)
    input_dfs = planted, planted.where("label != 4")
    training_sets = [TrainingSet.of(df, FEATURES, "label") for df in input_dfs]
    learner = BoostedTrees(iterations=3, depth=3)
    small_path_models = learner.fit_each(training_sets)
    monkeypatch.setattr(boosting, "MAX_POINTS_COLLECTED", 10)
    monkeypatch.delattr(BoostedTrees, "_boost_by_fit")
    for small_path_model, large_path_model in zip(
        small_path_models, learner.fit_each(training_sets), strict=True
    ):
        assert small_path_model.most_leaves() > 1
        np.testing.assert_allclose(
            np.array(small_path_model.rounds),
            np.array(large_path_model.rounds),
            atol=1e-9,
        )


def test_adaboost_runs_two_stages_per_iteration(spark, planted):
    training_set = TrainingSet.of(planted, FEATURES, "label")
    sc = spark.sparkContext

    def count_stages(iterations):
        sc.setJobGroup(f"stumps-{iterations}", "")
        assert (
            len(AdaBoost(iterations=iterations).fit(training_set).stumps) == iterations
        )
        job_ids = sc.statusTracker().getJobIdsForGroup(f"stumps-{iterations}")
        return sum(
            len(sc.statusTracker().getJobInfo(job_id).stageIds) for job_id in job_ids
        )

    short_run_stages, long_run_stages = map_concurrently(spark, count_stages, [1, 4])
    assert long_run_stages - short_run_stages == 6


def test_adaboost_stumps_are_unchanged_when_ties_span_arrow_batches(spark, planted):
    training_set = TrainingSet.of(planted, FEATURES, "label")
    baseline_model = AdaBoost(iterations=5).fit(training_set)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        np.testing.assert_allclose(
            AdaBoost(iterations=5).fit(training_set).stumps, baseline_model.stumps
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_skewed_weights_do_not_reduce_boosting_split_candidates(spark):
    columns = "id AS x", "int(id >= 500) AS label", "if(id = 0, 1000000, 1) AS rows"
    df = spark.range(1000).selectExpr(*columns)
    model = BoostedTrees(iterations=1, depth=1).fit(
        TrainingSet.of(df, ["x"], "label", "rows")
    )
    assert model.predict(df).where("predicted != label").count() == 0


def test_adaboost_matches_reference_implementation(planted):
    training_set = TrainingSet.of(planted, FEATURES, "label")
    model = AdaBoost(iterations=8, learning_rate=0.7).fit(training_set)
    pdf = model.predict(planted).toPandas()
    points = pdf[FEATURES].to_numpy()
    y_true = np.unique(pdf.label, return_inverse=True)[1]
    weights, votes = np.ones(len(pdf)), np.zeros((len(pdf), 3))
    for _ in range(8):
        weights /= weights.sum()
        _, feature, threshold = brute_force.best_split(points, y_true, weights)
        left = points[:, feature] <= threshold
        leaf_classes = [
            np.bincount(y_true, weights * mask).argmax() for mask in (left, ~left)
        ]
        y_pred = np.where(left, *leaf_classes)
        error = weights @ (y_pred != y_true)
        stump_weight = 0.7 * (np.log((1 - error) / error) + np.log(2))
        votes[np.arange(len(pdf)), y_pred] += stump_weight
        weights *= np.exp(stump_weight * (y_pred != y_true))
    np.testing.assert_allclose(np.stack(pdf.class_scores), votes)


def test_adaboost_stops_early_on_perfect_stump_with_close_values(spark):
    df = table(spark, x=[1e6, 1e6 + 1, 1e6 + 2], label=[0, 1, 1])
    model = AdaBoost().fit(TrainingSet.of(df, ["x"], "label"))
    assert len(model.stumps) == 1
    assert model.predict(df).where("predicted != label").count() == 0


def test_cross_validation_excludes_held_out_fold_from_training(spark):
    fold = np.repeat(range(5), 20)
    df = table(spark, id=range(100), fold=fold, x=fold, label=fold)
    for key in (None, "id"):
        validator = CrossValidator(
            df, ["x"], "label", {"tree": DecisionTree()}, oversample_key=key
        )
        assert validator.training_sizes == (80,) * 5
        assert to_sorted_tuples(validator.ranking("f1")) == [("tree", 0, 1)]


def test_classification_report_matches_known_values(spark):
    df = table(spark, label=[0, 0, 1, 1, 2], predicted=[0, 1, 1, 1, 3])
    report = classification_report(df, "label").toPandas().set_index("label")
    expected = {
        "0": [1, 1 / 2, 2 / 3, 2],
        "1": [2 / 3, 1, 4 / 5, 2],
        "2": [0, 0, 0, 1],
        "3": [0, 0, 0, 0],
        "accuracy": [0.6, 0.6, 0.6, 5],
        "macro avg": [5 / 12, 3 / 8, 11 / 30, 5],
        "weighted avg": [2 / 3, 0.6, 44 / 75, 5],
    }
    np.testing.assert_allclose(report.sort_index(), list(expected.values()))


@pytest.mark.parametrize("region_points", [1024, 20])
def test_nearest_neighbours_are_exact_across_regions(spark, random, region_points):
    lattice = np.unique(random.integers(7, size=(400, 3)), axis=0)
    points = np.vstack([random.normal(size=(900, 3)) ** 3, lattice, [[1e6, 0, 0]]])
    group = np.r_[7, 8, 8, 8, random.integers(2, size=len(points) - 4)]
    df = table(spark, id=range(len(points)), group=group, **dict(zip("xyz", points.T)))
    distances = brute_force.pairwise_distances(points, points)
    distances[(group[:, None] != group) | np.eye(len(points), dtype=bool)] = np.inf
    expected = {
        (point_id, neighbour_id, rank)
        for point_id, row in enumerate(distances)
        for rank, neighbour_id in enumerate(row.argsort(kind="stable")[:5], start=1)
        if row[neighbour_id] < np.inf
    }
    actual = to_sorted_tuples(
        nearest_neighbours(df, "id", "xyz", "group", 5, region_points)
    )
    assert set(actual) == expected and len(actual) == len(expected)


@pytest.mark.usefixtures("many_partitions")
def test_oversampling_interpolates_between_same_class_neighbours(spark, random):
    label = np.repeat([0, 1, 2, 3], [4000, 300, 3, 1])
    points = random.geometric(0.3, (len(label), 2)).astype(float)
    df = table(spark, id=range(len(label)), label=label, x=points[:, 0], y=points[:, 1])
    balanced_df = oversample(df, "id", ["x", "y"], "label")
    assert_same_rows(
        oversample(df.repartition(3), "id", ["x", "y"], "label"), balanced_df
    )
    assert_same_rows(balanced_df.where("NOT synthetic").select(*df.columns), df)
    balanced_pdf = balanced_df.toPandas()
    assert balanced_pdf.label.value_counts().tolist() == [4000] * 4

    synthetic = balanced_pdf[balanced_pdf.synthetic].astype({"neighbour_id": int})
    start = points[synthetic.id]
    end = points[synthetic.neighbour_id]
    np.testing.assert_allclose(
        synthetic[["x", "y"]], start + synthetic[["gap"]].to_numpy() * (end - start)
    )
    assert (label[synthetic.id] == synthetic.label).all() and (
        label[synthetic.neighbour_id] == synthetic.label
    ).all()
    assert ((synthetic.id == synthetic.neighbour_id) == (synthetic.label == 3)).all()
    assert (
        np.abs(np.sort(synthetic.gap) - np.linspace(0, 1, len(synthetic))).max() < 0.02
    )
    assert synthetic.id.nunique() == 304
    neighbours_by_id = synthetic.groupby("id").neighbour_id.agg(set)
    assert (
        pd.Series(map(len, neighbours_by_id)).mode()[0]
        == max(map(len, neighbours_by_id))
        == 5
    )
    for point_id, neighbour_ids in neighbours_by_id.items():
        distances = np.linalg.norm(points - points[point_id], axis=1)
        assert (
            distances[list(neighbour_ids)].max()
            <= np.sort(distances[label == label[point_id]])[:6].max()
        )
