"""Tests comparing clustering operators with brute force on synthetic data and edge cases."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortsmith.operators import cells
from cohortsmith.operators.cells import ColumnHistograms
from cohortsmith.operators.clustering import kmeans, mixture
from cohortsmith.operators.clustering.breaks import fit_natural_breaks
from cohortsmith.operators.clustering.kmeans import fit_kmeans, add_kmeans_labels
from cohortsmith.operators.clustering.mixture import fit_mixture
from cohortsmith.operators.clustering.silhouette import (
    mean_silhouette,
    compute_point_silhouettes,
)
from cohortsmith.operators.points import ConvergenceError, WeightedPoints
from tests import brute_force
from tests.support import assert_same_rows, to_sorted_tuples

FEATURE_COLUMNS = ["x", "y", "z"]


@pytest.fixture
def random():
    return np.random.default_rng(11)


def make_points_df(spark, points, **extra_columns):
    columns = dict(zip(FEATURE_COLUMNS, np.asarray(points, dtype=float).T))
    return spark.createDataFrame(pa.table(columns | extra_columns))


@pytest.mark.parametrize("coarse", [False, True])
def test_natural_breaks_are_optimal_regardless_of_histogram_resolution(
    spark, random, monkeypatch, coarse
):
    if coarse:
        monkeypatch.setattr(cells, "CELLS_PER_LOG_UNIT", 2)
        monkeypatch.setattr(cells, "CELLS_PER_ZOOM", 16)
        monkeypatch.setattr(cells, "MAX_CELLS_OPENED", 4)
    size = 1500
    columns = {
        "normal": random.normal(size=size),
        "narrow": 1e6 + random.random(size),
        "long_tail": random.pareto(1.5, size),
        "mostly_zero": np.log1p(
            random.geometric(0.01, size) * (random.random(size) < 0.1)
        ),
        "three_values": random.choice([1e-5, 2e-5, 4e-5], size),
    }
    ks = [1, 2, 4, 7]
    histograms = ColumnHistograms(
        spark.createDataFrame(pa.table(columns)), list(columns)
    )
    for name, breaks_by_k in fit_natural_breaks(
        histograms, dict.fromkeys(columns, ks)
    ).items():
        for k, breaks in breaks_by_k.items():
            expected_groups = brute_force.optimal_groups(columns[name], k)
            assert [group.count for group in breaks.groups] == list(
                map(len, expected_groups)
            ), (name, k)
            assert breaks.centres == pytest.approx(
                [group.mean() for group in expected_groups]
            )


def test_kmeans_finds_small_outlying_clusters_in_large_input(spark, random):
    centres = np.array([[0, 0, 0], [8, 0, 0], [20, 40, 0], [900, 0, 5]])
    true_labels = np.repeat(range(4), [30_000, 10_000, 500, 5])
    points = centres[true_labels] + random.normal(0, 0.5, (len(true_labels), 3))
    points[:15_000] = 0
    df = make_points_df(spark, points, planted=true_labels)
    assert (
        add_kmeans_labels(df, FEATURE_COLUMNS, {"cluster": 4})
        .where("cluster != planted")
        .count()
        == 0
    )


def test_kmeans_converges_on_unclustered_data_regardless_of_partitioning(spark, random):
    df = make_points_df(spark, random.exponential(size=(12_000, 3)))
    labelled_df = add_kmeans_labels(df, FEATURE_COLUMNS, {"cluster": 3})
    pdf = labelled_df.toPandas()
    brute_force.assert_near_optimal_kmeans(pdf[FEATURE_COLUMNS], pdf.cluster, 3)
    assert_same_rows(
        add_kmeans_labels(df.repartition(5), FEATURE_COLUMNS, {"cluster": 3}),
        labelled_df,
    )


def test_kmeans_uses_distinct_points_as_centres_when_at_most_k(spark):
    df = make_points_df(spark, [[0.1, 2]] * 3 + [[0.1, 1], [np.nan, 0]])
    models = fit_kmeans(WeightedPoints.of(df, FEATURE_COLUMNS[:2]), [1, 2, 5])
    np.testing.assert_allclose(models[1].centres, [[0.1, 1.75]])
    assert models[1].wcss == pytest.approx(0.75)
    assert models[5].centres.tolist() == [[0.1, 1], [0.1, 2]] and models[2].wcss == 0
    assert df.select(models[2].label()).toArrow()[0].to_pylist() == [1, 1, 1, 0, None]


def test_single_cluster_centre_equals_global_mean(spark, random):
    points = random.exponential(size=(20_000, 3))
    (model,) = fit_kmeans(
        WeightedPoints.of(make_points_df(spark, points), FEATURE_COLUMNS), [1]
    ).values()
    np.testing.assert_allclose(model.centres, [points.mean(axis=0)], rtol=1e-12)
    assert model.wcss == pytest.approx(
        points.var(axis=0).sum() * len(points), rel=1e-12
    )


def test_mixture_recovers_elongated_clusters_with_constant_feature(spark, random):
    true_labels = np.repeat([0, 1], 2000)
    offsets = random.normal(0, 2, 4000)
    points = np.column_stack(
        [offsets + 6 * true_labels, offsets + random.normal(0, 0.3, 4000), 0 * offsets]
    )
    df = make_points_df(spark, points, planted=true_labels)
    labelled_df = fit_mixture(WeightedPoints.of(df, FEATURE_COLUMNS), 2).assign(df)
    assert labelled_df.where("cluster != planted").count() == 0


@pytest.mark.parametrize(
    "module, limit", [(kmeans, "SETTLED_SHARE"), (mixture, "TOLERANCE")]
)
def test_fit_raises_on_non_convergence(spark, random, monkeypatch, module, limit):
    monkeypatch.setattr(module, limit, -1)
    monkeypatch.setattr(module, "MAX_ITERATIONS", 3)
    with pytest.raises(ConvergenceError):
        fit_mixture(
            WeightedPoints.of(
                make_points_df(spark, random.normal(size=(50, 3))), FEATURE_COLUMNS
            ),
            3,
        )


def test_mean_silhouette_matches_known_values(spark):
    df = make_points_df(spark, [[0], [1], [4], [6]], label=[0, 0, 1, 1])

    def compute_silhouette(labelled_df):
        return mean_silhouette(labelled_df, ["x"], "label").first().silhouette

    assert compute_silhouette(df) == pytest.approx(0.653734, abs=1e-6)
    assert compute_silhouette(df.withColumn("label", F.lit(0))) is None
    assert to_sorted_tuples(
        mean_silhouette(df.withColumn("x", F.lit(0.1)), ["x"], "label")
    ) == [(4, 0)]


@pytest.mark.parametrize("block_points", [4096, 60])
def test_silhouettes_match_brute_force_regardless_of_block_size(
    spark, random, block_points
):
    points = np.vstack(
        [random.normal(size=(400, 3)), random.integers(2, size=(200, 3))]
    )
    labels = np.r_[-4, random.integers(3, size=599)]
    trial = np.r_[np.zeros(595, dtype=int), np.ones(5, dtype=int)]
    df = make_points_df(spark, points, label=labels, trial=trial)
    scores_df = compute_point_silhouettes(
        df, FEATURE_COLUMNS, "label", ["trial"], block_points=block_points
    )
    pdf = pd.merge(df.toPandas(), scores_df.toPandas())
    assert len(pdf) == 600
    for _, group in pdf.groupby("trial"):
        expected = brute_force.silhouette_scores(group[FEATURE_COLUMNS], group.label)
        np.testing.assert_allclose(group.silhouette, expected, atol=1e-12)
