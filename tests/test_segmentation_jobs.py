"""Validate the segmentation jobs against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from cohortsmith.operators.features import BEHAVIOUR_FEATURES, PTF_FEATURES
from cohortsmith.plans.features import jobs as features
from cohortsmith.plans.features.spaces import PPF_WEIGHTS
from cohortsmith.plans.inputs import read_labels
from cohortsmith.plans.profiling.jobs import pca_projection
from cohortsmith.plans.segmentation import diagnostics, jobs, methods, rescoring, study
from cohortsmith.sources import schemas
from tests import brute_force
from tests.support import (
    add_parquet_file,
    at,
    to_pandas_by_user,
    read_report,
    read_tables,
    to_sorted_tuples,
    write_tables,
)

PTF_COLUMNS = list(PTF_FEATURES)
SCORE_COLUMNS = ["point_score", "days_score", "request_score"]


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scaled(spark, tables):
    return to_pandas_by_user(features.robust_scale(spark, tables))


@pytest.fixture(scope="module")
def labelled(spark, tables, scaled):
    return scaled.join(
        to_pandas_by_user(read_labels(spark, tables, "ptf_segment")), how="inner"
    )


@pytest.fixture(scope="module")
def parts(spark, tables):
    return to_pandas_by_user(features.ptf_scale(spark, tables))


@pytest.fixture(scope="module")
def variation(parts):
    """Return expected CVs and weights by method, using each score component's optimal clusters."""

    def compute_min_cv(cv_fn):
        return pd.Series(
            {
                name: min(
                    cv_fn(group.std(ddof=1) * (np.ptp(group) > 0), group.mean())
                    for group in brute_force.optimal_groups(parts[name].to_numpy(), k)
                    if len(group) > 1 and group.mean()
                )
                for name, k in {"t": 4, "f": 4, "p": 2}.items()
            }
        )

    signed_cv = compute_min_cv(lambda s, m: s / (m + 1e-6))
    abs_cv = compute_min_cv(lambda s, m: s / abs(m))
    raw_weights = {
        "signed": signed_cv,
        "sqrt": abs_cv**0.5,
        "log_inverse": 1 / np.log1p(abs_cv),
    }
    return {
        method: pd.DataFrame(
            {
                "cv": signed_cv if method == "signed" else abs_cv,
                "weight": (
                    weights / weights.sum() if np.isfinite(weights).all() else np.nan
                ),
            }
        )
        for method, weights in raw_weights.items()
    }


def assert_optimal_ranges(scores, labels, k):
    assert (np.diff(labels[scores.sort_values().index]) >= 0).all()
    cost = brute_force.wcss(scores.to_numpy(), labels.to_numpy())
    assert cost == pytest.approx(brute_force.optimal_cost(scores.to_numpy(), k))


def test_cv_weights_match_reference(spark, tables, variation):
    actual = jobs.cv_weights(spark, tables).toPandas().set_index(["method", "feature"])
    for method, expected in variation.items():
        np.testing.assert_allclose(
            actual.loc[method].loc[expected.index], expected, atol=1e-10
        )


def test_tiers_are_optimal_score_ranges(spark, tables, parts, variation, tmp_path):
    users = to_pandas_by_user(jobs.segment_cv_weighted(spark, tables, str(tmp_path)))
    assert users[PTF_COLUMNS].equals(
        to_pandas_by_user(features.ptf_features(spark, tables))
    )
    np.testing.assert_allclose(
        users.ptf_score, parts @ variation["sqrt"].weight, atol=1e-10
    )
    assert_optimal_ranges(users.ptf_score, users.tier, 4)
    profile = read_report(tmp_path, "tier_profile").set_index("tier").sort_index()
    np.testing.assert_allclose(
        profile.mean_t, parts.t.groupby(users.tier).mean().round(4)
    )
    assert len(read_report(tmp_path, "score_weights")) == 3

    for tier, curve in (
        diagnostics.tier_score_density(spark, tables).toPandas().groupby("tier")
    ):
        scores = users.ptf_score[users.tier == tier].to_numpy()
        bandwidth = scores.std(ddof=1) * len(scores) ** -0.2
        kernels = np.exp(
            -((np.subtract.outer(curve.x.to_numpy(), scores) / bandwidth) ** 2) / 2
        )
        expected = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(curve.density, expected, atol=1e-9)


def test_tier_histograms_include_all_bins_for_each_tier(spark, tables):
    users = to_pandas_by_user(jobs.segment_cv_weighted(spark, tables, tiers=3))
    scores = users.ptf_score
    bins = np.floor((100 * (scores - scores.min()) / np.ptp(scores)).round(9)).clip(
        upper=99
    )
    expected = np.histogram2d(users.tier, bins, [range(4), range(101)])[0]
    actual = diagnostics.tier_score_histogram(spark, tables, tiers=3).toPandas()
    actual = actual.sort_values(["tier", "bin"])
    assert actual.users.tolist() == expected.ravel().tolist()
    assert actual.bin_users.tolist() == expected.sum(axis=0).tolist() * 3
    edges = np.linspace(scores.min(), scores.max(), 101)
    np.testing.assert_allclose(actual.lower_edge, edges[actual.bin], atol=1e-9)


def test_rescoring_updates_tiers_without_refitting_model(spark, medium, tmp_path):
    train_dir, full_dir, output_dir = (
        str(tmp_path / name) for name in ("early", "whole", "output")
    )
    for name, table in read_tables(medium).items():
        has_timestamp = "created_at" in table.column_names
        before_cutoff = (
            pc.field("created_at") < at("2023-07-01")
            if has_timestamp
            else pc.scalar(False)
        )
        add_parquet_file(train_dir, name, table.filter(before_cutoff))
        add_parquet_file(full_dir, name, table if has_timestamp else table[:0])
    users = to_pandas_by_user(
        rescoring.rescore_tiers(spark, full_dir, output_dir, "2023-07-01")
    )
    baseline = to_pandas_by_user(jobs.segment_cv_weighted(spark, train_dir))
    current = to_pandas_by_user(features.ptf_features(spark, full_dir))
    assert users.index.equals(current.index) and users.dropna().index.equals(
        baseline.index
    )
    np.testing.assert_allclose(
        users.dropna()[["fitted_score", "fitted_tier"]], baseline.iloc[:, -2:]
    )

    def build_design_matrix(df):
        return np.log1p(df[PTF_COLUMNS]).assign(constant=1)

    coefficients = np.linalg.lstsq(build_design_matrix(baseline), baseline.ptf_score)[0]
    np.testing.assert_allclose(
        users.ptf_score, build_design_matrix(current) @ coefficients, atol=1e-9
    )
    centroids = baseline.groupby("tier").ptf_score.mean().to_numpy()
    assert (
        users.tier == abs(users[["ptf_score"]].to_numpy() - centroids).argmin(axis=1)
    ).all()
    assert (users.tier > users.fitted_tier).any() and len(baseline) < len(users)
    assert to_pandas_by_user(
        rescoring.rescore_tiers(spark, full_dir, output_dir, keep_model=True)
    ).equals(users)


def test_signed_scores_and_grades_match_reference(spark, tables, parts, variation):
    users = to_pandas_by_user(jobs.segment_cv_signed(spark, tables))
    np.testing.assert_allclose(
        users.ptf_score, parts @ variation["signed"].weight, atol=1e-9
    )
    assert_optimal_ranges(users.ptf_score, users.kmeans_grade, 6)
    assert_optimal_ranges(users.ptf_score, users.tier, 4)
    edges = np.quantile(users.ptf_score, np.arange(7) / 6).round(9)
    grades = 6 - np.searchsorted(edges[1:-1], users.ptf_score.round(9))
    expected = grades if len(set(edges)) == 7 else np.full(len(users), np.nan)
    np.testing.assert_array_equal(users.quantile_grade.astype(float), expected)
    groups = pd.concat([users.ptf_score, parts], axis=1).groupby(users.quantile_grade)
    profile = [(grade, len(group), *group.mean().round(4)) for grade, group in groups]
    np.testing.assert_allclose(
        to_sorted_tuples(diagnostics.grade_profile(spark, tables)), profile
    )


def test_segment_score_histograms_share_bin_edges(
    spark, tables, parts, variation, labelled
):
    scores = (parts @ variation["sqrt"].weight)[labelled.index]
    bins = np.floor((100 * (scores - scores.min()) / np.ptp(scores)).round(9)).clip(
        upper=99
    )
    actual = diagnostics.segment_score_histogram(spark, tables).toPandas()
    expected = scores.groupby([labelled.segment, bins]).size().to_dict()
    assert actual.set_index(["segment", "bin"]).users.to_dict() == expected
    edges = np.linspace(scores.min(), scores.max(), 101)
    np.testing.assert_allclose(actual.upper_edge, edges[actual.bin + 1], atol=1e-9)


def test_robust_kmeans(spark, tables, scaled, tmp_path):
    users = to_pandas_by_user(jobs.segment_robust_kmeans(spark, tables, str(tmp_path)))
    assert users[PTF_COLUMNS].equals(scaled)
    brute_force.assert_near_optimal_kmeans(scaled, users.cluster, 4)
    assert read_report(tmp_path, "kmeans_profile").users.sum() == len(users)
    (silhouette,) = read_report(tmp_path, "kmeans_silhouette").silhouette
    assert silhouette == pytest.approx(
        brute_force.silhouette_scores(scaled, users.cluster).mean()
    )


def run_em_step(points, memberships):
    """Run one Gaussian mixture EM step; return the mean log-likelihood and updated memberships."""
    densities = []
    for weights in memberships.T:
        centred = points - np.average(points, axis=0, weights=weights)
        covariance = (centred.T * weights) @ centred / weights.sum() + 1e-6 * np.eye(3)
        mahalanobis_sq = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        normaliser = np.sqrt(np.linalg.det(2 * np.pi * covariance))
        densities.append(weights.mean() * np.exp(-mahalanobis_sq / 2) / normaliser)
    mixture_density = np.sum(densities, axis=0)
    return np.log(mixture_density).mean(), (densities / mixture_density).T


def test_gaussian_mixture_converges(spark, tables, scaled):
    users = to_pandas_by_user(jobs.segment_robust_mixture(spark, tables))
    points = scaled.to_numpy()
    memberships = np.stack(users.memberships)
    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    assert (users.cluster == memberships.argmax(axis=1)).all()
    assert (np.diff(points[:, 0] @ memberships / memberships.sum(axis=0)) > -1e-9).all()
    log_likelihood, updated_memberships = run_em_step(points, memberships)
    assert run_em_step(points, updated_memberships)[0] - log_likelihood < 0.001
    clusters = to_pandas_by_user(jobs.segment_robust_kmeans(spark, tables)).cluster
    assert log_likelihood >= run_em_step(points, np.eye(4)[clusters])[0] - 1e-6


def test_payers_are_clustered_on_each_quantile_scale(spark, tables):
    payers_df = jobs.segment_payers(spark, tables)
    scores_df = jobs.payer_quantile_scores(spark, tables)
    assert to_sorted_tuples(payers_df.drop("cluster")) == to_sorted_tuples(
        scores_df.drop("total_score")
    )
    for levels, rows in payers_df.toPandas().groupby("levels"):
        brute_force.assert_near_optimal_kmeans(
            rows[SCORE_COLUMNS], rows.cluster, {3: 6, 5: 4}[levels]
        )


def test_silhouette_sweep_scores_each_clustering_over_all_payers(spark, tables):
    sweep = (
        diagnostics.silhouette_sweep(spark, tables).toPandas().groupby(["levels", "k"])
    )
    assert len(sweep) == 10
    for (_, k), score_counts in sweep:
        payers = score_counts.loc[score_counts.index.repeat(score_counts.users)]
        brute_force.assert_near_optimal_kmeans(
            payers[list(methods.QUANTILE_SCORES)], payers.cluster, k
        )
        expected = brute_force.silhouette_scores(
            payers[SCORE_COLUMNS], payers.cluster
        ).mean()
        np.testing.assert_allclose(score_counts.silhouette, expected)


def test_behaviour_clusters(spark, tables, tmp_path):
    pca = to_pandas_by_user(jobs.segment_pca(spark, tables, str(tmp_path)))
    ppf = to_pandas_by_user(jobs.segment_ppf(spark, tables, str(tmp_path)))
    projected = to_pandas_by_user(pca_projection(spark, tables, 2))
    np.testing.assert_allclose(pca[["pc1", "pc2"]], projected, atol=1e-7)
    raw = to_pandas_by_user(features.behaviour_features(spark, tables))[
        list(PPF_WEIGHTS)
    ]
    np.testing.assert_allclose(
        ppf[raw.columns], np.log1p(raw.clip(0)) * [0.655, 0.21, 0.133]
    )
    transformed = to_pandas_by_user(features.box_cox_features(spark, tables))[
        list(BEHAVIOUR_FEATURES)
    ]
    silhouettes = (
        read_report(tmp_path, "pca_silhouette").set_index("clustering").silhouette
    )
    for label_col, k in {"cluster_k3": 3, "cluster_k4": 4}.items():
        brute_force.assert_near_optimal_kmeans(pca[["pc1", "pc2"]], pca[label_col], k)
        brute_force.assert_near_optimal_kmeans(ppf[raw.columns], ppf[label_col], k)
        expected = brute_force.silhouette_scores(transformed, pca[label_col]).mean()
        assert silhouettes[label_col] == pytest.approx(expected)


def test_elbow_curves_are_near_optimal_and_non_increasing(spark, tables, scaled):
    spaces = {
        "robust": scaled,
        "pca": to_pandas_by_user(pca_projection(spark, tables)),
        "ppf": to_pandas_by_user(jobs.segment_ppf(spark, tables))[list(PPF_WEIGHTS)],
    }
    curves = (
        diagnostics.elbow_curves(spark, tables)
        .toPandas()
        .sort_values("k")
        .groupby("space")
    )
    assert curves.size().to_dict() == {"robust": 9, "pca": 9, "ppf": 10}
    for space, curve in curves:
        points = spaces[space].to_numpy()
        assert curve.wcss.is_monotonic_decreasing
        for k, centres, wcss in curve[["k", "centres", "wcss"]].to_numpy():
            min_distances = brute_force.pairwise_distances(
                points, np.stack(centres)
            ).min(axis=1)
            assert wcss == pytest.approx((min_distances**2).sum(), abs=1e-9, rel=1e-7)
            assert (
                wcss <= 1.05 * brute_force.best_kmeans_cost(points, k, starts=20) + 1e-9
            )


def test_elbow_method_selects_k_unless_overridden(spark, medium, tmp_path):
    overrides = {"ppf_k": 5, "weights": (1, 0.5, 0), "cutoff": "2023-06-01"}
    rows = jobs.segment_by_elbow(spark, medium, str(tmp_path), **overrides).toPandas()
    spaces = dict(list(rows.sort_values("user_id").groupby("space")))
    for name, users in spaces.items():
        curve, (k,) = np.array(users.wcss.iloc[0]), set(users.k)
        chord = np.interp(range(len(curve)), [0, len(curve) - 1], curve[[0, -1]])
        assert k == (5 if name == "ppf" else 1 + np.argmax(chord - curve))
        points = pd.DataFrame(list(users.point), users.index)
        brute_force.assert_near_optimal_kmeans(points, users.cluster, k)
    raw = to_pandas_by_user(
        features.behaviour_features(spark, medium, cutoff="2023-06-01")
    )
    expected = np.log1p(raw[list(PPF_WEIGHTS)].clip(0)) * overrides["weights"]
    np.testing.assert_allclose(np.stack(spaces["ppf"].point), expected)
    assert np.stack(spaces["pca"].point).shape == (len(raw), 2)
    assert read_report(tmp_path, "cluster_sizes").users.sum() == len(rows)


def test_single_feature_elbow_curves_are_optimal(spark, tables, parts, variation):
    inputs = parts.assign(ptf_score=parts @ variation["signed"].weight)
    curves = to_sorted_tuples(diagnostics.feature_elbow_curves(spark, tables))
    assert len(curves) == 40
    for name, k, centres, wcss in curves:
        values = inputs[name].to_numpy()
        assert centres == sorted(centres)
        assert wcss == pytest.approx(brute_force.optimal_cost(values, k))
        assert wcss == pytest.approx(
            (np.subtract.outer(values, centres) ** 2).min(axis=1).sum()
        )


def test_stored_segment_silhouettes_match_reference(spark, tables, labelled):
    sample = to_pandas_by_user(diagnostics.segment_silhouette(spark, tables, size=500))
    assert len(sample) == min(500, len(labelled))
    expected = brute_force.silhouette_scores(
        labelled.loc[sample.index, PTF_COLUMNS], sample.segment
    )
    np.testing.assert_allclose(sample.silhouette, expected, atol=1e-12)
    np.testing.assert_allclose(sample.mean_silhouette, expected.mean())


@pytest.mark.parametrize("source", ["medium", "clear_cut"], indirect=True)
def test_sampled_silhouette_is_stable(spark, source):
    exact = diagnostics.segment_silhouette(spark, source).first().mean_silhouette
    actual = dict(to_sorted_tuples(diagnostics.silhouette_stability(spark, source)))
    expected = dict.fromkeys(diagnostics.STABILITY_SAMPLE_SIZES, exact)
    assert actual == pytest.approx(expected, abs=0.02)


def test_study_matches_standalone_segmentation_jobs(spark, tables, tmp_path):
    users = to_pandas_by_user(study.segmentation_study(spark, tables, str(tmp_path)))
    tiers = to_pandas_by_user(jobs.segment_cv_weighted(spark, tables))
    expected = {
        "robust_cluster": to_pandas_by_user(
            jobs.segment_robust_kmeans(spark, tables)
        ).cluster,
        "payer_cluster": to_pandas_by_user(
            jobs.segment_payers(spark, tables).where("levels = 5")
        ).cluster,
        "ptf_score": tiers.ptf_score,
        "ptf_tier": tiers.tier,
        "pca_cluster": to_pandas_by_user(jobs.segment_pca(spark, tables)).cluster_k3,
        "ppf_cluster": to_pandas_by_user(jobs.segment_ppf(spark, tables)).cluster_k3,
    }
    for name, values in expected.items():
        assert users[name].dropna().to_dict() == pytest.approx(values.to_dict())
    assert (users.in_ptf == users.ptf_tier.notna()).all()
    assert (users.in_behaviour == users.ppf_cluster.notna()).all()
    assert read_report(tmp_path, "method_overlap").users.sum() == len(users)


def test_restarted_study_reuses_completed_stages(spark, odd, tmp_path, monkeypatch):
    def fail(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(methods, "ppf_clusters", fail)
        study.segmentation_study(spark, odd, str(tmp_path))
    monkeypatch.setattr(study, "read_ptf", fail)
    monkeypatch.setattr(methods, "pca_clusters", fail)
    assert (
        study.segmentation_study(spark, odd, str(tmp_path))
        .where("ppf_cluster = 2")
        .count()
    )
    with pytest.raises(OSError):
        study.segmentation_study(spark, odd, str(tmp_path))


def test_study_recomputes_when_input_changes(spark, tmp_path, monkeypatch):
    def write_user(user_id):
        profile = (user_id, at("2023-06-01"), "F", "[]", "[]", 0, 0, 0)
        return write_tables(tmp_path, {schemas.USERS: [profile]})

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(methods, "ppf_clusters", None)
        study.segmentation_study(spark, write_user(1), str(tmp_path))
    assert study.segmentation_study(spark, write_user(2), str(tmp_path)).count() == 2
