"""Validate the fitted transforms and profiling jobs against NumPy reference implementations."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortsmith.operators.features import BEHAVIOUR_FEATURES
from cohortsmith.plans.features import jobs as features
from cohortsmith.plans.features.spaces import SKEWED_FEATURES
from cohortsmith.plans.ingest import jobs as ingest
from cohortsmith.plans.profiling import jobs as profiling
from cohortsmith.plans.quality import jobs as quality
from cohortsmith.sources import schemas
from tests import brute_force
from tests.support import to_pandas_by_user, read_report, read_tables, to_sorted_tuples

COLUMNS = list(BEHAVIOUR_FEATURES)


@pytest.fixture(scope="module", params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def stages(spark, tables):
    return {
        "raw": to_pandas_by_user(features.behaviour_features(spark, tables)),
        "log": to_pandas_by_user(features.log_features(spark, tables)),
        "box_cox": to_pandas_by_user(features.box_cox_features(spark, tables)),
    }


def test_box_cox_transforms_only_skewed_features(stages):
    log_features = stages["log"]
    actual = stages["box_cox"]
    unchanged_cols = [name for name in COLUMNS if name not in SKEWED_FEATURES]
    assert actual[unchanged_cols].equals(log_features[unchanged_cols])
    (exponents,) = actual.filter(like="lambda").drop_duplicates().to_numpy()
    for name, exponent in zip(SKEWED_FEATURES, exponents, strict=True):
        positive = log_features[name].to_numpy() + (log_features[name].min() == 0)
        mle = brute_force.max_likelihood_exponent(
            brute_force.box_cox, positive, np.log, exponent
        )
        np.testing.assert_allclose(
            actual[name], brute_force.box_cox(positive, mle), 1e-7, 1e-9
        )


def test_yeo_johnson_features(spark, tables, stages):
    inputs = stages["box_cox"].assign(pending_chat=stages["raw"].pending_chat)
    rows = (
        features.yeo_johnson_features(spark, tables).toPandas().sort_values("user_id")
    )
    assert set(rows.feature) == {*SKEWED_FEATURES, "pending_chat"}
    for (name, exponent), actual in rows.groupby(["feature", "fitted_lambda"]):
        values = inputs[name].to_numpy()
        mle = brute_force.max_likelihood_exponent(
            brute_force.yeo_johnson, values, brute_force.signed_log, exponent
        )
        expected = brute_force.yeo_johnson(values, mle)
        assert exponent == pytest.approx(mle, rel=1e-7, abs=1e-7)
        standardised = (expected - expected.mean()) / (expected.std() or 1)
        np.testing.assert_allclose(actual.scaled_value, standardised, 1e-6, 1e-7)


def test_skewness_matches_reference_at_each_stage(spark, tables, stages):
    scaled = features.yeo_johnson_features(spark, tables).toPandas()
    all_stages = stages | {
        "sqrt": np.sqrt(stages["box_cox"][COLUMNS]),
        "yeo_johnson": scaled.pivot(
            index="user_id", columns="feature", values="scaled_value"
        ),
    }
    comparison_rows = to_sorted_tuples(profiling.transform_comparison(spark, tables))
    skewness_rows = to_sorted_tuples(profiling.behaviour_skewness(spark, tables))
    assert (len(comparison_rows), len(skewness_rows)) == (15, 24)
    for name, stage, user_count, skewness in comparison_rows + skewness_rows:
        values = all_stages[stage][name].dropna()
        assert (user_count, skewness) == pytest.approx(
            (len(values), brute_force.skewness(values))
        )


def test_chart_tables_match_transformed_features(spark, tables, stages):
    users = stages["box_cox"]
    histograms = (
        profiling.behaviour_histograms(spark, tables).toPandas().sort_values("bin")
    )
    for name, bins in histograms.groupby("feature"):
        counts, _ = np.histogram(users[name], [*(bins.lower_edge - 1e-9), np.inf])
        assert len(bins) == (30 if users[name].nunique() > 1 else 1)
        assert bins.users.tolist() == counts.tolist()
    for name, _, q1, median, q3, *_, outliers, _ in to_sorted_tuples(
        profiling.transformed_box_summary(spark, tables)
    ):
        assert [q1, median, q3] == pytest.approx(
            users[name].quantile([0.25, 0.5, 0.75]).tolist()
        )
        assert outliers == (abs(users[name] - (q1 + q3) / 2) > 2 * (q3 - q1)).sum()
    shares_df = profiling.transformed_feature_shares(spark, tables)
    for name, threshold, count_above, percent in to_sorted_tuples(shares_df):
        assert (
            count_above
            == (users[name] > threshold).sum()
            == pytest.approx(percent * len(users) / 100)
        )


def test_variance_inflation_matches_regressions(spark, tables, stages):
    actual = (
        profiling.variance_inflation(spark, tables)
        .toPandas()
        .set_index(["stage", "feature"])
    )
    for stage, users in {
        "raw": stages["raw"],
        "transformed": stages["box_cox"],
    }.items():
        expected = brute_force.variance_inflation_factors(users[COLUMNS].to_numpy())
        np.testing.assert_allclose(
            actual.vif[stage][[*COLUMNS, "Intercept"]], expected, rtol=1e-7
        )


def test_normality_statistics(spark, tables, stages):
    for name, standardised, user_count, statistic, _ in to_sorted_tuples(
        profiling.ks_normality(spark, tables)
    ):
        values = stages["box_cox"][name].to_numpy()
        if standardised:
            values = (values - values.mean()) / (values.std() or 1)
        assert (user_count, statistic) == pytest.approx(
            (len(values), brute_force.ks_statistic(values))
        )
    for name, _, w, _ in to_sorted_tuples(profiling.shapiro_normality(spark, tables)):
        values = stages["box_cox"][name].to_numpy()
        assert w == (
            pytest.approx(brute_force.shapiro_w(values), 1e-7) if values.std() else None
        )


def test_pca_matches_svd(spark, tables, stages):
    points = stages["box_cox"][COLUMNS].to_numpy()
    variances, axes = brute_force.principal_axes(points)
    projected = to_pandas_by_user(profiling.pca_projection(spark, tables))
    np.testing.assert_allclose(
        projected, (points - points.mean(axis=0)) @ axes[:4].T, atol=1e-7
    )
    ratios = variances[:6] / variances.sum()
    expected = np.column_stack([range(1, 7), ratios, ratios.cumsum()])
    np.testing.assert_allclose(
        to_sorted_tuples(profiling.pca_variance(spark, tables)), expected, atol=1e-9
    )
    stddev = points.std(axis=0)
    _, axes = brute_force.principal_axes(points / np.where(stddev, stddev, 1))
    for component, name, loading in to_sorted_tuples(
        profiling.pca_loadings(spark, tables)
    ):
        assert loading == pytest.approx(
            axes[component - 1, COLUMNS.index(name)], abs=1e-7
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, tables, stages):
    estimates = to_sorted_tuples(profiling.approx_feature_quantiles(spark, tables))
    assert len(estimates) == 64
    for name, percentile, estimate in estimates:
        values = stages["raw"][name].to_numpy()
        assert estimate in values
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * len(values) + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * len(
            values
        ) - 1


def test_approx_cardinalities_are_within_tolerance(spark, tables):
    raw = read_tables(tables)
    estimates = to_sorted_tuples(quality.approx_column_cardinality(spark, tables))
    assert len(estimates) == sum(raw[name].num_columns for name in schemas.RAW_TABLES)
    for name, column, estimate in estimates:
        assert estimate == pytest.approx(
            pc.count_distinct(raw[name][column]).as_py(), rel=0.03
        )


def test_strict_audit_quarantines_before_raising(spark, odd, alike, tmp_path):
    with pytest.raises(quality.MalformedDataError):
        quality.malformed_values(spark, odd, str(tmp_path), strict=True)
    assert pq.read_table(tmp_path / "quarantine.parquet").num_rows > 20
    assert quality.malformed_values(spark, alike, strict=True).count() == 0


def test_vote_outliers_are_reported(spark, odd, tmp_path):
    inliers = to_pandas_by_user(features.vote_activity(spark, odd, str(tmp_path)))
    assert inliers.total_votes_count.max() == 4000
    assert read_report(tmp_path, "vote_outliers").to_numpy().tolist() == [
        [6, 1, 4000, 4001]
    ]


@pytest.mark.usefixtures("many_partitions")
def test_new_user_log_is_written_in_timestamp_order(spark, odd, tmp_path):
    row_count = ingest.new_user_log(spark, odd, str(tmp_path)).count()
    files = sorted((tmp_path / "new_user_log.parquet").glob("part-*"))
    timestamps = [
        ts for file in files for ts in pq.read_table(file)["created_at"].to_pylist()
    ]
    assert len(files) > 1 and timestamps[-1] is None
    assert timestamps == sorted(timestamps, key=lambda ts: (ts is None, ts or 0))
    assert read_report(tmp_path, "cutoff_effect").to_numpy().tolist() == [
        [5, row_count]
    ]


def test_filtered_tables_preserve_all_columns(spark, odd, tmp_path):
    ingest.new_users_per_table(spark, odd, str(tmp_path))
    candidates = pq.read_table(tmp_path / "new_users" / f"{schemas.CANDIDATES}.parquet")
    assert (
        candidates.to_pylist() == read_tables(odd)[schemas.CANDIDATES].to_pylist()[:1]
    )


def test_cutoff_and_vote_limit_are_configurable(spark, odd):
    assert (
        to_pandas_by_user(
            features.ptf_features(spark, odd, cutoff="2023-04-01")
        ).point_sum[2]
        == 1000
    )
    users = to_pandas_by_user(
        features.behaviour_features(spark, odd, cutoff="2023-04-01", vote_limit=5000)
    )
    assert (users.purchase_count[2], users.total_votes_count[6]) == (1000, 4001)
