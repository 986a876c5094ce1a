"""Tests for statistical operators on small DataFrames with ties, missing values and extreme values."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortsmith.operators import (
    distributions,
    moments,
    normality,
    power,
    scaling,
    scoring,
)
from cohortsmith.operators.cells import Moments, ColumnHistograms
from cohortsmith.operators.quantiles import (
    get_quantile_probabilities,
    compute_exact_quantiles,
)
from tests import brute_force
from tests.support import to_sorted_tuples


@pytest.fixture
def random():
    return np.random.default_rng(7)


def table(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_quantiles_are_exact_for_any_distribution(spark, random):
    size = 20_001
    columns = {
        "smooth": random.normal(size=size),
        "narrow": 1e9 + random.random(size) / 1e3,
        "tiny": random.normal(size=size) * 1e-200,
        "wide": random.choice([-1, 1], size) * np.exp(random.normal(0, 30, size)),
        "tied": random.geometric(0.7, size),
    }
    probabilities = [*get_quantile_probabilities(8), Fraction(1, 7)]
    actual = compute_exact_quantiles(
        ColumnHistograms(table(spark, **columns), list(columns)), probabilities
    )
    for name, values in columns.items():
        assert actual[name][:-1] == np.quantile(values, np.arange(9) / 8).tolist()
        assert float(actual[name][-1]) == pytest.approx(
            np.quantile(values, 1 / 7), rel=1e-12, abs=0
        )


def test_profile_detects_numeric_columns(spark):
    columns = {"paid": [1] * 4, "ID.no": [1, 2, 6, np.nan], "text": ["a"] * 4}
    df = table(spark, **columns, none=pa.nulls(4, pa.int32()))
    tables = {"mixed": df, "words": df.select("text")}
    numeric_profile, all_null_profile = to_sorted_tuples(
        distributions.profile_numeric_columns(tables, "id")
    )
    expected_stats = 3, 7**0.5, 1, 1.5, 2, 4, 6, 6 / (14 / 3) ** 1.5
    assert numeric_profile == pytest.approx(("mixed", "ID.no", 3, 1, *expected_stats))
    assert all_null_profile == ("mixed", "none", 0, 4, *[None] * 8)
    assert distributions.profile_numeric_columns(tables).count() == 3


def test_summaries_skip_missing_and_non_finite_values(spark):
    df = table(spark, x=[1, 2, 4, np.nan, np.inf, None], none=pa.nulls(6, pa.float64()))
    all_null_summary, x_summary = to_sorted_tuples(
        distributions.describe(df, df.columns)
    )
    assert all_null_summary == ("none", 0, *[None] * 7)
    assert x_summary == pytest.approx(
        ("x", 3, 7 / 3, np.std([1, 2, 4], ddof=1), 1, 1.5, 2, 3, 4)
    )
    bins = to_sorted_tuples(distributions.histogram(df, ["x", "none"], 3))
    assert [row[-1] for row in bins] == [1, 1, 1]
    assert to_sorted_tuples(distributions.box_summary(df, ["x"])) == [
        ("x", 3, 1.5, 2, 3, 1, 4, 0, 4)
    ]


def test_skewness_with_and_without_bias_correction(spark):
    (row,) = to_sorted_tuples(
        distributions.skewness(table(spark, x=[0, 0, 1, 2, 10]), ["x"])
    )
    assert row == pytest.approx(("x", 5, 1.361323, 2.029341, 2), abs=1e-6)


def test_scalers_handle_sparse_and_constant_columns(spark):
    df = table(spark, a=[1, 2, 3] * 2, rare=[0, 0, 0, 0, 0, 7], flat=[0.1] * 6)
    scaled_pdf = scaling.robust_scale(
        scaling.standard_scale(df, ["a", "flat"]), ["rare"]
    ).toPandas()
    assert scaled_pdf.a[:3].tolist() == pytest.approx(
        [-1.224745, 0, 1.224745], abs=1e-6
    )
    assert scaled_pdf.rare.tolist() == [0, 0, 0, 0, 0, 7]
    assert scaled_pdf.flat.tolist() == [0] * 6


def test_quantile_scores_assign_boundary_values_to_lower_bin(spark):
    df = table(spark, id=range(7), a=[1, 2, 2, 2, 3, 4, 5], rare=[0] * 6 + [7])
    scores_pdf = scoring.compute_quantile_scores(
        df, "id", {"first": "a", "second": "rare"}, [3]
    ).toPandas()
    assert scores_pdf["first"].tolist() == [1, 1, 1, 1, 2, 3, 3]
    assert scores_pdf.second.tolist() == [1] * 7


def test_coefficient_of_variation_weights():
    def make_moments(mean, cv):
        return Moments(2, mean, (cv * mean) ** 2)

    undefined_cv_moments = [Moments(1, 5.0, 0.0), Moments(9, 0.0, 0.0)]
    cluster_moments = {
        "a": [make_moments(1, 0.04), *undefined_cv_moments],
        "b": [make_moments(-2, 0.5), make_moments(3, 0.09)],
        "c": [make_moments(1, 0.25)],
    }
    weighting = scoring.VariationWeighting(cluster_moments)
    assert weighting.weights("sqrt") == pytest.approx({"a": 0.2, "b": 0.3, "c": 0.5})
    assert weighting.coefficients("signed")["b"] == pytest.approx(-0.5)
    zero_cv_weighting = scoring.VariationWeighting(
        cluster_moments | {"c": [make_moments(1, 0)]}
    )
    assert zero_cv_weighting.weights("sqrt")["c"] == 0
    assert set(zero_cv_weighting.weights("log_inverse").values()) == {None}
    assert set(
        scoring.VariationWeighting(cluster_moments | {"c": undefined_cv_moments})
        .weights("sqrt")
        .values()
    ) == {None}


@pytest.mark.parametrize(
    "extra",
    [
        lambda a, b: a * b,
        lambda a, b: a + 2 * b,
        lambda a, b: a + 2 * b + 1,
        lambda a, b: a * 0,
        lambda a, b: a * 0 + 0.1,
    ],
    ids=["independent", "collinear", "collinear_with_intercept", "zero", "constant"],
)
def test_vif_is_null_only_when_infinite(spark, random, extra):
    a, b, c = random.poisson(3, (3, 500)).astype(float)
    columns = {"a": a, "b": b, "c": c + a / 2 + 1000, "d": extra(a, b)}
    actual_pdf = moments.variance_inflation(
        table(spark, **columns), list(columns)
    ).toPandas()
    expected = brute_force.variance_inflation_factors(pd.DataFrame(columns).to_numpy())
    np.testing.assert_allclose(actual_pdf.vif.astype(float), expected, rtol=1e-7)


def test_box_cox_maximizes_likelihood_even_for_extreme_exponents(spark, random):
    size = 20_000
    columns = {
        "lognormal": random.lognormal(size=size),
        "left_skewed": 30 - random.exponential(size=size),
        "signed": random.gamma(2, size=size) - 4,
        "almost_zero": np.r_[np.zeros(size - 2), 0.5, 2.0],
    }
    df = table(spark, **columns, flat=np.full(size, 3.0))
    transformed_df, exponents = power.box_cox(df, df.columns)
    actual_pdf = transformed_df.toPandas()
    assert abs(exponents["lognormal"]) < 0.05 and exponents["almost_zero"] < -10_000
    assert exponents["flat"] == 1 and actual_pdf.flat[0] == pytest.approx(2)
    for name, values in columns.items():
        positive_values = values + (1 - values.min()) * (values.min() <= 0)
        mle_exponent = brute_force.max_likelihood_exponent(
            brute_force.box_cox, positive_values, np.log, exponents[name]
        )
        assert exponents[name] == pytest.approx(mle_exponent, rel=1e-7, abs=1e-7)
        expected = brute_force.box_cox(positive_values, exponents[name])
        np.testing.assert_allclose(actual_pdf[name], expected, atol=1e-12)


def test_yeo_johnson_handles_positive_negative_and_mixed_values(spark, random):
    size = 5000
    columns = {
        "positive": 1 + random.exponential(size=size),
        "negative": -1 - random.exponential(size=size),
        "mixed": random.gamma(2, size=size) - 1,
        "up_to_zero": -random.poisson(0.05, size),
        "sparse": random.choice([-2, 0, 1, 9], size, p=[0.01, 0.9, 0.08, 0.01]),
    }
    transformed_df, exponents = power.yeo_johnson(
        table(spark, **columns), list(columns)
    )
    actual_pdf = transformed_df.toPandas()
    for name, values in columns.items():
        mle_exponent = brute_force.max_likelihood_exponent(
            brute_force.yeo_johnson, values, brute_force.signed_log, exponents[name]
        )
        assert exponents[name] == pytest.approx(mle_exponent, rel=1e-7, abs=1e-7)
        expected = brute_force.yeo_johnson(values, exponents[name])
        standardised = (expected - expected.mean()) / expected.std()
        np.testing.assert_allclose(actual_pdf[name], standardised, atol=1e-9)


def test_yeo_johnson_does_not_overflow_with_large_exponent(spark):
    transformed_df, exponents = power.yeo_johnson(
        table(spark, x=[-1] + [5] * 9999 + [None]), ["x"]
    )
    values = transformed_df.toPandas().x
    assert exponents["x"] > 1000
    assert values[0] == pytest.approx(-(9999**0.5)) and values.isna().sum() == 1


def test_box_cox_uses_provided_exponents(spark):
    df = table(spark, a=[1.0, 4.0], b=[1.0, 4.0])
    transformed_df, _ = power.box_cox(df, ["a", "b"], {"a": 0, "b": 0.5})
    np.testing.assert_allclose(
        to_sorted_tuples(transformed_df), [(0, 0), (np.log(4), 2)]
    )


def test_shapiro_wilk_reproduces_published_example(spark):
    # The weights of eleven men from Shapiro and Wilk (1965).
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    (row,) = to_sorted_tuples(
        normality.run_shapiro_wilk_test(table(spark, x=weights), ["x"])
    )
    assert row == pytest.approx(("x", 11, 0.78881, 0.006704), abs=1e-5)


@pytest.mark.usefixtures("many_partitions")
def test_shapiro_wilk_matches_brute_force_across_sample_sizes(spark, random):
    samples = {
        f"n{size}": random.poisson(40, size)
        for size in (2, 3, 4, 5, 6, 12, 5000, 30_000)
    }
    padded = {
        name: [*values, *[None] * (30_000 - len(values))]
        for name, values in samples.items()
    }
    for name, sample_size, w, p_value in to_sorted_tuples(
        normality.run_shapiro_wilk_test(table(spark, **padded), samples)
    ):
        assert sample_size == len(samples[name])
        expected = brute_force.shapiro_w(samples[name]) if sample_size > 2 else None
        assert w == pytest.approx(expected, abs=1e-8)
        assert 0 <= p_value <= 1 if 3 <= sample_size <= 5000 else p_value is None


def test_normality_tests_distinguish_normal_from_exponential(spark, random):
    df = table(
        spark, normal=random.normal(5, 2, 800), skewed=random.exponential(size=800)
    )
    normal_result, skewed_result = to_sorted_tuples(
        normality.run_shapiro_wilk_test(df, df.columns)
    )
    assert normal_result[-1] > 0.05 and skewed_result[-1] < 1e-9
    ks_results = to_sorted_tuples(normality.run_ks_test(df, df.columns))
    rejected = [row[-1] < 0.05 for row in ks_results]
    assert rejected == [True, False, True, True]


def test_kolmogorov_p_values_match_tabulated_values():
    for scaled_statistic, expected_p_value in {
        0.05: 1,
        0.8276: 0.5,
        1.3581: 0.05,
        1.6276: 0.01,
    }.items():
        assert normality.kolmogorov_p_value(
            scaled_statistic / 1e4, 10**8
        ) == pytest.approx(expected_p_value, rel=1e-3)
