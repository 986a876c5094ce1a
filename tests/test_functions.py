"""Tests for column expression helpers."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortsmith.functions import dates, normal, numeric, parsing, randomness
from cohortsmith.runtime import create_small_dataframe
from tests.support import at, parse_date


def apply_column_function(spark, function, values, data_type="string"):
    result_df = create_small_dataframe(spark, zip(values), f"value {data_type}").select(
        function(F.col("value"))
    )
    return result_df.toArrow().column(0).to_pylist()


def assert_maps(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_id_lists_must_be_json_arrays_of_integers(spark):
    # Synthetic examples of malformed lists.
    malformed = [
        "",
        "[1,",
        "[1,]",
        "[1] x",
        "[null]",
        '["1"]',
        "[1.0]",
        "[01]",
        "1",
        f"[{2**63}]",
    ]
    cases = {"[]": [], " [1,\t-2 , 1]\n": [1, -2, 1], None: None} | dict.fromkeys(
        malformed
    )
    cases |= {"[7]": [7], "[1,20, 3]": [1, 20, 3], f"[0, {2**63 - 1}]": [0, 2**63 - 1]}
    assert_maps(spark, parsing.id_list, cases)
    lengths = {
        text: None if items is None else len(items) for text, items in cases.items()
    }
    assert_maps(spark, parsing.id_count, lengths)


def test_string_list_accepts_single_and_double_quotes(spark):
    cases = {
        "['a', \"b's\"]": ["a", "b's"],
        r'["\"]"]': ['"]'],
        "[1]": None,
        "['a' 'b']": None,
    }
    assert_maps(spark, parsing.string_list, cases)


def test_long_lists_are_parsed_without_truncation(spark):
    assert apply_column_function(
        spark, parsing.id_count, [str(list(range(300_000)))]
    ) == [300_000]
    serialized_dates = str(["2023-05-01"] * 100_000)
    assert apply_column_function(
        spark, lambda text: F.size(parsing.date_list(text)), [serialized_dates]
    ) == [100_000]


def test_iso_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-5-1",
        "2023-05-01\n",
        "2023-05-01T00:00",
        "2023",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parsing.iso_date,
        {"2024-02-29": parse_date("2024-02-29")} | dict.fromkeys(invalid),
    )


def test_invalid_date_becomes_null_regardless_of_list_format(spark):
    lists = ["['2023-06-31', '2023-06-30']", """[ "2023-6-1" , '2023-06-30' ]"""]
    cases = dict.fromkeys(lists, [None, parse_date("2023-06-30")]) | {
        "[]": [],
        """['2023-06-30"]""": None,
    }
    assert_maps(spark, parsing.date_list, cases)


def test_product_amount_extracts_first_digit_sequence(spark):
    cases = {
        "heart.777": 777,
        "s2.pack.300": 2,
        "x\n0150": 150,
        "a1234567890b5": None,
        "": None,
    }
    assert_maps(spark, parsing.product_amount, cases)


@pytest.mark.parametrize(
    "parse, text",
    [
        (parsing.id_list, "[1,"),
        (parsing.date_list, "['2023-06-31']"),
        (parsing.product_amount, "x"),
    ],
)
def test_strict_parsing_raises_on_malformed_input_but_allows_null(spark, parse, text):
    assert apply_column_function(
        spark, lambda value: parse(value, strict=True), [None]
    ) == [None]
    with pytest.raises(PySparkException, match="Expected .* but found"):
        apply_column_function(spark, lambda value: parse(value, strict=True), [text])


def test_weeks_start_on_monday(spark):
    cases = {
        parse_date("2023-04-30"): parse_date("2023-04-24"),
        parse_date("2023-05-01"): parse_date("2023-05-01"),
    }
    assert_maps(spark, lambda day: dates.period_start(day, "week"), cases, "date")


def test_is_before_excludes_cutoff(spark):
    cases = {
        at("2023-04-30 23:59:59.999999"): True,
        at("2023-05-01"): False,
        None: False,
    }
    assert_maps(
        spark, lambda ts: dates.is_before(ts, "2023-05-01"), cases, "timestamp_ntz"
    )


def test_round_half_even_matches_numpy(spark):
    values = [
        count / total * 100 for total in (160, 800, 4000) for count in range(total)
    ]
    rounded = apply_column_function(
        spark, lambda value: numeric.round_half_even(value, 2), values, "double"
    )
    assert rounded == np.round(values, 2).tolist()


def test_non_finite_values_become_null(spark):
    values = [1.5, np.nan, np.inf, -np.inf, None]
    assert apply_column_function(spark, numeric.finite, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_normal_cdf_and_quantile_match_standard_library(spark):
    z_scores = [-1e200, *np.linspace(-45, 45, 2001), 1e200]
    actual = apply_column_function(spark, normal.normal_cdf, z_scores, "double")
    assert actual == pytest.approx([NormalDist().cdf(z) for z in z_scores], abs=1e-14)
    probabilities = [*np.logspace(-14, -2, 50), *np.linspace(0.001, 0.999, 500)]
    actual = apply_column_function(
        spark, normal.normal_quantile, probabilities, "double"
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1.2e-9
    )


def test_random_fractions_are_uniform_and_independent_across_streams(spark):
    streams = [
        randomness.random_fraction(*key, "id") for key in [(1, "a"), (1, "b"), (2, "a")]
    ]
    draws = (
        spark.range(20_000).select(*streams).toDF("x", "y", "z").toPandas().to_numpy()
    )
    assert 0 <= draws.min() and draws.max() < 1
    assert np.abs(np.sort(draws, axis=0).T - np.linspace(0, 1, len(draws))).max() < 0.02
    assert np.abs(np.corrcoef(draws.T) - np.eye(3)).max() < 0.03
