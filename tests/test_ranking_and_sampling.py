"""Tests for distributed ranking and the samples, splits and folds built on it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith.operators import ranking, relational, sampling
from cohortsmith.plans.features import jobs as features
from cohortsmith.runtime import create_small_dataframe
from tests.support import assert_same_rows, to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with one dominant group and value, plus some null group keys."""
    return spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 5 = 0 THEN id % 3 ELSE 0 END AS kind",
        "if(id % 4 = 0, id % 97, 5) AS value",
    )


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_row_numbers_match_sort_order_and_avoid_partition_skew(lopsided):
    numbered_df = ranking.add_row_numbers(
        lopsided, [F.desc("value"), "id"], by=["kind"]
    )
    rows = numbered_df.toPandas().sort_values(["value", "id"], ascending=[False, True])
    groups = rows.groupby("kind", dropna=False)
    assert (rows.position == groups.cumcount()).all()
    assert (rows.group_size == groups.id.transform("size")).all()
    assert max_partition_size(numbered_df) < 30_000 / 4


def test_running_totals_match_cumulative_sum(lopsided):
    rows = (
        ranking.running_total(lopsided, "value", ["id"], ["kind"])
        .toPandas()
        .sort_values("id")
    )
    groups = rows.groupby("kind", dropna=False).value
    assert (rows.running_total == groups.cumsum()).all()
    assert (rows.group_total == groups.transform("sum")).all()


def test_salted_sort_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(0, 8000, 1, 8).select(F.lit(1).alias("value"))
    assert (
        max_partition_size(ranking.sort_with_salt(duplicates_df, "value").checkpoint())
        <= 2000
    )


@pytest.mark.parametrize("max_broadcast", [0, 1000])
@pytest.mark.parametrize("unwanted", [[], [5, 8], [8, 12, 1000, None]])
def test_anti_join_removes_keys_with_and_without_broadcast(
    spark, lopsided, unwanted, max_broadcast
):
    df = lopsided.selectExpr(
        "id", "if(kind IS NULL, NULL, if(id % 3 = 0, id, value)) AS key"
    )
    keys_df = create_small_dataframe(spark, zip(unwanted), "key bigint")
    result_df = relational.anti_join_keys(df, keys_df, "key", max_broadcast)
    expected = [row for row in to_sorted_tuples(df) if row[1] not in [None, *unwanted]]
    assert to_sorted_tuples(result_df) == expected


def test_large_count_is_expanded_across_partitions(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 1_000_001), ("b", 0), ("c", 2)], "name string, n bigint"
    )
    expanded_df = relational.expand_counts(counts_df, "n", "copy", 1_000_003)
    summary_df = expanded_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("copy"), F.max("copy")
    )
    assert to_sorted_tuples(summary_df) == [
        ("a", 1_000_001, 1_000_001, 1_000_000),
        ("c", 2, 2, 1),
    ]
    assert max_partition_size(expanded_df) < 250_000


def test_sample_has_exact_size_regardless_of_partitioning(lopsided):
    sample_df = sampling.sample_exact(lopsided, "id", 5000)
    ids = np.sort(sample_df.toPandas().id)
    assert len(set(ids)) == len(ids) == 5000
    assert np.abs(ids / 30_000 - np.linspace(0, 1, 5000)).max() < 0.03
    assert_same_rows(
        sampling.sample_exact(lopsided.repartition(3), "id", 5000), sample_df
    )
    assert to_sorted_tuples(
        sampling.sample_exact(lopsided, "id", 5000, seed=1)
    ) != to_sorted_tuples(sample_df)


def test_bootstrap_draws_are_uniform_and_deterministic(lopsided):
    draws_df = sampling.draw_bootstrap_samples(lopsided, "id", [20_000])
    rows = draws_df.toPandas()
    assert sorted(rows.draw) == list(range(1, 20_001))
    assert rows.id.nunique() == pytest.approx(30_000 * (1 - np.exp(-2 / 3)), rel=0.02)
    assert np.abs(np.sort(rows.id) / 30_000 - np.linspace(0, 1, 20_000)).max() < 0.02
    assert_same_rows(
        sampling.draw_bootstrap_samples(lopsided.repartition(3), "id", [20_000]),
        draws_df,
    )


@pytest.mark.parametrize("source", ["medium", "odd", "empty"], indirect=True)
def test_sampling_preserves_user_features(spark, source):
    population = set(to_sorted_tuples(features.ptf_features(spark, source)))
    sample = to_sorted_tuples(features.sample_users(spark, source, size=100))
    assert len(set(sample) & population) == len(sample) == min(100, len(population))
    draws = to_sorted_tuples(features.bootstrap_users(spark, source))
    assert len(draws) == (10_000 if population else 0)
    assert {draw[1:] for draw in draws} <= population


def test_stratified_split_is_independent_of_partitioning_and_key_order(lopsided):
    split_df = sampling.stratified_split(lopsided, "id", "kind")
    assert_same_rows(
        sampling.stratified_split(lopsided.repartition(3), "id", "kind"), split_df
    )
    rows = split_df.toPandas()
    assert (rows.id[rows.is_test] < 15_000).mean() == pytest.approx(0.5, abs=0.03)
    assert (rows.fold.isna() == rows.is_test).all()
    assert (
        rows.groupby(["kind", "fold"]).size().groupby("kind").agg(np.ptp) <= 1
    ).all()
