"""Tests for top-k search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow.parquet as pq

from cohortsmith.llm.kd_tree import NO_SCORE, KDTree
from cohortsmith.llm.queries import nearest_embeddings
from cohortsmith.llm.search import top_inner_products
from tests.llm.corpora import sort_rows, add_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, query_modulus):
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector)) for vec_id, vector in rows
    ]
    for query_id, query in {row for row in vectors if row[0] % query_modulus == 0}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(scored[:10], 1):
            yield query_id, rank, vec_id, -negated_score


def test_kd_tree_is_exact_and_prunes_most_candidates():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    ids, queries = np.arange(len(points)), points[:50]
    tree = KDTree(ids, points)
    top_ids, scores = tree.search(ids[:50], queries, np.full(50, NO_SCORE), 10)
    products = queries @ points.T
    np.fill_diagonal(products, NO_SCORE)
    assert (top_ids == np.argsort(-products, kind="stable")[:, :10]).all()
    assert (baseline_scored := tree.scored) < products.size / 3

    assert (tree.search(ids[:50], queries, scores[:, -1], 10)[0] == top_ids).all()
    assert tree.scored - baseline_scored < baseline_scored


def test_ties_and_edge_case_vectors_across_shards_rounds_and_blocks(spark):
    grid = np.random.default_rng(1).integers(-2, 3, (600, 4)) / 3
    valid = list(enumerate(grid.tolist(), -300))
    valid += [
        valid[0],
        valid[7],
        (700, [0.0] * 4),
        (720, []),
        (721, [9.0]),
        (740, [1e6, 1e6]),
    ]
    valid += [(741, [1e6 + 0.001, 1e6]), (742, [1e6, 1e6 + 0.002])]
    invalid = [(800, None), (820, [None, 1.0]), (840, [math.nan]), (860, [-math.inf])]
    invalid += [(880, [1e300]), (None, [5.0] * 4)]
    df = add_conflicting_columns(spark.createDataFrame(valid + invalid, SCHEMA))
    result_df = top_inner_products(
        df, df.filter("vec_id % 20 = 0"), shard_rows=60, block_rows=20
    )
    assert sort_rows(result_df.collect()) == sort_rows(brute_force_top_k(valid, 20))


def test_nearest_embeddings_match_brute_force(spark, small):
    columns = pq.read_table(f"{small}/embeddings.parquet").to_pydict()
    expected = brute_force_top_k(zip(columns["vec_id"], columns["embedding"]), 100)
    assert sort_rows(nearest_embeddings(spark, small).collect()) == sort_rows(expected)


def test_fewer_than_k_candidates_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], SCHEMA)
    assert top_inner_products(df, df.filter("vec_id = 1")).collect() == [
        (1, 1, 2, -(2**20))
    ]
    assert top_inner_products(df, df.limit(0)).collect() == []
    assert top_inner_products(df.limit(0), df).collect() == []
