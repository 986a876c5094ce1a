"""Exact top-k inner product search, with one KD-tree per shard of vectors.

Each task searches one shard for one block of queries. Shards are processed in waves that grow
eightfold. Each query's k-th best score is used as a lower bound in the next wave, so KD-tree nodes
are pruned from the start. Most shards therefore return very few candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import flatten_lists
from cohortsmith.llm.execution import keep, get_shuffle_partitions, working_tables
from cohortsmith.llm.kd_tree import NO_SCORE, KDTree
from cohortsmith.runtime import create_small_dataframe

WAVE_GROWTH = 8
MIN_SHARD_ROWS = 1024

_MAX_SQUARED_NORM = 2.0**62
_HITS_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for valid rows, quantising each x to floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    flattened = [flatten_lists(table["vector"].combine_chunks()) for table in tables]
    width = max(np.diff(offsets).max(initial=1) for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values.to_numpy()
        matrices.append(matrix)
    return matrices


def _search_wave(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = block["query_id"].to_numpy()
        ids = scores = np.zeros((0, k), np.int64)
        if len(shard) and len(block):
            vectors, query_vectors = _to_padded_matrices(shard, block)
            tree = KDTree(shard["vec_id"].to_numpy(), vectors)
            min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
            ids, scores = tree.search(query_ids, query_vectors, min_scores, k)
        hits = np.nonzero(scores > NO_SCORE)
        return pa.table(
            {
                "query": block["query"].to_numpy()[hits[0]],
                "query_id": query_ids[hits[0]],
                "vec_id": ids[hits],
                "score": scores[hits],
            }
        )

    group_keys = ("shard", "block")
    return (
        points.groupBy(*group_keys)
        .cogroup(queries.groupBy(*group_keys))
        .applyInArrow(search_shard, _HITS_SCHEMA)
    )


def _explode_range(start: int, stop: int) -> Column:
    return F.explode(
        F.sequence(F.lit(start).cast("long"), F.lit(stop - 1).cast("long"))
    )


def top_inner_products(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 65_536,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs require ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    inner product of the vectors from :func:`quantize_embeddings`, with ties broken by the smaller
    ``vec_id``. A query never matches a row with its own id. Each task holds about ``shard_rows``
    plus ``block_rows`` vectors in memory.

    A row is excluded if its id or vector is null, a component is null or non-finite, or its norm
    is large enough that scores could overflow 64 bits. Vectors with fewer components are
    zero-padded. Duplicate candidates are ranked separately, while queries are deduplicated. If
    either input is empty, the result is empty.
    """
    spark = embeddings.sparkSession
    row_id = F.monotonically_increasing_id()
    with working_tables(spark) as store:
        points = store(
            quantize_embeddings(embeddings, scale).withColumn("point", row_id)
        )
        query_vectors = (
            quantize_embeddings(queries, scale)
            .withColumnRenamed("vec_id", "query_id")
            .distinct()
        )
        query_vectors = store(query_vectors.withColumn("query", row_id))
        num_points = points.count()
        num_blocks = max(1, math.ceil(query_vectors.count() / block_rows))
        parallelism = min(get_shuffle_partitions(spark), num_points // MIN_SHARD_ROWS)
        num_shards = max(1, parallelism, math.ceil(num_points / shard_rows))
        points = points.withColumn(
            "shard", F.pmod(F.xxhash64("point"), F.lit(num_shards))
        )
        query_vectors = query_vectors.withColumn(
            "block", F.pmod(F.xxhash64("query"), F.lit(num_blocks))
        )

        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        top_k, wave_start = (
            create_small_dataframe(spark, [], f"{_HITS_SCHEMA}, rank int"),
            0,
        )
        while wave_start < num_shards:
            wave_end = min(num_shards, max(1, wave_start * WAVE_GROWTH))
            min_scores = top_k.filter(F.col("rank") == k).select(
                "query", F.col("score").alias("floor")
            )
            wave_points = points.filter(
                F.col("shard").between(wave_start, wave_end - 1)
            )
            hits = _search_wave(
                wave_points.withColumn("block", _explode_range(0, num_blocks)),
                query_vectors.join(min_scores, "query", "left").withColumn(
                    "shard", _explode_range(wave_start, wave_end)
                ),
                k,
            )
            ranked = (
                top_k.drop("rank")
                .union(hits)
                .withColumn("rank", F.row_number().over(rank_window))
            )
            top_k, wave_start = (store if wave_end < num_shards else keep)(
                ranked.filter(f"rank <= {k}")
            ), wave_end
    return top_k.select("query_id", "rank", "vec_id", "score")
