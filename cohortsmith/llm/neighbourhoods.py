"""Split a Jaccard join into neighbourhoods by prefix filtering, without missing any similar pair.

Order all shingles globally, rarest first. If two sets have similarity of at least t, then at least
a fraction t of each set lies at or after their first shared shingle. A set therefore only needs to
be compared on the shingles in its prefix, excluding those unique to it. Each shingle is represented
by its *leader*, the first text that contains it, which collapses the many shingles shared by a
cluster of near duplicates into a few neighbourhoods.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import (
    LOW_32_MASK,
    change_mask,
    lookup_hashes,
    list_array,
    mix64,
    slice_by_size,
)
from cohortsmith.llm.common_hashes import SAMPLE_ONE_IN, find_frequent_hashes
from cohortsmith.llm.execution import (
    BLOCK_SCHEMA,
    SLICE_BYTES,
    map_slices,
    pack_blocks,
    cache_per_worker,
    get_shuffle_partitions,
    unpack_blocks,
)
from cohortsmith.llm.words import shingle_sets

SHINGLES_PER_BUCKET = 750_000

# Within a bucket, a shingle is encoded as 31 hash bits or as its index among the frequent shingles.
# Hash collisions only make shingles appear more frequent than they are.
_RECORD_DTYPE = np.dtype([("code", "<u4"), ("node", "<i8")])
_FREQUENT_FLAG = 2**31


def _count_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Count shared shingles (``n``) by ``node``, ``leader`` and frequency ``band`` in each bucket."""
    spark = texts.sparkSession

    def to_shingle_lists(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, width)
        return list_array(shingles.view(np.int64), offsets)

    frequent = find_frequent_hashes(
        texts, F.col("node"), map_slices(to_shingle_lists, "array<long>", F.col("text"))
    )
    get_frequent = cache_per_worker(
        spark, lambda: [column.to_numpy() for column in frequent.columns]
    )
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        2 * get_shuffle_partitions(spark), total_shingles // SHINGLES_PER_BUCKET
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], 4 * SLICE_BYTES):
                shingles, offsets = shingle_sets(batch["text"][row_slice], width)
                nodes = np.repeat(batch["node"][row_slice].to_numpy(), np.diff(offsets))
                codes = (shingles >> np.uint64(33)).astype(np.uint32)
                hits, frequent_ids = lookup_hashes(get_frequent()[0], shingles)
                codes[hits], shingles[hits] = _FREQUENT_FLAG + frequent_ids, mix64(
                    nodes[hits]
                )
                bucket_ids = shingles.astype(np.uint32) % np.uint32(num_buckets)
                yield pack_blocks(
                    bucket_ids, {"code": codes, "node": nodes}, _RECORD_DTYPE
                )

    def aggregate_bucket(blocks: pa.Table) -> pa.Table:
        codes, nodes = unpack_blocks(blocks, _RECORD_DTYPE).values()
        keys = np.sort(
            codes.astype(np.uint64) << np.uint64(32) | np.arange(len(codes), dtype="u8")
        )
        codes = (keys >> np.uint64(32)).view(np.int64)
        is_group_start = change_mask(codes)
        is_shared = ~(is_group_start & np.roll(is_group_start, -1)) | (
            codes >= _FREQUENT_FLAG
        )
        codes = codes[is_shared]
        nodes = nodes[keys[is_shared] & LOW_32_MASK]
        starts = np.flatnonzero(is_group_start[is_shared])
        sizes = np.diff(starts, append=len(codes))
        counts = np.repeat(sizes, sizes)
        leaders = np.repeat(np.minimum.reduceat(nodes, starts), sizes)
        is_frequent, (_, sample_counts, first_nodes) = (
            codes >= _FREQUENT_FLAG,
            get_frequent(),
        )
        counts[is_frequent] = (
            SAMPLE_ONE_IN * sample_counts[codes[is_frequent] - _FREQUENT_FLAG]
        )
        leaders[is_frequent] = first_nodes[codes[is_frequent] - _FREQUENT_FLAG]
        occurrences = pa.table(
            {"node": nodes, "band": np.frexp(counts)[1], "leader": leaders}
        )
        groups = occurrences.group_by(occurrences.column_names, use_threads=False)
        return groups.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})

    blocks = texts.select("node", "text").mapInArrow(partition_shingles, BLOCK_SCHEMA)
    return blocks.groupBy("bucket").applyInArrow(
        aggregate_bucket, "node long, band int, leader long, n long"
    )


def assign_neighbourhoods(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the sorted neighbourhood ids (``hoods``) of each ``node`` that could have a link.

    Linked nodes share at least one neighbourhood. ``texts`` must have a unique ``node``, its
    ``text`` and the ``size`` of its shingle set.
    """
    suffix_window = Window.partitionBy("node").orderBy(F.desc("band"), F.desc("leader"))
    shared_counts = (
        _count_shared_shingles(texts, width)
        .repartition("node")
        .groupBy("node", "band", "leader")
        .agg(F.sum("n").alias("n"))
        .withColumn("rest", F.sum("n").over(suffix_window))
    )
    with_sizes = shared_counts.join(texts.select("node", "size"), "node")
    prefixes = with_sizes.filter(f"100 * rest >= {percent} * size")
    return prefixes.groupBy("node").agg(
        F.sort_array(F.collect_set("leader")).alias("hoods")
    )
