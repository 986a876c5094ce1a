"""Exact substring deduplication with a distributed suffix array.

Sampled splitters range-partition the suffixes by prefix. Each bucket is sorted with multikey
quicksort, which makes duplicates adjacent; :mod:`suffix_sort` explains why about one suffix in
forty is enough for an exact result.

To handle skew, a prefix frequent enough to fill a bucket is split across several buckets. Its
suffixes are then compared across bucket boundaries: the earliest of each set of duplicates goes
through a second sort with one suffix per window, leaving at most two equal windows per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import binary_array, change_mask, flatten_binary
from cohortsmith.llm.documents import (
    DOC_KEY,
    join_results,
    bytes_outside_spans,
    iter_deduplicated_batches,
    select_keyed_texts,
    doc_key_columns,
    merge_spans,
    text_outside_spans,
)
from cohortsmith.llm.execution import (
    BLOCK_SCHEMA,
    SLICE_BYTES,
    Store,
    keep,
    pack_blocks,
    cache_per_worker,
    get_shuffle_partitions,
    unpack_blocks,
    working_tables,
)
from cohortsmith.llm.suffix_sort import Suffixes, as_strings

MIN_BYTES = 100
MAX_MIN_BYTES = 512
# The fraction of a window that must follow its anchor. Smaller values select fewer suffixes.
PREFIX_FRACTION = 0.2
SAMPLE_ONE_IN = 256
BUCKET_SUFFIXES = 65_536
MAX_BUCKETS = 1_000_000

_SPAN_ROWS_SCHEMA = "id long, variant long, start long, end long, text binary"


def _sample_splitters(
    fragments: DataFrame, suffixes: Suffixes, store: Store
) -> np.ndarray:
    """Return evenly spaced keys from a sorted sample, as rows of bytes.

    A splitter keeps the hash after its prefix only if an adjacent splitter has the same prefix.
    Otherwise the hash is zeroed, so the splitter sorts before all suffixes with that prefix.
    """
    key_width = suffixes.lead + 8
    sample_one_in = SAMPLE_ONE_IN

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_deduplicated_batches(batches, 4 * SLICE_BYTES):
            for keys in (
                chunk["key"] for chunk in suffixes.select(batch, sample_one_in)
            ):
                offsets = key_width * np.arange(len(keys) + 1)
                yield pa.record_batch({"key": binary_array(keys.ravel(), offsets)})

    sample = store(fragments.mapInArrow(sample_keys, "key binary"))
    sample_size = sample.count()
    parallel_stride = max(
        8, sample_size // (2 * get_shuffle_partitions(fragments.sparkSession))
    )
    stride = max(
        1,
        min(BUCKET_SUFFIXES // sample_one_in, parallel_stride),
        -(-sample_size // MAX_BUCKETS),
    )
    sorted_sample = sample.orderBy("key").withColumn(
        "row", F.monotonically_increasing_id() % 2**33
    )
    splitters = (
        sorted_sample.filter(F.col("row") % stride == stride // 2)
        .select("key")
        .toArrow()
    )
    keys = flatten_binary(splitters["key"].combine_chunks())[0].reshape(-1, key_width)
    keys = keys[np.argsort(as_strings(keys))]
    is_new_prefix = change_mask(keys[:, : suffixes.lead])
    keys[is_new_prefix & np.roll(is_new_prefix, -1), suffixes.lead :] = 0
    return keys


def _sort_and_compare(
    fragments: DataFrame, suffixes: Suffixes, store: Store
) -> DataFrame:
    """Range-partition suffixes into buckets and apply :meth:`Suffixes.compare` to each bucket."""
    keys = _sample_splitters(fragments, suffixes, store)
    get_splitters = cache_per_worker(fragments.sparkSession, lambda: keys)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_deduplicated_batches(batches, 4 * SLICE_BYTES):
            for chunk in suffixes.select(batch):
                buckets = np.searchsorted(
                    as_strings(get_splitters()), as_strings(chunk["key"]), "right"
                )
                yield pack_blocks(buckets, chunk, suffixes.layout)

    def compare_bucket(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        bounds = get_splitters()[max(bucket - 1, 0) : bucket + 1]
        split_prefixes = bounds[bounds[:, suffixes.lead :].any(axis=1), : suffixes.lead]
        return suffixes.compare(
            unpack_blocks(blocks, suffixes.layout), as_strings(split_prefixes)
        )

    blocks = fragments.mapInArrow(partition_suffixes, BLOCK_SCHEMA)
    return store(
        blocks.groupBy("bucket").applyInArrow(compare_bucket, _SPAN_ROWS_SCHEMA)
    )


def _repeated_spans(docs: DataFrame, min_bytes: int, store: Store) -> DataFrame:
    unresolved = select_keyed_texts(docs).withColumn("start", F.lit(0).cast("long"))
    duplicate_spans = []
    for prefix_length in (math.ceil(PREFIX_FRACTION * min_bytes), min_bytes):
        spans = _sort_and_compare(unresolved, Suffixes(min_bytes, prefix_length), store)
        duplicate_spans.append(spans.filter("text IS NULL"))
        unresolved = spans.filter("text IS NOT NULL")
        if unresolved.isEmpty():
            break
    else:
        occurrence_rank = F.rank().over(
            Window.partitionBy("text").orderBy(*DOC_KEY, "start")
        )
        duplicate_spans.append(
            unresolved.withColumn("age", occurrence_rank).filter("age > 1").drop("age")
        )
    return merge_spans(reduce(DataFrame.union, duplicate_spans))


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Add duplicate byte ``spans``, and the deduplicated text as ``kept_bytes`` and ``kept_text``.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` bytes that also starts
    earlier, either in a document with a smaller ``doc_id`` or in the same document. Substrings
    never cross document boundaries. ``spans`` are the maximal removed ranges, with exclusive ends.

    Nothing is removed from text that is null, empty or shorter than ``min_bytes``, and long text
    is compared in full. See :func:`doc_key_columns` for null and duplicate ids; duplicate rows get
    the same result. Empty input returns an empty result.
    """
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be from 1 to {MAX_MIN_BYTES}")
    with working_tables(docs.sparkSession) as store:
        spans = keep(_repeated_spans(docs, min_bytes, store))
    docs_with_spans = join_results(docs, spans, doc_key_columns()).withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    deduplicated_cols = {
        "kept_bytes": bytes_outside_spans(F.col("spans")),
        "kept_text": text_outside_spans(F.col("spans")),
    }
    return docs_with_spans.withColumns(deduplicated_cols)
