"""Cached array blocks for iterative training that scans the same points hundreds of times.

Blocks are stored in an RDD so that each scan is a single job with no query planning overhead.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from cohortsmith.runtime import checkpoint_frame


def cached(blocks: RDD) -> RDD:
    """Persist the blocks on the executors when first scanned. Lost blocks are recomputed."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK)


def materialize_blocks(
    df: DataFrame, build_blocks: Callable[[pa.RecordBatch], Iterator[dict]]
) -> RDD:
    """Apply ``build_blocks`` to each record batch and checkpoint the blocks in row order."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                pa.record_batch({"block": [pickle.dumps(block)]})
                for block in build_blocks(batch)
            )

    return checkpoint_frame(df.mapInArrow(serialize_blocks, "block binary")).rdd.map(
        lambda row: pickle.loads(row.block)
    )
