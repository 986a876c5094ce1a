"""Spark helpers for corpus operators: materialization, per-worker caching and packed shuffles."""

from __future__ import annotations

import pickle
import threading
import uuid
from collections.abc import Callable, Mapping
from contextlib import contextmanager
from typing import Iterator, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import change_mask, slice_by_size
from cohortsmith.runtime import new_scratch_dir, get_checkpoint_dir
from cohortsmith.sources import storage

Value = TypeVar("Value")
Store = Callable[[DataFrame], DataFrame]

SLICE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
BLOCK_SCHEMA = "bucket int, rows int, data binary"

_BATCH_LIMIT_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already sets a limit.

    Spark's default is eight times that, and the JVM and Python each hold several off-heap copies.
    """
    if spark.conf.get(_BATCH_LIMIT_CONF, None) is None:
        spark.conf.set(_BATCH_LIMIT_CONF, BATCH_BYTES)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a query ends instead of at garbage collection."""
    with _cleanup_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_CONF) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _cleanup_lock:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(frame.sparkSession):
        frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keep(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared scratch directory and retain it for downstream results."""
    return _materialize(frame, new_scratch_dir(frame.sparkSession, "corpus-table"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`keep` whose tables are deleted when the context exits."""
    _limit_arrow_batch_size(spark)
    with storage.working_folder(
        spark, get_checkpoint_dir(spark), "corpus-steps"
    ) as temp_dir:
        yield lambda frame: _materialize(
            frame, storage.join(temp_dir, uuid.uuid4().hex)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def skew_join_aggregate(
    frame: DataFrame, aggregate: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``frame`` to an aggregate on its integer grouping ``key``, letting Spark split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. The aggregate is
    already partitioned by its key, so join on the key's bitwise complement to force a shuffle.
    """
    rekeyed = aggregate.withColumn(key, F.bitwise_not(key)).withColumnRenamed(
        key, "complement"
    )
    return frame.join(rekeyed, F.bitwise_not(key) == F.col("complement"), how).drop(
        "complement"
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast ``factory`` and return a getter that caches its result in each Python worker."""
    _limit_arrow_batch_size(spark)
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["build"])()
        return cache["value"]

    return get_or_create


def map_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF, ``limit`` bytes of the first at a time."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(arrays[0], limit):
                yield func(*(array[row_slice] for array in arrays))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()(*columns)


def pack_blocks(
    buckets: np.ndarray, records: Mapping[str, np.ndarray], dtype: np.dtype
) -> pa.RecordBatch:
    """Pack fixed-width records into one compressed ``BLOCK_SCHEMA`` row per bucket.

    There is a record for every few words of the corpus, and shuffling them as individual rows
    would cost several times their payload size.
    """
    bucket_ids = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    starts = np.flatnonzero(change_mask(bucket_ids[order]))
    sizes = np.diff(starts, append=len(order))
    fields = [
        records[name][order].astype(dtype[name].base, copy=False)
        for name in dtype.names
    ]
    codec = pa.Codec("zstd", 1)
    blocks = [
        b"".join(
            codec.compress(field[start:end].tobytes(), asbytes=True) for field in fields
        )
        for start, end in zip(starts, starts + sizes)
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int32),
            "rows": sizes.astype(np.int32),
            "data": pa.array(blocks, pa.binary()),
        }
    )


def unpack_blocks(blocks: pa.Table, dtype: np.dtype) -> dict[str, np.ndarray]:
    """Unpack blocks created by :func:`pack_blocks` into one array per field."""
    sizes = blocks["rows"].to_pylist()
    records = {name: np.empty(sum(sizes), dtype[name]) for name in dtype.names}
    codec, start_row = pa.Codec("zstd"), 0
    for size, block in zip(sizes, blocks["data"]):
        data = codec.decompress(block.as_buffer(), size * dtype.itemsize)
        offset = 0
        for name, field in records.items():
            field[start_row : start_row + size] = np.frombuffer(
                data, dtype[name], size, offset
            )
            offset += size * dtype[name].itemsize
        start_row += size
    return records
