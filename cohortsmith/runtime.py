"""Shared job utilities: scratch directories, checkpoints, size-checked broadcasts, concurrency."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_LOOKUP_ROWS = 200_000
MAX_ROWS_PER_TASK = 1_000_000
MAX_CONCURRENT_JOBS = 16

_checkpoint_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder on shared storage"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="cohortsmith-")
            )
    return configured_dir or sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet.

    This costs more up front than :func:`checkpoint_frame`, but scans are several times faster.
    """
    path = new_scratch_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def choose_num_partitions(num_rows: int) -> int:
    """Return a partition count for a narrow table that is scanned repeatedly.

    The count grows from 1 at 10,000 rows to 100 at 100 million, after which partition size is
    capped. It is independent of cluster size, so seeded results are reproducible across clusters.
    """
    return math.ceil(max(1, math.sqrt(num_rows / 10_000), num_rows / MAX_ROWS_PER_TASK))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side ``rows``, such as fitted parameters."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    arrow_table = pa.table(
        [pa.array(values) for values in columns], names=struct_type.names
    )
    return spark.createDataFrame(arrow_table, struct_type)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> DataFrame:
    """Mark a narrow lookup table for broadcast if it has at most ``max_rows`` rows.

    Larger tables are returned unchanged and fall back to shuffle joins.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions with :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
