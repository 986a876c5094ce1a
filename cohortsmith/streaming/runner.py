"""Shared streaming utilities: exact deduplication and checkpointed query execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.runtime import get_checkpoint_dir
from cohortsmith.sources import storage

# Late rows must never be dropped, so state never expires and has to be stored off the JVM heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_settings_lock = threading.Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if and only if its earliest and latest batch
    timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``STATE_STORE_DEFAULTS`` to unset config keys while a query starts."""
    with _settings_lock:
        unset_keys = [
            key for key in STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_stream(
    stream_df: DataFrame,
    location: str,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> None:
    """Pass each micro-batch of updated rows to ``write_batch``.

    The query resumes from the checkpoint under ``location``. Without ``interval``, it returns once
    all available data is written. With a trigger interval such as ``"5 minutes"``, it runs until
    stopped. The last batch may be replayed with the same batch ID after a restart, so
    ``write_batch`` must be idempotent per batch ID.
    """
    spark = stream_df.sparkSession

    def stage_and_write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operator exactly once. It also moves the rows out of the
        # stream's session, where AQE is disabled and every merge would use all shuffle partitions.
        with storage.working_folder(
            spark, get_checkpoint_dir(spark), "batch"
        ) as staging_path:
            batch_df.write.parquet(staging_path)
            write_batch(
                spark.read.schema(batch_df.schema).parquet(staging_path), batch_id
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", storage.join(location, "progress"))
        .trigger(**trigger)
        .foreachBatch(stage_and_write_batch)
    )
    with _apply_state_store_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
