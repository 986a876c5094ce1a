"""Keyed upserts on plain Parquet for incremental jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortsmith.operators.relational import join_null_safe
from cohortsmith.runtime import checkpoint_frame, create_small_dataframe
from cohortsmith.sources import storage

_BUCKET_INDEX_FILE = "_buckets.json"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that stores versioned changes and returns the latest row per key.

    Keys are hashed into ``buckets`` buckets, a count fixed by the table's first version. A batch
    reads and writes only the buckets containing its keys. Once a bucket spans ``snapshot_every``
    versions, its next write compacts it, which bounds read amplification. Each version stores an
    index of the versions that make up each bucket; directories not referenced by the last two
    indexes are never read again.

    Writing version ``n`` reads only earlier versions, so replaying a batch or retrying a partial
    write is idempotent. Rows that fail the SQL predicate ``live`` are tombstones: they are hidden
    from readers but remain visible to later updates of the same key.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: tuple[str, ...]
    live: str = "true"
    snapshot_every: int = 16
    buckets: int = 1

    @property
    def _values(self) -> list[str]:
        return [
            name
            for name in StructType.fromDDL(self.schema).names
            if name not in self.keys
        ]

    def _folder(self, version: int) -> str:
        return storage.join(self.location, f"version={version}")

    def next_version(self) -> int:
        """Return the version number that follows the last committed version."""
        names = storage.children(self.spark, self.location)
        versions = [
            int(name.split("=")[1]) for name in names if name.startswith("version=")
        ]
        latest = max(versions, default=0)
        return (
            latest + 1
            if storage.is_complete(self.spark, self._folder(latest))
            else latest
        )

    def _index(self, before: int) -> list[list[int]]:
        """Return the versions that hold each bucket's rows, prior to version ``before``."""
        if before == 0:
            return [[] for _ in range(self.buckets)]
        index_path = storage.join(self._folder(before - 1), _BUCKET_INDEX_FILE)
        return json.loads(storage.read_text(self.spark, index_path))

    def _bucket(self, num_buckets: int) -> Column:
        struct_type = StructType.fromDDL(self.schema)
        key_columns = (
            F.col(name).cast(struct_type[name].dataType) for name in self.keys
        )
        return F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))

    def _touched(self, df: DataFrame, num_buckets: int) -> list[int]:
        return (
            df.agg(F.collect_set(self._bucket(num_buckets))).first()[0]
            if num_buckets > 1
            else [0]
        )

    def _history(self, index: list[list[int]], bucket_ids: Iterable[int]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        paths = [
            storage.join(self._folder(version), f"bucket={bucket}")
            for bucket in bucket_ids
            for version in index[bucket]
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(*paths).drop("bucket")

    def _newest(self, history: DataFrame) -> DataFrame:
        latest_values = (F.max_by(name, "version").alias(name) for name in self._values)
        return history.groupBy(*self.keys).agg(*latest_values)

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding tombstones."""
        index = self._index(self.next_version())
        history = self._history(index, range(len(index)))
        is_snapshot = max(map(len, index)) <= 1
        return (
            history.drop("version") if is_snapshot else self._newest(history)
        ).filter(self.live)

    def lookup(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row prior to version ``before`` for each key in ``keys_df``."""
        keys = keys_df.select(*self.keys)
        index = self._index(before)
        history = self._history(
            index, self._touched(keys, len(index)) if any(index) else []
        )
        return self._newest(join_null_safe(history, keys, self.keys, "left_semi"))

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Insert or replace the rows in ``updates``, which must have unique keys."""
        df = updates.select(*self.keys, *self._values)
        index = self._index(version)
        buckets_to_compact = {
            bucket
            for bucket, versions in enumerate(index)
            if len(versions) >= self.snapshot_every
        }
        if buckets_to_compact:
            df = checkpoint_frame(df)
            buckets_to_compact &= set(self._touched(df, len(index)))
            versioned = df.withColumn("version", F.lit(version))
            df = self._newest(
                self._history(index, buckets_to_compact).unionByName(versioned)
            )
        with storage.replacing(self.spark, self._folder(version)) as staging_dir:
            bucketed = df.withColumn("bucket", self._bucket(len(index)))
            bucketed.hint("rebalance", "bucket").write.parquet(
                staging_dir, partitionBy="bucket"
            )
            for name in storage.children(self.spark, staging_dir):
                if name.startswith("bucket="):
                    bucket = int(name.removeprefix("bucket="))
                    index[bucket] = (
                        [version]
                        if bucket in buckets_to_compact
                        else [*index[bucket], version]
                    )
            storage.write_text(
                self.spark,
                storage.join(staging_dir, _BUCKET_INDEX_FILE),
                json.dumps(index),
            )

    def add(self, increments: DataFrame, version: int) -> None:
        """Add ``increments`` to the stored counters for each key. New keys start at 0."""
        deltas = increments.select(*self.keys, *self._values)
        sums = (F.sum(name).alias(name) for name in self._values)
        existing = self.lookup(deltas, version)
        self.upsert(
            deltas.unionByName(existing).groupBy(*self.keys).agg(*sums), version
        )
