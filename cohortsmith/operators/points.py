"""Weighted points, the shared input format for iterative model fitting.

Users with identical features are aggregated into one point, weighted by the user count. This
greatly reduces the data for count features and removes skew: even a value shared by a third of all
users becomes a single row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import cohortsmith
from cohortsmith.operators.relational import nullify_non_finite
from cohortsmith.runtime import checkpoint_frame, choose_num_partitions

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cohortsmith)

WEIGHT = "weight"


class ConvergenceError(ArithmeticError):
    """Raised when a fit does not converge within its iteration limit."""


def aggregate_duplicate_points(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Group by ``columns``, weighting each point by its row count or the sum of ``weight_col``."""
    return df.groupBy(*columns).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias(WEIGHT)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    sq_distances = np.zeros((len(left), len(right)))
    for dim in range(left.shape[1]):
        diffs = np.subtract.outer(left[:, dim], right[:, dim])
        sq_distances += np.square(diffs, out=diffs)
    return sq_distances


@dataclass(frozen=True)
class WeightedPoints:
    """Distinct finite points and their weights, partitioned and checkpointed for repeated scans."""

    frame: DataFrame
    columns: tuple[str, ...]
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], weight_col: str | None = None
    ) -> WeightedPoints:
        """Build points with deterministic partitioning and order, for reproducible seeded fits."""
        complete_df = nullify_non_finite(df, columns).dropna(subset=list(columns))
        points_df = aggregate_duplicate_points(
            complete_df, columns, weight_col
        ).persist()
        try:
            num_points = points_df.count()
            partitioned_df = points_df.repartition(
                choose_num_partitions(num_points), *columns
            ).sortWithinPartitions(*columns)
            return cls(checkpoint_frame(partitioned_df), tuple(columns), num_points)
        finally:
            points_df.unpersist()

    @cached_property
    def _blocks(self) -> DataFrame:
        """The points as serialised matrix blocks, which tasks read without per-row conversion."""

        def serialise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matrix = np.array(
                    [column.to_numpy() for column in batch.columns], dtype=float
                )
                yield pa.record_batch({"block": [matrix.tobytes()]})

        return self.frame.mapInArrow(serialise_batches, "block binary")

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the blocks on the executors during a fit. Lost blocks are recomputed."""
        if self._blocks.is_cached:
            yield
            return
        self._blocks.persist()
        try:
            yield
        finally:
            self._blocks.unpersist()

    def sum(
        self, stats_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum the 1-D arrays returned by ``stats_fn(coordinates, weights)`` over all blocks."""
        num_features = len(self.columns)

        def compute_block_stats(block: pa.BinaryScalar) -> np.ndarray:
            matrix = np.frombuffer(block.as_buffer()).reshape(num_features + 1, -1)
            return stats_fn(matrix[:num_features].T, matrix[num_features])

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = sum(
                compute_block_stats(block)
                for batch in batches
                for block in batch["block"]
            )
            if np.ndim(totals):
                yield pa.record_batch({"totals": [totals.astype(float).tobytes()]})

        partition_totals = self._blocks.mapInArrow(
            sum_partition, "totals binary"
        ).collect()
        return sum(np.frombuffer(totals) for (totals,) in partition_totals)
