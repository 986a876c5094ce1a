"""Histograms for exact order statistics, without sorting or collecting a column's values.

One aggregation summarises a column into *cells*: disjoint bins with a count, mean and sum of
squared deviations. Bins are log-scaled, so their number depends on the value range rather than the
row count: at most 45,000 for any 64-bit integers, and a few hundred for typical counters.
When a statistic falls in a cell with several distinct values, another aggregation subdivides only
that cell. Every pass uses partial aggregation before the shuffle, so duplicate values add no cost.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.operators.relational import (
    nullify_non_finite,
    unpivot_features,
    alias_columns,
)
from cohortsmith.runtime import create_small_dataframe

CELLS_PER_LOG_UNIT = 512
CELLS_PER_ZOOM = 16_384
MAX_CELLS_OPENED = 2_048


def log_bucket(value: Column) -> Column:
    """Return the log-scale bucket index, which is monotonically non-decreasing in ``value``."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * CELLS_PER_LOG_UNIT)


class Moments(NamedTuple):
    """The count, mean and sum of squared deviations of a set of values."""

    count: int
    mean: float
    scatter: float

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation (divisor n - 1), or None for fewer than two values."""
        return (self.scatter / (self.count - 1)) ** 0.5 if self.count > 1 else None


def pool(cells: pd.DataFrame) -> Moments:
    """Return the combined :class:`Moments` of one or more cells."""
    count = int(cells.rows.sum())
    mean = float((cells.rows / count * cells.centre).sum())
    between_scatter = cells.rows * (cells.centre - mean) ** 2
    return Moments(count, mean, float(cells.scatter.sum() + between_scatter.sum()))


class ColumnHistograms(Mapping):
    """A histogram for each of ``columns``, excluding null and non-finite values.

    Maps a column to its cells in ascending order, with the fields ``low`` and ``high`` (observed
    min and max), ``rows``, ``centre`` and ``scatter``. Persist ``df``, as :meth:`zoom` rescans it.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._condense(unpivot_features(df, columns), columns)

    @classmethod
    def of_values(cls, values: DataFrame, features: Sequence[str]) -> ColumnHistograms:
        """Build histograms from long-format ``(feature, value)`` rows."""
        histograms = cls.__new__(cls)
        histograms._condense(nullify_non_finite(values, ["value"]).dropna(), features)
        return histograms

    def _condense(self, values: DataFrame, columns: Sequence[str]) -> None:
        self._values = values.withColumn("band", log_bucket(F.col("value")))
        stats = self._summarise(self._values)
        self._cells = {
            name: self._in_order(stats[stats.feature == name]) for name in columns
        }

    def __getitem__(self, column: str) -> pd.DataFrame:
        return self._cells[column]

    def __iter__(self):
        return iter(self._cells)

    def __len__(self) -> int:
        return len(self._cells)

    def zoom(self, positions_by_column: Mapping[str, np.ndarray]) -> bool:
        """Split the cells at the given positions. Return False if each has one distinct value."""
        cells_to_split = {}
        for name, positions in positions_by_column.items():
            cells = self._cells[name].iloc[np.unique(positions)]
            if (is_splittable := cells.low < cells.high).any():
                cells_to_split[name] = cells[is_splittable].head(MAX_CELLS_OPENED)
        if not cells_to_split:
            return False
        ranges_df = create_small_dataframe(
            self._values.sparkSession,
            [
                (name, cell.band, cell.low, cell.high, CELLS_PER_ZOOM // len(cells))
                for name, cells in cells_to_split.items()
                for cell in cells.itertuples()
            ],
            "feature string, band bigint, start double, end double, parts int",
        )
        value = F.col("value")
        start = F.col("start")
        end = F.col("end")
        joined_df = self._values.join(F.broadcast(ranges_df), ["feature", "band"])
        sub_bucket = F.floor((value - start) / (end - start) * F.col("parts"))
        stats = self._summarise(
            joined_df.where(value.between(start, end)), start, sub_bucket
        )
        for name, cells in cells_to_split.items():
            unchanged = self._cells[name].drop(cells.index)
            self._cells[name] = self._in_order(
                pd.concat([unchanged, stats[stats.feature == name]])
            )
        return True

    @staticmethod
    def _summarise(values: DataFrame, *group_cols: Column) -> pd.DataFrame:
        aggregations = {
            "low": F.min("value"),
            "high": F.max("value"),
            "rows": F.count("*"),
            "centre": F.least(
                F.greatest(F.avg("value"), F.min("value")), F.max("value")
            ),
            "scatter": F.var_pop("value") * F.count("*"),
        }
        cells_df = values.groupBy("feature", "band", *group_cols).agg(
            *alias_columns(aggregations)
        )
        return cells_df.select("feature", "band", *aggregations).toArrow().to_pandas()

    @staticmethod
    def _in_order(cells: pd.DataFrame) -> pd.DataFrame:
        return cells.sort_values("low", ignore_index=True)
