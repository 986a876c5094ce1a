"""Optimal k-means of a single column, also known as natural breaks.

In one dimension the optimal clusters are intervals, found by dynamic programming over the column's
histogram (:class:`~cohortsmith.operators.cells.ColumnHistograms`). Spark then refines every bin
that an error bound cannot rule out as containing a better break, until no such bin remains. The
result is optimal over all rows, not only over the bins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortsmith.functions.numeric import finite, sum_columns
from cohortsmith.operators.cells import Moments, ColumnHistograms, pool

# Tolerance for comparing sums of squares, relative to the column's total sum of squares.
_COST_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Breaks:
    """A column's clusters in ascending order, with the maximum value of each but the last."""

    groups: list[Moments]
    upper_ends: list[float]

    @property
    def centres(self) -> list[float]:
        """The cluster means."""
        return [group.mean for group in self.groups]

    @property
    def wcss(self) -> float:
        """The within-cluster sum of squares."""
        return sum(group.scatter for group in self.groups)

    def label(self, value: Column) -> Column:
        """Return the zero-based index of the cluster that contains ``value``."""
        exceeds_bounds = ((value > bound).cast("int") for bound in self.upper_ends)
        return F.when(
            finite(value).isNotNull(), sum_columns([F.lit(0), *exceeds_bounds])
        )


def _compute_next_dp_row(
    prev_costs: np.ndarray, prefix_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin prefix's minimum cost with one more cluster, and that cluster's start index.

    The start index is non-decreasing in the prefix length, which allows divide and conquer: an
    interval's midpoint bounds the search for both halves. Each level is one vectorised step.
    """
    cost = np.zeros(len(prev_costs))
    start = np.zeros(len(prev_costs), dtype=int)
    min_end, max_end, min_start, max_start = np.array([[0], [len(prev_costs) - 1]] * 2)
    while len(min_end):
        end = (min_end + max_end) // 2
        lengths = np.minimum(max_start, end) - min_start + 1
        offsets = lengths.cumsum() - lengths
        starts = np.arange(lengths.sum()) + np.repeat(min_start - offsets, lengths)
        counts, sums, sum_squares = (
            prefix_sums[:, np.repeat(end, lengths)] - prefix_sums[:, starts]
        )
        total_costs = prev_costs[starts] + sum_squares - sums**2 / np.maximum(counts, 1)
        cost[end] = np.minimum.reduceat(total_costs, offsets)
        min_indices = np.flatnonzero(total_costs == np.repeat(cost[end], lengths))
        start[end] = best = starts[min_indices[np.searchsorted(min_indices, offsets)]]
        halves = np.hstack(
            [[min_end, end - 1, min_start, best], [end + 1, max_end, best, max_start]]
        )
        min_end, max_end, min_start, max_start = halves[:, halves[0] <= halves[1]]
    return cost, start


def _compute_prefix_costs(
    bins: pd.DataFrame, max_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the DP tables. Row ``g`` is :func:`_compute_next_dp_row` for up to ``g + 1`` clusters."""
    offset = bins.centre - pool(bins).mean
    moments = np.array(
        [bins.rows, bins.rows * offset, bins.scatter + bins.rows * offset**2]
    )
    prefix_sums = np.hstack([np.zeros((3, 1)), moments.cumsum(axis=1)])
    dp_rows = [(np.r_[0, np.full(len(bins), np.inf)], None)]
    for _ in range(max_k):
        dp_rows.append(_compute_next_dp_row(dp_rows[-1][0], prefix_sums))
    costs, starts = zip(*dp_rows[1:])
    return np.array(costs), np.array(starts)


def _find_candidate_cells(bins: pd.DataFrame, k_values: Sequence[int]) -> np.ndarray:
    """Return the indices of the bins that may contain an optimal break.

    Moving an optimal break to the nearer edge of its bin costs at most the distance between the
    adjacent centroids times ``sqrt(rows * scatter)``, and those distances sum to at most the
    column's range. A bin is pruned once breaking at either edge exceeds the best known cost by more
    than that bound. Pruning a bin can only tighten the bound for the rest.
    """
    is_splittable = (bins.low < bins.high).to_numpy()
    if not is_splittable.any() or len(bins) < max(k_values):
        return np.flatnonzero(is_splittable)
    prefix_costs, _ = _compute_prefix_costs(bins, max(k_values))
    suffix_costs, _ = _compute_prefix_costs(bins[::-1], max(k_values))
    error_bounds = (bins.high.max() - bins.low.min()) * np.sqrt(
        bins.rows * bins.scatter
    ).to_numpy()
    tolerance = _COST_TOLERANCE * prefix_costs[0, -1]
    is_candidate = np.zeros(len(bins), dtype=bool)
    for k in set(k_values) - {1}:
        break_cost = (prefix_costs[: k - 1] + suffix_costs[k - 2 :: -1, ::-1]).min(
            axis=0
        )
        excess = np.minimum(break_cost[:-1], break_cost[1:]) - prefix_costs[k - 1, -1]
        bound = np.inf
        while (
            new_bound := error_bounds[excess <= bound + tolerance].max(initial=0)
        ) < bound:
            bound = new_bound
        is_candidate |= (excess <= bound + tolerance) & (error_bounds > tolerance)
    return np.flatnonzero(is_candidate)


def _find_optimal_breaks(
    bins: pd.DataFrame, k_values: Sequence[int]
) -> dict[int, Breaks]:
    _, starts = (
        _compute_prefix_costs(bins, max(k_values)) if len(bins) else (None, None)
    )
    breaks_by_k = {}
    for k in k_values:
        if k >= len(bins):
            boundaries = list(range(len(bins) + 1))
        else:
            boundaries = [len(bins)]
            for dp_row in reversed(starts[:k]):
                boundaries.insert(0, dp_row[boundaries[0]])
        groups = [
            bins.iloc[start:end] for start, end in pairwise(boundaries) if start < end
        ]
        breaks_by_k[k] = Breaks(
            [*map(pool, groups)], [float(group.high.max()) for group in groups[:-1]]
        )
    return breaks_by_k


def fit_natural_breaks(
    histograms: ColumnHistograms, cluster_counts: Mapping[str, Sequence[int]]
) -> dict[str, dict[int, Breaks]]:
    """Find the breaks that minimise the sum of squares for each column and cluster count.

    A result has fewer clusters than requested only if the column has too few distinct values. All
    fits share the same scans.
    """
    while histograms.zoom(
        {
            name: _find_candidate_cells(histograms[name], k_values)
            for name, k_values in cluster_counts.items()
        }
    ):
        pass
    return {
        name: _find_optimal_breaks(histograms[name], k_values)
        for name, k_values in cluster_counts.items()
    }
