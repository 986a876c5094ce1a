"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

The plan is a list of patterns, each reused for many sequences. Plan size and planning time depend
on the sequence capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Piece counts by length, shared by ``repeats`` sequences."""

    lengths: Counter
    repeats: int


class SubsetSumIndex:
    """Counts of the ways one, two or three available piece lengths sum to each total."""

    def __init__(self, counts: np.ndarray):
        self._size = len(counts)
        self._singles = (counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: self._size]
        self._triples = np.convolve(self._pairs, self._singles)[: self._size]

    def _subtract(self, table: np.ndarray, counts: np.ndarray, offset: int) -> None:
        target = table[offset : offset + len(counts)]
        target -= counts[: len(target)]

    def remove(self, length: int) -> None:
        """Remove every sum that uses ``length`` from the index."""
        unit_count = np.ones(1, np.int64)
        self._singles[length] = 0
        self._subtract(self._pairs, 2 * self._singles, length)
        self._subtract(self._pairs, unit_count, 2 * length)
        self._subtract(self._triples, 3 * self._pairs, length)
        self._subtract(self._triples, 3 * self._singles, 2 * length)
        self._subtract(self._triples, unit_count, 3 * length)

    def _firsts(
        self, total: int, remainder_counts: np.ndarray, max_length: int, num_parts: int
    ) -> list[int]:
        candidates = np.flatnonzero(
            self._singles[: total + 1] * remainder_counts[total::-1]
        )
        return candidates[
            (candidates <= max_length) & (candidates * num_parts >= total)
        ].tolist()

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield length combinations that sum to ``gap``, fewest pieces first, then most balanced.

        This order saves the shortest pieces, which are the easiest to place, for last.
        """
        if gap == 0:
            yield ()
        if self._singles[gap]:
            yield (gap,)
        if self._pairs[gap]:
            for first in self._firsts(gap, self._singles, gap, 2):
                yield first, gap - first
        if self._triples[gap]:
            for first in self._firsts(gap, self._pairs, gap, 3):
                for second in self._firsts(gap - first, self._singles, first, 2):
                    yield first, second, gap - first - second


def find_exact_fits(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return exact-fit patterns, built longest piece first, and the counts of unpacked pieces."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    index, patterns = SubsetSumIndex(remaining), []

    def find_pattern(longest: int) -> PackingPattern | None:
        # Repeat a short piece until three more pieces of its length could fill the remaining gap.
        copies = min(max(1, -(-capacity // longest) - 3), int(remaining[longest]))
        for complement in index.complements(capacity - copies * longest):
            lengths = Counter({longest: copies}) + Counter(complement)
            if repeats := min(
                int(remaining[length]) // count for length, count in lengths.items()
            ):
                return PackingPattern(lengths, repeats)
        return None

    for longest in sorted(counts, reverse=True):
        while remaining[longest] and (pattern := find_pattern(longest)):
            patterns.append(pattern)
            for length, count in pattern.lengths.items():
                remaining[length] -= count * pattern.repeats
                if not remaining[length]:
                    index.remove(length)
    return patterns, {
        length: int(remaining[length]) for length in counts if remaining[length]
    }


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces longest first, each into the sequence with the smallest gap that fits it."""
    empty_pattern = PackingPattern(Counter(), sum(counts.values()))
    by_gap = [(capacity, empty_pattern)]
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            gap, pattern = by_gap.pop(
                bisect.bisect_left(by_gap, length, key=lambda item: item[0])
            )
            per_sequence = min(gap // length, remaining)
            num_sequences = min(pattern.repeats, remaining // per_sequence)
            remaining -= num_sequences * per_sequence
            extended = PackingPattern(
                pattern.lengths + Counter({length: per_sequence}), num_sequences
            )
            unchanged = PackingPattern(pattern.lengths, pattern.repeats - num_sequences)
            for entry in (gap - per_sequence * length, extended), (gap, unchanged):
                if entry[1].repeats:
                    bisect.insort(by_gap, entry, key=lambda item: item[0])
    return [pattern for _, pattern in by_gap if pattern.lengths]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns covering all of ``counts``: exact fits first, then best-fit decreasing."""
    patterns, remaining = find_exact_fits(counts, capacity)
    return patterns + best_fit_decreasing(remaining, capacity)
