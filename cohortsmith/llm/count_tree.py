"""An R-tree over the count vectors of a bounded number of sets, for exact Jaccard search.

Tokens are hashed into buckets, and each set is represented by its vector of per-bucket counts.
The sum of the element-wise minimum of two vectors is an upper bound on the sets' overlap. The same
sum against a bounding box's upper corner bounds the overlap with every set inside the box.
"""

from __future__ import annotations

import numpy as np

from cohortsmith.llm.arrays import sizes_to_offsets, concat_ranges

FANOUT = 16
MAX_GROUPS = 4096

# With about this many tokens per bucket, the similarity bound for unrelated sets is near 0.55.
TOKENS_PER_GROUP = 4


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order rows for bulk loading by recursively splitting along the widest dimension.

    Splits fall on a multiple of the fan-out and stop once the rows fit in a leaf.
    """
    if len(rows) <= FANOUT:
        return rows
    rows = rows[
        np.argsort(points[rows, np.ptp(points[rows], axis=0).argmax()], kind="stable")
    ]
    split = FANOUT << ((len(rows) - 1) // FANOUT).bit_length() - 1
    return np.concatenate(
        [_bulk_load_order(points, part) for part in (rows[:split], rows[split:])]
    )


class CountTree:
    """Index for finding sets with a Jaccard similarity of at least ``percent`` percent.

    ``tokens`` holds the concatenated non-empty sets of token hashes, delimited by ``offsets``.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, percent: int):
        self._offsets = offsets
        self._sizes = np.diff(offsets)
        self._percent = percent
        unique_tokens, self._codes = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(unique_tokens), bool)

        n_sets = len(self._sizes)
        n_buckets = min(MAX_GROUPS, FANOUT + len(tokens) // (n_sets * TOKENS_PER_GROUP))
        cells = np.repeat(np.arange(n_sets) * n_buckets, self._sizes) + (
            tokens % n_buckets
        ).astype(int)
        self._points = np.bincount(cells, minlength=n_sets * n_buckets).reshape(
            n_sets, n_buckets
        )
        self._points = self._points.astype(np.min_scalar_type(self._points.max()))
        self._order = _bulk_load_order(
            np.column_stack([self._sizes, self._points]), np.arange(n_sets)
        )

        # Each level stores its boxes' upper corners and minimum set sizes. The leaves are points.
        self._levels = [(self._points[self._order], self._sizes[self._order])]
        while len(self._levels[0][0]) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            parents = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parents)

    def _reaches(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self._percent * (size + other_sizes - overlap)

    def candidates(self, row: int) -> np.ndarray:
        """Return sets whose similarity bound with ``row`` meets the threshold, including itself."""
        boxes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            boxes = (boxes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            boxes = boxes[boxes < len(min_sizes)]
            bound = np.minimum(corners[boxes], self._points[row]).sum(
                axis=1, dtype=np.int64
            )
            boxes = boxes[
                self._reaches(
                    bound, self._sizes[row], np.maximum(min_sizes[boxes], bound)
                )
            ]
        return self._order[boxes]

    def verified(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact similarity to ``row`` meets the threshold."""
        if not len(candidates):
            return candidates
        query = self._codes[self._offsets[row] : self._offsets[row + 1]]
        sizes = self._sizes[candidates]
        self._marks[query] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._marks[query] = False
        overlap = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[self._reaches(overlap, len(query), sizes)]
