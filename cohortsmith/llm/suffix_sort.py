"""Select, sort and compare the suffixes of a bucket to find duplicate substrings.

A *window* is a substring of the minimum duplicate length. Each window selects one *anchor* (its
minimizer) by hashing its own bytes, so equal windows select the same offset. Adjacent windows
usually share an anchor, and only suffixes that start at an anchor are sorted. Each suffix stores
the left and right context that its windows cover, so every window is still compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cohortsmith.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    binary_array,
    change_mask,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    flatten_binary,
    window_argmin,
)

_SCAN_BYTES = 2**16
_SUFFIX_BATCH_SIZE = 2**17

Records = dict[str, np.ndarray]


def multikey_quicksort(digits: np.ndarray) -> np.ndarray:
    """Return the indices that sort the keys, given as one row per digit and one column per key.

    Each partition is split three ways around a pivot on its current digit, and only keys equal to
    the pivot advance to the next digit (Bentley and Sedgewick, 1997). Each step is vectorized
    across all partitions.
    """
    max_depth, num_keys = digits.shape
    flat, order, rows = (
        digits.ravel(),
        np.empty(num_keys, np.int64),
        np.arange(num_keys),
    )
    bases, sizes, depths = np.array([[0], [num_keys], [0]])
    rng = np.random.default_rng(0)
    while len(rows):
        starts = sizes_to_offsets(sizes)[:-1]
        values = flat.take(rows + np.repeat(depths * num_keys, sizes))
        pivots = np.repeat(
            values[starts + (rng.random(len(sizes)) * sizes).astype(int)], sizes
        )
        masks = values < pivots, values == pivots, values > pivots
        num_less, num_equal = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in masks[:2]
        )
        rows = np.concatenate([rows.compress(mask) for mask in masks])
        bases = np.concatenate([bases, bases + num_less, bases + num_less + num_equal])
        sizes = np.concatenate([num_less, num_equal, sizes - num_less - num_equal])
        depths = np.concatenate([depths, depths + 1, depths])
        done = (sizes <= 1) | (depths == max_depth)
        is_sorted = np.repeat(done, sizes)
        order[concat_ranges(bases[done], sizes[done])] = rows.compress(is_sorted)
        rows = rows.compress(~is_sorted)
        bases = bases[~done]
        sizes = sizes[~done]
        depths = depths[~done]
    return order


def _to_sort_digits(*fields: np.ndarray) -> np.ndarray:
    """Encode byte matrices and signed integers as order-preserving unsigned 64-bit digits."""
    rows = [
        (
            field.view(">u8").T
            if field.ndim > 1
            else field.astype("u8")[None] ^ np.uint64(2**63)
        )
        for field in fields
    ]
    return np.concatenate(
        rows, out=np.empty((sum(map(len, rows)), len(fields[0])), np.uint64)
    )


def _common_prefix_lengths(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row, in bytes."""
    mismatches = np.ones((len(sorted_rows), sorted_rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = sorted_rows[1:] != sorted_rows[:-1]
    return mismatches.argmax(axis=1)


def as_strings(rows: np.ndarray) -> np.ndarray:
    """Return the rows of a byte matrix as fixed-width strings."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


@dataclass(frozen=True)
class Suffixes:
    """Suffixes for windows of ``length`` bytes, of which at least ``lead`` follow the anchor."""

    length: int
    lead: int

    @property
    def layout(self) -> np.dtype:
        """The suffix record dtype: bytes ``after`` and ``before`` the anchor, and its location.

        ``before`` is stored in reverse. The suffix's windows start between ``near`` and ``far``
        bytes before the anchor.
        """
        after, before = (
            -(-size // 8) * 8 for size in (self.length, self.length - self.lead + 1)
        )
        context = [("after", "u1", (after,)), ("before", "u1", (before,))]
        location = [("id", "<i8"), ("variant", "<i8"), ("position", "<u4")]
        return np.dtype([*context, ("near", "<i2"), ("far", "<i2"), *location])

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor positions in ``data`` and the start of each anchor's first window."""
        anchors, first_starts = [], []
        for start in range(0, len(data) - self.length + 1, _SCAN_BYTES):
            chunk = data[start : start + _SCAN_BYTES + self.length - 1]
            prefixes = (
                sliding_uint64(chunk)[: len(chunk) - self.lead + 1]
                & BYTE_MASKS[min(self.lead, 8)]
            )
            minimizers = window_argmin(
                prefixes * GOLDEN_RATIO_64, self.length - self.lead + 1
            )
            run_starts = np.flatnonzero(change_mask(minimizers))
            anchors.append(start + minimizers[run_starts])
            first_starts.append(start + run_starts)
        anchors = np.concatenate(anchors)
        first_starts = np.concatenate(first_starts)
        return anchors[change_mask(anchors)], first_starts[change_mask(anchors)]

    def select(
        self, fragments: pa.RecordBatch, sample_modulus: int = 1
    ) -> Iterator[Records]:
        """Yield batches of suffixes from document fragments, sampling 1 in ``sample_modulus``.

        Each suffix also has a partition ``key``: its prefix followed by a hash of its location.
        """
        data, offsets = flatten_binary(fragments["text"])
        if len(data) < self.length:
            return
        anchors, first_starts = self._anchors(data)
        fragment_idx = np.searchsorted(offsets, anchors, "right") - 1
        last_starts = np.minimum(
            np.append(first_starts[1:] - 1, len(data)),
            offsets[fragment_idx + 1] - self.length,
        )
        fields = {
            name: fragments[name].to_numpy()[fragment_idx] for name in ("id", "variant")
        }
        fields["position"] = (
            fragments["start"].to_numpy()[fragment_idx]
            + anchors
            - offsets[fragment_idx]
        )
        fields["near"], fields["far"] = anchors - last_starts, anchors - np.maximum(
            first_starts, offsets[fragment_idx]
        )
        salts = mix64(
            mix64(fields["id"] ^ fields["variant"]) + fields["position"].view(np.uint64)
        )
        selected = np.flatnonzero(
            (fields["near"] <= fields["far"]) & (mix64(salts) % sample_modulus == 0)
        )

        after, before = (self.layout[name].itemsize for name in ("after", "before"))
        right_context = sliding_window_view(np.pad(data, (0, after)), after)
        left_context = sliding_window_view(np.pad(data[::-1], (0, before)), before)
        masks = np.tri(self.length + 1, max(after, before), -1, np.uint8)
        for start in range(0, len(selected), _SUFFIX_BATCH_SIZE):
            rows = selected[start : start + _SUFFIX_BATCH_SIZE]
            batch = {name: values[rows] for name, values in fields.items()}
            batch["after"] = (
                right_context[anchors[rows]]
                * masks[self.length - batch["near"], :after]
            )
            batch["before"] = (
                left_context[len(data) - anchors[rows]] * masks[batch["far"], :before]
            )
            salt_bytes = salts[rows, None].view(np.uint8)
            yield {
                **batch,
                "key": np.hstack([batch["after"][:, : self.lead], salt_bytes]),
            }

    def _repeated_windows(self, suffixes: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of the nearest and farthest duplicate window of each sorted suffix.

        A window is a duplicate if an equal one occurs earlier. Two windows are equal if their
        suffixes match for enough bytes on both sides of the anchor. The farthest offset is -1 for
        a suffix with no duplicate windows.
        """
        lcp_after = _common_prefix_lengths(suffixes["after"])
        before_order = multikey_quicksort(_to_sort_digits(suffixes["before"]))
        lcp_before = _common_prefix_lengths(suffixes["before"][before_order])
        before_rank = np.argsort(before_order)
        location_order = np.lexsort(
            [suffixes[name] for name in ("position", "variant", "id")]
        )
        near = suffixes["near"][location_order]
        far = suffixes["far"][location_order]
        nearest = np.full(len(lcp_after), self.length)
        farthest = np.full(len(lcp_after), -1)
        for offset in range(self.length - self.lead + 1):
            rows = location_order[(near <= offset) & (offset <= far)]
            group_ids = np.cumsum(lcp_after < self.length - offset)[rows] << 32
            group_ids |= np.cumsum(lcp_before < offset)[before_rank[rows]]
            duplicates = np.delete(rows, np.unique(group_ids, return_index=True)[1])
            nearest[duplicates], farthest[duplicates] = (
                np.minimum(nearest[duplicates], offset),
                offset,
            )
        return nearest, farthest

    def _spans(self, suffixes: Records, with_text: bool = False) -> pa.Table:
        """Return the byte span covered by each suffix's windows, optionally with its text."""
        position, near, far = (
            suffixes[name].astype(int) for name in ("position", "near", "far")
        )
        text = pa.nulls(len(far), pa.binary())
        if with_text:
            context = np.hstack([suffixes["before"][:, ::-1], suffixes["after"]])
            distance = np.arange(context.shape[1]) - suffixes["before"].shape[1]
            in_span = (-far[:, None] <= distance) & (
                distance < self.length - near[:, None]
            )
            text = binary_array(
                context[in_span], sizes_to_offsets(self.length + far - near)
            )
        span = {
            "start": position - far,
            "end": position + self.length - near,
            "text": text,
        }
        return pa.table({"id": suffixes["id"], "variant": suffixes["variant"], **span})

    def compare(self, bucket: Records, boundary_prefixes: np.ndarray) -> pa.Table:
        """Return a bucket's duplicate spans, plus its unresolved spans with their ``text``.

        A suffix is unresolved if it is the first occurrence in this bucket and its prefix is in
        ``boundary_prefixes``, meaning the prefix also occurs across a bucket boundary.
        """

        def take_rows(rows: np.ndarray) -> Records:
            return {name: values[rows] for name, values in bucket.items()}

        digits = _to_sort_digits(*bucket.values())
        order = multikey_quicksort(digits)
        prefixes = as_strings(bucket["after"][order, : self.lead])
        on_boundary = np.isin(prefixes, boundary_prefixes)
        starts = change_mask(prefixes)
        shares_prefix = ~(starts & np.roll(starts, -1)) | on_boundary
        order = order[shares_prefix]
        on_boundary = on_boundary[shares_prefix]
        group_ids = np.cumsum(starts)[shares_prefix]

        digits = digits[:, order].T
        new_context = change_mask(digits[:, :-3])
        new_location = change_mask(digits[:, -3:])
        duplicates = take_rows(order[~new_context & new_location])
        unresolved = take_rows(order[new_context & on_boundary])

        starts = change_mask(group_ids[new_context & ~on_boundary])
        candidates = order[new_context & ~on_boundary][~(starts & np.roll(starts, -1))]
        near, far = self._repeated_windows(take_rows(candidates))
        overlaps = {
            **take_rows(candidates[far >= 0]),
            "near": near[far >= 0],
            "far": far[far >= 0],
        }
        spans = (
            self._spans(duplicates),
            self._spans(overlaps),
            self._spans(unresolved, with_text=True),
        )
        return pa.concat_tables(spans)
