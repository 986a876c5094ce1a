"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants, all odd integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_32_MASK = np.uint64(2**32 - 1)
BYTE_MASKS = np.array([256**width - 1 for width in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = values.view(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Flag each value or matrix row that differs from the previous one, including the first."""
    changed = np.ones(len(values), bool)
    unequal = values[1:] != values[:-1]
    changed[1:] = unequal.any(axis=1) if values.ndim > 1 else unequal
    return changed


def window_argmin(ranks: np.ndarray, window_size: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window, comparing the ranks' upper 32 bits."""
    minima = ranks & ~LOW_32_MASK | np.arange(len(ranks), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & LOW_32_MASK).view(np.int64)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_binary`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated items of all lists and their offsets, treating nulls as empty."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def list_array(items, offsets: np.ndarray) -> pa.Array:
    """Build a list array from items and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def struct_array(**fields) -> pa.Array:
    """Build a struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def slice_by_size(values: pa.Array, limit: int) -> Iterator[slice]:
    """Yield slices of texts or lists with a total size of at most ``limit``.

    A value larger than ``limit`` gets its own slice.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def lookup_hashes(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up hashes in sorted ``keys``, returning the query and key indices of the matches."""
    shift = np.uint64(64 - 20)
    prefix_filter = np.zeros(2**20, bool)
    prefix_filter[(keys >> shift).view(np.int64)] = True
    candidates = np.flatnonzero(prefix_filter[(queries >> shift).view(np.int64)])
    key_indices = np.searchsorted(keys, queries[candidates]).clip(max=len(keys) - 1)
    is_match = keys[key_indices] == queries[candidates]
    return candidates[is_match], key_indices[is_match]
