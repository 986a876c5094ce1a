"""Vectorized word tokenization and shingling with 64-bit hashes.

Words are delimited by ASCII whitespace, and A to Z are lowercased before hashing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortsmith.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    change_mask,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    flatten_binary,
)


class Words(NamedTuple):
    """Each word's hash and byte span, with the offsets of each text's words in those arrays."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    blocks = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(blocks[starts] & BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_idx] + offsets]
        & BYTE_MASKS[np.minimum(sizes[span_idx] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(tail_blocks) + offsets.view(np.uint64)),
        sizes_to_offsets(tail_counts)[:-1],
    )
    return hashes


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the texts in ``data``, delimited by ``offsets``, into hashed words."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_boundary = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    lowercased = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)
    return Words(
        _hash_spans(lowercased, starts, ends),
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[step : step + num_windows]
    return mix64(combined)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes as a flat array with offsets.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    words = split_words(*flatten_binary(texts))
    word_counts = np.diff(words.offsets)
    padded_offsets = sizes_to_offsets(word_counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = hash_windows(padded, width)[concat_ranges(padded_offsets[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = change_mask(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)
