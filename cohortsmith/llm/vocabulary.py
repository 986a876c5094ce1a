"""Locate tokenizer files and cache the token ids of previously encoded text pieces."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortsmith.llm.arrays import list_array, flatten_lists

MEMO_BYTES = 48 * 2**20
# Each call scans the cache, so slices are sized to fit a typical batch in one call.
ENCODE_SLICE_BYTES = 9 * 2**20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class CachedEncoder:
    """Encodes pre-tokenized texts, calling ``encode`` only for pieces that are not cached.

    The cache stops growing at ``MEMO_BYTES``, by which point it holds the frequent pieces.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        positions = (
            pc.index_in(self._pieces, value_set=unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        is_miss = np.ones(len(unique_pieces), bool)
        is_miss[positions[hits]] = False
        new_pieces = unique_pieces.filter(is_miss)
        new_ids = self._encode(new_pieces)
        ids = pa.concat_arrays([self._ids.take(hits), new_ids])
        if self._pieces.nbytes + self._ids.nbytes < MEMO_BYTES:
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        return ids.take(
            np.argsort(np.concatenate([positions[hits], np.flatnonzero(is_miss)]))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, where a text is a list of pieces."""
        pieces, piece_offsets = flatten_lists(texts)
        dict_array = pieces.cast(pa.string()).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        return list_array(ids, id_offsets[piece_offsets])
