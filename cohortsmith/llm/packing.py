"""Pack tokenised documents into as few training sequences as possible.

Spark counts the pieces of each length. :mod:`packing_plan` builds a bin-packing plan from that
histogram alone, and Spark then assigns the pieces of each length to the planned slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortsmith.llm.arrays import (
    binary_array,
    list_array,
    flatten_lists,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from cohortsmith.llm.documents import unicode_text
from cohortsmith.llm.execution import keep, cache_per_worker
from cohortsmith.llm.packing_plan import PackingPattern, plan_sequences
from cohortsmith.llm.vocabulary import ENCODE_SLICE_BYTES, CachedEncoder
from cohortsmith.runtime import broadcast_if_small, create_small_dataframe

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 1024
_PROBE_TEXT = "Two  words,\tit's 12 3\r\n\n(déjà vu) a\x0bb\x0cc ... 's"


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a text-to-token-id encoder, cached per word if the tokenizer ignores whitespace."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(words: pa.Array) -> pa.Array:
        ids, sizes = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoded = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return list_array(pa.array(ids, pa.int32()), sizes_to_offsets(sizes))

    if encode_text(_PROBE_TEXT) != [
        token for word in _PROBE_TEXT.split() for token in encode_text(word)
    ]:
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), pa.list_(pa.int32())
        )
    cached_encoder = CachedEncoder(encode_words)
    return lambda texts: cached_encoder.encode(pc.ascii_split_whitespace(texts))


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, capacity: int, end_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_lists(encoded)
    ids = np.insert(ids.to_numpy(), offsets[1:], end_id).astype(ID_TYPE)
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * capacity, capacity
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": piece_lengths,
            "ids": binary_array(
                ids.view(np.uint8), ID_TYPE.itemsize * sizes_to_offsets(piece_lengths)
            ),
        }
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into pieces of up to ``capacity`` tokens.

    Each output row has ``doc_id``, a zero-based ``piece`` index, the ``start`` offset within the
    document, ``length``, and ``ids`` as little-endian uint32 values. Other columns are dropped.

    Null or empty text yields only ``end_id``. A null ``doc_id`` is preserved, and duplicate rows
    each produce their own pieces. Empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_text_encoder(tokenizer_json)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["text"], ENCODE_SLICE_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    get_encoder()(batch["text"][row_slice]),
                    capacity,
                    end_id,
                )

    texts = docs.select(F.col("doc_id").cast("long"), unicode_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield rows mapping rank ranges within each piece length to sequences and offsets."""
    assigned, sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, count in sorted(lengths.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * repeats, count, sequence_id, offset
            assigned[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` within each piece length.

    To limit skew, the n pieces of a length are salted into about sqrt(n) groups of sqrt(n) rows.
    """
    salt_counts = [(length, round(count**0.5)) for length, count in counts.items()]
    salt_counts = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, salt_counts, "length long, width long"
        )
    )
    salted = pieces.join(salt_counts, "length").withColumn(
        "salt", F.pmod(F.xxhash64("number"), "width")
    )
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    groups = salted.groupBy("length", "salt").count()
    groups = groups.withColumn(
        "before", F.sum("count").over(cumulative_window) - F.col("count")
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("number")
    )
    return salted.join(groups, ["length", "salt"]).withColumn(
        "rank", F.col("before") + rank_in_group - 1
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, contiguous from 0 in each sequence.

    ``pieces`` only requires ``length``; a null or a value outside 1 to ``capacity`` raises
    ``ValueError``. Other columns pass through. Pieces of equal length, including duplicate rows,
    each get their own slot; the assignment depends on input partitioning and order. Empty input
    returns an empty result.
    """
    row_struct = F.struct("*").alias("row")
    row_id = F.monotonically_increasing_id().alias("number")
    length = F.col("length").cast("long")
    indexed_pieces = keep(
        pieces.drop("sequence_id", "offset").select(length, row_id, row_struct)
    )
    valid_length = F.when(length.between(1, capacity), length)
    counts = dict(indexed_pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    schema = "length long, low long, high long, each long, sequence long, offset long"
    slots = create_small_dataframe(
        pieces.sparkSession, _iter_slots(plan_sequences(counts, capacity)), schema
    )
    candidate_slots = _rank_within_length(indexed_pieces, counts).join(
        broadcast_if_small(slots), "length"
    )
    return candidate_slots.filter("low <= rank AND rank < high").selectExpr(
        "row.*",
        "sequence + (rank - low) div each AS sequence_id",
        "offset + (rank - low) % each * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids``, plus ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("length")
    )
    return sequences.select(
        "sequence_id",
        "length",
        concatenated_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
