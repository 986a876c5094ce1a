"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into overlapping chunks that are pre-tokenized in parallel, assuming that each
chunk starts on a pre-token boundary. The assumption may be wrong, but once a chunk shares a
boundary with the preceding text, both scans agree from there on, and the chunks are stitched at
that point. BPE merges are then applied to each pre-token by rank. Short texts are not split.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import binary_array, flatten_lists, flatten_binary
from cohortsmith.llm.documents import join_results, unicode_text
from cohortsmith.llm.execution import map_slices, cache_per_worker
from cohortsmith.llm.vocabulary import ENCODE_SLICE_BYTES, CachedEncoder

# Pre-tokenization pattern for the byte-level rank files. It matches at every position.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Truncating a text changes at most its last two pre-tokens, e.g. 'll becomes ' and l.
_UNSTABLE_BOUNDARY_TOKENS = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64 token and rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a pre-token as ids by merging adjacent pairs, lowest rank first, then leftmost."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    previous = list(range(-1, size))
    pairs = (
        (get_rank(piece[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = [pair for pair in pairs if pair[0] is not None]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], previous[end] = end, 0, start
        if start and (rank := get_rank(piece[previous[start] : end])) is not None:
            heapq.heappush(heap, (rank, previous[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[piece[start:end]] for start, end in zip(range(size), ends) if end]


def stitch_chunks(text: str, chunks: Iterable[tuple[int, list[int]]]) -> list[str]:
    """Reconstruct the pre-tokens of ``text`` from each chunk's start offset and pre-token lengths.

    If the boundaries do not align within an overlap, scan the text sequentially until they do.
    """
    pieces, cursor = [], 0
    for start, lengths in chunks:
        boundaries = list(accumulate(lengths, initial=start))
        boundary_indices = {
            boundary: index for index, boundary in enumerate(boundaries)
        }
        while cursor < boundaries[-1] and cursor not in boundary_indices:
            pieces.append(SPLIT_PATTERN.match(text, cursor)[0])
            cursor += len(pieces[-1])
        if cursor in boundary_indices:
            aligned = boundaries[boundary_indices[cursor] :]
            pieces += [text[low:high] for low, high in zip(aligned, aligned[1:])]
            cursor = aligned[-1]
    return pieces + SPLIT_PATTERN.findall(text, cursor)


def _pre_token_lengths(chunks: pa.Array) -> pa.Array:
    tokenized = (
        SPLIT_PATTERN.findall(chunk)[:-_UNSTABLE_BOUNDARY_TOKENS]
        for chunk in chunks.to_pylist()
    )
    return pa.array(
        [list(map(len, pieces)) for pieces in tokenized], pa.list_(pa.int32())
    )


def _pre_tokenize_chunks(
    docs: DataFrame, key: Column, size: int, overlap: int
) -> DataFrame:
    """Return the ordered ``chunks`` of each distinct text, deduplicating before the shuffle."""
    texts = docs.select(key.alias("key"), unicode_text().alias("text"))
    # Use a possessive quantifier, or Java's regex engine would recurse at every emoji.
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}+"), 0)

    def build_chunk(part: Column, index: Column) -> Column:
        suffix = F.left(F.get("parts", index + 1), F.lit(overlap))
        return F.struct(
            (index * size).alias("start"), F.concat_ws("", part, suffix).alias("chunk")
        )

    chunks = texts.select("key", parts.alias("parts"))
    chunks = chunks.select(
        "key", F.inline_outer(F.transform("parts", build_chunk))
    ).distinct()
    lengths = map_slices(_pre_token_lengths, "array<int>", F.col("chunk"))
    tokenized = chunks.select("key", "start", lengths.alias("lengths"))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "lengths")))
    # Group by the hex key: partitioning by the join key would prevent skew join optimization.
    grouped = tokenized.groupBy(F.hex("key").alias("name")).agg(
        sorted_chunks.alias("chunks")
    )
    return grouped.select(F.unhex("name").alias("key"), "chunks")


def _build_cached_encoder(ranks: dict[bytes, int]) -> CachedEncoder:
    def encode_pieces(pieces: pa.Array) -> pa.Array:
        token_ids = [
            merge_bytes(piece, ranks) for piece in pieces.cast(pa.binary()).to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    return CachedEncoder(encode_pieces)


def encode(
    docs: DataFrame,
    ranks_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Encode ``text`` into an ``ids`` column using the ranks in ``ranks_path``.

    No special tokens are added, and the chunk settings never affect the ids. Only texts longer
    than a chunk are shuffled.

    Null or empty text produces no ids. Duplicate rows and nulls in other columns are preserved.
    Merges of equal rank are applied left to right. Empty input returns an empty DataFrame.
    """
    ranks = read_ranks(ranks_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_cached_encoder(ranks)
    )

    def encode_texts(texts: pa.Array, text_chunks: pa.Array | None = None) -> pa.Array:
        rows = []
        for index, text in enumerate(texts.to_pylist()):
            chunks = [] if text_chunks is None else text_chunks[index].values
            unpacked = [
                (chunk[0].as_py(), chunk[1].values.to_numpy().tolist())
                for chunk in chunks
            ]
            rows.append(
                pa.array([stitch_chunks(text, unpacked)], pa.list_(pa.string()))
            )
        return get_encoder().encode(pa.concat_arrays(rows))

    def to_ids(*columns: Column) -> Column:
        return map_slices(
            encode_texts, "array<int>", *columns, limit=ENCODE_SLICE_BYTES // 2
        )

    is_long = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
    long_docs = docs.filter(is_long)
    key = F.unhex(F.sha2("text", 256))
    chunks_df = _pre_tokenize_chunks(
        long_docs, key, chunk_chars, overlap_chars
    ).withColumnRenamed("chunks", "ids")
    long_docs = join_results(long_docs, chunks_df, {"key": key}).withColumn(
        "ids", to_ids(unicode_text(), F.col("ids"))
    )
    return (
        docs.filter(~is_long)
        .drop("ids")
        .withColumn("ids", to_ids(unicode_text()))
        .union(long_docs)
    )


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``decoded`` column with the concatenated bytes of the tokens in ``ids``.

    The output is binary because a slice of a text's ids may end mid-character. Null lists and null
    ids produce no bytes. An out-of-vocabulary id raises an error.
    """
    id_to_token = {rank: token for token, rank in read_ranks(ranks_path).items()}
    get_vocabulary = cache_per_worker(
        encoded.sparkSession,
        lambda: pa.array(map(id_to_token.get, range(max(id_to_token) + 1))),
    )

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        ids, id_offsets = flatten_lists(id_lists)
        tokens = get_vocabulary().take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("An id is not in the vocabulary")
        data, byte_offsets = flatten_binary(tokens)
        return binary_array(data, byte_offsets[id_offsets])

    return encoded.withColumn("decoded", map_slices(decode_ids, "binary", F.col("ids")))
