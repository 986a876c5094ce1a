"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from cohortsmith.llm import bpe, vocabulary
from cohortsmith.llm.queries import BYTE_RANKS, bpe_round_trip
from cohortsmith.llm.vocabulary import CachedEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    frame,
    sort_rows,
    read_corpus,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"ab'lrves 12.!\n\t",
    "'ll",
    "'re",
    "   ",
    "é",
    "😀",
    " ",
    "\x1c",
    "\x85",
    "x" * 40,
]


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(BYTE_RANKS)


@pytest.fixture(scope="module")
def library(ranks_path):
    pattern = bpe.SPLIT_PATTERN.pattern
    ranks = bpe.read_ranks(ranks_path)
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def awkward(seed):
    return "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=80))


@pytest.mark.parametrize("size, overlap", [(1, 0), (3, 1), (7, 5), (20, 20)])
def test_stitch_chunks_matches_full_text_pre_tokenization(size, overlap):
    for text in map(awkward, range(300)):
        offsets = range(0, len(text), size)
        chunk_tokens = (
            bpe.SPLIT_PATTERN.findall(text[offset : offset + size + overlap])[:-2]
            for offset in offsets
        )
        chunks = zip(offsets, (list(map(len, tokens)) for tokens in chunk_tokens))
        assert bpe.stitch_chunks(text, chunks) == bpe.SPLIT_PATTERN.findall(text)


@pytest.mark.parametrize("memo_bytes, calls", [(10**6, ["a", "bb", "ccc"]), (0, None)])
def test_cached_encoder_reuses_results_and_handles_full_cache(
    monkeypatch, memo_bytes, calls
):
    def encode_as_lengths(pieces):
        encoded_pieces.extend(pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in pieces.to_pylist()], pa.list_(pa.int32())
        )

    monkeypatch.setattr(vocabulary, "MEMO_BYTES", memo_bytes)
    encoded_pieces = []
    encoder = CachedEncoder(encode_as_lengths)
    assert encoder.encode(pa.array([["a", "bb", "a"], []])).to_pylist() == [
        [1, 2, 1],
        [],
    ]
    assert encoder.encode(pa.array([["ccc", "bb"], ["a"]])).to_pylist() == [[3, 2], [1]]
    assert calls is None or encoded_pieces == calls


def test_chunked_edge_cases_match_tiktoken_and_round_trip(spark, ranks_path, library):
    rows = (
        EDGE_CASE_ROWS
        + [(seed, awkward(seed)) for seed in range(50)]
        + [(0, "<|endoftext|>")]
    )
    encoded = bpe.encode(
        add_conflicting_columns(frame(spark, rows)), ranks_path, 50, 10
    )
    actual = bpe.decode(encoded, ranks_path).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(rows)
    for row in actual:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_columns_preserved(encoded, {"ids"})


def test_long_emoji_and_single_letter_runs_match_tiktoken(spark, ranks_path, library):
    rows = [(1, "a😀" * 40_000), (2, "a" * 70_000)]
    for row in bpe.encode(frame(spark, rows), ranks_path).collect():
        assert row.ids == library.encode_ordinary(row.text)


def test_round_trip_report_digests_match_tiktoken(spark, small, library):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        hash_inputs = " ".join(map(str, ids)), text
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    expected = [build_expected_row(*row) for row in read_corpus(small)]
    assert sort_rows(bpe_round_trip(spark, small).collect()) == sort_rows(expected)


def test_handles_nulls_and_empty_input_and_rejects_unknown_ids(spark, ranks_path):
    def decode_ids(*id_lists):
        df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
        return [row.decoded for row in bpe.decode(df, ranks_path).collect()]

    assert decode_ids(None, [], [None, 0]) == [b"", b"", b"!"]
    with pytest.raises(PythonException, match="IndexError"):
        decode_ids([10**6])
    assert bpe.encode(frame(spark, []), ranks_path).collect() == []
