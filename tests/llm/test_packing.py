"""Tests for sequence packing: plans against size bounds, sequences against tokenizer output."""

import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortsmith.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from cohortsmith.llm.packing_plan import (
    SubsetSumIndex,
    best_fit_decreasing,
    plan_sequences,
)
from cohortsmith.llm.queries import WORD_TOKENIZER, packed_pieces
from cohortsmith.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    frame,
    sort_rows,
    read_corpus,
    add_conflicting_columns,
)


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


@pytest.mark.parametrize("seed", range(20))
def test_plan_uses_each_piece_once_and_respects_capacity(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 200))
    lengths = rng.integers(1, capacity + 1, rng.integers(1, 60)).tolist()
    counts = {length: int(10 ** rng.uniform(0, seed / 2)) for length in lengths}
    used_counts = Counter()
    for pattern in plan_sequences(counts, capacity):
        assert sum(pattern.lengths.elements()) <= capacity
        used_counts += {
            length: n * pattern.repeats for length, n in pattern.lengths.items()
        }
    assert used_counts == counts


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert count_sequences(best_fit_decreasing(counts, 100)) == 11_000
    assert count_sequences(plan_sequences(counts, 100)) == 9_000


def test_subset_sum_index_excludes_removed_lengths():
    index = SubsetSumIndex(np.bincount([2, 3, 4, 5, 9], minlength=10))
    assert list(index.complements(9)) == [(9,), (5, 4), (3, 3, 3), (4, 3, 2), (5, 2, 2)]
    index.remove(4)
    assert list(index.complements(9)) == [(9,), (3, 3, 3), (5, 2, 2)]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_match_tokenizer_output_on_edge_cases(spark, name):
    rows = EDGE_CASE_ROWS + [
        (20, "a " * 63),
        (21, "a " * 64),
        (22, "it's <|endoftext|>x ́e\x1c!"),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            add_conflicting_columns(frame(spark, rows)),
            resolve_tokenizer_path(name),
            64,
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = {row[0]: row for row in assemble_sequences(packed_df).collect()}
    assert sort_rows(row[:5] for row in pieces) == sort_rows(
        expected_pieces(rows, name, 64)
    )
    for row in pieces:
        assert (
            sequences[row.sequence_id].ids[4 * row.offset :][: 4 * row.length]
            == row.ids
        )
    assert max(row.length for row in sequences.values()) == 64
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)


def test_packed_pieces_are_contiguous_and_near_optimal(spark, small):
    actual = (
        packed_pieces(spark, small).toPandas().sort_values(["sequence_id", "offset"])
    )
    pieces = expected_pieces(read_corpus(small), WORD_TOKENIZER, 2048)
    expected = [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    assert sort_rows(actual.iloc[:, :5].values.tolist()) == sort_rows(expected)
    end_offsets = actual.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == actual.offset + actual.length
    ).all() and end_offsets.max() <= 2048
    assert actual.sequence_id.nunique() <= np.ceil(actual.length.sum() / 2048) + 1


def test_conflicting_columns_invalid_lengths_and_empty_table(spark):
    pieces_df = add_conflicting_columns(spark.range(3).drop("id")).drop("length")
    assert_columns_preserved(
        pack_pieces(pieces_df.selectExpr("*", "5 AS length")), {"length", "offset"}
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(0,), (5,), (None,), (2049,)], "length int"))
    assert (
        pack_pieces(
            tokenize_into_pieces(
                frame(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
            )
        ).collect()
        == []
    )
