"""Tests for suffix-array deduplication against a brute-force sliding-window scan."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortsmith.llm import suffix_dedup
from cohortsmith.llm.queries import removed_repeats
from cohortsmith.llm.suffix_dedup import remove_repeats
from cohortsmith.llm.suffix_sort import multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    apply_random_edits,
    frame,
    generate_text,
    read_corpus,
    add_conflicting_columns,
)


def brute_force_removal_masks(texts, min_bytes):
    """Yield a boolean mask of the bytes to remove from each text, in input order."""
    seen = set()
    for text in texts:
        removal_mask = np.zeros(len(text), bool)
        for start in range(len(text) - min_bytes + 1):
            window = text[start : start + min_bytes]
            removal_mask[start : start + min_bytes] |= window in seen
            seen.add(window)
        yield removal_mask


def assert_matches_brute_force(result_df, min_bytes, expected_row_count):
    actual = result_df.withColumn(
        "tie", F.xxhash64(F.coalesce("text", F.lit("")))
    ).collect()
    assert len(actual) == expected_row_count

    def sort_key(row):
        return row.doc_id is None, row.doc_id or 0, row.tie, (row.text or "").encode()

    keys = sorted(set(map(sort_key, actual)))
    expected = dict(
        zip(keys, brute_force_removal_masks([key[-1] for key in keys], min_bytes))
    )
    for row in actual:
        removal_mask = expected[sort_key(row)]
        text = sort_key(row)[-1]
        boundaries = np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
        assert [
            boundary for span in row.spans for boundary in span
        ] == boundaries.tolist()
        assert row.kept_bytes == np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        assert (row.kept_text is None) == (row.text is None)


@pytest.mark.parametrize("count", [0, 1, 2, 3_000])
def test_multikey_quicksort_sorts_lexicographically(count):
    digits = np.random.default_rng(count).integers(0, 3, (6, count)).astype(np.uint64)
    order = multikey_quicksort(digits)
    assert sorted(order) == list(range(count))
    assert digits.T[order].tolist() == sorted(digits.T.tolist())


def test_edge_cases_near_duplicates_and_conflicting_columns(spark):
    base_text = generate_text("base", 150)
    rows = EDGE_CASE_ROWS + [
        (100 + i, apply_random_edits(base_text, i, i % 5)) for i in range(40)
    ]
    rows += [
        (200, "<" + "é" * 49 + "x"),
        (201, "[" + "é" * 49 + "x"),
        (202, "<" + "é" * 49 + "x"),
    ]
    result_df = remove_repeats(add_conflicting_columns(frame(spark, rows)))
    assert_matches_brute_force(result_df, 100, len(rows))
    assert_columns_preserved(result_df, {"spans"})


@pytest.mark.parametrize("length", [12, 100])
def test_repeats_are_found_across_bucket_boundaries(spark, monkeypatch, length):
    monkeypatch.setattr(suffix_dedup, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(suffix_dedup, "BUCKET_SUFFIXES", 40)
    rng = random.Random(length)
    line = generate_text("line", 22)
    rows = [
        (i, f"{generate_text(i, 3, 4)} {line} {generate_text(-i, 3, 4)}")
        for i in range(130)
    ]
    rows += [
        (i, "".join(rng.choices("ab\0", [12, 1, 1], k=200))) for i in range(200, 215)
    ]
    rows += rows[:5]
    rng.shuffle(rows)
    assert_matches_brute_force(
        remove_repeats(frame(spark, rows), length), length, len(rows)
    )


def test_removed_repeats_match_brute_force(spark, small):
    ids, texts = zip(
        *((doc_id, text.encode()) for doc_id, text in sorted(read_corpus(small)))
    )
    expected = []
    for doc_id, text, removal_mask in zip(
        ids, texts, brute_force_removal_masks(texts, 100)
    ):
        kept_digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~removal_mask]
        ).hexdigest()
        num_spans = (np.diff(removal_mask, prepend=False) & removal_mask).sum()
        expected.append((doc_id, len(text), removal_mask.sum(), num_spans, kept_digest))
    assert sorted(removed_repeats(spark, small).collect()) == expected


def test_kept_text_drops_partial_utf8_characters(spark):
    rows = [(1, "0123456789é"), (2, "0123456789è!")]
    second_doc = remove_repeats(frame(spark, rows), 10).filter("doc_id = 2").first()
    assert (second_doc.kept_bytes, second_doc.kept_text) == (b"\xa8!", "!")


def test_empty_table_and_invalid_min_bytes(spark):
    assert remove_repeats(frame(spark, [])).collect() == []
    with pytest.raises(ValueError, match="min_bytes"):
        remove_repeats(frame(spark, []), 0)
