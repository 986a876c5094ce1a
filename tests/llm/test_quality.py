"""Tests for the quality rules against a pure-Python reference and hand-written examples."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortsmith.llm.quality import clean_lines, first_failed_rule
from cohortsmith.llm.queries import line_quality
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    frame,
    sort_rows,
    generate_text,
    add_conflicting_columns,
    write_corpus,
)

# Synthetic web page lines.
SENTENCE = "The ferry leaves at nine, and it returns before dark on most days."
EXPECTED_VIOLATIONS = {
    SENTENCE: None,
    "Really?! It costs $5 & more, so read more reviews before you book it.": None,
    "Home | News | Contact us.": "navigation",
    "Back to top.": "navigation",
    "© Ferry Ltd. All Rights Reserved.": "boilerplate",
    "a heading without a stop": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
}


def reference_counts(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(5)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def test_base_counts_match_python_reference(spark, tmp_path):
    fragments = ["a ", "A ", "b ", "a\n", "\n", "\r", "<#> ", "😀 "]
    rows = [(i, "".join(random.Random(i).choices(fragments, k=i))) for i in range(100)]
    rows += [(i, generate_text(i, i, 3)) for i in range(60)] + EDGE_CASE_ROWS
    rows += [
        (0, f"a b c d e {generate_text(0, num_words)} a b c d e")
        for num_words in (39, 40)
    ]
    actual = line_quality(spark, write_corpus(tmp_path, rows)).collect()
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sort_rows(row[:7] for row in actual) == sort_rows(expected)
    assert not any(row.kept for row in actual if row.base_failed)


def test_each_rule_flags_expected_lines(spark):
    lines_df = frame(spark, list(enumerate(EXPECTED_VIOLATIONS)))
    assert (
        dict(lines_df.select("text", first_failed_rule(F.col("text"))).collect())
        == EXPECTED_VIOLATIONS
    )


def test_rejects_document_when_over_half_is_removed(spark):
    texts = [f"{SENTENCE}\n\n{'x' * (len(SENTENCE) + extra)}" for extra in (0, 1)]
    texts += [f"Yes.\n{SENTENCE}\nYes.", None, ""]
    result_df = clean_lines(
        add_conflicting_columns(frame(spark, list(enumerate(texts))))
    )
    assert [
        (row.clean_text, row.kept) for row in result_df.orderBy("doc_id").collect()
    ] == [
        (SENTENCE, True),
        (SENTENCE, False),
        (f"Yes.\n{SENTENCE}", True),
        ("", False),
        ("", False),
    ]
    assert_columns_preserved(result_df, {"kept", "n_words"})


def test_kept_flag_agrees_with_quality_labels(spark, medium):
    labels = pq.read_table(f"{medium}/labels.parquet").to_pandas()
    rows = line_quality(spark, medium).where("NOT base_failed").toPandas().merge(labels)
    keep_rates = rows.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_query_plan_splits_text_once_without_python_udfs_or_shuffles(
    spark, small, capsys
):
    clean_lines(spark.read.parquet(f"{small}/documents.parquet")).where("kept").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(") == 1


def test_empty_table(spark):
    assert clean_lines(frame(spark, [])).collect() == []
