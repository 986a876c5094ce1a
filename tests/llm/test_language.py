"""Test character n-gram models against the Kneser-Ney formula, and language ID on held-out data."""

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortsmith.llm.char_model import (
    ALPHABET_SIZE,
    DISCOUNT,
    code_points,
    count_ngrams,
    fit_models,
)
from cohortsmith.llm.language import fit_languages, identify_languages
from cohortsmith.llm.queries import predicted_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    frame,
    add_conflicting_columns,
)

TEXTS = ["The cat, the hat -- and THE bat!", "that 42 théâtre", "", "...", "a"]


def reference_ngram_probability(ngram):
    padded = [
        "  " + "".join(f"{word} " for word in re.findall(r"[^\W\d]+", text.lower()))
        for text in TEXTS
    ]
    counts_by_order = [
        Counter(text[i : i + 3] for text in padded for i in range(len(text) - 2))
    ]
    for _ in range(2):
        counts_by_order.insert(
            0, Counter(higher_ngram[1:] for higher_ngram in counts_by_order[0])
        )
    probability = 1 / ALPHABET_SIZE
    for order, counts in enumerate(counts_by_order, 1):
        if successor_counts := [
            n for other, n in counts.items() if other[:-1] == ngram[-order:-1]
        ]:
            backoff_mass = DISCOUNT * len(successor_counts) * probability
            probability = (
                max(counts[ngram[-order:]] - DISCOUNT, 0) + backoff_mass
            ) / sum(successor_counts)
    return probability


def test_models_match_interpolated_kneser_ney_and_sum_to_one_when_pruned(spark):
    train_df = spark.createDataFrame(
        [(0, text) for text in TEXTS], "model int, text string"
    )
    full_model, pruned_model = (
        fit_models(count_ngrams(train_df, 3), 3, size)[0] for size in (1000, 20)
    )
    for ngram in ("the", "hat", "at ", "  t", "éât", "zat", "thz", "zzz"):
        assert 2 ** -full_model.bits(code_points(ngram)[None])[0] == pytest.approx(
            reference_ngram_probability(ngram)
        )
    ngrams = np.tile(code_points("th "), (ALPHABET_SIZE, 1))
    ngrams[:, 2] = np.arange(ALPHABET_SIZE)
    for model in (full_model, pruned_model):
        assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, medium):
    ground_truth = pq.read_table(f"{medium}/documents.parquet").to_pandas()
    predictions = predicted_languages(spark, medium).toPandas().merge(ground_truth)
    held_out = predictions[predictions.held_out]
    assert (
        len(predictions) == len(ground_truth)
        and 0.15 < predictions.held_out.mean() < 0.25
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() < 0.05


def test_rejects_unseen_languages(spark, medium):
    models = fit_languages(
        spark.read.parquet(f"{medium}/documents.parquet"), rejection_rate=0.3
    )
    unseen_language_docs = frame(
        spark, [(1, "Съешь же ещё этих мягких булок"), (2, "kyvykäs pyykkipoika")]
    )
    for row in identify_languages(unseen_language_docs, models).collect():
        assert row.rejected and row.lang_pred in models.languages


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    train_rows = [
        ("b", "same words"),
        ("a", "same words"),
        (None, "no language"),
        ("mute", "123"),
    ]
    train_df = spark.createDataFrame(
        train_rows * 2 + [("none", None)], "lang string, text string"
    )
    models = fit_languages(add_conflicting_columns(train_df))
    result = identify_languages(
        add_conflicting_columns(frame(spark, EDGE_CASE_ROWS + [(0, "12 + 3?")])), models
    )
    rows = result.collect()
    assert models.languages == ["a", "b"] and len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, row.score) == (("a", 0.5) if has_letters else ("und", 0))
    assert_columns_preserved(result, {"score"})


def test_join_fallback_matches_broadcast_predictions(spark):
    train_rows = [("en", f"the cat and that h{'a' * i}t") for i in range(40)]
    train_rows += [("fr", f"le chat et ce th{'é' * i}âtre") for i in range(40)]
    train_df = spark.createDataFrame(train_rows, "lang string, text string")
    docs = add_conflicting_columns(
        frame(spark, list(enumerate([*TEXTS, None, "le chat", "le chat"])))
    )

    def fit_and_predict(**options):
        result = identify_languages(
            docs, fit_languages(train_df, rejection_rate=0.5, **options)
        )
        return [row.asDict() for row in sorted(result.collect())]

    for joined_row, broadcast_row in zip(
        fit_and_predict(max_entries=20), fit_and_predict(), strict=True
    ):
        assert joined_row == pytest.approx(broadcast_row)


def test_handles_empty_input(spark):
    empty_df = spark.createDataFrame([], "lang string, text string")
    models = fit_languages(empty_df)
    assert identify_languages(empty_df, models).collect() == []
    assert (
        identify_languages(frame(spark, [(1, "text")]), models).first().lang_pred
        == "und"
    )
