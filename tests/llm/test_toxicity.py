"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from cohortsmith.llm.deobfuscation import Decoder
from cohortsmith.llm.queries import toxicity_scores
from cohortsmith.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    frame,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
WORDS = (
    "you are a very good friend and we will see the little garden in room today".split()
)
INSULTS = ["idiot", "stupid", "loser", "fool"]


def generate_benign_text(seed, num_words=25):
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


@pytest.fixture(scope="module")
def model(spark):
    def build_text(i):
        insult = INSULTS[i // 5 % 4] if i % 5 == 0 else ""
        return f"{generate_benign_text(i, 2 + i % 7 * 40)} {insult} {generate_benign_text(-i, 2)}"

    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1)]
    docs_df = frame(
        spark,
        [(i, build_text(i)) for i in [*range(400), 0]] + [(None, "x"), (999, None)],
    )
    return fit_toxicity(
        add_conflicting_columns(docs_df),
        add_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("you 1d10t", "you idiot"),
        ("a 10$3r, a f00l!", "a loser, a fool!"),
        ("very s t u p i d friend", "very stupid friend"),
        ("I.D.I.O.T and id-iot", "IDIOT and idiot"),
        ("stuuuupiiid fooooool", "stupid fool"),
        ("l 0 s 3 r", "loser"),
        ("good little garden in room 101!", "good little garden in room 101!"),
    ],
)
def test_decoder_reverses_obfuscation_and_preserves_plain_text(model, written, meant):
    assert Decoder(model.characters).restore(["", written, "a", written]) == [
        "",
        meant,
        "a",
        meant,
    ]


def test_flags_insults_when_obfuscated_or_at_end_of_long_text(spark, model):
    toxic_texts = [
        f"{generate_benign_text(1)} {insult}"
        for insult in ("idiot", "1d10t", "s t u p i d", "loooser")
    ]
    toxic_texts.append(f"{generate_benign_text(2, 20_000)} stupid fool")
    texts = toxic_texts + [generate_benign_text(3), generate_benign_text(4, 20_000)]
    actual = score_toxicity(frame(spark, list(enumerate(texts))), model).collect()
    assert {row.text for row in actual if row.predicted} == set(toxic_texts)


def test_deobfuscates_doubled_letters_and_full_leetspeak(spark):
    insults = ["idiot", "stupid", "bigot", "ass"]
    docs = [
        (i, f"{generate_benign_text(i)} {insults[i // 5 % 4] * (i % 5 == 0)}")
        for i in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0)) for i in range(400)], LABELS_SCHEMA
    )
    model = fit_toxicity(frame(spark, docs), labels_df)
    corrections = {"stuupid": "stupid", "iidiot": "idiot", "Iidiot": "Idiot"}
    corrections |= {"81907": "bigot", "8!907": "bigot", "@$$": "ass"}
    benign_texts = [
        "see the good little room",
        "room 101 + 4",
        "$5",
        "10.4.5.7",
        "very good!!!",
    ]
    texts_df = frame(
        spark,
        [
            (0, f"{generate_benign_text(1)} {word}")
            for word in [*corrections, *benign_texts]
        ],
    )
    for row in score_toxicity(texts_df, model).collect():
        word = row.text.removeprefix(f"{generate_benign_text(1)} ")
        assert (
            row.restored_text
            == f"{generate_benign_text(1)} {corrections.get(word, word)}"
        )
        assert row.predicted == (word in corrections)


def test_edge_cases_and_conflicting_columns(spark, model):
    result_df = score_toxicity(
        add_conflicting_columns(frame(spark, EDGE_CASE_ROWS)), model
    )
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert 0 <= row.score < 0.3 and (row.restored_text is None) == (
            row.text is None
        )
    assert_columns_preserved(result_df, {"score"})


def test_predictions_agree_with_held_out_labels(spark, medium):
    labels = pq.read_table(f"{medium}/labels.parquet").to_pandas()
    rows = toxicity_scores(spark, medium).toPandas()
    assert (
        rows.predicted == (rows.score >= 0.3)
    ).all() and 0.2 < rows.held_out.mean() < 0.3
    positive_rates = rows[rows.held_out].merge(labels).groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.05


def test_empty_tables(spark):
    empty_model = fit_toxicity(
        frame(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(frame(spark, []), empty_model).collect() == []
    assert (
        score_toxicity(frame(spark, [(1, "you 1d10t")]), empty_model).first().score == 0
    )
