"""End-to-end tests for the corpus pipeline. The insults and password are synthetic test data."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cohortsmith.llm.execution import keep
from cohortsmith.llm.queries import WORD_TOKENIZER
from cohortsmith.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_rows,
    add_conflicting_columns,
    write_corpus,
)


def generate_random_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.sample("bcfghjkmnpqvwxyz", 6)) for _ in range(num_words)
    )


SHARED_PASSAGE = generate_random_text("passage")
CLEAN_ROWS = [(i, generate_random_text(i)) for i in range(100)] + [
    (100, f"{generate_random_text(100)}({SHARED_PASSAGE}")
]
CLEAN_ROWS += [
    (None, generate_random_text("nameless")),
    (101, None),
    (102, ""),
    (103, generate_random_text(103, 20_000)),
]
TOXIC_ROWS = [(i, f"{generate_random_text(i)} you idiot") for i in range(200, 240)]
OBFUSCATED_TOXIC_ROWS = [(240, f"{generate_random_text(240)} y o u 1d10t")]
DUPLICATE_ROWS = [
    CLEAN_ROWS[0],
    (300, generate_random_text(1).upper()),
    (301, f"{generate_random_text(2)} edited"),
]
REPEATED_PASSAGE_ROWS = [
    (400, f"{generate_random_text(400)}[{SHARED_PASSAGE}"),
    (401, SHARED_PASSAGE[:150]),
]
SECRET_ROWS = [(500, f"{generate_random_text(500)} password=hunter2hunter2 end")]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rows = (
        CLEAN_ROWS
        + TOXIC_ROWS
        + OBFUSCATED_TOXIC_ROWS
        + DUPLICATE_ROWS
        + REPEATED_PASSAGE_ROWS
        + SECRET_ROWS
    )
    labels = [(doc_id, 0) for doc_id in range(100)] + [
        (doc_id, 1) for doc_id, _ in TOXIC_ROWS
    ]
    return write_corpus(tmp_path_factory.mktemp("planted"), rows, labels)


def test_each_stage_changes_only_targeted_rows(spark, planted):
    trimmed_row = (400, f"{generate_random_text(400)}[")
    redacted_row = (500, f"{generate_random_text(500)} [REDACTED] end")
    expected_by_stage = [
        CLEAN_ROWS + DUPLICATE_ROWS + REPEATED_PASSAGE_ROWS + SECRET_ROWS,
        CLEAN_ROWS + REPEATED_PASSAGE_ROWS + SECRET_ROWS,
        CLEAN_ROWS + [trimmed_row] + SECRET_ROWS,
        CLEAN_ROWS + [trimmed_row, redacted_row],
    ]
    docs_df = input_df = add_conflicting_columns(
        spark.read.parquet(f"{planted}/documents.parquet")
    )
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = keep(stage(spark, docs_df, planted))
        assert docs_df.dtypes == input_df.dtypes
        assert sort_rows(docs_df.select("doc_id", "text").collect()) == sort_rows(
            expected_rows
        )
        assert docs_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    assert_columns_preserved(docs_df, set())

    pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, planted)
        .orderBy("piece")
        .collect()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in expected_by_stage[-1]:
        ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        )
        assert ids.tolist() == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
