"""Tests for secret scanning and the scan ledger. All credentials are synthetic test data."""

import hashlib
import re

from cohortsmith.llm.queries import secret_findings
from cohortsmith.llm.secret_scan import (
    Rule,
    read_ledger,
    redact,
    scan_secrets,
    update_ledger,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    frame,
    sort_rows,
    add_conflicting_columns,
    write_corpus,
)

HEX = "0123456789abcdef" * 2
KEY = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f'😀 token = "{HEX}" and {KEY}.',
    f"{HEX[:-1]} {KEY[:15]} {KEY[:16]} password=1234567 PassWD':'12345678",
    "secret=token=ab: abcdefgh api_key  =  a+b/c_d.e=f-g APIKEY:abcdefgh",
    "ſecret=abcdefgh toKen=abcdefgh password\t=abcdefgh",
    "x" * 300_000 + f" token={KEY}",
]


def reference_spans(text):
    """Return expected spans by finding matches of any length, then filtering by minimum length."""
    patterns = {
        "assign": r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": "()(AKIA[A-Z0-9]+)",
        "hex": "()([0-9a-f]+)",
    }
    matches = [
        (match.start(), min_length, kind, match.end())
        for (kind, pattern), min_length in zip(patterns.items(), (8, 16, 32))
        for match in re.finditer(pattern, text or "")
        if len(match[2]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_secret_findings_match_python_reference(spark, tmp_path):
    rows = EDGE_CASE_ROWS + list(enumerate(TEXTS * 2, 20))
    expected = []
    for doc_id, text in rows:
        spans = ",".join(reference_spans(text))
        counts = map(spans.count, ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    actual = secret_findings(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = str(tmp_path)
    schema = "path string, revision int, text string"
    history = [("a", 1, "pin 1234"), ("b", 1, "pin 1234"), ("a", 2, "pin 123456")]
    old_df, new_df = (
        spark.createDataFrame(rows, schema) for rows in (history[:2], history)
    )
    word_rule = Rule("word", "pin")
    digits_v1 = Rule("digits", r"\d+")
    digits_v2 = Rule("digits", r"\d+", 5)

    assert [
        update_ledger(df, ledger_path, [word_rule, digits_v1])
        for df in (old_df, old_df, new_df)
    ] == [1, 0, 1]
    (tmp_path / "run-unfinished").mkdir()
    (tmp_path / "run-unfinished" / "part.parquet").write_text("cut off")
    scanned = scan_secrets(new_df, ledger_path, [word_rule, digits_v2]).collect()
    assert {row[:2]: list(map(tuple, row.findings)) for row in scanned} == {
        ("a", 1): [("word", 0, 3)],
        ("b", 1): [("word", 0, 3)],
        ("a", 2): [("word", 0, 3), ("digits", 4, 10)],
    }
    applied_versions = [
        version
        for row in read_ledger(spark, ledger_path).collect()
        for version in row.rules
    ]
    assert sorted(applied_versions) == sorted(
        [word_rule.version, digits_v1.version, digits_v2.version] * 2
    )


def test_redacts_overlapping_spans_and_known_formats(spark):
    cases = {
        TEXTS[0]: '😀 #" and #.',
        "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----!": "#!",
        f"ghp_{'X' * 36} xoxb-0000000000 eyJmade-up-1.eyJmade-up-2.made-up-3": "# # #",
        "see db://me:made-up@host": "see db#host",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs_df = add_conflicting_columns(frame(spark, list(enumerate(cases))))
    result_df = redact(scan_secrets(docs_df), "#")
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )
    assert_columns_preserved(result_df, {"findings"})


def test_empty_table(spark):
    assert redact(scan_secrets(frame(spark, []))).collect() == []
