"""Incrementally scan every version of every file for credentials.

Each text is a *blob*, content-addressed by its SHA-256. A ledger records the matches of each rule
version in each blob. A run scans only the (blob, rule version) pairs missing from the ledger, and
joins the findings back to all paths and revisions that contain the blob.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortsmith.llm.documents import (
    SPANS_SCHEMA,
    join_results,
    text_or_empty,
    unicode_text,
)
from cohortsmith.llm.execution import keep, map_slices, working_tables
from cohortsmith.runtime import MAX_LOOKUP_ROWS, new_scratch_dir
from cohortsmith.sources import storage

FINDINGS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"

_MATCHES_SCHEMA = "array<struct<rule:string,start:bigint,end:bigint>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, matches {_MATCHES_SCHEMA}"


@dataclass(frozen=True)
class Rule:
    """A rule that detects one kind of secret as leftmost, non-overlapping matches of ``pattern``.

    A match is dropped if its ``group`` has fewer than ``min_length`` characters. Character classes
    and case folding cover ASCII only.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever the rule does."""
        definition = f"{self.min_length}:{self.group}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Published formats of keys and tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s:/@]+@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def _blob_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read one row per run and scanned ``blob``, with the ``rules`` versions and their ``matches``.

    Incomplete runs are ignored, so their blobs are rescanned.
    """
    run_paths = [storage.join(ledger, name) for name in storage.children(spark, ledger)]
    completed_paths = [path for path in run_paths if storage.is_complete(spark, path)]
    return spark.read.schema(_LEDGER_SCHEMA).parquet(*completed_paths)


def _scan(rules: Sequence[Rule]) -> Column:
    rules_by_version = {rule.version: rule for rule in rules}
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))

    def scan_batch(texts: pa.Array, versions: pa.Array) -> pa.Array:
        matches = [
            [
                (version, *span)
                for version in pending
                for span in rules_by_version[version].spans(text)
            ]
            for text, pending in zip(texts.to_pylist(), versions.to_pylist())
        ]
        return pa.array(matches, result_type)

    return map_slices(scan_batch, _MATCHES_SCHEMA, unicode_text(), F.col("rules"))


def update_ledger(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES
) -> int:
    """Scan and record missing (blob, rule version) pairs; return the number of blobs scanned."""
    spark = versions.sparkSession
    texts = versions.select(_blob_digest().alias("blob"), text_or_empty().alias("text"))
    applied_rules = F.flatten(F.collect_list("rules"))
    scanned_blobs = (
        read_ledger(spark, ledger).groupBy("blob").agg(applied_rules.alias("applied"))
    )
    current_rules = F.lit([rule.version for rule in rules]).cast("array<string>")
    missing_rules = F.array_except(
        current_rules, F.coalesce("applied", F.array())
    ).alias("rules")
    blobs = (
        texts.select("blob")
        .distinct()
        .join(scanned_blobs, "blob", "left")
        .select("blob", missing_rules)
    )
    with working_tables(spark) as store:
        pending_blobs = store(blobs.where(F.size("rules") > 0))
        pending_count = pending_blobs.count()
        if not pending_count:
            return 0
        if pending_count <= MAX_LOOKUP_ROWS:
            texts = texts.join(
                F.broadcast(pending_blobs.select("blob")), "blob", "left_semi"
            )
        pending_texts = texts.dropDuplicates(["blob"]).join(pending_blobs, "blob")
        run_path = storage.join(ledger, f"run-{uuid.uuid4().hex}")
        pending_texts.select(
            "blob", "rules", _scan(rules).alias("matches")
        ).write.parquet(run_path)
    storage.mark_complete(spark, run_path)
    return pending_count


def scan_secrets(
    versions: DataFrame, ledger: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``findings`` (``kind``, ``start``, ``end``) to each row, sorted by start, then by rule.

    ``versions`` only requires ``text``; paths, revisions, ids and other columns pass through,
    including nulls. ``ledger`` is a directory persisted between runs and defaults to a new one. It
    stores offsets but never the secrets. Offsets are in code points, and ends are exclusive.

    Null or empty text has no findings, and text is scanned in full regardless of length. Duplicate
    rows share a blob and get the same findings. Empty input returns an empty result.
    """
    spark = versions.sparkSession
    ledger = ledger or new_scratch_dir(spark, "secret-ledger")
    update_ledger(versions, ledger, rules)
    current_rules = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    rule_position = F.array_position(current_rules, F.col("rule")).cast("int")
    sorted_matches = F.sort_array(
        F.collect_set(F.struct("start", rule_position.alias("place"), "end"))
    )
    matches_with_kind = F.transform(
        sorted_matches,
        lambda match: F.struct(
            F.element_at(kinds, match["place"]), match["start"], match["end"]
        ),
    )
    matches = (
        read_ledger(spark, ledger)
        .select("blob", F.inline("matches"))
        .where(rule_position > 0)
    )
    # Materialise first: Spark can split a skewed blob key when joining a table, not an aggregate.
    findings = keep(
        matches.groupBy("blob").agg(
            matches_with_kind.cast(FINDINGS_SCHEMA).alias("findings")
        )
    )
    scanned = join_results(versions, findings, {"blob": _blob_digest()})
    return scanned.withColumn("findings", F.coalesce("findings", F.array()))


def redact(scanned: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
    """Replace ``findings`` in each text with ``placeholder``, merging overlapping or adjacent ones."""

    def redact_text(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] > cursor or not segments:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return placeholder.join([*segments, text[cursor:]])

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    has_findings = F.size("findings") > 0
    spans = F.transform("findings", lambda finding: finding.dropFields("kind")).cast(
        SPANS_SCHEMA
    )
    redacted = map_slices(
        redact_batch,
        "string",
        F.when(has_findings, unicode_text()).otherwise(""),
        spans,
    )
    return scanned.withColumn(
        "text", F.when(has_findings, redacted).otherwise(F.col("text"))
    )
