"""Helpers for keying documents, joining results back to them and removing spans from their text."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import slice_by_size
from cohortsmith.llm.execution import map_slices

NULL_ID_SENTINEL = 2**63 - 1
DOC_KEY = ("id", "variant")
SPANS_SCHEMA = "array<struct<start:bigint,end:bigint>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def unicode_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def doc_key_columns() -> dict[str, Column]:
    """Return the two key columns that identify a document and define the corpus sort order.

    Documents sort by ``doc_id``, nulls last. Different texts with the same id are distinct
    documents, ordered by a hash of the text. Rows with the same id and text count as one
    document.
    """
    return {
        "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        "variant": F.xxhash64(text_or_empty()),
    }


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the :func:`doc_key_columns` of each row and its ``text`` as binary."""
    key_columns = [column.alias(name) for name, column in doc_key_columns().items()]
    return docs.select(*key_columns, text_or_empty().cast("binary").alias("text"))


def iter_deduplicated_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition's documents and yield them ``max_bytes`` of ``text`` at a time."""
    seen = set()
    for batch in batches:
        is_new = []
        for key in zip(
            *(column.to_pylist() for column in batch.drop_columns("text").columns)
        ):
            is_new.append(key not in seen)
            seen.add(key)
        deduplicated = batch if all(is_new) else batch.filter(is_new)
        for row_slice in slice_by_size(deduplicated["text"], max_bytes):
            yield deduplicated[row_slice]


def restore_doc_id(column: str) -> Column:
    """Convert an ``id`` column back to ``doc_id`` by replacing the sentinel with null."""
    return F.nullif(F.col(column), F.lit(NULL_ID_SENTINEL))


def join_results(
    docs: DataFrame, results: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``results``, with ``join_keys`` mapping its keys to expressions over ``docs``.

    Unmatched rows get nulls. Column names in ``docs`` never collide with the join keys.
    """
    result_names = [name for name in results.columns if name not in join_keys]
    key_columns = [column.alias(name) for name, column in join_keys.items()]
    keyed_docs = docs.drop(*result_names).select(
        F.struct("*").alias("row"), *key_columns
    )
    return keyed_docs.join(results, list(join_keys), "left").select(
        "row.*", *result_names
    )


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add each field of the struct ``result`` as a column."""
    field_names = docs.select(result.alias("result")).select("result.*").columns
    nested = docs.drop(*field_names).select(
        F.struct("*").alias("row"), result.alias("result")
    )
    return nested.select("row.*", "result.*")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``spans``. Input spans must not be nested."""

    def merge_sorted(sorted_spans: Column) -> Column:
        def has_gap(before: Column, after: Column) -> Column:
            return F.coalesce(before["end"] < after["start"], F.lit(True))

        return F.zip_with(
            F.filter(
                sorted_spans, lambda span, i: has_gap(F.get(sorted_spans, i - 1), span)
            ),
            F.filter(
                sorted_spans, lambda span, i: has_gap(span, F.get(sorted_spans, i + 1))
            ),
            lambda first, last: F.struct(
                first["start"].alias("start"), last["end"].alias("end")
            ),
        )

    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found")
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(sorted_spans)
    return spans_by_doc.select(*DOC_KEY, merge_sorted(F.col("found")).alias("spans"))


def _segments_outside_spans(texts: pa.Array, spans: pa.Array) -> list[list[bytes]]:
    segments = []
    for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *(pos for span in doc_spans for pos in (span["start"], span["end"])),
            len(text),
        ]
        segments.append(
            [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        )
    return segments


def bytes_outside_spans(spans: Column) -> Column:
    """Return the bytes of the text outside ``spans``, which must be sorted, disjoint byte ranges."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _segments_outside_spans(texts, spans)), pa.binary()
        )

    return map_slices(remove_spans, "binary", text_or_empty().cast("binary"), spans)


def text_outside_spans(spans: Column) -> Column:
    """Return :func:`bytes_outside_spans` as text, dropping partial characters and keeping nulls."""

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        segments = _segments_outside_spans(texts, spans)
        return pa.array(
            ["".join(part.decode(errors="ignore") for part in row) for row in segments]
        )

    remainder = map_slices(
        remove_spans, "string", text_or_empty().cast("binary"), spans
    )
    return F.when(F.col("text").isNotNull(), remainder)
