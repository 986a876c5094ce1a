"""Full-table reports for each corpus operator, given a Spark session and a source location.

The source contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). Reports return counts and digests instead of texts and token
ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.llm import bpe
from cohortsmith.llm.jaccard import similarity_classes
from cohortsmith.llm.language import fit_languages, identify_languages
from cohortsmith.llm.packing import pack_pieces, tokenize_into_pieces
from cohortsmith.llm.quality import clean_lines
from cohortsmith.llm.search import top_inner_products
from cohortsmith.llm.secret_scan import BASE_RULES, scan_secrets
from cohortsmith.llm.suffix_dedup import remove_repeats
from cohortsmith.llm.toxicity import fit_toxicity, score_toxicity
from cohortsmith.llm.vocabulary import resolve_tokenizer_path
from cohortsmith.sources.tables import load_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` cast to a string.

    Rows with a null id belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _load_texts(spark: SparkSession, source: str) -> DataFrame:
    return load_table(spark, source, "documents").select("doc_id", "text")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's link count and class at 75% Jaccard similarity on 5-word shingles."""
    return similarity_classes(_load_texts(spark, source), count_links=True).drop("text")


def secret_findings(
    spark: SparkSession, source: str, ledger: str | None = None
) -> DataFrame:
    """Report secrets per document: counts and a digest for the three base kinds, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(_load_texts(spark, source), ledger).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document piece's sequence and offset after packing into 2,048-token sequences."""
    pieces = tokenize_into_pieces(
        _load_texts(spark, source), resolve_tokenizer_path(WORD_TOKENIZER, tokenizers)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def predicted_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with models trained without the 20% ``held_out`` fold."""
    docs = load_table(spark, source, "documents")
    held_out = in_fold(0, 5)
    models = fit_languages(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, models).drop("text")


def line_quality(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word, symbol, repetition and removed-line counts and quality flags."""
    return clean_lines(_load_texts(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_lines",
        "n_removed_lines",
        "line_chars",
        "kept_chars",
    )


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Report the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    embeddings = load_table(spark, source, "embeddings")
    return top_inner_products(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS, tokenizers)
    return bpe.decode(
        bpe.encode(_load_texts(spark, source), ranks_path), ranks_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score toxicity with a model trained without the labels of the 25% ``held_out`` fold."""
    docs = _load_texts(spark, source)
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, load_table(spark, source, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def removed_repeats(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is removed by deduplicating substrings of 100+ bytes."""
    byte_count = F.zeroifnull(F.octet_length("text")).cast("long")
    return remove_repeats(_load_texts(spark, source)).select(
        "doc_id",
        byte_count.alias("n_bytes"),
        (byte_count - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
