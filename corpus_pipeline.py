"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py SOURCE OUTPUT

Each stage takes the Spark session, the previous stage's output and the location of the input
tables. Its result is materialized to shared storage, so losing an executor recomputes at most the
current stage. All stages except the last preserve their input columns and update ``n_chars`` if
they modify the text. Every stage supports empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.llm.execution import keep, working_tables
from cohortsmith.llm.jaccard import drop_near_duplicates
from cohortsmith.llm.packing import pack_pieces, tokenize_into_pieces
from cohortsmith.llm.queries import WORD_TOKENIZER, in_fold
from cohortsmith.llm.secret_scan import redact, scan_secrets
from cohortsmith.llm.suffix_dedup import remove_repeats
from cohortsmith.llm.toxicity import fit_toxicity, score_toxicity
from cohortsmith.llm.vocabulary import resolve_tokenizer_path
from cohortsmith.session import build_session
from cohortsmith.sources.tables import load_table


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the input columns in a struct to avoid collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _restore_columns_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns nested by ``_set_aside``, updating ``text`` and its length."""
    restored_struct = F.col("given").withField("text", text)
    if n_chars_type := dict(df.select("given.*").dtypes).get("n_chars"):
        restored_struct = restored_struct.withField(
            "n_chars", F.coalesce(F.length(text).cast(n_chars_type), "given.n_chars")
        )
    return df.select(restored_struct.alias("given")).select("given.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Other rows, including null or empty text, are unchanged.

    A quarter of the labels is held out from training so it can be used to evaluate this stage.
    """
    model = fit_toxicity(
        docs, load_table(spark, sf_dir, "labels").filter(~in_fold(2, 4))
    )
    scored = score_toxicity(docs.select("text", F.struct("*").alias("given")), model)
    return scored.filter("predicted = 0 OR coalesce(text, '') = ''").select("given.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest ID per group.

    Rows whose text is null or has no words are never grouped and are always retained.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings, and drop documents left with no words as a result.

    Rows whose text was already null or empty are retained. Duplicate rows are trimmed identically.
    """
    deduplicated = remove_repeats(_set_aside(docs))
    retained_docs = deduplicated.filter(
        (F.size("spans") == 0) | F.col("kept_text").rlike(r"\S")
    )
    return _restore_columns_with_text(retained_docs, F.col("kept_text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No rows are dropped, and null text remains null."""
    return _restore_columns_with_text(
        redact(scan_secrets(_set_aside(docs))), F.col("text")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token chunks into training sequences.

    Returns one row per chunk, with its token ``ids`` and position in a sequence. Null or empty text
    yields a single end token. Input columns other than ``doc_id`` are dropped.
    """
    packed = pack_pieces(
        tokenize_into_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeats),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return keep(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="location of the tables documents and labels")
    parser.add_argument("output", help="a new Parquet location for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)
