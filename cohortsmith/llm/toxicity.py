"""Toxicity scoring for deobfuscated text.

:mod:`deobfuscation` uses a character model fitted on the whole corpus. The restored text is scored
by a logistic regression on learned *cues*, which are words or word prefixes. A cue contributes only
when its count exceeds the count expected in a clean text of the same length. Cue weights are
non-negative and the length weight is non-positive, so length alone cannot get a text flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    lookup_hashes,
    list_array,
    flatten_lists,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    struct_array,
)
from cohortsmith.llm.char_model import (
    CharModel,
    count_ngrams,
    fit_models,
    normalize_texts,
)
from cohortsmith.llm.deobfuscation import Decoder
from cohortsmith.llm.documents import unicode_text, with_struct_fields
from cohortsmith.llm.execution import (
    SLICE_BYTES,
    map_slices,
    cache_per_worker,
    working_tables,
)

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 30_000

# A stem is a word prefix of one of these lengths, padded with spaces if the word is shorter.
STEM_LENGTHS = (4, 5, 7, 15)
# For a candidate cue, the minimum count and fraction of toxic texts among those containing it.
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_SHARE = 0.4
MAX_CANDIDATES = 10_000
L1_PENALTY = 0.1
L2_PENALTY = 0.02

_TYPICAL_WORDS = 300
_STEPS = 400


def _hash_stems(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of stem hashes and the offsets of each text within it."""
    codes, offsets = normalize_texts(texts, 1)
    boundaries = np.flatnonzero(np.diff(codes != ord(" "))) + 1
    positions = boundaries[::2]
    ends = boundaries[1::2]
    offsets = np.searchsorted(positions, offsets) * len(STEM_LENGTHS)
    prefix_hashes = np.zeros(len(positions), np.uint64)
    stems = []
    for length in range(1, STEM_LENGTHS[-1] + 1):
        prefix_hashes += codes.take(positions)
        prefix_hashes *= GOLDEN_RATIO_64
        positions = np.minimum(positions + 1, ends)
        if length in STEM_LENGTHS:
            stems.append(mix64(prefix_hashes))
    return np.column_stack(stems).ravel(), offsets


class StemLexicon(NamedTuple):
    """Sorted stem hashes and each stem's frequency per word of clean text."""

    stems: np.ndarray
    rates: np.ndarray


class _Features(NamedTuple):
    """A sparse COO matrix with one row per text and columns for the cues, length and intercept."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], lexicon: StemLexicon) -> _Features:
        stems, offsets = _hash_stems(texts)
        match_idx, cue_idx = lookup_hashes(lexicon.stems, stems)
        text_idx = np.searchsorted(offsets, match_idx, "right") - 1
        packed_coords, counts = np.unique(text_idx << 32 | cue_idx, return_counts=True)
        rows, columns = np.divmod(packed_coords, 2**32)
        word_counts = np.diff(offsets) / len(STEM_LENGTHS)
        all_rows = np.arange(len(texts))
        log_ratios = np.log2(
            (1 + counts) / (1 + lexicon.rates[columns] * word_counts[rows])
        ).clip(min=0)
        return cls(
            np.concatenate([rows, all_rows, all_rows]),
            np.concatenate(
                [columns, len(lexicon.stems) + np.repeat([0, 1], len(texts))]
            ),
            np.concatenate(
                [
                    log_ratios,
                    np.log((word_counts + 1) / _TYPICAL_WORDS),
                    np.ones(len(texts)),
                ]
            ),
        )

    def chances(self, weights: np.ndarray) -> np.ndarray:
        return (
            1 + np.tanh(np.bincount(self.rows, self.values * weights[self.columns]) / 2)
        ) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted character model, cue lexicon and logistic regression weights."""

    characters: CharModel
    cues: StemLexicon
    weights: np.ndarray

    def scores(self, restored_texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _Features.of(restored_texts, self.cues).chances(self.weights)


def _fit_weights(features: _Features, labels: np.ndarray, num_cues: int) -> np.ndarray:
    """Fit with projected RMSprop. Regularization drops words that merely co-occur with insults."""
    weights, squared_grads = np.zeros((2, num_cues + 2))
    if not labels.any():
        return np.append(weights[:-1], -np.inf)
    for learning_rate in np.linspace(0.5, 0, _STEPS):
        errors = (features.chances(weights) - labels)[features.rows]
        gradient = np.bincount(features.columns, features.values * errors)
        gradient[:num_cues] += L1_PENALTY + L2_PENALTY * weights[:num_cues]
        squared_grads = 0.9 * squared_grads + gradient**2
        weights -= learning_rate * gradient / np.sqrt(squared_grads + 1e-8)
        weights[:num_cues], weights[num_cues] = weights[:num_cues].clip(min=0), min(
            weights[num_cues], 0
        )
    return weights


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents deterministically by hashing ``doc_id``."""
    texts_df = docs.select(F.col("doc_id").cast("long"), unicode_text().alias("text"))
    is_toxic = F.max(F.col("toxic").cast("int") > 0).alias("toxic")
    doc_labels_df = (
        labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(is_toxic)
        .dropna()
    )
    doc_labels_df = doc_labels_df.join(texts_df.select("doc_id"), "doc_id", "left_semi")
    sampled_labels_df = doc_labels_df.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    labelled_df = texts_df.join(F.broadcast(sampled_labels_df), "doc_id")
    return labelled_df.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _candidates(sample_df: DataFrame) -> StemLexicon:
    """Select the stems most strongly associated with toxic texts."""

    def count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(batch["text"], 2 * SLICE_BYTES):
                stems, offsets = _hash_stems(batch["text"][chunk].to_pylist())
                for text_stems in np.split(stems, offsets[1:-1]):
                    text_stems.sort()
                text_idx = np.repeat(
                    np.arange(chunk.start, chunk.stop), np.diff(offsets)
                )
                is_first = change_mask(stems) | change_mask(text_idx)
                labels = batch["toxic"].cast(pa.int64()).take(text_idx[is_first])
                occurrences = pa.table(
                    {"stem": stems[is_first].view(np.int64), "toxic": labels}
                )
                totals = occurrences.group_by("stem", use_threads=False)
                totals = totals.aggregate([("toxic", "sum"), ("toxic", "count")])
                yield from totals.rename_columns(
                    ["stem", "toxic", "texts"]
                ).to_batches()

    counts = sample_df.mapInArrow(
        count_stems, "stem long, toxic long, texts long"
    ).groupBy("stem")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    margin = F.col("toxic") - MIN_TOXIC_SHARE * F.col("texts")
    eligible_df = counts.filter((F.col("toxic") >= MIN_TOXIC_TEXTS) & (margin >= 0))
    top_df = eligible_df.orderBy(margin.desc(), "stem").limit(MAX_CANDIDATES)
    stems, toxic_counts, text_counts = (
        column.to_numpy() for column in top_df.toArrow().columns
    )
    (num_clean_words,) = (
        sample_df.filter("NOT toxic").agg(F.sum(F.size(F.split("text", " ")))).first()
    )
    order = np.argsort(stems.view(np.uint64))
    return StemLexicon(
        stems.view(np.uint64)[order],
        (text_counts - toxic_counts + 0.5)[order] / (num_clean_words or np.inf),
    )


def _sample_features(
    sample_df: DataFrame, lexicon: StemLexicon
) -> tuple[_Features, np.ndarray]:
    """Collect the training sample's features and labels. Texts are processed on the executors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, values = _Features.of(texts.to_pylist(), lexicon)
        order = np.argsort(rows, kind="stable")
        entries = struct_array(
            column=columns[order].astype("i2"), value=values[order].astype("f4")
        )
        return list_array(entries, sizes_to_offsets(np.bincount(rows)))

    entries = map_slices(
        extract_features, "array<struct<column smallint, value float>>", F.col("text")
    )
    table = sample_df.select("toxic", entries.alias("cells")).toArrow()
    entries, offsets = flatten_lists(table["cells"].combine_chunks())
    rows = np.repeat(np.arange(len(table)), np.diff(offsets))
    columns, values = (field.to_numpy() for field in entries.flatten())
    return _Features(rows, columns.astype(int), values), table["toxic"].to_numpy()


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit the character model on all ``docs``, and the cues on up to ``max_rows`` labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null ids and null labels are ignored. Training
    rows are deduplicated by id, and an id is toxic if any of its labels is positive. Without
    labels, every score is 0.
    """
    spark = docs.sparkSession
    corpus_df = docs.select(F.lit(0).alias("model"), unicode_text().alias("text"))
    with working_tables(spark) as materialize:
        char_model = fit_models(materialize(count_ngrams(corpus_df))).get(
            0, CharModel([], np.zeros(0))
        )
        get_decoder = cache_per_worker(spark, lambda: Decoder(char_model))
        restored_text = map_slices(
            lambda texts: pa.array(get_decoder().restore(texts.to_pylist())),
            "string",
            F.col("text"),
        )
        sample_df = _sample_training_texts(docs, labels, max_rows)
        sample_df = materialize(sample_df.select("toxic", restored_text.alias("text")))
        candidates = _candidates(sample_df)
        weights = _fit_weights(
            *_sample_features(sample_df, candidates), len(candidates.stems)
        )
    is_selected = weights[:-2] > 0
    lexicon = StemLexicon(candidates.stems[is_selected], candidates.rates[is_selected])
    return ToxicityModel(
        char_model, lexicon, weights[np.append(is_selected, [True, True])]
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``restored_text``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``).

    Only ``text`` is read, without truncation. Null or empty text is scored as having no cues.
    Nulls in other columns and duplicate rows are preserved. Empty input gives an empty result.
    """
    get_models = cache_per_worker(
        docs.sparkSession, lambda: (model, Decoder(model.characters))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        (scorer, decoder), texts = get_models(), texts.to_pylist()
        restored_texts = decoder.restore(texts)
        scores = scorer.scores(restored_texts)
        changed_texts = [
            None if new == old else new for new, old in zip(restored_texts, texts)
        ]
        return struct_array(
            restored_text=pa.array(changed_texts, pa.string()),
            score=scores,
            predicted=(scores >= threshold).astype(np.int32),
        )

    prediction = map_slices(
        score_batch, "restored_text string, score double, predicted int", unicode_text()
    )
    scored_df = with_struct_fields(docs, prediction)
    return scored_df.withColumn("restored_text", F.coalesce("restored_text", "text"))
