"""Character language models with interpolated Kneser-Ney smoothing.

Text is normalized by lowercasing letters and collapsing each run of non-letters to one space.
Spark counts the n-grams of the whole corpus and derives the continuation counts. The fitted
models are stored as sorted hash arrays of bounded size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, slice_by_size
from cohortsmith.llm.execution import SLICE_BYTES

ORDER = 4
DISCOUNT = 0.75
MAX_ENTRIES = 1_000_000

# Unseen characters back off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def map_code_points(codes: np.ndarray, func: Callable[[str], int], dtype) -> np.ndarray:
    """Map ``func`` over the characters in ``codes``, calling it once per distinct character."""
    counts = np.bincount(codes)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [func(chr(code)) for code in np.flatnonzero(counts)]
    return lookup.take(codes)


def normalize_char(char: str) -> str:
    """Lowercase a letter or combining mark, and replace any other character with a space."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "


def normalize_texts(
    texts: Sequence[str], padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated, normalized code points of ``texts`` and their offsets.

    Each text is left-padded with ``padding`` spaces.
    """
    raw_codes = code_points("".join(f"{' ' * padding}{text} " for text in texts))
    codes = map_code_points(
        raw_codes, lambda char: ord(normalize_char(char)), np.uint32
    )
    starts = sizes_to_offsets([padding + len(text) + 1 for text in texts])[:-1]
    is_letter = codes != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts[:, None] + np.arange(padding)] = True
    return codes[keep_mask], sizes_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int32)
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes += column
        hashes *= GOLDEN_RATIO_64
    return hashes


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams for a batch of texts.

    ``at`` holds the index into ``distinct`` of the n-gram ending at each character, and
    ``offsets`` marks the text boundaries in ``at``.
    """

    distinct: np.ndarray
    at: np.ndarray
    offsets: np.ndarray


def extract_ngrams(texts: Sequence[str], order: int) -> NGrams:
    """Extract the n-gram ending at each normalized character of ``texts``."""
    codes, offsets = normalize_texts([*texts, "", ""], order - 1)
    windows = np.lib.stride_tricks.sliding_window_view(codes, order)[: offsets[-3]]
    is_valid = np.ones(len(windows), bool)
    is_valid[offsets[1:-2, None] - np.arange(1, order)] = False
    encoded = pa.array(_hash_ngrams(windows)[is_valid]).dictionary_encode()
    indices = encoded.indices.to_numpy()
    positions = np.empty(len(encoded.dictionary), np.int64)
    positions[indices] = np.flatnonzero(is_valid)
    return NGrams(
        windows[positions], indices, sizes_to_offsets(np.diff(offsets[:-2]) - order + 1)
    )


class _LookupTable:
    """Hash-to-value map in sorted arrays. Duplicate keys are summed and missing keys return 0."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, inverse = np.unique(
            np.append(keys, ~np.uint64(0)), return_inverse=True
        )
        self._values = np.bincount(inverse, np.append(values, 0.0))

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, hashes)
        return np.where(self._keys[indices] == hashes, self._values[indices], 0.0)


class CharModel:
    """Interpolated character n-gram model.

    ``P(c | h) = discounted_prob(hc) + backoff_weight(h) * P(c | h[1:])``, where the backoff weight
    is 1 minus the sum of the discounted probabilities of all characters following context ``h``.
    """

    def __init__(self, ngrams: Sequence[str], probs: np.ndarray, order: int = ORDER):
        codes = np.array(ngrams, f"<U{order}").view("<u4").reshape(-1, order)
        sizes = np.count_nonzero(codes, axis=1)
        keys, contexts = np.zeros((2, len(codes)), np.uint64)
        for size in range(1, order + 1):
            mask = sizes == size
            keys[mask], contexts[mask] = _hash_ngrams(codes[mask, :size]), _hash_ngrams(
                codes[mask, : size - 1]
            )
        self.order = order
        self._shares = _LookupTable(keys, probs)
        self._spent = _LookupTable(contexts, probs)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last character, given its context."""
        probs = np.full(len(ngrams), 1 / ALPHABET_SIZE)
        for start in reversed(range(ngrams.shape[1])):
            probs *= 1 - self._spent[_hash_ngrams(ngrams[:, start:-1])]
            probs += self._shares[_hash_ngrams(ngrams[:, start:])]
        return -np.log2(probs)


def count_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """Count the occurrences (``n``) of each ``gram`` in ``text``, per integer ``model`` id."""

    def count_slice(texts: pa.Array) -> pa.Table:
        ngrams = extract_ngrams(texts.to_pylist(), order)
        ngram_strings = pa.array(
            ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
        )
        return pa.table({"gram": ngram_strings, "n": np.bincount(ngrams.at)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model_id in batch["model"].unique():
                model_texts = batch["text"].filter(pc.equal(batch["model"], model_id))
                partials = [
                    count_slice(model_texts[part])
                    for part in slice_by_size(model_texts, SLICE_BYTES)
                ]
                totals = pa.concat_tables(partials).group_by("gram", use_threads=False)
                totals = totals.aggregate([("n", "sum")])
                columns = {
                    "model": pa.repeat(model_id, len(totals)),
                    "gram": totals["gram"],
                }
                yield from pa.table({**columns, "n": totals["n_sum"]}).to_batches()

    counts = texts.select("model", "text").mapInArrow(
        count_partition, "model int, gram string, n long"
    )
    return counts.groupBy("model", "gram").agg(F.sum("n").alias("n"))


def compute_discounted_probs(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Compute the discounted probability (``share``) of each ``gram`` at every order (``size``).

    ``counts`` is the output of :func:`count_ngrams`. Lower orders use continuation counts: the
    number of distinct characters that precede the n-gram.
    """
    levels = [counts]
    for _ in range(order - 1):
        by_suffix = levels[-1].groupBy(
            "model", F.substr("gram", F.lit(2)).alias("gram")
        )
        levels.append(by_suffix.agg(F.count("*").alias("n")))
    ngrams = reduce(DataFrame.unionByName, levels).withColumn("size", F.length("gram"))
    context_window = Window.partitionBy("model", F.left("gram", F.col("size") - 1))
    return ngrams.withColumn(
        "share", (F.col("n") - DISCOUNT) / F.sum("n").over(context_window)
    )


def fit_models(
    counts: DataFrame, order: int = ORDER, max_entries: int = MAX_ENTRIES
) -> dict[int, CharModel]:
    """Fit one model per ``model`` id from the output of :func:`count_ngrams`.

    At most ``max_entries`` n-grams are kept across all models. Those with the lowest relative
    frequency for their model and order are pruned, and their probability mass backs off to the
    shorter context.
    """
    probs = compute_discounted_probs(counts, order)
    totals = probs.groupBy("model", "size").agg(F.sum("n").alias("total"))
    ranked = probs.join(F.broadcast(totals), ["model", "size"])
    ranked = ranked.orderBy(F.desc(F.col("n") / F.col("total")), "model", "gram")
    return collect_models(ranked.limit(max_entries), order)


def collect_models(probs: DataFrame, order: int = ORDER) -> dict[int, CharModel]:
    """Collect :func:`compute_discounted_probs` rows into one in-memory model per ``model`` id."""
    table = probs.select("model", "gram", "share").toArrow()
    models = {}
    for model_id in table["model"].unique().to_pylist():
        rows = table.filter(pc.field("model") == model_id)
        models[model_id] = CharModel(
            rows["gram"].to_pylist(), rows["share"].to_numpy(), order
        )
    return models
