"""Language identification: predict the language whose character model has the lowest cross-entropy.

A tenth of the training texts is first held out and scored by models trained on the rest. These
scores calibrate each language's rejection threshold, in bits per character, and the confidence of
the predictions. The final models are then built from all training texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cohortsmith.llm.arrays import struct_array
from cohortsmith.llm.char_model import (
    MAX_ENTRIES,
    ORDER,
    CharModel,
    collect_models,
    count_ngrams,
    compute_discounted_probs,
    extract_ngrams,
)
from cohortsmith.llm.documents import unicode_text, with_struct_fields
from cohortsmith.llm.execution import (
    SLICE_BYTES,
    keep,
    map_slices,
    cache_per_worker,
    working_tables,
)
from cohortsmith.llm.stored_models import StoredModels, text_digest

Models = Sequence[CharModel] | StoredModels

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
CALIBRATION_MODULUS = 10

# Adjacent characters are not independent, so likelihoods are tempered by one of these exponents.
SHARPNESS_GRID = tuple(2.0**-step for step in range(8))


def _cross_entropies(
    models: Sequence[CharModel], texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its length in characters."""
    ngrams = extract_ngrams(texts, models[0].order)
    sizes = np.diff(ngrams.offsets)
    total_bits = np.zeros((len(texts), len(models)))
    for model_index, model in enumerate(models):
        bits = model.bits(ngrams.distinct).take(ngrams.at)
        total_bits[sizes > 0, model_index] = np.add.reduceat(
            bits, ngrams.offsets[:-1][sizes > 0]
        )
    return total_bits / np.maximum(sizes, 1)[:, None], sizes


def _log_posteriors(
    entropies: np.ndarray, sizes: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = (
        sharpness * sizes[:, None] * (entropies.min(axis=1, keepdims=True) - entropies)
    )
    return logits - np.log2(np.exp2(logits).sum(axis=1, keepdims=True))


def _build_unpruned_models(
    probs: DataFrame, order: int, max_entries: int
) -> tuple[list[int], Models]:
    """Return the ids and models in ``probs``: in memory up to ``max_entries``, else as a table."""
    entry_counts = dict(probs.groupBy("model").count().collect())
    model_ids = sorted(entry_counts)
    if sum(entry_counts.values()) > max_entries:
        return model_ids, StoredModels(keep(probs), model_ids, order)
    models = collect_models(probs, order)
    return model_ids, [models[model_id] for model_id in model_ids]


def _with_model_scores(
    docs: DataFrame,
    models: Models,
    score_fn: Callable[..., pa.Array],
    schema: str,
    *extra_names: str,
) -> DataFrame:
    """Add the ``schema`` columns that ``score_fn`` computes from cross-entropies and text sizes.

    The columns in ``extra_names`` are passed to ``score_fn`` as additional arguments. The size is 0
    for texts without letters, and for all texts if there are no models.
    """

    def has_letters(texts: Sequence[str]) -> np.ndarray:
        return np.array([any(map(str.isalpha, text)) for text in texts])

    if isinstance(models, StoredModels):
        num_models = len(models.numbers)

        def score_joined(
            texts: pa.Array, entropies: pa.Array, sizes: pa.Array, *args
        ) -> pa.Array:
            sizes = sizes.to_numpy() * has_letters(texts.to_pylist())
            return score_fn(
                entropies.flatten().to_numpy().reshape(-1, num_models), sizes, *args
            )

        input_columns = F.struct("*").alias("row"), unicode_text().alias("text")
        keyed_docs = docs.drop(*DataType.fromDDL(schema).names)
        keyed_docs = keyed_docs.select(*input_columns, text_digest().alias("digest"))
        keyed_docs = keyed_docs.join(models.cross_entropies(docs), "digest", "left")
        entropies = F.coalesce("entropies", F.array_repeat(F.lit(0.0), num_models))
        extra_columns = (F.col("row")[name] for name in extra_names)
        result = map_slices(
            score_joined,
            schema,
            F.col("text"),
            entropies,
            F.zeroifnull("size"),
            *extra_columns,
        )
        return keyed_docs.select("row", result.alias("result")).select(
            "row.*", "result.*"
        )

    get_models = cache_per_worker(docs.sparkSession, lambda: models)

    def score_in_memory(texts: pa.Array, *args) -> pa.Array:
        texts = texts.to_pylist()
        if not get_models():
            return score_fn(np.zeros((len(texts), 1)), np.zeros(len(texts)), *args)
        entropies, sizes = _cross_entropies(get_models(), texts)
        return score_fn(entropies, sizes * has_letters(texts), *args)

    columns = unicode_text(), *map(F.col, extra_names)
    return with_struct_fields(
        docs, map_slices(score_in_memory, schema, *columns, limit=4 * SLICE_BYTES)
    )


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and the cross-entropy thresholds above which a text is rejected."""

    languages: Sequence[str]
    models: Models
    limits: np.ndarray
    sharpness: float


def _calibrate(
    texts: DataFrame, model_ids: list[int], models: Models, rejection_rate: float
) -> tuple[dict[int, float], float]:
    """Estimate each language's rejection threshold and the best sharpness from held-out texts."""
    loss_grid = {f"loss_{i}": sharpness for i, sharpness in enumerate(SHARPNESS_GRID)}

    def compute_metrics(
        entropies: np.ndarray, sizes: np.ndarray, languages: pa.Array
    ) -> pa.Array:
        label_index = np.arange(len(sizes)), np.searchsorted(
            model_ids, languages.to_numpy()
        )
        losses = {
            name: -_log_posteriors(entropies, sizes, sharpness)[label_index]
            for name, sharpness in loss_grid.items()
        }
        return struct_array(bits=np.ceil(100 * entropies[label_index]) / 100, **losses)

    schema = ", ".join(f"{name} double" for name in ["bits", *loss_grid])
    valid_texts = texts.where(
        F.col("language").isin(model_ids) & F.col("text").rlike(r"\p{L}")
    )
    scored = _with_model_scores(
        valid_texts, models, compute_metrics, schema, "language"
    )
    aggregates = [
        F.count("*").alias("texts"),
        *(F.sum(name).alias(name) for name in loss_grid),
    ]
    histogram = (
        scored.groupBy("language", "bits").agg(*aggregates).toArrow().to_pandas()
    )

    thresholds = {}
    for language, bins in histogram.sort_values("bits").groupby("language"):
        # Use the conformal quantile. With too few texts it is never reached, so nothing is rejected.
        reached = bins["texts"].cumsum() >= (1 - rejection_rate) * (
            bins["texts"].sum() + 1
        )
        thresholds[language] = bins["bits"][reached].min() if reached.any() else np.inf
    return thresholds, loss_grid[histogram[list(loss_grid)].sum().round(6).idxmin()]


def fit_languages(
    docs: DataFrame,
    order: int = ORDER,
    rejection_rate: float = 0.01,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModels:
    """Train language models on the full ``text`` of every row with a non-null ``lang``.

    About ``rejection_rate`` of the texts in a trained language will be rejected. Rows without a
    language or letters are ignored, and duplicate rows count each time. No n-grams are pruned:
    models exceeding ``max_entries`` in total stay in a table and score via slower joins.
    """
    lang = F.col("lang").cast("string")
    labelled_docs = docs.where(lang.isNotNull())
    distinct_langs = labelled_docs.select(lang).distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(name for (name,) in distinct_langs.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    # Each language has two models: id n for all its texts, and -n for the 90% training split.
    language_id = F.array_position(F.lit(languages).cast("array<string>"), lang).cast(
        "int"
    )
    texts = labelled_docs.select(
        language_id.alias("language"), unicode_text().alias("text")
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_MODULUS)) == 0
    signed_id = F.when(is_holdout, F.col("language")).otherwise(-F.col("language"))
    with working_tables(docs.sparkSession) as materialize:
        counts = materialize(count_ngrams(texts.withColumn("model", signed_id), order))
        full_counts = counts.groupBy(F.abs("model").alias("model"), "gram").agg(
            F.sum("n").alias("n")
        )
        train_counts = counts.where("model < 0").withColumn("model", -F.col("model"))
        initial_fit = _build_unpruned_models(
            materialize(compute_discounted_probs(train_counts, order)),
            order,
            max_entries,
        )
        thresholds, sharpness = _calibrate(
            texts.where(is_holdout), *initial_fit, rejection_rate
        )
        model_ids, models = _build_unpruned_models(
            materialize(compute_discounted_probs(full_counts, order)),
            order,
            max_entries,
        )
    return LanguageModels(
        [languages[model_id - 1] for model_id in model_ids],
        models,
        np.array([thresholds.get(model_id, np.inf) for model_id in model_ids]),
        sharpness,
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, its ``cross_entropy`` and ``rejected``.

    Predictions use the full ``text`` and no other column. A rejected text fits no language well,
    but ``lang_pred`` is still the closest match. Ties go to the first language by name.

    A text that is null or has no letters is labelled ``und``, rejected and scored 0, as is every
    text if no models were trained. Nulls in other columns and duplicate rows are preserved. Empty
    input gives an empty result.
    """
    labels = [*models.languages, UNDETERMINED]
    sharpness = models.sharpness
    thresholds = np.append(models.limits, -np.inf)

    def classify(entropies: np.ndarray, sizes: np.ndarray) -> pa.Array:
        is_scorable = sizes > 0
        min_entropy = entropies.min(axis=1)
        predicted = np.where(is_scorable, entropies.argmin(axis=1), len(labels) - 1)
        return struct_array(
            lang_pred=pa.array(labels).take(predicted),
            score=np.exp2(_log_posteriors(entropies, sizes, sharpness).max(axis=1))
            * is_scorable,
            cross_entropy=pa.array(min_entropy, mask=~is_scorable),
            rejected=min_entropy > thresholds[predicted],
        )

    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return _with_model_scores(docs, models.models, classify, schema)
