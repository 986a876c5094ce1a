"""Join-based text scoring for character n-gram models that are too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortsmith.llm.arrays import list_array, struct_array
from cohortsmith.llm.char_model import ALPHABET_SIZE, extract_ngrams
from cohortsmith.llm.documents import unicode_text
from cohortsmith.llm.execution import keep, map_slices, working_tables


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used as the join key for its scores."""
    return F.unhex(F.sha2(unicode_text(), 256))


@dataclass(frozen=True)
class StoredModels:
    """Character n-gram models stored in a DataFrame.

    ``shares`` is the output of ``compute_discounted_probs``, and ``numbers`` lists the model ids.
    """

    shares: DataFrame
    numbers: Sequence[int]
    order: int

    def _bits(self, ngrams: DataFrame) -> DataFrame:
        """Compute each ``gram``'s surprisal in ``bits`` per model, matching ``CharModel.bits``."""

        def sum_probs_by_model(key: Column, output_col: str) -> DataFrame:
            sums = self.shares.groupBy(key.alias("key"), "model").agg(
                F.sum("share").alias("share")
            )
            entries = F.collect_list(F.struct("model", "share"))
            return sums.groupBy("key").agg(
                F.map_from_entries(entries).alias(output_col)
            )

        sizes = range(1, self.order + 1)
        context = F.left("gram", F.length("gram") - 1)
        for size in sizes:
            ngrams = ngrams.withColumn("key", F.right("gram", F.lit(size)))
            ngrams = ngrams.join(
                sum_probs_by_model(F.col("gram"), f"share_{size}"), "key", "left"
            )
            ngrams = ngrams.withColumn("key", F.right(context, F.lit(size - 1)))
            context_mass = sum_probs_by_model(context, f"spent_{size}").filter(
                F.length("key") == size - 1
            )
            ngrams = ngrams.join(
                F.broadcast(context_mass) if size == 1 else context_mass, "key", "left"
            )

        def compute_surprisal(model_id: Column) -> Column:
            prob = F.lit(1 / ALPHABET_SIZE)
            for size in sizes:
                prob *= 1 - F.zeroifnull(F.try_element_at(f"spent_{size}", model_id))
                prob += F.zeroifnull(F.try_element_at(f"share_{size}", model_id))
            return -F.log2(prob)

        return ngrams.select(
            "gram",
            F.transform(F.lit(list(self.numbers)), compute_surprisal).alias("bits"),
        )

    def cross_entropies(self, docs: DataFrame) -> DataFrame:
        """Return per-model ``entropies`` and the n-gram count ``size``, keyed by text ``digest``.

        Texts without letters are omitted.
        """
        order = self.order

        def count_ngrams(texts: pa.Array) -> pa.Array:
            ngrams = extract_ngrams(texts.to_pylist(), order)
            text_indices = np.repeat(np.arange(len(texts)), np.diff(ngrams.offsets))
            packed_keys, counts = np.unique(
                text_indices << 32 | ngrams.at, return_counts=True
            )
            text_indices, ngram_indices = np.divmod(packed_keys, 2**32)
            ngram_strings = pa.array(
                ngrams.distinct.view(f"<U{order}").ravel(), pa.string()
            )
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            return list_array(
                struct_array(gram=ngram_strings.take(ngram_indices), n=counts), offsets
            )

        texts = docs.select(text_digest().alias("digest"), unicode_text().alias("text"))
        counts_col = map_slices(
            count_ngrams, "array<struct<gram string, n long>>", F.col("text")
        )
        counts = texts.dropDuplicates(["digest"]).select(
            "digest", counts_col.alias("grams")
        )
        counts = counts.select("digest", F.inline("grams"))
        total_bits = (
            F.sum(F.col("n") * F.col("bits")[i]) for i in range(len(self.numbers))
        )
        entropies = F.array(*(total / F.sum("n") for total in total_bits)).alias(
            "entropies"
        )
        with working_tables(docs.sparkSession) as store:
            scored_ngrams = counts.join(
                store(self._bits(counts.select("gram").distinct())), "gram"
            )
            return keep(
                scored_ngrams.groupBy("digest").agg(entropies, F.sum("n").alias("size"))
            )
