"""Detection of hot keys (hashes shared by many documents) to mitigate shuffle skew.

The sample affects only partitioning and processing order. Results do not depend on which hashes
are detected.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ONE_IN = 128
MIN_SAMPLE_COUNT = 6
MAX_FREQUENT_HASHES = 500_000


def find_frequent_hashes(rows: DataFrame, row_id: Column, hashes: Column) -> pa.Table:
    """Return the most frequent items of the ``hashes`` array column in a sample of ``rows``.

    The result is sorted by unsigned ``hash``. ``sampled`` is the hash's count in the sample, and
    ``first`` is the smallest integer ``row_id`` among the sampled rows that contain it.
    """
    sample = rows.filter(F.pmod(F.xxhash64(row_id), F.lit(SAMPLE_ONE_IN)) == 0)
    sampled_hashes = sample.select(row_id.alias("name"), hashes.alias("hashes"))
    counts = (
        sampled_hashes.select("name", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("sampled"), F.min("name").alias("first"))
        .filter(F.col("sampled") >= MIN_SAMPLE_COUNT)
    )
    top = counts.orderBy(F.desc("sampled"), "hash").limit(MAX_FREQUENT_HASHES).toArrow()
    return top.set_column(0, "hash", top["hash"].cast(pa.uint64(), safe=False)).sort_by(
        "hash"
    )
