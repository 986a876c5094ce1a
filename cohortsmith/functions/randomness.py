"""Deterministic pseudorandom numbers derived from a seed and a row's key.

Unlike ``rand``, they do not depend on partitioning or row order, so a retried task or a rerun on
another cluster produces the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return 64 random bits per key. Different salts give independent streams for the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def random_fraction(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform random double in ``[0, 1)``."""
    return F.shiftrightunsigned(random_bits(seed, salt, *keys), 11) / float(2**53)


def random_index(
    size: Column | int, seed: int, salt: str, *keys: Column | str
) -> Column:
    """Return a uniform random integer in ``[0, size)``."""
    return F.pmod(random_bits(seed, salt, *keys), F.lit(size))
