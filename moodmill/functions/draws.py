"""Deterministic pseudo-random column expressions.

Each value is a hash of the row's key. Unlike ``rand()``, it does not depend on partitioning or row
order, so reruns and task retries give the same result. The salt keeps values that share a seed independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def random_long(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random value uniformly distributed over all 64-bit integers."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def random_fraction(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random value uniformly distributed over the open interval (0, 1)."""
    return (shiftrightunsigned(random_long(salt, seed, *key_cols), 12) + 0.5) / float(
        2**52
    )


def range_bucket(hash_value: Column, min_buckets: int) -> Column:
    """Map a 64-bit hash to one of at least ``min_buckets`` equal-width buckets, preserving order."""
    return shiftright(hash_value, 64 - max(1, (min_buckets - 1).bit_length()))
