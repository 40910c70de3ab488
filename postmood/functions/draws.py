"""Deterministic pseudorandom values derived from a seeded hash of the row key.

Unlike ``rand`` and ``randomSplit`` they do not change with partitioning, row order or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def uniform_draw(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values for one seed."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def random_bucket(
    num_buckets: int, salt: str, seed: int, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed bucket number from 1 to ``num_buckets``."""
    return (uniform_draw(salt, seed, *key_cols) * num_buckets).cast("int") + 1
