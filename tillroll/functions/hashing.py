"""Deterministic hash-based random values and fingerprints.

Results depend only on the input values, never on partitioning, so a retried task produces the same rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def hash_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) for each key. Different salts give independent values."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)
    return F.shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def group_fingerprint(*columns: Column | str) -> Column:
    """Aggregate a group's rows into an order-independent 128-bit fingerprint. Duplicate rows affect the result.

    A sum of hashes supports partial aggregation before the shuffle, so no task has to collect a whole group.
    """
    hash_sums = [
        F.sum(F.xxhash64(F.lit(half), *columns).cast("decimal(20,0)")).alias(half)
        for half in ("high", "low")
    ]
    return F.struct(*hash_sums)
