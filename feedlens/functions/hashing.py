"""Stable hash bucketing and deterministic random numbers.

``rand()`` depends on partitioning, so a retried task could produce different values.
Hashing a seed with the row key gives the same value across partitionings and retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column

# Spark's xxhash64 starts from seed 42 and seeds each argument with the previous argument's hash.
# This value hashes to 0, so the next argument is hashed as standard XXH64 with seed 0.
ZERO_HASH_INPUT = -365884300664092260


def stable_bucket(id_col: ColumnOrName, num_buckets: int) -> Column:
    """Return the unsigned XXH64 hash of an 8-byte id modulo ``num_buckets``, matching other tools."""
    signed_hash = F.xxhash64(F.lit(ZERO_HASH_INPUT), to_column(id_col).cast("long"))
    unsigned_offset = F.when(signed_hash < 0, 2**64 % num_buckets).otherwise(0)
    return (
        (F.pmod(signed_hash, F.lit(num_buckets)) + unsigned_offset) % num_buckets
    ).cast("int")


def random_bits(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform, non-negative 63-bit integer that is deterministic for a given seed and key."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *key_cols), 1)


def uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for a given seed and key."""
    return F.shiftright(random_bits(seed, *key_cols), 10) / float(2**53)
