"""Deterministic assignment of users to hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

# `xxhash64` starts from seed 42 and uses each argument's hash as the seed for the next one.
# This value hashes to 0, so the argument that follows it gets the standard, unseeded XXH64.
_RESETS_SEED = -365884300664092260


def hash_bucket(key: Column | str, buckets: int) -> Column:
    """Return the unsigned XXH64 of an integer's little-endian bytes, modulo `buckets`.

    Databases and client libraries compute the same bucket. The hash depends on the integer width, so
    cast the key to `int` to match a system that stores 32-bit IDs.
    """
    signed_hash = xxhash64(lit(_RESETS_SEED), key)
    sign_correction = when(signed_hash < 0, 2**64 % buckets).otherwise(0)
    return ((pmod(signed_hash, lit(buckets)) + sign_correction) % buckets).cast("int")
