"""Stable hashing and repeatable randomness.

Draws are functions of (seed, replicate, unit), never of partitioning or task order, so a retried task, a
lost executor or a different partition count reproduces the same sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.functions.columns import col

# Spark's xxhash64 chains its seed: it starts from 42 and hashes each column with the running hash as seed.
# Hashing this long first leaves a running hash of exactly 0, so the next column is hashed with seed 0, which
# gives the standard XXH64 (seed 0) of a 64-bit id's eight little-endian bytes, as a signed long.
XXH64_SEED_ZERO_PREFIX = -365884300664092260

_TWO_POW_64 = 1 << 64


def xxh64_seed0(c: str | Column) -> Column:
    """Standard XXH64 with seed 0 of a bigint, as a signed long (the unsigned value wraps)."""
    return F.xxhash64(F.lit(XXH64_SEED_ZERO_PREFIX).cast("long"), col(c).cast("long"))


def unsigned_mod(h: Column, m: int) -> Column:
    """``h`` read as an unsigned 64-bit integer, modulo ``m``."""
    wrap = _TWO_POW_64 % m
    return F.pmod(F.pmod(h, F.lit(m)) + F.when(h < 0, F.lit(wrap)).otherwise(F.lit(0)), F.lit(m)).cast("int")


def hash_bucket(c: str | Column, buckets: int) -> Column:
    """Bucket of an id: unsigned XXH64 (seed 0) of its 8 bytes, modulo ``buckets``."""
    return unsigned_mod(xxh64_seed0(c), buckets)


def md5_bucket(c: str | Column, buckets: int) -> Column:
    """Bucket from the first 15 hex digits of md5 of the id as text; for engines without xxHash."""
    h = F.conv(F.substring(F.md5(col(c).cast("string")), 1, 15), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets)).cast("int")


def uniform(seed: int, *cols: str | Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of a 64-bit hash of (seed, cols...)."""
    h = F.xxhash64(F.lit(seed).cast("long"), *[col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
