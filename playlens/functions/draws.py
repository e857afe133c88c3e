"""Pseudorandom numbers hashed from row keys, so they are deterministic across retries, reruns and file layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def random_bits(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return 64 pseudorandom bits per key. Different salts give independent values, even with the same seed."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) per key."""
    return F.shiftrightunsigned(random_bits(salt, seed, *keys), 11) / float(1 << 53)


def assign_shard(n_shards: Column | int, *keys: Column | str) -> Column:
    """Hash each key uniformly to a shard ID in ``[0, n_shards)``."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_shards)).cast("int")
