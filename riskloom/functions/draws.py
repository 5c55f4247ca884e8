"""Deterministic pseudo-random values derived from key hashes.

``rand()`` depends on partitioning and row order, so its output can change with a task retry or a
different file layout. Hashing the key with a seed is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    xxhash64,
)


def draw(key: str, salt: str, seed: int) -> Column:
    """Return a uniform 64-bit hash, independent across salts and collision-free for bigint keys."""
    return xxhash64(lit(f"{salt}:{seed}"), key)


def uniform(key: str, salt: str, seed: int) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(draw(key, salt, seed), 11) / float(2**53)


def deterministic_uuid(namespace: str, *keys: str) -> Column:
    """Derive a version 8 UUID from the keys so that duplicate inserts can be detected."""
    name = concat_ws("\n", lit(namespace), *(col(key).cast("string") for key in keys))
    return regexp_replace(
        sha2(name, 256), r"^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-a$4-$5"
    )
