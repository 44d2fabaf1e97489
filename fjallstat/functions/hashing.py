"""Deterministic per-key uniform numbers for repeatable sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_by_key(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the key values.

    Built from the 64-bit xxHash of the seed and keys, so it is identical on
    every run, partitioning and input order, and rows sharing a key always
    get the same number.
    """
    h = F.xxhash64(F.lit(int(seed)), *keys)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))
