"""Repeatable Bernoulli sampling by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjallstat.functions.hashing import uniform_by_key


def sample_by_key(df: DataFrame, keys: list[str], fraction: float, seed: int = 0) -> DataFrame:
    """Keeps each distinct key with probability ``fraction``, decided by seed and key.

    Unlike ``DataFrame.sample``, the result does not change with partitioning
    or input order, and rows sharing a key are kept or dropped together.  It
    is a narrow filter, so it runs straight after the scan with no shuffle.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if fraction >= 1.0:
        return df
    return df.where(uniform_by_key(seed, *[F.col(k) for k in keys]) < F.lit(float(fraction)))
