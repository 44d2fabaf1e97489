"""Rankings within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def extreme_rows(df: DataFrame, keys: list[str], col: str, kind: str = "max") -> DataFrame:
    """Keeps every row tied for its group's maximum (or minimum) of ``col``.

    Written as ``rank() == 1`` so Spark plans a group limit before the
    window; ``row_number`` or ``max_by`` would drop ties.
    """
    if kind not in ("max", "min"):
        raise ValueError("kind must be 'max' or 'min'")
    order = F.desc(col) if kind == "max" else F.asc(col)
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark apply a partial per-group limit before
    the shuffle, so a large group contributes only ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
