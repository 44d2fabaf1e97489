"""Gaussian kernels of the kernel-regression forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaussian(distance: Column, width: float | Column) -> Column:
    """``exp(-(d / h)^2)``: 1 at distance 0, with no factor 1/2 and no normalisation."""
    w = width if isinstance(width, Column) else F.lit(float(width))
    x = distance / w
    return F.exp(-(x * x))


def hour_distance(seconds: Column, hour: Column) -> Column:
    """Hours between a time of day (seconds since midnight) and a forecast hour, with no wrap past midnight."""
    return F.abs(hour * 3600 - seconds) / 3600.0
