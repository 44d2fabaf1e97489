"""Per station-day aggregates: the base of most climate summaries.

Every aggregate here is a built-in hash aggregate with a partial (map-side)
step, so a station holding a large share of the rows is combined locally
before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact decimal type for summing measurements: nine decimals, and 19 digits before them.
EXACT_SUM_TYPE = "decimal(28,9)"
# Values from here on, NaN and infinities are summed as doubles.
_BEYOND_EXACT = 1e18


def _sums(c: str | Column) -> tuple[Column, Column]:
    """The exact sum of the values that fit, and the double sum of the others; null where there are none."""
    col = F.col(c) if isinstance(c, str) else c
    exact = F.abs(col) < _BEYOND_EXACT
    return F.sum(F.when(exact, col).cast(EXACT_SUM_TYPE)), F.sum(F.when(~exact, col))


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column computed exactly in decimal, returned as double.

    A double sum depends on the order rows arrive in, so a daily total on a
    band edge could flip between runs; a decimal sum is the same in any
    order and partitioning.  As in a double sum, one NaN makes the sum NaN.
    """
    exact, others = _sums(c)
    total = exact.cast("double")
    return F.when(others.isNull(), total).otherwise(others + F.coalesce(total, F.lit(0.0)))


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column from its exact sum, returned as double.

    Equal means come out as equal doubles whatever the summation order and
    the number of values, so rows tied on a mean sort by their keys as intended.
    """
    exact, others = _sums(c)
    # A sum of this type leaves room for the decimals of the quotient.
    fits = others.isNull() & (F.abs(exact) < _BEYOND_EXACT)
    return F.when(fits, (exact.cast(EXACT_SUM_TYPE) / F.count(c)).cast("double")).otherwise(exact_sum(c) / F.count(c))


def valued(readings: DataFrame) -> DataFrame:
    """Readings with a non-null value; every other row is ignored by the summaries."""
    return readings.where(F.col("value").isNotNull())


def daily_range(readings: DataFrame) -> DataFrame:
    """Lowest, highest and midrange value per station and date, with the row count.

    Columns: station, date, n_readings, min_temp, max_temp, midrange.
    """
    return (
        valued(readings)
        .groupBy("station", "date")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("value").alias("min_temp"),
            F.max("value").alias("max_temp"),
        )
        .withColumn("midrange", (F.col("min_temp") + F.col("max_temp")) / 2)
    )


def daily_totals(readings: DataFrame) -> DataFrame:
    """Precipitation per station and date, repeated rows each adding.

    Columns: station, date, n_readings, total_mm (an exact sum).
    """
    return (
        valued(readings)
        .groupBy("station", "date")
        .agg(F.count(F.lit(1)).alias("n_readings"), exact_sum("value").alias("total_mm"))
    )
