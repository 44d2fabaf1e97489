"""How much a station should expect to measure once in so many years."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjallstat.operators.daily import daily_totals, exact_mean

# Euler's constant: the mean of a standard Gumbel distribution.
EULER = 0.5772156649


def precipitation_return_levels(precip: DataFrame, years: tuple[int, ...] = (10, 50, 100), min_years: int = 10) -> DataFrame:
    """Daily precipitation reached once in 10, 50 and 100 years on average.

    A Gumbel distribution is fitted to each station's annual maxima of the
    daily totals by their mean and standard deviation.  Stations with fewer
    than `min_years` maxima are left out.  Equal maxima are their own levels.
    Columns: station, n_years, mean_max and a level_<T> for each number of years.
    """
    maxima = daily_totals(precip).groupBy("station", F.year("date").alias("year")).agg(F.max("total_mm").alias("most"))
    fitted = maxima.groupBy("station").agg(
        F.count("*").alias("n_years"),
        exact_mean("most").alias("mean_max"),
        F.when(F.min("most") == F.max("most"), 0.0).otherwise(F.stddev_samp("most")).alias("spread"),
    )
    scale = F.col("spread") * (math.sqrt(6) / math.pi)

    def level(T: int):
        return F.col("mean_max") + scale * (-math.log(-math.log(1 - 1 / T)) - EULER)

    return fitted.where(F.col("n_years") >= min_years).select("station", "n_years", "mean_max", *[level(T).alias(f"level_{T}") for T in years])
