"""Trends of annual means that single odd years hardly move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.operators.daily import valued

# Annual means closer than this count as equal.
_EQUAL = 1e-9


def robust_trend(temps: DataFrame, min_years: int = 10) -> DataFrame:
    """Median slope of each station's annual means, with the Mann-Kendall rank test.

    slope is the median change per year over all pairs of years.  z measures
    how far rising pairs outnumber falling ones, in standard deviations of a
    series in random order, and significant says whether |z| exceeds 1.96.
    Stations with fewer than ``min_years`` annual means are left out.
    Columns: station, n_years, slope, z, significant.

    A station's annual means are held in an array, one for each calendar
    year, so all its pairs of years are a matter of one row.
    """
    annual = valued(temps).groupBy("station", F.year("date").alias("year")).agg(F.avg("value").alias("mean"))
    series = annual.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("year", "mean"))).alias("years"))
    series = series.withColumn("n_years", F.size("years").cast("long")).where(F.col("n_years") >= min_years)

    def later_pairs(first: Column, place: Column) -> Column:
        def pair(second: Column) -> Column:
            change = second["mean"] - first["mean"]
            rises = F.when(F.abs(change) < _EQUAL, 0).otherwise(F.signum(change)).cast("int")
            return F.struct((change / (second["year"] - first["year"])).alias("slope"), rises.alias("rises"))

        return F.transform(F.slice("years", place + 2, F.size("years")), pair)

    def ties(mean: Column) -> Column:
        """What a year takes off the variance; a group of t equal means has t such years."""
        equal = F.size(F.filter("years", lambda y: F.abs(y["mean"] - mean) < _EQUAL))
        return (equal - 1) * (2 * equal + 5)

    n = F.col("n_years")
    tested = series.withColumn("pairs", F.flatten(F.transform("years", later_pairs))).select(
        "station",
        "n_years",
        F.array_sort(F.transform("pairs", lambda p: p["slope"])).alias("slopes"),
        F.aggregate("pairs", F.lit(0), lambda total, p: total + p["rises"]).alias("s"),
        ((n * (n - 1) * (2 * n + 5) - F.aggregate("years", F.lit(0), lambda total, y: total + ties(y["mean"]))) / 18).alias("variance"),
    )
    middle = F.floor((F.size("slopes") - 1) / 2).cast("int")
    slope = (F.get("slopes", middle) + F.get("slopes", F.size("slopes") - 1 - middle)) / 2
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("variance"))
    return tested.select("station", "n_years", slope.alias("slope"), z.alias("z")).withColumn("significant", F.abs("z") > 1.96)
