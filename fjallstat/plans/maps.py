"""Climate maps and reports: readings of stations carried over to places and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.functions.geo import haversine_km
from fjallstat.functions.kernels import gaussian
from fjallstat.operators.positions import positioned_stations
from fjallstat.plans.climate import monthly_mean_temperature, monthly_station_precipitation
from fjallstat.plans.regions import clean_region_lists


def monthly_temperature_grid(
    temps: DataFrame,
    stations: DataFrame,
    latitudes: tuple[int, int] = (55, 69),
    longitudes: tuple[int, int] = (11, 24),
    km_width: float = 480.0,
    first: int = 1960,
    last: int = 2014,
) -> DataFrame:
    """Monthly mean temperature at every whole degree within bounds, from all positioned stations.

    A station's monthly mean counts with a weight that falls with its
    distance; where all weights add up to less than 1e-300 the temperature is
    null.  Columns: latitude, longitude, year, month, n_stations, temperature.

    The weights are worked out once for each station, in the order of the
    grid points, and added up within the tasks before the shuffle.
    """
    spark = temps.sparkSession
    points = spark.range(1).select(F.explode(F.sequence(F.lit(latitudes[0]), F.lit(latitudes[1]))).alias("latitude"))
    points = points.select("latitude", F.explode(F.sequence(F.lit(longitudes[0]), F.lit(longitudes[1]))).alias("longitude"))
    points = points.agg(F.sort_array(F.collect_list(F.struct("latitude", "longitude"))).alias("points"))
    placed = positioned_stations(stations).withColumn("points", points.scalar())
    weights = F.transform(
        "points",
        lambda p: p.withField("weight", gaussian(haversine_km(F.col("latitude"), F.col("longitude"), p["latitude"], p["longitude"]), km_width)),
    )
    months = monthly_mean_temperature(temps, first, last).join(placed.select("station", weights.alias("points")), "station")
    weight = F.col("point.weight")
    return (
        months.select("year", "month", "avg_temp", F.explode("points").alias("point"))
        .groupBy("point.latitude", "point.longitude", "year", "month")
        .agg(F.count("*").alias("n_stations"), F.sum(weight).alias("weights"), F.sum(weight * F.col("avg_temp")).alias("weighted"))
        .select(
            "latitude",
            "longitude",
            "year",
            "month",
            "n_stations",
            F.when(F.col("weights") >= 1e-300, F.col("weighted") / F.col("weights")).alias("temperature"),
        )
    )


def regional_climate_report(
    temps: DataFrame, precip: DataFrame, region_stations: DataFrame, normal_years: tuple[int, int] = (1961, 1990)
) -> DataFrame:
    """Temperature, its departure from the normal and precipitation of each region and year.

    A region's month is the mean over its listed stations with a value that
    month.  Years without a temperature in all twelve months are left out;
    precipitation is null where a month lacks it.  The normal is the mean
    over the region's rows of ``normal_years``.
    Columns: region, year, mean_temp, normal_temp, anomaly, precipitation.
    """
    listed = clean_region_lists(region_stations)

    def yearly(months: DataFrame, value: str) -> DataFrame:
        by_month = months.join(listed, "station").groupBy("region", "year", "month").agg(F.avg(value).alias("value"))
        full = by_month.groupBy("region", "year").agg(F.count("*").alias("months"), F.avg("value").alias("mean"), F.sum("value").alias("total"))
        return full.where("months = 12")

    mean = yearly(monthly_mean_temperature(temps), "avg_temp").select("region", "year", F.col("mean").alias("mean_temp"))
    total = yearly(monthly_station_precipitation(precip), "total_mm").select("region", "year", F.col("total").alias("precipitation"))
    in_normal = F.when(F.col("year").between(*normal_years), F.col("mean_temp"))
    normal = F.avg(in_normal).over(Window.partitionBy("region"))
    report = mean.withColumn("normal_temp", normal).withColumn("anomaly", F.col("mean_temp") - F.col("normal_temp"))
    return report.join(total, ["region", "year"], "left").orderBy("region", "year")
