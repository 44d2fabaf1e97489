"""Station series compared with those of the nearest stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.operators.daily import daily_range, exact_mean
from fjallstat.operators.positions import nearest_neighbors, positioned_stations
from fjallstat.plans.climate import monthly_mean_temperature
from fjallstat.session import work_root


def estimate_missing_days(readings: DataFrame, stations: DataFrame, neighbours: int = 3) -> DataFrame:
    """Midranges for the days that a station skipped, estimated from its nearest stations.

    A day is missing between a station's first and last day with readings.
    The estimate is the station's normal for the calendar month plus the mean
    departure of its neighbours from theirs on that day.  Days that no
    neighbour covers, and months without a normal, give no row.  Stations
    need one clear position.  Columns: station, date, n_neighbors, estimate.
    """
    work_root(readings.sparkSession)
    # Read three times below, and far smaller than the readings.
    days = daily_range(readings).where("station IS NOT NULL AND date IS NOT NULL").select("station", "date", "midrange").checkpoint()
    near = nearest_neighbors(positioned_stations(stations), neighbours).select("station", "neighbor")
    normals = days.groupBy("station", F.month("date").alias("month")).agg(exact_mean("midrange").alias("normal"))
    departures = days.withColumn("month", F.month("date")).join(normals, ["station", "month"]).select(
        F.col("station").alias("neighbor"), "date", (F.col("midrange") - F.col("normal")).alias("departure")
    )
    return (
        _missing_days(days)
        .join(near, "station")
        .join(departures, ["neighbor", "date"])
        .groupBy("station", "date")
        .agg(F.count("*").alias("n_neighbors"), F.avg("departure").alias("departure"))
        .withColumn("month", F.month("date"))
        .join(normals, ["station", "month"])
        .select("station", "date", "n_neighbors", (F.col("normal") + F.col("departure")).alias("estimate"))
    )


def _missing_days(days: DataFrame) -> DataFrame:
    """(station, date) for each date between two days of a station that has no row."""
    gaps = days.select("station", "date", F.lead("date").over(Window.partitionBy("station").orderBy("date")).alias("next"))
    skipped = F.sequence(F.date_add("date", 1), F.date_sub("next", 1))
    return gaps.where(F.datediff("next", "date") > 1).select("station", F.explode(skipped).alias("date"))


def latest_positions(stations: DataFrame) -> DataFrame:
    """The position of each station in its latest register row that has one: station, latitude, longitude.

    Of rows that begin on one day the larger coordinates count; rows without active_from are the oldest.
    """
    placed = stations.where("station IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    latest = F.max(F.struct("active_from", "latitude", "longitude")).alias("row")
    return placed.groupBy("station").agg(latest).select("station", "row.latitude", "row.longitude")


def step_changes(
    readings: DataFrame, stations: DataFrame, first: int = 1960, last: int = 2014, neighbours: int = 5, least: float = 1.0
) -> DataFrame:
    """Years whose mean temperature jumps against the neighbours', up or down by `least` degrees or more.

    What changed at a station alone, such as its place or its sensor, shows
    in the difference; the weather that all stations share doesn't.  Annual
    means need all twelve monthly means.  step is the change from the year
    before less the neighbours' mean change, n_neighbors those with a change
    that year, and relocated says whether a later register row of the station
    begins that year.  Columns: station, year, step, n_neighbors, relocated.
    """
    work_root(readings.sparkSession)
    months = monthly_mean_temperature(readings, first, last)
    full_years = months.groupBy("station", "year").agg(F.count("*").alias("months"), F.avg("avg_temp").alias("mean"))
    annual = full_years.where("months = 12 AND station IS NOT NULL").select("station", "year", "mean").checkpoint()
    earlier = annual.select("station", (F.col("year") + 1).alias("year"), F.col("mean").alias("before"))
    changes = annual.join(earlier, ["station", "year"]).select("station", "year", (F.col("mean") - F.col("before")).alias("change"))

    points = latest_positions(stations).join(annual.select("station").distinct(), "station", "left_semi")
    near = nearest_neighbors(points, neighbours).select("station", "neighbor")
    around = (
        near.join(changes.withColumnRenamed("station", "neighbor"), "neighbor")
        .groupBy("station", "year")
        .agg(F.count("*").alias("n_neighbors"), F.avg("change").alias("around"))
    )
    begins = F.col("active_from") > F.min("active_from").over(Window.partitionBy("station"))
    moves = stations.withColumn("later", begins).where("later").select("station", F.year("active_from").alias("year"), "later").distinct()
    return (
        changes.join(around, ["station", "year"])
        .withColumn("step", F.col("change") - F.col("around"))
        .where(F.abs(F.round("step", 6)) >= least)
        .join(moves, ["station", "year"], "left")
        .select("station", "year", "step", "n_neighbors", F.coalesce("later", F.lit(False)).alias("relocated"))
    )
