"""Readings by the register period in force on their date.

A relocated station has several register rows with adjoining, sometimes
overlapping periods.  They are cut into periods that don't overlap first, so
that each reading meets one of them at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.operators.daily import exact_sum

_OPEN_END = dt.date(9999, 12, 31)


def register_periods(stations: DataFrame) -> DataFrame:
    """Non-overlapping periods of each station, with the register row in force.

    On a date covered by several register rows the one with the latest
    active_from is in force; when it ends, an earlier one that is still open
    comes back.  Of rows with one station and active_from the one that ends
    last counts (ties: the larger coordinates).  Rows without active_from
    cover no date.  Columns: station, first_day, last_day, active_from,
    latitude, longitude.

    The rows of one station, a handful, are held in an array.
    """
    end = F.coalesce("active_to", F.lit(_OPEN_END))
    row = F.struct(end.alias("last_day"), "latitude", "longitude")
    covering = stations.where((end >= F.col("active_from")) & F.col("station").isNotNull())
    rows = covering.groupBy("station", "active_from").agg(F.max(row).alias("row")).select("station", "active_from", "row.*")
    of_station = rows.groupBy("station").agg(
        F.reverse(F.sort_array(F.collect_list(F.struct("active_from", "last_day", "latitude", "longitude")))).alias("rows")
    )
    starts = F.transform("rows", lambda r: r["active_from"])
    after_ends = F.transform(F.filter("rows", lambda r: r["last_day"] < _OPEN_END), lambda r: F.date_add(r["last_day"], 1))
    cuts = of_station.select("station", "rows", F.explode(F.array_distinct(F.concat(starts, after_ends))).alias("first_day"))
    in_force = F.filter("rows", lambda r: (r["active_from"] <= F.col("first_day")) & (r["last_day"] >= F.col("first_day")))
    next_cut = F.lead("first_day").over(Window.partitionBy("station").orderBy("first_day"))
    periods = cuts.select(
        "station", "first_day", F.coalesce(F.date_sub(next_cut, 1), F.lit(_OPEN_END)).alias("last_day"), F.get(in_force, F.lit(0)).alias("row")
    )
    return periods.where("row IS NOT NULL").select("station", "first_day", "last_day", "row.active_from", "row.latitude", "row.longitude")


def readings_by_period(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Number, span and mean of the readings in each station's register periods.

    Every reading counts in exactly one row; those outside all periods, and
    those of unregistered stations, count in a row without active_from.
    Columns: station, active_from, latitude, longitude, n_rows, first_date,
    last_date, mean_temp (of the values that aren't null).

    Readings are added up by station and day before they meet the periods.
    """
    days = readings.groupBy("station", "date").agg(
        F.count("*").alias("n"), F.count("value").alias("n_values"), exact_sum("value").alias("total")
    )
    periods = register_periods(stations).withColumnRenamed("station", "registered")
    within = (F.col("station") == F.col("registered")) & F.col("date").between(F.col("first_day"), F.col("last_day"))
    return (
        days.join(periods, within, "left")
        .groupBy("station", "active_from", "latitude", "longitude")
        .agg(
            F.sum("n").alias("n_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.try_divide(exact_sum("total"), F.sum("n_values")).alias("mean_temp"),
        )
    )
