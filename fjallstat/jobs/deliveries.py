"""Answers straight from delivered text lines, for choices that the user makes.

The lines come from the table raw_lines of a data folder; tables_from_text
makes such a folder from delivered text files.  Valid lines are loaded into
typed tables first, and invalid ones into a quarantine with their reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjallstat.plans import climate
from fjallstat.plans import forecast as fc
from fjallstat.plans import ingest as ing
from fjallstat.schemas import PARSED_READINGS, PARSED_STATIONS
from fjallstat.session import new_folder
from fjallstat.sources.feed import PRECIPITATION_FILE, TEMPERATURE_FILE
from fjallstat.sources.tables import Tables

#: Latitude, longitude and date of the default requests.
REQUESTS = "59.33 18.06 2010-07-15, 65.58 22.15 1996-01-20, 55.6 13.0 2015-04-01"


def _load(spark: SparkSession, data_dir: str, folder: str, file_name: str, signed: bool) -> DataFrame:
    """The valid readings of one feed; its invalid lines go to quarantine/<feed> below the folder."""
    lines, table = Tables(spark, data_dir).raw_lines, f"{folder}/{file_name}"
    ing.ingest_reading_lines(spark, lines, file_name, table, f"{folder}/quarantine/{file_name}", signed)
    return spark.read.schema(PARSED_READINGS).parquet(table)


def climate_answers_from_delivered_files(
    spark: SparkSession,
    data_dir: str,
    *,
    first_year: int = 1980,
    last_year: int = 2009,
    threshold: float = 15.0,
    lowest_maximum: float = 20.0,
    highest_maximum: float = 30.0,
    least_rain: float = 1.05,
    most_rain: float = 20.05,
    region: str = "Hällbo",
    folder: str = "",
) -> DataFrame:
    """The five climate questions answered from delivered lines: answer, year, month, station, value, rain.

    Answers are max and min (stations with each year's highest and lowest
    reading), readings and stations (above the threshold, per month), mean
    (monthly means of stations), screen (stations whose highest temperature
    and wettest day lie within bounds, over all years, with the wettest day
    in rain) and region (mean monthly precipitation of a region).  Columns
    that an answer lacks are null.  Lines delivered twice count twice.

    ``folder`` is a new folder for the loaded tables and the quarantine; one
    is made where it is left out.
    """
    folder = folder or new_folder(spark, "climate-deliveries")
    climate.station_day_summary(_load(spark, data_dir, folder, TEMPERATURE_FILE, True), threshold).write.parquet(f"{folder}/temperature-days")
    climate.daily_totals(_load(spark, data_dir, folder, PRECIPITATION_FILE, False)).write.parquet(f"{folder}/precipitation-days")
    days = spark.read.parquet(f"{folder}/temperature-days")
    temps = climate.extreme_readings(days)
    precip = spark.read.parquet(f"{folder}/precipitation-days").withColumnRenamed("total_mm", "value")
    years = first_year, last_year
    bands = (lowest_maximum, highest_maximum), (least_rain, most_rain)
    answers = {
        "max": (climate.annual_extreme_stations(temps, "max", *years), "value"),
        "min": (climate.annual_extreme_stations(temps, "min", *years), "value"),
        "readings": (climate.monthly_exceedances_of_days(days, *years), "n_readings"),
        "stations": (climate.monthly_exceeding_stations(temps, threshold, False, *years), "n_stations"),
        "mean": (climate.monthly_mean_temperature(temps, *years), "avg_temp"),
        "screen": (climate.screen_stations(temps, precip, *bands), "max_temp"),
        "region": (climate.regional_monthly_precipitation(precip, Tables(spark, data_dir).region_stations, region, *years), "avg_precip"),
    }
    columns = {"year": ("year", "int"), "month": ("month", "int"), "station": ("station", "string"), "rain": ("max_daily_precip", "double")}
    parts = []
    for answer, (found, value) in answers.items():
        own = {name: F.col(c) if c in found.columns else F.lit(None) for name, (c, _) in columns.items()}
        typed = {name: own[name].cast(kind).alias(name) for name, (_, kind) in columns.items()}
        parts.append(
            found.select(F.lit(answer).alias("answer"), typed["year"], typed["month"], typed["station"], F.col(value).cast("double").alias("value"), typed["rain"])
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def forecast_from_delivered_files(spark: SparkSession, data_dir: str, *, requests: str = REQUESTS, folder: str = "") -> DataFrame:
    """Temperature forecasts for chosen places and dates: request, hour, sum_prediction, product_prediction.

    ``requests`` lists latitude, longitude and date, comma-separated; the
    results number them from 1.  A station stands where its latest valid
    register line puts it.  ``folder`` is as for the climate answers.
    """
    folder = folder or new_folder(spark, "forecast-deliveries")
    readings = _load(spark, data_dir, folder, TEMPERATURE_FILE, True)
    ing.ingest_station_lines(spark, Tables(spark, data_dir).raw_lines, f"{folder}/stations", f"{folder}/quarantine/stations")
    register = spark.read.schema(PARSED_STATIONS).parquet(f"{folder}/stations")
    latest = F.max(F.struct("line_id", "latitude", "longitude")).alias("line")
    positions = register.groupBy("station").agg(latest).select("station", "line.latitude", "line.longitude")
    rows = []
    for number, request in enumerate(requests.split(","), start=1):
        latitude, longitude, date = request.split()
        rows.append((number, float(latitude), float(longitude), dt.date.fromisoformat(date)))
    targets = spark.createDataFrame(rows, "target_id int, latitude double, longitude double, date date")
    found = fc.multi_target_forecasts(readings, positions, targets, least_weight=1e-300)
    return found.select(F.col("target_id").alias("request"), "hour", "sum_prediction", "product_prediction")
