"""Streaming jobs run to completion over the tables of a data folder.

Each job streams a table's Parquet file with an available-now trigger, so
it processes everything present and stops; the same functions with a
processing-time trigger keep a table current as files arrive.  Outputs
and checkpoints go to a new folder below the session's work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjallstat.plans.regions import clean_region_lists
from fjallstat.schemas import PARSED_READINGS, PRECIPITATION_FEED, RAW_LINES, READINGS
from fjallstat.session import new_folder
from fjallstat.sources.store import is_folder, read_or_empty
from fjallstat.sources.tables import Tables, table_path
from fjallstat.streaming import rain
from fjallstat.streaming import readings as sr
from fjallstat.streaming.sources import parquet_stream


MONTHLY_COUNTS = T.StructType(
    [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()), T.StructField("n_readings", T.LongType())]
)
DAILY_TOTALS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("total_mm", T.DoubleType()),
    ]
)
DAILY_RANGE = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("midrange", T.DoubleType()),
    ]
)
HOURLY_REGIONAL = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("total_mm", T.DoubleType()),
        T.StructField("n_readings", T.LongType()),
    ]
)
RAIN_EVENTS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("event_start", T.TimestampNTZType()),
        T.StructField("event_end", T.TimestampNTZType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("total_mm", T.DoubleType()),
    ]
)
RAIN_ALERTS = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("rain_time", T.TimestampNTZType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("min_temp", T.DoubleType()),
    ]
)


def _stream(spark: SparkSession, data_dir: str, table: str, schema=READINGS) -> DataFrame:
    """A table as a stream: all part files of its folder, or its one file picked by name."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return parquet_stream(spark, path, schema)
    return parquet_stream(spark, data_dir, schema, f"{table}.parquet")


def _run(query) -> None:
    query.awaitTermination()


def stream_monthly_warm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts of readings above 10 degrees, kept by a stateful stream."""
    base = new_folder(spark, "stream_monthly_warm_counts")
    _run(sr.monthly_warm_counts(_stream(spark, data_dir, "temperature_readings"), f"{base}/table", f"{base}/checkpoint"))
    return read_or_empty(spark, f"{base}/table", MONTHLY_COUNTS).select(*MONTHLY_COUNTS.fieldNames())


def stream_daily_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation totals per station, kept by a stateful stream."""
    base = new_folder(spark, "stream_daily_precipitation")
    _run(sr.daily_precipitation_totals(_stream(spark, data_dir, "precipitation_readings"), f"{base}/table", f"{base}/checkpoint"))
    return read_or_empty(spark, f"{base}/table", DAILY_TOTALS).select(*DAILY_TOTALS.fieldNames())


def stream_daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature range per station, kept by a stateful stream."""
    base = new_folder(spark, "stream_daily_temperature_range")
    _run(sr.daily_temperature_range(_stream(spark, data_dir, "temperature_readings"), f"{base}/table", f"{base}/checkpoint"))
    return read_or_empty(spark, f"{base}/table", DAILY_RANGE).select(*DAILY_RANGE.fieldNames())


def stream_dedupe_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct temperature reading passed on once."""
    base = new_folder(spark, "stream_dedupe")
    _run(sr.dedupe_readings(_stream(spark, data_dir, "temperature_readings"), f"{base}/table", f"{base}/checkpoint"))
    return read_or_empty(spark, f"{base}/table", READINGS).select(*READINGS.fieldNames())


def stream_ingest_temperature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature feed lines parsed into the readings table as they arrive."""
    base = new_folder(spark, "stream_ingest")
    q = sr.ingest_temperature_lines(
        _stream(spark, data_dir, "raw_lines", RAW_LINES), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint"
    )
    _run(q)
    return read_or_empty(spark, f"{base}/table", PARSED_READINGS)


def stream_hourly_precipitation_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly precipitation per region, each hour closed two hours after its end."""
    base = new_folder(spark, "stream_hourly_precipitation")
    regions = clean_region_lists(Tables(spark, data_dir).region_stations)
    q = sr.hourly_regional_precipitation(
        _stream(spark, data_dir, "precipitation_readings"), regions, f"{base}/table", f"{base}/checkpoint"
    )
    _run(q)
    out = read_or_empty(spark, f"{base}/table", HOURLY_REGIONAL)
    return out.select(*HOURLY_REGIONAL.fieldNames()).orderBy("region", "window_start")


def stream_rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain events per station from the live feed, ended by six dry hours."""
    base = new_folder(spark, "stream_rain_events")
    _run(rain.rain_events(_stream(spark, data_dir, "precipitation_feed", PRECIPITATION_FEED), f"{base}/table", f"{base}/checkpoint"))
    return read_or_empty(spark, f"{base}/table", RAIN_EVENTS).select(*RAIN_EVENTS.fieldNames())


def stream_freezing_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain within an hour of -5 to 0 degrees at the same station, from both streams of readings."""
    base = new_folder(spark, "stream_freezing_rain")
    temps, precip = (_stream(spark, data_dir, f"{name}_readings") for name in ("temperature", "precipitation"))
    _run(rain.freezing_rain_alerts(temps, precip, f"{base}/table", f"{base}/checkpoint"))
    return read_or_empty(spark, f"{base}/table", RAIN_ALERTS).select(*RAIN_ALERTS.fieldNames())


def listed_region_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned (region, station) lists the hourly regional stream joins with."""
    return clean_region_lists(Tables(spark, data_dir).region_stations).select("region", F.col("station"))
