"""Headerless semicolon-separated text files, read by position.

Reading files carry five fields (station, date, time, value, quality).
Station register files are read by position too, but only fields 0, 3 and 4
(station, latitude, longitude) are used, so the reader never depends on how
wide the register lines are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjallstat.schemas import READINGS
from fjallstat.session import new_folder
from fjallstat.sources.feed import PRECIPITATION_FILE, STATIONS_FILE, TEMPERATURE_FILE
from fjallstat.sources.tables import table_path

#: Names under which delivered lines are given, and their feeds.
DELIVERIES = {"temperature_lines": TEMPERATURE_FILE, "precipitation_lines": PRECIPITATION_FILE, "station_lines": STATIONS_FILE}


def read_readings_text(spark: SparkSession, path: str) -> DataFrame:
    """Five-field reading text as typed rows; a malformed line fails the job."""
    return (
        spark.read.schema(READINGS)
        .option("sep", ";")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_stations_text(spark: SparkSession, path: str) -> DataFrame:
    """Station number, latitude and longitude from fields 0, 3 and 4."""
    raw = spark.read.option("sep", ";").option("header", "false").csv(path)
    return raw.select(
        F.col("_c0").alias("station"),
        F.col("_c3").cast(T.DoubleType()).alias("latitude"),
        F.col("_c4").cast(T.DoubleType()).alias("longitude"),
    )


def read_station_list_text(spark: SparkSession, path: str) -> DataFrame:
    """A region's station numbers from field 0, trimmed, as text."""
    raw = spark.read.option("sep", ";").option("header", "false").csv(path)
    return raw.select(F.trim(F.col("_c0")).alias("station")).where(F.col("station") != "")


def read_temperature_text(spark: SparkSession, path: str) -> DataFrame:
    """Temperature reading text (degrees Celsius) as typed rows."""
    return read_readings_text(spark, path)


def read_precipitation_text(spark: SparkSession, path: str) -> DataFrame:
    """Precipitation reading text (mm in the hour before the time) as typed rows."""
    return read_readings_text(spark, path)


def read_delivered_lines(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """The lines of a delivered text file, or of a folder of them, as rows of raw_lines.

    line_id grows along each file: it puts the number of the 64 KB block where
    a task began to read before the line's place in the task.  Lines of
    different files in a folder can share an id.  received is null.
    """
    block = F.floor(F.col("_metadata.file_block_start") / 65536).cast("long")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        (F.shiftleft(block, 33) + place).alias("line_id"), F.lit(file_name).alias("file"), F.col("value").alias("line")
    )
    return lines.select("line_id", "file", F.lit(None).cast("timestamp_ntz").alias("received"), "line")


def tables_from_text(spark: SparkSession, files: dict[str, str], region: str = "Valmark") -> str:
    """Writes delivered text files as the tables that jobs read; returns the new data folder.

    ``files`` gives the path of a text file, or of a folder of them, for each
    of temperature_readings, precipitation_readings, stations and
    region_stations.  A station list names no region, so ``region`` does.
    A malformed line in them fails the job.  temperature_lines,
    precipitation_lines and station_lines are kept as lines instead, in the
    table raw_lines, for jobs that check every line themselves.
    """
    readers = {
        "temperature_readings": read_temperature_text,
        "precipitation_readings": read_precipitation_text,
        "stations": read_stations_text,
        "region_stations": lambda s, path: read_station_list_text(s, path).select(F.lit(region).alias("region"), "station"),
    }
    if unknown := files.keys() - readers.keys() - DELIVERIES.keys():
        raise ValueError(f"no text format for {sorted(unknown)}; known are {sorted(readers.keys() | DELIVERIES.keys())}")
    folder = new_folder(spark, "tables-from-text")
    for name, path in files.items():
        if name in DELIVERIES:
            read_delivered_lines(spark, path, DELIVERIES[name]).write.mode("append").parquet(table_path(folder, "raw_lines"))
        else:
            readers[name](spark, path).write.parquet(table_path(folder, name))
    return folder
