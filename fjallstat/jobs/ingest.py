"""Feed ingestion, merges and quality checks over a data folder.

Each job writes its tables into a new folder below the session's work root
and returns what it wrote, read back with the table's schema.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fjallstat.plans import ingest as ing
from fjallstat.plans import quality as qc
from fjallstat.schemas import PARSED_READINGS, PARSED_STATIONS, READINGS, READINGS_BY_YEAR
from fjallstat.session import new_folder
from fjallstat.sources.feed import (
    PRECIPITATION_FILE,
    STATIONS_FILE,
    TEMPERATURE_FILE,
    lines_of,
    parse_reading_lines,
    parse_station_lines,
    valid_rows,
)
from fjallstat.sources.store import path_exists
from fjallstat.sources.tables import Tables

log = logging.getLogger(__name__)


def _ingest_readings(spark: SparkSession, data_dir: str, file_name: str, signed: bool, label: str) -> DataFrame:
    base = new_folder(spark, label)
    table, quarantine = f"{base}/readings", f"{base}/quarantine"
    report = ing.ingest_reading_lines(spark, Tables(spark, data_dir).raw_lines, file_name, table, quarantine, signed)
    log.info("%s: %d lines loaded, %d quarantined", label, report.loaded, report.quarantined)
    return spark.read.schema(PARSED_READINGS).parquet(table)


def ingest_temperature_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid temperature feed lines as typed readings; the rest quarantined."""
    return _ingest_readings(spark, data_dir, TEMPERATURE_FILE, True, "temperature_feed")


def ingest_precipitation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid precipitation feed lines as typed readings; the rest quarantined."""
    return _ingest_readings(spark, data_dir, PRECIPITATION_FILE, False, "precipitation_feed")


def ingest_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station number and position from register feed lines; the rest quarantined."""
    base = new_folder(spark, "station_feed")
    table, quarantine = f"{base}/stations", f"{base}/quarantine"
    ing.ingest_station_lines(spark, Tables(spark, data_dir).raw_lines, table, quarantine)
    return spark.read.schema(PARSED_STATIONS).parquet(table)


def merge_temperature_feed(spark: SparkSession, data_dir: str, *, table: str = "") -> DataFrame:
    """Upserts the valid feed readings by slot into a stored table of readings, and returns that table.

    ``table`` is its folder, with a partition for each year.  Where it does
    not exist yet, it is made from the readings of ``data_dir`` and the feed;
    otherwise only years that the feed changes are rewritten.  Without
    ``table`` a new one is made.
    """
    t = Tables(spark, data_dir)
    feed = valid_rows(parse_reading_lines(lines_of(t.raw_lines, TEMPERATURE_FILE), True), PARSED_READINGS.fieldNames())
    path = table or new_folder(spark, "merged_readings")
    if path_exists(spark, f"{path}/_SUCCESS"):
        years = qc.merge_into_table(feed, path)
        log.info("merged_readings: rewrote %d years", len(years))
    else:
        qc.write_merged(t.temperature, feed, path)
    return spark.read.schema(READINGS_BY_YEAR).parquet(path).drop("year")


def upsert_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register positions with delivered positions upserted, written as a new table."""
    t = Tables(spark, data_dir)
    feed = valid_rows(parse_station_lines(lines_of(t.raw_lines, STATIONS_FILE)), PARSED_STATIONS.fieldNames())
    path = new_folder(spark, "station_positions")
    qc.merge_positions(qc.register_positions(t.stations), feed).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("station", "latitude", "longitude", "source")


def dedupe_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings without exact repeats, written as a new table."""
    path = new_folder(spark, "deduped_readings")
    qc.dedupe_readings(Tables(spark, data_dir).temperature).write.mode("errorifexists").parquet(path)
    return spark.read.schema(READINGS).parquet(path)


def conflicting_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slots where delivered temperature values disagree."""
    return qc.conflicting_readings(Tables(spark, data_dir).temperature)


def validate_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station validity profile of the temperature table, written as a table."""
    t = Tables(spark, data_dir)
    path = new_folder(spark, "reading_profile")
    qc.validate_readings(t.temperature, t.stations).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
