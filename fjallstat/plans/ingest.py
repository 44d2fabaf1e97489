"""Loading delivered text lines into typed tables, with a quarantine.

Valid lines are appended to a typed table and invalid ones, with their
text and reason, to a quarantine table.  Both appends skip line_ids the
table already holds, so a rerun over the same lines changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fjallstat.schemas import PARSED_READINGS, PARSED_STATIONS, QUARANTINE
from fjallstat.sources.feed import (
    STATIONS_FILE,
    lines_of,
    parse_reading_lines,
    parse_station_lines,
    rejected_rows,
    valid_rows,
)
from fjallstat.sources.store import append_new


@dataclass
class LoadReport:
    loaded: int
    quarantined: int


def _append(spark: SparkSession, parsed: DataFrame, schema: StructType, table_path: str, quarantine_path: str) -> LoadReport:
    """Appends new lines to the table or the quarantine; stored lines older than all of them aren't compared."""
    first = parsed.agg(F.min("line_id")).first()[0]
    loaded = append_new(spark, valid_rows(parsed, schema.fieldNames()), table_path, "line_id", schema, first)
    quarantined = append_new(spark, rejected_rows(parsed), quarantine_path, "line_id", QUARANTINE, first)
    return LoadReport(loaded, quarantined)


def ingest_reading_lines(
    spark: SparkSession, raw_lines: DataFrame, file_name: str, table_path: str, quarantine_path: str, signed: bool = True
) -> LoadReport:
    """Parses one reading feed and appends it to its table and quarantine.

    The parsed lines are persisted, so the feed is read and parsed once for
    both destinations (and recomputed from the feed if an executor is lost).
    """
    parsed = parse_reading_lines(lines_of(raw_lines, file_name), signed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _append(spark, parsed, PARSED_READINGS, table_path, quarantine_path)
    finally:
        parsed.unpersist()


def ingest_station_lines(spark: SparkSession, raw_lines: DataFrame, table_path: str, quarantine_path: str) -> LoadReport:
    """Parses station register lines by position into a typed station table."""
    parsed = parse_station_lines(lines_of(raw_lines, STATIONS_FILE)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _append(spark, parsed, PARSED_STATIONS, table_path, quarantine_path)
    finally:
        parsed.unpersist()
