"""Parsing delivered semicolon-separated text lines into typed rows.

Delivered lines arrive as rows of a ``raw_lines`` table (line_id, file,
received, line).  Cleaning drops a leading byte-order mark, splits on ';'
and trims white space (including carriage returns) around every field.
Every check is a native regular expression or a strict date parse, so the
parser runs inside whole-stage code generation with no Python per row.
Each line either becomes a typed row or carries the reason it was rejected;
nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjallstat.functions.timeparse import TIME_PATTERN, normalized_time

# Feed file names carried in the raw_lines table.
TEMPERATURE_FILE = "temperature-readings.csv"
PRECIPITATION_FILE = "precipitation-readings.csv"
STATIONS_FILE = "stations.csv"

# Each ends with the end of the text; a line break after it doesn't pass.
STATION_PATTERN = r"^[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
UNSIGNED_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
QUALITY_PATTERN = r"^[A-Za-z]?\z"
EDGE_SPACE = r"^\s+|\s+$"
BYTE_ORDER_MARK = "^\ufeff"


def clean_fields(line: Column) -> Column:
    """The line without a leading byte-order mark, split on ';', each field trimmed."""
    parts = F.split(F.regexp_replace(line, BYTE_ORDER_MARK, ""), ";", -1)
    return F.transform(parts, lambda x: F.regexp_replace(x, EDGE_SPACE, ""))


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    out = None
    for reason, ok in checks:
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out


def parse_reading_lines(lines: DataFrame, signed: bool = True) -> DataFrame:
    """Typed readings from five-field lines, with a rejection reason per line.

    A valid line has a digit station, a real ``yyyy-MM-dd`` date, a time
    ``H:mm:ss`` or ``HH:mm:ss`` (rewritten as ``HH:mm:ss``), a decimal value
    with '.' (signed or not) and an empty or one-letter quality (empty
    becomes null).  Columns: line_id, station, date, time, value, quality,
    line, reason (null for a valid line).
    """
    f = clean_fields(F.col("line"))
    station, date_txt, time_txt, value_txt, quality_txt = (F.get(f, i) for i in range(5))
    parsed_date = F.try_to_date(date_txt, "yyyy-MM-dd")
    value_pattern = SIGNED_DECIMAL if signed else UNSIGNED_DECIMAL
    reason = _first_failure(
        [
            ("blank", F.array_join(f, "") != ""),
            ("field_count", F.size(f) == 5),
            ("bad_station", station.rlike(STATION_PATTERN)),
            ("bad_date", date_txt.rlike(DATE_PATTERN) & parsed_date.isNotNull()),
            ("bad_time", time_txt.rlike(TIME_PATTERN)),
            ("bad_value", value_txt.rlike(value_pattern)),
            ("bad_quality", quality_txt.rlike(QUALITY_PATTERN)),
        ]
    )
    valid = reason.isNull()
    return lines.select(
        "line_id",
        F.when(valid, station).alias("station"),
        F.when(valid, parsed_date).alias("date"),
        F.when(valid, normalized_time(time_txt)).alias("time"),
        F.when(valid, value_txt.cast("double")).alias("value"),
        F.when(valid & (quality_txt != ""), quality_txt).alias("quality"),
        "line",
        reason.alias("reason"),
    )


def parse_station_lines(lines: DataFrame) -> DataFrame:
    """Station number, latitude and longitude from fields 0, 3 and 4 of register lines.

    A line needs at least five fields; field 0 is digits, fields 3 and 4 are
    '.'-decimal numbers within [-90, 90] and [-180, 180].  Other fields are
    never looked at.  Columns: line_id, station, latitude, longitude, line,
    reason.
    """
    f = clean_fields(F.col("line"))
    station, lat_txt, lon_txt = F.get(f, 0), F.get(f, 3), F.get(f, 4)
    lat, lon = lat_txt.cast("double"), lon_txt.cast("double")
    lat_ok = lat_txt.rlike(SIGNED_DECIMAL)
    lon_ok = lon_txt.rlike(SIGNED_DECIMAL)
    reason = _first_failure(
        [
            ("blank", F.array_join(f, "") != ""),
            ("field_count", F.size(f) >= 5),
            ("bad_station", station.rlike(STATION_PATTERN)),
            ("bad_latitude", lat_ok & F.when(lat_ok, lat.between(-90.0, 90.0))),
            ("bad_longitude", lon_ok & F.when(lon_ok, lon.between(-180.0, 180.0))),
        ]
    )
    valid = reason.isNull()
    return lines.select(
        "line_id",
        F.when(valid, station).alias("station"),
        F.when(valid, lat).alias("latitude"),
        F.when(valid, lon).alias("longitude"),
        "line",
        reason.alias("reason"),
    )


def lines_of(raw_lines: DataFrame, file_name: str) -> DataFrame:
    return raw_lines.where(F.col("file") == file_name)


def valid_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def split_fields(lines: DataFrame, schema, line_col: str = "line", sep: str = ";") -> DataFrame:
    """Turns raw delimited lines into typed columns by position.

    Field i of each line becomes the i-th column of ``schema``, trimmed and
    cast (dates strictly as ``yyyy-MM-dd``); a field that is missing or
    does not cast is null, so a caller can judge rows with nulls instead of
    failing the job.
    """
    parts = F.split(F.regexp_replace(F.col(line_col), BYTE_ORDER_MARK, ""), sep, -1)
    trimmed = F.transform(parts, lambda x: F.regexp_replace(x, EDGE_SPACE, ""))

    def typed(i: int, field) -> Column:
        x = F.get(trimmed, i)
        if isinstance(field.dataType, T.DateType):
            return F.try_to_date(x, "yyyy-MM-dd")
        return x.try_cast(field.dataType)

    return lines.select(*[typed(i, field).alias(field.name) for i, field in enumerate(schema.fields)])
