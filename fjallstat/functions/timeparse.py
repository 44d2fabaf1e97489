"""Time-of-day and calendar helpers as native column expressions.

Reading times are naive local times written ``H:mm:ss`` or ``HH:mm:ss``.
They stay text plus derived seconds since midnight, so the session time zone
never matters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid time of day: hour 0-23 with one or two digits, minute and second 00-59.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_time(c: str | Column) -> Column:
    """True for ``H:mm:ss``/``HH:mm:ss`` with hour 0-23; false for null or other text."""
    return F.coalesce(_col(c).rlike(TIME_PATTERN), F.lit(False))


def _parts(t: Column) -> tuple[Column, Column, Column]:
    """Hour, minute and second text of a time already known to be valid.

    The hour is everything before the first ':', and minute and second are
    the two-digit fields at fixed offsets from the end, so no regular
    expression runs beyond the single validity match.
    """
    n = F.length(t)
    return F.substring_index(t, ":", 1), F.substring(t, n - 4, 2), F.substring(t, n - 1, 2)


def normalized_time(c: str | Column) -> Column:
    """The time rewritten as ``HH:mm:ss``; null when it is not a valid time.

    A valid time has seven characters only when its hour has one digit, so
    the rewrite is a leading zero on those and nothing on the rest.
    """
    t = _col(c)
    return F.when(is_valid_time(t), padded_time(t))


def padded_time(c: str | Column) -> Column:
    """``HH:mm:ss`` for a time already known to be valid (a leading zero on one-digit hours)."""
    t = _col(c)
    return F.when(F.length(t) == 7, F.concat(F.lit("0"), t)).otherwise(t)


def seconds_of_day(c: str | Column) -> Column:
    """Seconds since midnight of a valid time, as int; null otherwise."""
    t = _col(c)
    hh, mm, ss = _parts(t)
    return F.when(is_valid_time(t), hh.cast("int") * 3600 + mm.cast("int") * 60 + ss.cast("int"))


def hour_of_day(c: str | Column) -> Column:
    """Hour part (0-23) of a valid time; null otherwise."""
    t = _col(c)
    return F.when(is_valid_time(t), F.substring_index(t, ":", 1).cast("int"))


def in_years(first: int, last: int, c: str | Column = "date") -> Column:
    """Calendar years ``first..last`` as a date range, so it reaches the Parquet scan.

    ``year(date) BETWEEN`` is not pushed down; comparing the date itself is.
    """
    d = _col(c)
    return (d >= F.lit(dt.date(first, 1, 1))) & (d < F.lit(dt.date(last + 1, 1, 1)))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)
