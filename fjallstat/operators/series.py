"""Runs and gaps in per-station daily series.

These use windows partitioned by station over one row per station-day, so a
partition holds at most one row per calendar day of a station's history
(about 26,000 for 70 years), however many raw readings a station delivers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def runs_summary(
    days: DataFrame,
    key: str = "station",
    date_col: str = "date",
    peak_col: str | None = None,
    extra_aggs: list[Column] = (),
) -> DataFrame:
    """One row per run of consecutive dates: key, start_date, end_date, n_days.

    ``days`` holds each (key, date) once.  Subtracting a row's position from
    its date gives a value that is constant exactly along a run (the
    gaps-and-islands rule), so runs are one window and one aggregate, with
    optional ``peak`` (largest ``peak_col``) and further aggregates.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    anchored = days.withColumn("_anchor", F.date_sub(F.col(date_col), F.row_number().over(w)))
    aggs = [
        F.min(date_col).alias("start_date"),
        F.max(date_col).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"),
    ]
    if peak_col is not None:
        aggs.append(F.max(peak_col).alias("peak"))
    aggs.extend(extra_aggs)
    return anchored.groupBy(key, "_anchor").agg(*aggs).drop("_anchor")


def gaps(days: DataFrame, min_gap: int, key: str = "station", date_col: str = "date") -> DataFrame:
    """Consecutive distinct dates at least ``min_gap`` days apart within each key.

    Columns: key, last_date, next_date, gap_days.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    return (
        days.select(key, date_col)
        .withColumn("next_date", F.lead(date_col).over(w))
        .withColumn("gap_days", F.datediff("next_date", date_col))
        .where(F.col("gap_days") >= min_gap)
        .select(key, F.col(date_col).alias("last_date"), "next_date", F.col("gap_days").cast("int"))
    )
