"""Station register jobs: distances, neighbours, audits and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fjallstat.functions.geo import haversine_km
from fjallstat.operators.positions import nearest_neighbors, pairs_within, position_summary, positioned_stations
from fjallstat.operators.sampling import sample_by_key
from fjallstat.plans import neighbours
from fjallstat.plans.forecast import DEFAULT_TARGET
from fjallstat.plans.register import readings_by_period
from fjallstat.sources.tables import Tables

# Open-ended periods (null active_to) compare as this far-future date.
_OPEN_END = "9999-12-31"


def station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Haversine km from every distinct registered position to the standard target."""
    s = Tables(spark, data_dir).stations
    pos = s.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station", "latitude", "longitude"
    ).distinct()
    km = haversine_km(F.col("latitude"), F.col("longitude"), F.lit(DEFAULT_TARGET[0]), F.lit(DEFAULT_TARGET[1]))
    return pos.withColumn("km", km)


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest other positioned stations of every positioned station."""
    points = positioned_stations(Tables(spark, data_dir).stations)
    return nearest_neighbors(points, k=3).select("station", "rank", "neighbor", "km")


def station_pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of positioned stations at most 25 km apart."""
    points = positioned_stations(Tables(spark, data_dir).stations)
    pairs = pairs_within(points, points, 25.0).where(F.col("station") < F.col("neighbor"))
    return pairs.select(F.col("station").alias("station_a"), F.col("neighbor").alias("station_b"), "km")


def audit_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register rows, positions, null coordinates and overlapping periods per station."""
    s = Tables(spark, data_dir).stations
    end = F.coalesce(F.col("active_to"), F.lit(_OPEN_END).cast("date"))
    w = Window.partitionBy("station").orderBy("active_from").rowsBetween(Window.unboundedPreceding, -1)
    flagged = s.withColumn("_prev_end", F.max(end).over(w)).withColumn(
        "_overlap", F.coalesce(F.col("active_from") <= F.col("_prev_end"), F.lit(False))
    )
    rows = flagged.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), 1)).alias("null_coordinate_rows"),
        F.max(F.col("_overlap")).alias("overlapping"),
    )
    pos = position_summary(s).select("station", "n_positions")
    out = rows.join(pos, "station")
    return out.select(
        "station",
        "n_rows",
        "n_positions",
        "null_coordinate_rows",
        "overlapping",
        ((F.col("n_positions") == 1) & (F.col("null_coordinate_rows") == 0)).alias("positioned"),
    )


def audit_reading_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading stations with no register row or no usable position, with row counts."""
    t = Tables(spark, data_dir)
    summary = position_summary(t.stations).select("station", "positioned")
    parts = []
    for source, df in (("temperature", t.temperature), ("precipitation", t.precipitation)):
        counts = df.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows"))
        joined = counts.join(summary, "station", "left")
        reason = F.when(F.col("positioned").isNull(), "unregistered").when(~F.col("positioned"), "no_position")
        parts.append(
            joined.select(F.lit(source).alias("source"), "station", reason.alias("reason"), "n_rows").where(
                F.col("reason").isNotNull()
            )
        )
    return parts[0].unionByName(parts[1])


def sample_temperature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of (station, date, time) slots with all their rows (seed 0)."""
    return sample_by_key(Tables(spark, data_dir).temperature, ["station", "date", "time"], 0.1, seed=0)


def temperature_by_register_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings of each station before and after its moves."""
    t = Tables(spark, data_dir)
    return readings_by_period(t.temperature, t.stations)


def estimate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily midranges for days without readings, estimated from the three nearest stations."""
    t = Tables(spark, data_dir)
    return neighbours.estimate_missing_days(t.temperature, t.stations)


def station_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a station's annual mean jumps by a degree or more against its five nearest stations."""
    t = Tables(spark, data_dir)
    return neighbours.step_changes(t.temperature, t.stations)
