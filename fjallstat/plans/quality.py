"""Quality control of the readings table: repeats, conflicts, profiles and merges.

A slot is a (station, date, time) with the time rewritten as ``HH:mm:ss``,
so '6:00:00' and '06:00:00' are the same observation time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.functions.timeparse import is_valid_time, normalized_time, padded_time
from fjallstat.operators.positions import positioned_stations
from fjallstat.schemas import READINGS_BY_YEAR
from fjallstat.session import work_root
from fjallstat.sources.store import finish_replacement, replace_partitions

READING_COLS = ["station", "date", "time", "value", "quality"]
SLOT = ["station", "date", "time"]
# Parts of each year that a merge deals out to tasks.
YEAR_PARTS = 64


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct combination of all five columns (nulls equal)."""
    return readings.select(*READING_COLS).distinct()


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Slots whose valued readings disagree: n_rows, n_values, min_value, max_value.

    A slot disagrees exactly when its smallest and largest value differ, so
    only the rows of such slots are counted, by value and then by slot.  The
    readings are shuffled once, by station and day, which serves every step.
    All rows of a slot meet in one task; that is one station's second, so they
    are as many as its deliveries, however many stations and days there are.
    """
    r = readings.where(F.col("value").isNotNull() & is_valid_time("time"))
    # With time first and value last, the two lie side by side in a row, and shuffled rows compress better.
    r = r.select(padded_time("time").alias("time"), "station", "date", "value").repartition("station", "date")
    slot = Window.partitionBy(*SLOT)
    disputed = r.withColumn("_lo", F.min("value").over(slot)).withColumn("_hi", F.max("value").over(slot)).where("_lo < _hi")
    per_value = disputed.groupBy(*SLOT, "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy(*SLOT).agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def validate_readings(readings: DataFrame, stations: DataFrame, low: float = -60.0, high: float = 50.0) -> DataFrame:
    """Per station: rows, null values, bad times, out-of-range values, repeats and conflicts.

    One chain of aggregations, each over the output of the last: identical
    rows with their multiplicity, then slots (a slot disagrees exactly when
    its smallest and largest value differ), then stations.  Each level
    carries the row counts up, so the table is scanned once and no level is
    computed twice.  The readings are shuffled once, by station and day, which
    serves both the rows and the slots; only sums per station follow.
    """
    v = F.col("value")
    copies = readings.select(*READING_COLS).repartition("station", "date").groupBy(*READING_COLS).agg(F.count(F.lit(1)).alias("_k"))
    copies = copies.withColumn("_tv", is_valid_time("time"))
    valid_slot = v.isNotNull() & F.col("_tv")
    k = F.col("_k")
    slot_time = F.when(valid_slot, padded_time("time")).otherwise(F.col("time"))
    slots = copies.groupBy("station", "date", slot_time.alias("_t"), valid_slot.alias("_valid")).agg(
        F.sum(k).alias("n_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(v.isNull(), k).otherwise(0)).alias("n_null_value"),
        F.sum(F.when(~F.col("_tv"), k).otherwise(0)).alias("n_bad_time"),
        F.sum(F.when(v.isNotNull() & ((v < low) | (v > high)), k).otherwise(0)).alias("n_out_of_range"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    per_station = slots.groupBy("station").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_null_value").alias("n_null_value"),
        F.sum("n_bad_time").alias("n_bad_time"),
        F.sum("n_out_of_range").alias("n_out_of_range"),
        (F.sum("n_rows") - F.sum("_distinct_rows")).alias("n_repeated"),
        F.count(F.when(F.col("_valid") & (F.col("_lo") < F.col("_hi")), 1)).alias("n_conflicting_keys"),
    )
    registered = stations.select("station").distinct().withColumn("registered", F.lit(True))
    return per_station.join(registered, "station", "left").select(
        "station",
        "n_rows",
        "n_null_value",
        "n_bad_time",
        "n_out_of_range",
        "n_repeated",
        "n_conflicting_keys",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
    )


def latest_per_slot(feed: DataFrame) -> DataFrame:
    """The feed row with the largest line_id for each slot: station, date, time, value, quality."""
    winners = feed.groupBy(*SLOT).agg(F.max_by(F.struct("value", "quality"), "line_id").alias("_w"))
    return winners.select(*SLOT, F.col("_w.value").alias("value"), F.col("_w.quality").alias("quality"))


def merge_readings(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Upserts feed readings into stored readings by slot.

    For every slot in the feed the result holds exactly the latest feed row;
    all other stored rows stay, repeats included, with valid times rewritten
    as ``HH:mm:ss`` (null or invalid times stay as they are).  Merging the
    same feed again changes nothing.
    """
    return _merged_by_year(stored, feed).select(*READING_COLS)


def write_merged(stored: DataFrame, feed: DataFrame, path: str) -> None:
    """Writes what :func:`merge_readings` gives as a new table like that of :func:`write_by_year`.

    The merge leaves the readings gathered by year, so they aren't shuffled again.
    """
    merged = _merged_by_year(stored, feed).select(*READING_COLS, "year")
    merged.write.mode("errorifexists").partitionBy("year").parquet(path)


def _merged_by_year(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Merged readings with their year, shuffled once by parts of years, in which a slot's rows lie together."""
    old = _with_slot_times(stored).select(*READING_COLS, F.lit(False).alias("delivered"))
    rows = old.unionByName(latest_per_slot(feed).select(*READING_COLS, F.lit(True).alias("delivered")))
    rows = rows.withColumn("year", F.year("date")).withColumn("part", F.pmod(F.xxhash64("station", "date"), F.lit(YEAR_PARTS)))
    slot = Window.partitionBy("year", "part", *SLOT)
    replaced = F.max("delivered").over(slot) & F.col("station").isNotNull() & F.col("date").isNotNull() & F.col("time").isNotNull()
    return rows.repartition("year", "part").withColumn("replaced", replaced).where("delivered OR NOT replaced")


def _with_slot_times(stored: DataFrame) -> DataFrame:
    return stored.withColumn("time", F.coalesce(normalized_time("time"), F.col("time")))


def _with_slots_replaced(stored: DataFrame, latest: DataFrame) -> DataFrame:
    kept = stored.select(*READING_COLS).join(latest.select(*SLOT), SLOT, "left_anti")
    return kept.unionByName(latest.select(*READING_COLS))


def write_by_year(readings: DataFrame, path: str) -> None:
    """Writes readings as a new table with a partition for each year, which :func:`merge_into_table` can update."""
    by_year = readings.select(*READING_COLS, F.year("date").alias("year")).hint("rebalance", "year")
    by_year.write.mode("errorifexists").partitionBy("year").parquet(path)


def merge_into_table(feed: DataFrame, path: str) -> list[int]:
    """Merges feed readings into a table written by :func:`write_by_year`; returns the years it rewrote.

    The table then holds what :func:`merge_readings` gives.  Only years with a
    slot that the feed changes are rewritten, so merging a feed again writes
    nothing.  A merge that was cut off is finished first.
    """
    spark = feed.sparkSession
    work_root(spark)
    finish_replacement(spark, path, "year")
    latest = latest_per_slot(feed).withColumn("year", F.year("date")).checkpoint()
    table = spark.read.schema(READINGS_BY_YEAR).parquet(path)
    stored = _with_slot_times(table.where(F.col("year").isin(_years(latest))))

    delivered = latest.select(*SLOT, "year", F.struct("value", "quality").alias("delivered"))
    same = F.struct("value", "quality").eqNullSafe(F.col("delivered"))
    held = stored.join(delivered, [*SLOT, "year"]).groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n"), F.every(same).alias("same"))
    changed = _years(latest.join(held.where("n = 1 AND same"), SLOT, "left_anti"))
    if changed:
        touched = F.col("year").isin(changed)
        merged = _with_slots_replaced(stored.where(touched), latest.where(touched))
        replace_partitions(merged.withColumn("year", F.year("date")), path, "year")
    return changed


def _years(rows: DataFrame) -> list[int]:
    """The years that occur, which the calendar bounds."""
    return sorted(row["year"] for row in rows.select("year").distinct().collect())


def register_positions(stations: DataFrame) -> DataFrame:
    """Usable register positions as a positions table: station, latitude, longitude, source."""
    return positioned_stations(stations).withColumn("source", F.lit("register"))


def merge_positions(positions: DataFrame, feed: DataFrame) -> DataFrame:
    """Upserts delivered station positions: the latest feed line per station wins.

    ``positions`` has station, latitude, longitude, source; ``feed`` has
    line_id, station, latitude, longitude.  Merging the same feed again
    gives the same rows.
    """
    latest = feed.groupBy("station").agg(F.max_by(F.struct("latitude", "longitude"), "line_id").alias("_p"))
    latest = latest.select(
        "station", F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"), F.lit("feed").alias("source")
    )
    kept = positions.join(latest.select("station"), "station", "left_anti")
    return kept.unionByName(latest)
