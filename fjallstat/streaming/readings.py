"""Streaming upkeep of reading summaries and feeds.

Each function takes a streaming DataFrame and the paths of its output table
and checkpoint, starts the query and returns it.  The state of stateful
operators lives in the checkpoint, so a stopped query resumes where it left
off; the sinks are idempotent, so a replayed batch never double counts.
Late rows simply update their day or month: the aggregations keep their
keys, since a correction may arrive years after the reading.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjallstat.functions.timeparse import in_years, is_valid_time, seconds_of_day
from fjallstat.operators.daily import exact_sum
from fjallstat.schemas import PARSED_READINGS, QUARANTINE, READINGS
from fjallstat.sources.feed import TEMPERATURE_FILE, parse_reading_lines
from fjallstat.streaming.sinks import append_new_by_key, append_unseen, overwrite_epoch, upsert_by_key


def start_stream(df: DataFrame, batch_fn, checkpoint: str, output_mode: str, trigger: dict | None, name: str) -> StreamingQuery:
    """Starts a query that hands each batch to ``batch_fn``; without a trigger it stops once all that is there is done."""
    writer = df.writeStream.outputMode(output_mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(name).start()


def monthly_warm_counts(
    readings: DataFrame, table: str, checkpoint: str, threshold: float = 10.0, first: int = 1950, last: int = 2014, trigger=None
) -> StreamingQuery:
    """Keeps a (year, month, n_readings) table of readings above the threshold."""
    counts = (
        readings.where(F.col("value").isNotNull() & (F.col("value") > threshold) & in_years(first, last))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_readings"))
    )
    return start_stream(counts, upsert_by_key(table, ["year", "month"], "year"), checkpoint, "update", trigger, "monthly_warm_counts")


def daily_precipitation_totals(readings: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keeps a (station, date, n_readings, total_mm) table, partitioned by year."""
    totals = (
        readings.where(F.col("value").isNotNull())
        .groupBy("station", "date")
        .agg(F.count(F.lit(1)).alias("n_readings"), exact_sum("value").alias("total_mm"))
        .select("station", "date", "n_readings", "total_mm", F.year("date").alias("year"))
    )
    return start_stream(totals, upsert_by_key(table, ["station", "date"], "year"), checkpoint, "update", trigger, "daily_precipitation")


def daily_temperature_range(readings: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Keeps a (station, date, n_readings, min_temp, max_temp, midrange) table, partitioned by year."""
    days = (
        readings.where(F.col("value").isNotNull())
        .groupBy("station", "date")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
        .select(
            "station",
            "date",
            "n_readings",
            "min_temp",
            "max_temp",
            ((F.col("min_temp") + F.col("max_temp")) / 2).alias("midrange"),
            F.year("date").alias("year"),
        )
    )
    return start_stream(days, upsert_by_key(table, ["station", "date"], "year"), checkpoint, "update", trigger, "daily_temperature_range")


def dedupe_readings(readings: DataFrame, table: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Passes each distinct reading (all five columns, nulls equal) on once, ever.

    The table itself tells which rows were passed before, so nothing is kept
    in memory.  A batch is compared with the stored rows of its dates.
    """
    return start_stream(readings, append_unseen(table, READINGS), checkpoint, "append", trigger, "dedupe_readings")


def ingest_temperature_lines(raw_lines: DataFrame, table: str, quarantine: str, checkpoint: str, trigger=None) -> StreamingQuery:
    """Parses new temperature feed lines into the readings table and the quarantine.

    Both appends skip line_ids already stored, so a replayed batch loads
    nothing twice and every invalid line is quarantined exactly once.
    """
    parsed = parse_reading_lines(raw_lines.where(F.col("file") == TEMPERATURE_FILE))
    load_valid = append_new_by_key(table, "line_id", PARSED_READINGS)
    load_invalid = append_new_by_key(quarantine, "line_id", QUARANTINE)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            load_valid(batch.where(F.col("reason").isNull()).select(*PARSED_READINGS.fieldNames()), epoch_id)
            load_invalid(batch.where(F.col("reason").isNotNull()).select("line_id", "line", "reason"), epoch_id)
        finally:
            batch.unpersist()

    return start_stream(parsed, write, checkpoint, "append", trigger, "ingest_temperature_lines")


def hourly_regional_precipitation(
    readings: DataFrame, regions: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours", trigger=None
) -> StreamingQuery:
    """Hourly precipitation per region over event time, closed after ``lateness``.

    ``regions`` is a static (region, station) list joined to the stream; its
    size is estimated by Spark, which broadcasts it only when small.  A
    window is written once the watermark passes its end; readings arriving
    after that are dropped.  Readings have local times without a zone, so
    event time counts seconds by the calendar and no hour is skipped or
    repeated, whatever the session's time zone.  Columns: region,
    window_start, window_end (both without a zone), total_mm, n_readings.
    """
    event_time = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + seconds_of_day("time"))

    def local(c: str) -> Column:
        return F.expr(f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds({c}))")

    hourly = (
        readings.where(F.col("value").isNotNull() & is_valid_time("time"))
        .withColumn("event_time", event_time)
        .withWatermark("event_time", lateness)
        .join(regions, "station")
        .groupBy("region", F.window("event_time", "1 hour").alias("w"))
        .agg(exact_sum("value").alias("total_mm"), F.count(F.lit(1)).alias("n_readings"))
        .select(
            "region",
            local("w.start").alias("window_start"),
            local("w.end").alias("window_end"),
            "total_mm",
            "n_readings",
        )
    )
    return start_stream(hourly, overwrite_epoch(table), checkpoint, "append", trigger, "hourly_regional_precipitation")
