"""Rain events and freezing-rain alerts kept current from live readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fjallstat.functions.timeparse import is_valid_time, padded_time, seconds_of_day
from fjallstat.operators.daily import exact_sum
from fjallstat.session import work_root
from fjallstat.sources.store import finish_replacement, path_exists, replace_partitions
from fjallstat.streaming.readings import start_stream
from fjallstat.streaming.sinks import merge_by_key, overwrite_epoch

# Parts of the event table; a batch rewrites those of its stations.
_BUCKETS = 64
# Rain and cold readings of earlier batches, each batch in its own folder.
_KEPT = "station STRING, at TIMESTAMP, value DOUBLE, wet BOOLEAN, epoch LONG"
_EVENT = ["station", "event_start", "event_end", "n_readings", "total_mm"]


def reading_time() -> Column:
    """Date and time of a reading as a timestamp without a zone."""
    return F.to_timestamp_ntz(F.concat_ws(" ", F.col("date").cast("string"), padded_time("time")), F.lit("yyyy-MM-dd HH:mm:ss"))


def rain_events(readings: DataFrame, table: str, checkpoint: str, dry_hours: int = 6, trigger=None) -> StreamingQuery:
    """Keeps a table of rain events per station, which end with a gap of ``dry_hours`` without rain.

    A late reading can lengthen an event or join two; none is too late.
    Columns: station, event_start, event_end, n_readings, total_mm, and
    bucket and batch for the upkeep.  Repeated deliveries each count.

    A batch comes with its number, which the rows it changes carry.  So a
    batch that Spark repeats after a stop isn't added twice.
    """
    wet = readings.where((F.col("value") > 0) & is_valid_time("time")).select("station", reading_time().alias("at"), "value")

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        work_root(spark)
        # Readings of one hour lie in one event, so they are added up before they are put in order.
        hours = batch.groupBy("station", F.to_date("at"), F.hour("at")).agg(
            F.min("at").alias("event_start"), F.max("at").alias("event_end"), F.count("*").alias("n_readings"), exact_sum("value").alias("total_mm")
        )
        hours = hours.select(*_EVENT, F.pmod(F.xxhash64("station"), F.lit(_BUCKETS)).cast("int").alias("bucket"), F.lit(number).alias("batch")).checkpoint()
        finish_replacement(spark, table, "bucket")
        if hours.isEmpty():
            return
        if path_exists(spark, table):
            stored = spark.read.parquet(table)
            if stored.agg(F.max("batch")).first()[0] >= number:
                return
            touched = [r[0] for r in hours.select("bucket").distinct().collect()]
            hours = hours.unionByName(stored.where(F.col("bucket").isin(touched)))
        replace_partitions(joined_events(hours, dry_hours), table, "bucket")

    return start_stream(wet, write, checkpoint, "append", trigger, "rain_events")


def joined_events(events: DataFrame, dry_hours: int) -> DataFrame:
    """Events of a station with less than ``dry_hours`` between them made one."""
    in_order = Window.partitionBy("station").orderBy("event_start", "event_end")
    dry_since = F.max("event_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("event_start") >= dry_since + F.expr(f"INTERVAL {int(dry_hours)} HOURS"), F.lit(True))
    numbered = events.withColumn("begins", begins.cast("int")).withColumn("event", F.sum("begins").over(in_order))
    return numbered.groupBy("station", "bucket", "event").agg(
        F.min("event_start").alias("event_start"),
        F.max("event_end").alias("event_end"),
        F.sum("n_readings").alias("n_readings"),
        F.sum("total_mm").alias("total_mm"),
        F.max("batch").alias("batch"),
    ).drop("event")


def freezing_rain_alerts(
    temps: DataFrame, precip: DataFrame, table: str, checkpoint: str, coldest: float = -5.0, lateness: str | None = None, trigger=None
) -> StreamingQuery:
    """Keeps a table of rain that fell at most an hour after ``coldest`` to 0 degrees at the same station.

    Columns: station, rain_time, rain_mm (the largest value at that time),
    min_temp (the lowest in that hour) and year.  The streams are joined by
    station and hour, each rain reading with its own hour and the one before.

    With a ``lateness``, such as "2 days", readings older than that behind the
    latest ones of both streams are forgotten, and so is what the join keeps
    of them.  Without one every reading can still match later.  Rain and cold
    are then kept as files in the checkpoint folder, not in memory, and a
    batch is joined with those of its time.
    """
    time = F.timestamp_seconds(F.unix_date("date").cast("long") * 86400 + seconds_of_day("time"))
    cold = temps.where(F.col("value").between(coldest, 0.0) & is_valid_time("time")).select("station", time.alias("at"), "value")
    rain = precip.where((F.col("value") > 0) & is_valid_time("time")).select("station", time.alias("at"), "value")
    merge = merge_by_key(table, ["station", "rain_time"], {"rain_mm": F.max, "min_temp": F.min}, "year")
    if lateness:
        alerts = _alerts(rain.withWatermark("at", lateness), cold.withWatermark("at", lateness))
        return start_stream(alerts, merge, checkpoint, "append", trigger, "freezing_rain_alerts")
    kept = f"{checkpoint}/readings"
    keep = overwrite_epoch(kept)

    def write(batch: DataFrame, number: int) -> None:
        keep(batch, number)
        readings = batch.sparkSession.read.schema(_KEPT).parquet(kept)
        new = readings.where(F.col("epoch") == number)
        alerts = _alerts(new.where("wet"), new.where("NOT wet"))
        first, last = new.agg(F.unix_seconds(F.min("at")), F.unix_seconds(F.max("at"))).first() if number else (None, None)
        if first is not None:
            near = F.col("at").between(F.timestamp_seconds(F.lit(first - 3600)), F.timestamp_seconds(F.lit(last + 3600)))
            old = readings.where((F.col("epoch") < number) & near)
            alerts = alerts.unionByName(_alerts(new.where("wet"), old.where("NOT wet")))
            alerts = alerts.unionByName(_alerts(old.where("wet"), new.where("NOT wet")))
        merge(alerts, number)

    both = rain.withColumn("wet", F.lit(True)).unionByName(cold.withColumn("wet", F.lit(False)))
    return start_stream(both, write, checkpoint, "append", trigger, "freezing_rain_alerts")


def _alerts(rain: DataFrame, cold: DataFrame) -> DataFrame:
    """Each rain reading with each cold one of the hour before it at its station."""
    hour = F.floor(F.unix_seconds("at") / 3600)
    cold = cold.select(F.col("station").alias("cold_station"), F.col("at").alias("cold_at"), F.col("value").alias("min_temp"), hour.alias("cold_hour"))
    rain = rain.select("station", "at", F.col("value").alias("rain_mm"), F.explode(F.array(hour - 1, hour)).alias("hour"))
    within = (F.col("cold_at") > F.col("at") - F.expr("INTERVAL 1 HOUR")) & (F.col("cold_at") <= F.col("at"))
    same = (F.col("station") == F.col("cold_station")) & (F.col("hour") == F.col("cold_hour"))
    local = F.expr("TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, unix_seconds(at))")
    alerts = rain.join(cold, same & within).select("station", local.alias("rain_time"), "rain_mm", "min_temp")
    return alerts.withColumn("year", F.year("rain_time"))
