"""Streaming jobs: final tables equal the batch jobs, across batches, stops and restarts."""

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from fjallstat.jobs import climate, ingest, streams
from fjallstat.plans import climate as cl
from fjallstat.plans import quality as qc
from fjallstat.schemas import PARSED_READINGS, RAW_LINES, READINGS
from fjallstat.sources import store
from fjallstat.sources.tables import Tables
from fjallstat.streaming import readings as sr
from fjallstat.streaming import sinks
from fjallstat.streaming.sources import parquet_stream
from tests.oracle import assert_rows_match


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _split_copy(src_file: str, dest: str, parts: int) -> list[str]:
    """Copies a table into ``parts`` Parquet files, in its stored row order."""
    table = pq.read_table(src_file)
    n = table.num_rows
    step = -(-n // parts)
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def _staged(files: list[str], incoming: str, upto: int) -> None:
    os.makedirs(incoming, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(incoming, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


@pytest.mark.parametrize(
    "name,batch_job",
    [
        ("stream_monthly_warm_counts", climate.monthly_warm_reading_counts),
        ("stream_daily_precipitation_totals", climate.daily_precipitation_totals),
        ("stream_daily_temperature_range", climate.daily_temperature_range),
        ("stream_dedupe_temperature_readings", ingest.dedupe_temperature_readings),
        ("stream_ingest_temperature_lines", ingest.ingest_temperature_lines),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_job_equals_batch_job(spark, data_root, scale, name, batch_job):
    data_dir = f"{data_root}/{scale}"
    assert_rows_match(_rows(getattr(streams, name)(spark, data_dir)), _rows(batch_job(spark, data_dir)))


@pytest.mark.parametrize(
    "name,table,batch_job",
    [
        ("stream_monthly_warm_counts", "temperature_readings", climate.monthly_warm_reading_counts),
        ("stream_daily_precipitation_totals", "precipitation_readings", climate.daily_precipitation_totals),
        ("stream_daily_temperature_range", "temperature_readings", climate.daily_temperature_range),
        ("stream_ingest_temperature_lines", "raw_lines", ingest.ingest_temperature_lines),
    ],
)
def test_stream_job_reads_a_table_of_part_files(spark, sf001, scratch, name, table, batch_job):
    _split_copy(f"{sf001}/{table}.parquet", f"{scratch}/{table}.parquet", 3)
    streamed = _rows(getattr(streams, name)(spark, scratch))
    assert streamed
    assert_rows_match(streamed, _rows(batch_job(spark, sf001)))


def test_stream_of_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        streams.stream_monthly_warm_counts(spark, scratch)


def test_an_overwrite_cut_off_by_a_crash_loses_no_rows(spark, scratch, monkeypatch):
    path, schema = f"{scratch}/table", "id long, n long, year int"
    write = sinks.upsert_by_key(path, ["id"], "year")
    write(spark.createDataFrame([(1, 1, 2000), (2, 1, 2000), (3, 1, 2001)], schema), 0)
    second = spark.createDataFrame([(2, 2, 2000)], schema)

    def crash(rows, path, partition_col):
        shutil.rmtree(f"{path}/{partition_col}=2000")
        raise RuntimeError("stopped while overwriting")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_overwrite_partitions", crash)
        with pytest.raises(RuntimeError):
            write(second, 1)
    write(second, 1)
    stored = spark.read.parquet(path).select("id", "n", "year").collect()
    assert sorted(map(tuple, stored)) == [(1, 1, 2000), (2, 2, 2000), (3, 1, 2001)]


def test_stateful_streams_survive_restart(spark, sf01, scratch):
    """Four batches, with a stop and restart after the second; late rows update old days."""
    files = _split_copy(f"{sf01}/temperature_readings.parquet", f"{scratch}/src", 4)
    incoming, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    mtable, mcp = f"{scratch}/mtable", f"{scratch}/mcp"
    for upto in (2, 4):
        _staged(files, incoming, upto)
        src = parquet_stream(spark, incoming, READINGS, max_files_per_trigger=1)
        sr.daily_temperature_range(src, table, cp).awaitTermination()
        src = parquet_stream(spark, incoming, READINGS, max_files_per_trigger=1)
        sr.monthly_warm_counts(src, mtable, mcp).awaitTermination()
    temps = Tables(spark, sf01).temperature
    got = spark.read.parquet(table).select("station", "date", "n_readings", "min_temp", "max_temp", "midrange")
    assert_rows_match(_rows(got), _rows(cl.daily_range(temps)))
    got_m = spark.read.parquet(mtable).select("year", "month", "n_readings")
    assert_rows_match(_rows(got_m), _rows(cl.monthly_exceedances(temps)))


def test_replayed_batch_does_not_double_count(spark, sf01, scratch):
    """Writing the same micro-batch twice leaves the upserted table unchanged."""
    from fjallstat.streaming.sinks import upsert_by_key

    temps = Tables(spark, sf01).temperature
    days = cl.daily_range(temps).withColumn("year", cl.F.year("date"))
    write = upsert_by_key(f"{scratch}/t", ["station", "date"], "year")
    write(days, 0)
    write(days, 0)
    got = spark.read.parquet(f"{scratch}/t").select(*days.columns)
    assert_rows_match(_rows(got), _rows(days))


def test_dedupe_and_ingest_streams_survive_restart(spark, sf01, scratch):
    files = _split_copy(f"{sf01}/temperature_readings.parquet", f"{scratch}/src", 3)
    lines = _split_copy(f"{sf01}/raw_lines.parquet", f"{scratch}/lsrc", 3)
    for upto in (1, 3):
        _staged(files, f"{scratch}/in", upto)
        _staged(lines, f"{scratch}/lin", upto)
        src = parquet_stream(spark, f"{scratch}/in", READINGS, max_files_per_trigger=1)
        sr.dedupe_readings(src, f"{scratch}/dd", f"{scratch}/ddcp").awaitTermination()
        lsrc = parquet_stream(spark, f"{scratch}/lin", RAW_LINES, max_files_per_trigger=1)
        sr.ingest_temperature_lines(lsrc, f"{scratch}/il", f"{scratch}/iq", f"{scratch}/ilcp").awaitTermination()
    temps = Tables(spark, sf01).temperature
    got = spark.read.parquet(f"{scratch}/dd").select(*READINGS.fieldNames())
    assert_rows_match(_rows(got), _rows(qc.dedupe_readings(temps)))
    loaded = spark.read.schema(PARSED_READINGS).parquet(f"{scratch}/il")
    assert_rows_match(_rows(loaded), _rows(ingest.ingest_temperature_lines(spark, sf01)))
    n_lines = Tables(spark, sf01).raw_lines.where("file = 'temperature-readings.csv'").count()
    assert loaded.count() + spark.read.parquet(f"{scratch}/iq").count() == n_lines


def test_dedupe_keeps_no_rows_in_memory_and_passes_none_twice(spark, scratch):
    # Made-up readings: repeats within and across batches, with nulls.
    day = dt.date(2001, 1, 1)
    first = [("z", day, "06:00:00", -0.0, "G"), ("a", day, "06:00:00", 1.0, "G"), ("a", day, None, None, None), ("a", day, None, None, None)]
    second = [("a", day, None, None, None), ("a", day, "06:00:00", 1.0, None), ("b", day.replace(year=2002), "06:00:00", 1.0, "G"), first[0]]
    for batch in (first, second, first):
        spark.createDataFrame(batch, READINGS).write.mode("append").parquet(f"{scratch}/in")
        query = sr.dedupe_readings(parquet_stream(spark, f"{scratch}/in", READINGS), f"{scratch}/table", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    found = _rows(spark.read.parquet(f"{scratch}/table").select(*READINGS.fieldNames()))
    assert sorted(map(repr, found)) == sorted(map(repr, {*first, *second}))


def test_a_larger_batch_is_made_distinct_in_more_parts(spark, scratch, monkeypatch):
    written = []
    monkeypatch.setattr(sinks, "overwrite_epoch", lambda path: lambda rows, epoch_id: written.append(rows))
    for parts in (1, 8):
        batch = spark.range(0, 100, 1, parts).selectExpr("id % 10 AS id", "date_from_unix_date(id % 10) AS date", "id % 10 / 2D AS value")
        sinks.append_unseen(f"{scratch}/table", batch.schema)(batch, 0)
    small, large = written
    assert small.count() == large.count() == 10
    assert large.rdd.getNumPartitions() == 16 > small.rdd.getNumPartitions()


def test_hourly_watermark_windows_match_batch_sums(spark, sf01):
    """Every closed window equals the batch hourly sum of the region's readings."""
    got = streams.stream_hourly_precipitation_with_watermark(spark, sf01)
    assert got.count() > 0
    precip = Tables(spark, sf01).precipitation
    regions = streams.listed_region_stations(spark, sf01)
    from pyspark.sql import functions as F

    from fjallstat.functions.timeparse import is_valid_time, normalized_time

    ts = F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), normalized_time("time")))
    batch = (
        precip.where(F.col("value").isNotNull() & is_valid_time("time"))
        .join(regions, "station")
        .groupBy("region", F.window(ts, "1 hour").alias("w"))
        .agg(F.sum(F.col("value").cast("decimal(18,9)")).cast("double").alias("total_mm"), F.count(F.lit(1)).alias("n"))
        .select("region", F.col("w.start").alias("window_start"), "total_mm", "n")
    )
    joined = got.join(batch, ["region", "window_start"], "left")
    assert joined.where(F.col("n").isNull()).count() == 0
    assert joined.where(F.abs(got["total_mm"] - batch["total_mm"]) > 1e-9).count() == 0


@pytest.fixture
def summer_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Stockholm")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hourly_windows_close_after_lateness_and_drop_later_rows(spark, scratch, summer_time_zone):
    """Made-up readings of one listed station, delivered in four files over restarts.

    The lateness allowance is 2 hours.  A 10:45 reading that arrives after the
    watermark has passed 11:00 is dropped; a 14:30 reading that arrives before
    the 14:00-15:00 window closes counts.  The last window stays open.  The
    session's clocks skip the hour after 02:00 that day; readings do not.
    """
    import datetime as dt

    from pyspark.sql import Row

    regions = spark.createDataFrame([Row(region="R", station="1")])
    deliveries = [
        [("1", "02:30:00", 6.0), ("1", "03:30:00", 8.0), ("1", "10:00:00", 1.0), ("1", "10:30:00", 1.0), ("1", "12:00:00", 2.0), ("2", "12:10:00", 9.0)],
        [("1", "15:00:00", 3.0)],
        [("1", "10:45:00", 5.0), ("1", "14:30:00", 4.0)],
        [("1", "20:00:00", 7.0)],
    ]
    incoming = f"{scratch}/in"
    os.makedirs(incoming)
    for i, rows in enumerate(deliveries):
        df = spark.createDataFrame([(s, dt.date(2020, 3, 29), t, v, "G") for s, t, v in rows], READINGS)
        df.coalesce(1).write.parquet(f"{scratch}/stage{i}")
        part = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{scratch}/stage{i}/{part}", f"{incoming}/delivery-{i}.parquet")
        src = parquet_stream(spark, incoming, READINGS, max_files_per_trigger=1)
        sr.hourly_regional_precipitation(src, regions, f"{scratch}/out", f"{scratch}/cp").awaitTermination()
    got = {
        (r.window_start.hour, r.total_mm, r.n_readings)
        for r in spark.read.parquet(f"{scratch}/out").collect()
    }
    assert got == {(2, 6.0, 1), (3, 8.0, 1), (10, 2.0, 2), (12, 2.0, 1), (14, 4.0, 1), (15, 3.0, 1)}
