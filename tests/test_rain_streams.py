"""Rain events and freezing-rain alerts over batches that arrive in any order, with stops and repeats."""

import datetime as dt
import os
import random

import pytest

from fjallstat.jobs import streams
from fjallstat.schemas import READINGS
from fjallstat.streaming import rain
from fjallstat.streaming.sources import parquet_stream
from tests.oracle import assert_matches_sql, assert_rows_match, job_sql


@pytest.mark.parametrize("name", ["stream_rain_events", "stream_freezing_rain_alerts"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rain_stream_matches_sql(spark, data_root, name, scale):
    data_dir = f"{data_root}/{scale}"
    assert_matches_sql(getattr(streams, name)(spark, data_dir), data_dir, job_sql(name))


def deliver(spark, folder, rows):
    """Adds a file of made-up readings, given as (station, time, value), to a folder."""
    table = [(s, at.date(), at.strftime("%H:%M:%S"), v, "G") for s, at, v in rows]
    spark.createDataFrame(table, READINGS).coalesce(1).write.mode("append").parquet(str(folder))


def plain_events(rows):
    out = []
    for station, at, value in sorted(r for r in rows if r[2] and r[2] > 0):
        if out and out[-1][0] == station and at - out[-1][2] < dt.timedelta(hours=6):
            _, start, _, n, total = out.pop()
            out.append((station, start, at, n + 1, total + value))
        else:
            out.append((station, at, at, 1, value))
    return out


def test_events_join_late_and_repeated_batches_count_once(spark, tmp_path):
    pick = random.Random(3)
    start = dt.datetime(2001, 12, 25)
    rows = [(pick.choice("ab"), start + dt.timedelta(minutes=pick.randrange(20_000)), pick.choice([0.0, 0.5, 1.5, None])) for _ in range(160)]
    incoming, table, checkpoint = (str(tmp_path / name) for name in ("incoming", "table", "checkpoint"))
    for number in range(4):
        deliver(spark, incoming, rows[number * 40 : number * 40 + 40])
        if number == 3:
            # Without its last commit, Spark repeats the last batch before it reads on.
            for name in ("2", ".2.crc"):
                os.remove(f"{checkpoint}/commits/{name}")
        rain.rain_events(parquet_stream(spark, incoming, READINGS), table, checkpoint).awaitTermination()
        found = spark.read.parquet(table).select("station", "event_start", "event_end", "n_readings", "total_mm")
        assert_rows_match([tuple(r) for r in found.collect()], plain_events(rows[: number * 40 + 40]))


def test_alerts_wait_for_late_readings_and_forget_old_ones(spark, tmp_path):
    cold, wet, table, checkpoint = (str(tmp_path / name) for name in ("cold", "wet", "table", "checkpoint"))

    def run(temps, precip):
        deliver(spark, cold, temps)
        deliver(spark, wet, precip)
        sources = parquet_stream(spark, cold, READINGS), parquet_stream(spark, wet, READINGS)
        query = rain.freezing_rain_alerts(*sources, table, checkpoint, lateness="2 days")
        query.awaitTermination()
        kept = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        alerts = spark.read.parquet(table).select("station", "rain_time", "rain_mm", "min_temp").collect() if os.path.exists(table) else []
        return sorted(map(tuple, alerts)), kept

    day = dt.datetime(2001, 1, 10)
    hour = dt.timedelta(hours=1)
    rained = day + 10.5 * hour
    assert run([("a", day, 5.0)], [("a", rained, 1.0), ("b", rained, 2.0)])[0] == []
    # A day later the temperatures of the hour before the rain arrive, with a rain reading of the next midnight.
    late = [("a", day + 10 * hour, -1.0), ("a", day + 9.5 * hour, -4.0), ("a", day + 34 * hour, -2.0), ("a", rained, -0.5)]
    found, kept = run(late, [("a", day + 34 * hour, 0.5)])
    assert found == [("a", rained, 1.0, -1.0), ("a", day + 34 * hour, 0.5, -2.0)] and kept > 4
    run([("c", day + 700 * hour, -1.0)], [("c", day + 700 * hour, 3.0)])
    found, kept = run([("b", day + 10 * hour, -1.0), ("c", day + 701 * hour, -1.0)], [("c", day + 701 * hour, 3.0)])
    assert [r[0] for r in found] == ["a", "a", "c", "c"] and kept <= 8


def test_alerts_without_lateness_keep_no_readings_in_memory(spark, tmp_path):
    cold, wet, table, checkpoint = (str(tmp_path / name) for name in ("cold", "wet", "table", "checkpoint"))
    midnight, hour = dt.datetime(2001, 1, 10), dt.timedelta(hours=1)

    def run(temps, precip):
        deliver(spark, cold, temps)
        deliver(spark, wet, precip)
        sources = parquet_stream(spark, cold, READINGS), parquet_stream(spark, wet, READINGS)
        query = rain.freezing_rain_alerts(*sources, table, checkpoint)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
        found = spark.read.parquet(table).select("station", "rain_time", "rain_mm", "min_temp").collect() if os.path.exists(table) else []
        return sorted(map(tuple, found))

    assert run([("a", midnight - 0.5 * hour, -1.0)], [("b", midnight, 2.0)]) == []
    # Years later, rain for the first temperature and a temperature for the first rain.
    run([("c", midnight + 90_000 * hour, -1.0)], [("c", midnight + 90_000 * hour, 1.0)])
    found = run([("b", midnight, -3.0), ("b", midnight - hour, -4.0)], [("a", midnight, 0.5)])
    assert found == [("a", midnight, 0.5, -1.0), ("b", midnight, 2.0, -3.0), ("c", midnight + 90_000 * hour, 1.0, -1.0)]
    # A repeated batch changes nothing.
    for name in ("2", ".2.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run([("b", midnight, 3.0)], [("b", midnight, 1.0)]) == found
