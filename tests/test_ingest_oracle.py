"""Feed ingestion, merges and quality checks against DuckDB, plus rerun behaviour."""

from pathlib import Path

import pytest

from fjallstat.jobs import ingest
from fjallstat.plans import ingest as ing
from fjallstat.plans import quality as qc
from fjallstat.schemas import PARSED_READINGS, READINGS_BY_YEAR
from fjallstat.session import new_folder
from fjallstat.sources.feed import TEMPERATURE_FILE, lines_of, parse_reading_lines, valid_rows
from fjallstat.sources.tables import Tables
from tests.oracle import assert_rows_match

JOBS = [
    "ingest_temperature_lines",
    "ingest_precipitation_lines",
    "ingest_station_lines",
    "merge_temperature_feed",
    "upsert_station_positions",
    "dedupe_temperature_readings",
    "conflicting_temperature_readings",
    "validate_temperature_readings",
]


def test_every_feed_line_is_loaded_or_quarantined_once(spark, sf01):
    raw = Tables(spark, sf01).raw_lines
    base = new_folder(spark, "test_ingest")
    first = ing.ingest_reading_lines(spark, raw, TEMPERATURE_FILE, f"{base}/t", f"{base}/q")
    again = ing.ingest_reading_lines(spark, raw, TEMPERATURE_FILE, f"{base}/t", f"{base}/q")
    n_lines = lines_of(raw, TEMPERATURE_FILE).count()
    assert first.loaded + first.quarantined == n_lines
    assert again.loaded == 0 and again.quarantined == 0
    assert spark.read.parquet(f"{base}/t").count() == first.loaded
    assert spark.read.parquet(f"{base}/q").count() == first.quarantined


def test_merge_twice_changes_nothing(spark, sf01):
    t = Tables(spark, sf01)
    feed = valid_rows(parse_reading_lines(lines_of(t.raw_lines, TEMPERATURE_FILE)), PARSED_READINGS.fieldNames())
    once = qc.merge_readings(t.temperature, feed)
    twice = qc.merge_readings(once, feed)
    assert_rows_match([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])


def test_merge_rewrites_only_years_that_change(spark, sf01):
    def files() -> dict[str, float]:
        return {str(f): f.stat().st_mtime_ns for f in Path(table).glob("year=*/*.parquet")}

    table = new_folder(spark, "stored_readings").removeprefix("file:")
    t = Tables(spark, sf01)
    qc.write_by_year(t.temperature, table)
    untouched = files()
    feed = valid_rows(parse_reading_lines(lines_of(t.raw_lines, TEMPERATURE_FILE), True), PARSED_READINGS.fieldNames())
    feed = feed.where("year(date) IN (2013, 2014)")
    expected = [tuple(r) for r in qc.merge_readings(t.temperature, feed).collect()]

    assert qc.merge_into_table(feed, table) == [2013, 2014]
    merged = files()
    assert {f for f in untouched if f not in merged} == {f for f in untouched if "year=2013" in f or "year=2014" in f}
    assert qc.merge_into_table(feed, table) == []
    assert files() == merged
    stored = spark.read.schema(READINGS_BY_YEAR).parquet(table).drop("year")
    # Years without a changed slot keep their times as they were written.
    stored = qc.merge_readings(stored, feed)
    assert_rows_match([tuple(r) for r in stored.collect()], expected)


def test_merge_job_updates_the_table_it_made(spark, sf01):
    table = new_folder(spark, "kept_readings")
    first = [tuple(r) for r in ingest.merge_temperature_feed(spark, sf01, table=table).collect()]
    before = sorted(spark.read.parquet(table).inputFiles())
    again = ingest.merge_temperature_feed(spark, sf01, table=table)
    assert sorted(again.inputFiles()) == before
    assert_rows_match([tuple(r) for r in again.collect()], first)
