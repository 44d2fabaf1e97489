"""Building blocks used by the jobs: readers, views, field splitting, audits, position joins."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fjallstat.jobs import company as company_jobs
from fjallstat.operators.audit import audit_constraints
from fjallstat.plans import forecast as fc
from fjallstat.schemas import READINGS, STATIONS
from fjallstat.sources.feed import split_fields
from fjallstat.sources.tables import Tables, register_tables, register_view
from fjallstat.sources.text import read_station_list_text, read_stations_text, read_temperature_text
from tests.oracle import assert_rows_match


def test_view_is_queryable_with_sql(spark, sf001):
    register_view(Tables(spark, sf001).temperature, "readings_view")
    n = spark.sql("SELECT count(*) AS n FROM readings_view WHERE value IS NOT NULL").first().n
    assert n == Tables(spark, sf001).temperature.where("value is not null").count()


def test_positional_text_readers(spark, tmp_path):
    # Made-up reading, register and region-list lines.
    (tmp_path / "t.csv").write_text("900;2014-07-01;12:00:00;25.0;G\n1000;2014-07-01;6:00:00;-3.5;\n")
    rows = read_temperature_text(spark, str(tmp_path / "t.csv")).collect()
    assert rows[1].station == "1000" and rows[1].value == -3.5 and rows[1].quality is None
    (tmp_path / "s.csv").write_text("900;A;0;58.4274;14.826;1950-01-01;;12\n1000;B;0;59.4274;14.826\n")
    st = {r.station: (r.latitude, r.longitude) for r in read_stations_text(spark, str(tmp_path / "s.csv")).collect()}
    assert st == {"900": (58.4274, 14.826), "1000": (59.4274, 14.826)}
    (tmp_path / "r.csv").write_text(" 900 ;x\n1000\n1000\n")
    ids = sorted(r.station for r in read_station_list_text(spark, str(tmp_path / "r.csv")).collect())
    assert ids == ["1000", "1000", "900"]


def test_split_fields_by_position(spark):
    # Made-up feed lines: one clean, one with blanks and a byte-order mark, one short.
    lines = spark.createDataFrame([("900;2014-07-01;12:00:00;25.0;G",), ("﻿ 1000 ; 2014-07-02 ;6:00:00; x ;Y\r",), ("5;1999",)], "line string")
    out = [tuple(r) for r in split_fields(lines, READINGS).collect()]
    assert out[0] == ("900", dt.date(2014, 7, 1), "12:00:00", 25.0, "G")
    assert out[1] == ("1000", dt.date(2014, 7, 2), "6:00:00", None, "Y")
    assert out[2] == ("5", None, None, None, None)


def test_generic_audit_matches_item_audit(spark, data_root):
    data_dir = f"{data_root}/odd"
    t = Tables(spark, data_dir)
    generic = audit_constraints(
        t.items,
        ["id", "name", "dept", "price", "qoh", "supplier"],
        primary_key="id",
        foreign_keys=[("dept", t.depts, "id"), ("supplier", t.suppliers, "id")],
        domains=[
            ("name_too_long", F.char_length("name") > 20),
            ("negative_price", F.col("price") < 0),
            ("negative_qoh", F.col("qoh") < 0),
        ],
    )
    specific = company_jobs.audit_item_constraints(spark, data_dir)
    assert_rows_match([tuple(r) for r in generic.collect()], [tuple(r) for r in specific.collect()])


def test_unknown_station_can_fail_the_forecast(spark):
    # Made-up readings from a registered and an unregistered station.
    temps = spark.createDataFrame(
        [("900", dt.date(2014, 11, 3), "12:00:00", 1.0, "G"), ("777", dt.date(2014, 11, 3), "12:00:00", 2.0, "G")], READINGS
    )
    stations = spark.createDataFrame([("900", "A", 0.0, 58.4, 14.8, dt.date(1900, 1, 1), None, 0.0)], STATIONS)
    assert fc.forecast_features(temps, stations).count() == 1
    with pytest.raises(Exception, match="no position for station 777"):
        fc.forecast_features(temps, stations, on_missing="raise").collect()


def test_tables_answer_sql(spark, sf001):
    register_tables(spark, sf001)
    sql = spark.sql("SELECT name FROM shop_parts WHERE qoh = 0").count()
    assert sql == Tables(spark, sf001).parts.where("qoh = 0").count()


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from fjallstat.__main__ import available_jobs, main

    jobs = available_jobs()
    assert "monthly_station_mean_temperature" in jobs and "kernel_forecast_sum" in jobs
    assert main(["annual_temperature_extremes", sf001, "--show", "2"]) == 0
    assert "max_temp" in capsys.readouterr().out


def test_command_line_forecasts_another_target_from_text(spark, tmp_path):
    from fjallstat.__main__ import main

    # Readings and positions made up for the test: both stations are equally far from the target.
    (tmp_path / "readings.csv").write_text("1;2012-05-01;12:00:00;10.0;G\n2;2012-05-01;12:00:00;20.0;G\n2;2012-05-03;12:00:00;90.0;G\n")
    (tmp_path / "stations.csv").write_text("1;West;2;60.0;14.0\n2;East;2;60.0;16.0\n")
    text = ["--text", f"temperature_readings={tmp_path}/readings.csv", "--text", f"stations={tmp_path}/stations.csv"]
    place = ["--set", "latitude=60", "--set", "longitude=15", "--set", "date=2012-05-02"]
    assert main(["kernel_forecast_product", *text, *place, "--out", f"{tmp_path}/forecast"]) == 0
    rows = spark.read.parquet(f"{tmp_path}/forecast").collect()
    assert len(rows) == 11 and all(r["prediction"] == pytest.approx(15.0) for r in rows)
    with pytest.raises(SystemExit):
        main(["kernel_forecast_product", *text, "--set", "planet=2"])


def test_command_line_sets_years_and_threshold(spark, sf001, tmp_path):
    from fjallstat.__main__ import main

    chosen = ["--set", "threshold=20", "--set", "first_year=2000", "--set", "last_year=2001"]
    assert main(["monthly_warm_reading_counts", sf001, *chosen, "--out", f"{tmp_path}/counts"]) == 0
    found = spark.read.parquet(f"{tmp_path}/counts").groupBy().sum("n_readings").first()[0]
    assert found == Tables(spark, sf001).temperature.where("value > 20 AND year(date) IN (2000, 2001)").count() > 0


def test_readings_without_a_position_are_counted_in_the_same_pass(spark, sf001):
    from fjallstat.jobs import forecast

    plan = forecast.forecast_features(spark, sf001)
    t = Tables(spark, sf001)
    assert plan.count() == fc.forecast_features(t.temperature, t.stations).count() > 0
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("CollectMetrics") == 1


def test_text_export_round_trips_dates_and_nulls(spark, data_root):
    from fjallstat.plans import climate
    from fjallstat.session import new_folder
    from fjallstat.sources.sinks import read_text_result, write_text

    df = climate.frost_free_season(Tables(spark, f"{data_root}/odd").temperature).orderBy("station", "year")
    path = new_folder(spark, "test_round_trip")
    write_text(df, path)
    back = read_text_result(spark, path, df.schema).orderBy("station", "year")
    rows = [tuple(r) for r in df.collect()]
    assert rows and any(None in r for r in rows)
    assert [tuple(r) for r in back.collect()] == rows
