"""Boundary rules on a tiny hand-checkable dataset built here.

The rows are made up for the test: three stations (900, 1000, 1100) with
readings chosen so each rule (year range, strict or inclusive threshold,
midrange mean, text order, duplicate region entries, kernel widths) changes
a visible answer.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fjallstat.functions.geo import haversine_km
from fjallstat.plans import climate
from fjallstat.plans import forecast as fc
from fjallstat.schemas import READINGS, REGION_STATIONS, STATIONS

TEMPS = """900;1949-07-01;12:00:00;27.0;G
900;1955-07-01;12:00:00;12.0;G
900;2014-07-01;06:00:00;10.0;G
900;2014-07-01;12:00:00;25.0;G
900;2014-07-01;18:00:00;22.0;Y
900;2014-07-02;12:00:00;20.0;G
1000;2014-07-01;12:00:00;25.0;G
1100;2014-07-01;12:00:00;10.0;G
900;2014-11-03;06:00:00;-2.0;G
1000;2014-11-03;12:00:00;6.0;G
900;2014-11-04;06:00:00;3.0;G
1100;2015-07-01;12:00:00;31.0;G"""

PRECIP = """900;1992-07-01;06:00:00;5.0;G
900;2014-07-01;06:00:00;70.0;G
900;2014-07-01;07:00:00;50.0;G
900;2014-07-02;06:00:00;10.0;G
1000;2014-07-01;06:00:00;100.0;G
1100;2014-07-01;06:00:00;150.0;G
900;2016-07-01;06:00:00;0.0;G"""


def _readings(spark, text):
    rows = []
    for line in text.splitlines():
        s, d, t, v, q = line.split(";")
        rows.append((s, dt.date.fromisoformat(d), t, float(v), q))
    return spark.createDataFrame(rows, READINGS)


@pytest.fixture(scope="module")
def temps(spark):
    return _readings(spark, TEMPS)


@pytest.fixture(scope="module")
def precip(spark):
    return _readings(spark, PRECIP)


@pytest.fixture(scope="module")
def stations(spark):
    rows = [
        ("900", "A", 0.0, 58.4274, 14.826, dt.date(1900, 1, 1), None, 0.0),
        ("1000", "B", 0.0, 59.4274, 14.826, dt.date(1900, 1, 1), None, 0.0),
        ("1100", "C", 0.0, 65.0, 20.0, dt.date(1900, 1, 1), None, 0.0),
    ]
    return spark.createDataFrame(rows, STATIONS)


@pytest.fixture(scope="module")
def region(spark):
    return spark.createDataFrame([("R", "900"), ("R", "1000"), ("R", "1000")], REGION_STATIONS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_annual_extremes(temps):
    assert rows(climate.annual_extremes(temps)) == [(2014, -2.0, 25.0), (1955, 12.0, 12.0)]


def test_extreme_stations_keep_ties(temps):
    assert rows(climate.annual_extreme_stations(temps, "max")) == [(2014, "1000", 25.0), (2014, "900", 25.0), (1955, "900", 12.0)]
    assert rows(climate.annual_extreme_stations(temps, "min")) == [(1955, "900", 12.0), (2014, "900", -2.0)]


def test_threshold_strict_and_inclusive(temps):
    assert rows(climate.monthly_exceedances(temps)) == [(2014, 7, 4), (1955, 7, 1)]
    assert rows(climate.monthly_exceedances(temps, inclusive=True)) == [(2014, 7, 6), (1955, 7, 1)]
    assert rows(climate.monthly_exceeding_stations(temps)) == [(2014, 7, 2), (1955, 7, 1)]
    assert rows(climate.monthly_exceeding_stations(temps, inclusive=True)) == [(2014, 7, 3), (1955, 7, 1)]


def test_monthly_mean_is_mean_of_daily_midranges(temps):
    assert rows(climate.monthly_mean_temperature(temps)) == [
        (2014, 7, "1000", 25.0),
        (2014, 7, "900", 18.75),
        (2014, 7, "1100", 10.0),
        (2014, 11, "1000", 6.0),
        (2014, 11, "900", 0.5),
    ]


def test_screen_bands_and_text_order(temps, precip):
    assert rows(climate.screen_stations(temps, precip)) == [("900", 27.0, 120.0), ("1000", 25.0, 100.0)]
    assert rows(climate.screen_stations(temps, precip, inclusive=False)) == [("900", 27.0, 120.0)]


def test_region_repeat_counts_once(precip, region):
    assert rows(climate.regional_monthly_precipitation(precip, region, "R")) == [(2016, 7, 0.0), (2014, 7, 115.0)]


def test_distance_uses_radius_6367(spark, stations):
    km = {
        r.station: r.km
        for r in stations.select("station", haversine_km(F.col("latitude"), F.col("longitude"), F.lit(58.4274), F.lit(14.826)).alias("km")).collect()
    }
    assert km["900"] == pytest.approx(0.0, abs=1e-9)
    assert round(km["1000"], 6) == 111.125113


@pytest.mark.parametrize("same_day,sum_12,product_12", [(False, 15.224080, 5.848338), (True, 13.989609, 5.793880)])
def test_kernel_forecasts_at_noon(temps, stations, same_day, sum_12, product_12):
    feats = fc.forecast_features(temps, stations, include_target_day=same_day)
    out = {r.hour: r for r in fc.kernel_forecasts(feats, include_target_day=same_day).collect()}
    assert sorted(out) == list(fc.DEFAULT_HOURS)
    assert round(out[12].sum_prediction, 6) == sum_12
    assert round(out[12].product_prediction, 6) == product_12


def test_multi_target_engine_equals_single_target(spark, temps, stations):
    targets = spark.createDataFrame([("t", 58.4274, 14.826)], "target_id string, latitude double, longitude double")
    many = {r.hour: r for r in fc.multi_target_forecasts(temps, stations, targets, dt.date(2014, 11, 4)).collect()}
    one = {r.hour: r for r in fc.kernel_forecasts(fc.forecast_features(temps, stations)).collect()}
    for h in fc.DEFAULT_HOURS:
        assert many[h].sum_prediction == pytest.approx(one[h].sum_prediction, rel=1e-12)
        assert many[h].product_prediction == pytest.approx(one[h].product_prediction, rel=1e-12)


def test_targets_meet_stations_in_blocks(spark, temps, stations, monkeypatch):
    places = [("a", 58.4, 14.8), ("b", 61.0, 16.5), ("c", 59.9, 29.0), ("d", -40.0, 175.0), ("e", 90.0, 0.0)]
    targets = spark.createDataFrame(places, "target_id string, latitude double, longitude double")
    monkeypatch.setattr(fc, "TARGET_BLOCK", 2)
    monkeypatch.setattr(fc, "STATION_BLOCK", 1)
    many = fc.multi_target_forecasts(temps, stations, targets, dt.date(2014, 11, 4))
    found = {(r.target_id, r.hour): r for r in many.collect()}
    assert "FlatMapCoGroupsInPandas" in many._jdf.queryExecution().executedPlan().toString()
    assert len(found) == len(places) * len(fc.DEFAULT_HOURS)
    for name, latitude, longitude in places:
        for one in fc.kernel_forecasts(fc.forecast_features(temps, stations, latitude, longitude)).collect():
            row = found[name, one.hour]
            assert row.sum_prediction == pytest.approx(one.sum_prediction, rel=1e-12)
            product = one.product_prediction
            assert row.product_prediction == (pytest.approx(product, rel=1e-9) if product is not None else None)


def test_many_target_dates_equal_a_plain_sum(spark, stations):
    start, places = dt.date(2010, 1, 1), {r.station: (r.latitude, r.longitude) for r in stations.collect()}
    readings = [
        (station, start + dt.timedelta(days=17 * n % 1900), f"{n % 24:02d}:00:00", float(n % 31 - 10), "G")
        for n in range(400)
        for station in sorted(places)[: 1 + n % 2]
    ]
    temps = spark.createDataFrame(readings, "station string, date date, time string, value double, quality string")
    # A year of dates, and two that lie further apart than any day weight reaches.
    dates = [start + dt.timedelta(days=d) for d in (*range(300, 665), 1200, 1800)]
    targets = spark.createDataFrame(
        [("t", 58.4274, 14.826, d) for d in [*dates, None]], "target_id string, latitude double, longitude double, date date"
    )
    found = {(r.date, r.hour): r for r in fc.multi_target_forecasts(temps, stations, targets, hours=(12,)).collect()}
    assert len(found) == len(dates) + 1
    assert found[None, 12].sum_prediction is None and found[None, 12].product_prediction is None
    km = {r.station: r.km for r in fc.forecast_features(temps, stations, target_date="2030-01-01").collect()}
    for date in dates:
        sums = [0.0] * 4
        for station, day, time, value, _ in readings:
            if day < date and station in km:
                distances = km[station] / 480, (date - day).days / 6, abs(int(time[:2]) - 12) / 3
                weights = [math.exp(-(x * x)) for x in distances]
                total, product = math.fsum(weights), math.prod(weights)
                sums = [s + x for s, x in zip(sums, (total * value, total, product * value, product), strict=True)]
        assert found[date, 12].sum_prediction == pytest.approx(sums[0] / sums[1], rel=1e-9)
        if sums[3] > 1e-300:
            assert found[date, 12].product_prediction == pytest.approx(sums[2] / sums[3], rel=1e-9)


def test_forecast_without_history_is_null(spark, temps, stations):
    feats = fc.forecast_features(temps, stations, target_date="1900-01-01")
    out = rows(fc.kernel_forecasts(feats))
    assert len(out) == len(fc.DEFAULT_HOURS)
    assert all(s is None and p is None for _, s, p in out)
