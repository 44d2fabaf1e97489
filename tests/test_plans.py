"""Physical plans: pushdown, broadcasts, single scans, no Python evaluation, and equivalences."""

import datetime as dt
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fjallstat.functions.geo import distance_matrix_km
from fjallstat.jobs import climate as climate_jobs
from fjallstat.jobs import company as company_jobs
from fjallstat.jobs import forecast as forecast_jobs
from fjallstat.operators.positions import pairs_within, positioned_stations
from fjallstat.plans import climate, company, quality
from fjallstat.plans import forecast as fc
from fjallstat.sources.tables import Tables


def plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf01):
    return Tables(spark, sf01)


def test_year_range_reaches_the_scan(t):
    text = climate.annual_extremes(t.temperature)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,1950-01-01)" in text and "LessThan(date,2015-01-01)" in text


@pytest.mark.parametrize(
    "build",
    [
        lambda t: climate.annual_extremes(t.temperature),
        lambda t: climate.annual_extreme_stations(t.temperature, "max"),
        lambda t: climate.monthly_mean_temperature(t.temperature),
        lambda t: fc.forecasts_from_sums(fc.time_of_day_sums(t.temperature, t.stations)),
    ],
)
def test_one_scan_of_the_readings(t, build):
    df = build(t)
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*temperature_readings\.parquet\]", text)
    assert len(scans) == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda t: climate.regional_monthly_precipitation(t.precipitation, t.region_stations),
        lambda t: fc.time_of_day_sums(t.temperature, t.stations),
    ],
)
def test_small_sides_are_broadcast(t, build):
    assert "BroadcastHashJoin" in plan(build(t))


@pytest.mark.parametrize(
    "name",
    ["monthly_station_mean_temperature", "compare_kernel_forecasts", "ingest_temperature_lines", "delivered_weight_by_state"],
)
def test_no_python_evaluation(spark, sf01, name):
    import fjallstat.jobs as jobs

    for module in ("climate", "forecast", "ingest", "company"):
        mod = __import__(f"fjallstat.jobs.{module}", fromlist=[name])
        if hasattr(mod, name):
            text = plan(getattr(mod, name)(spark, sf01))
            assert "EvalPython" not in text and "PythonUDF" not in text
            return
    pytest.fail(f"no job {name} in {jobs.__name__}")


def test_lookup_forms_agree_on_unique_names(spark, sf01, t):
    by_sub = sorted((tuple(r) for r in company_jobs.supplier_items_by_name(spark, sf01).collect()), key=repr)
    by_join = sorted((tuple(r) for r in company_jobs.supplier_items_join(spark, sf01).collect()), key=repr)
    assert by_sub == by_join
    heavier = sorted((tuple(r) for r in company.heavier_parts(t.parts, "card reader").collect()), key=repr)
    pairs = sorted((tuple(r) for r in company.heavier_parts_pairs(t.parts, "card reader").collect()), key=repr)
    assert heavier == pairs


def test_extremes_agree_and_station_counts_bounded(spark, t):
    ext = {(r.year, r.max_temp) for r in climate.annual_extremes(t.temperature).collect()}
    tops = {(r.year, r.value) for r in climate.annual_extreme_stations(t.temperature, "max").collect()}
    assert ext == tops
    lows = {(r.year, r.min_temp) for r in climate.annual_extremes(t.temperature).collect()}
    mins = {(r.year, r.value) for r in climate.annual_extreme_stations(t.temperature, "min").collect()}
    assert lows == mins
    readings = {(r.year, r.month): r.n_readings for r in climate.monthly_exceedances(t.temperature).collect()}
    stations = climate.monthly_exceeding_stations(t.temperature).collect()
    assert all(r.n_stations <= readings[(r.year, r.month)] for r in stations)
    inclusive = {(r.year, r.month): r.n_readings for r in climate.monthly_exceedances(t.temperature, inclusive=True).collect()}
    assert all(inclusive[k] >= v for k, v in readings.items())
    assert set(climate_jobs.screen_stations_heat_and_rain_open(spark, t.data_dir).select("station").collect()) <= set(
        climate.screen_stations(t.temperature, t.precipitation).select("station").collect()
    )


def test_from_1950_means_equal_from_1960_means_after_1960(t):
    a = {(r.year, r.month, r.station): r.avg_temp for r in climate.monthly_mean_temperature(t.temperature, 1950).collect()}
    b = {(r.year, r.month, r.station): r.avg_temp for r in climate.monthly_mean_temperature(t.temperature, 1960).collect()}
    assert {k: v for k, v in a.items() if k[0] >= 1960} == b


@pytest.mark.parametrize("job", ["forecast_bandwidth_selection", "forecast_backtest_over_dates"])
def test_backtests_make_no_row_for_a_pair_of_stations(spark, sf01, job):
    text = plan(getattr(forecast_jobs, job)(spark, sf01))
    assert "FlatMapCoGroupsInPandas" in text and "neighbor#" not in text


def test_readings_are_added_up_before_they_meet_a_large_register(spark, t):
    ahead = spark.createDataFrame([], "date date, ahead array<struct<no: int, td: date>>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # no register is small enough to send to every task
    try:
        sums = fc._station_time_sums(t.temperature, positioned_stations(t.stations), F.broadcast(ahead), dt.date(2014, 11, 4), (6.0,))
        text = plan(sums)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.index("LeftSemi") < text.index("partial_sum")


def test_old_readings_are_added_up_without_matching_dates(spark, t):
    ahead = spark.createDataFrame([(dt.date(2014, 11, 3), [(1, dt.date(2014, 11, 4))])], "date date, ahead array<struct<no: int, td: date>>")
    sums = fc._station_time_sums(t.temperature, positioned_stations(t.stations), F.broadcast(ahead), dt.date(2014, 11, 4), (6.0,))
    text = plan(sums)
    by_reading = text.split("partial_count")[1].split("Scan parquet")[0]
    assert "BroadcastHashJoin [date#" not in by_reading and "RLIKE" not in by_reading
    assert text.count("BroadcastHashJoin [date#") == 1


def test_dates_share_the_weights_between_targets_and_stations(monkeypatch):
    measured = []
    monkeypatch.setattr(fc, "distance_matrix_km", lambda *places: measured.append(1) or distance_matrix_km(*places))
    targets = pd.DataFrame([("a", 60.0, 15.0, no) for no in (1, 2, 3)], columns=["target_id", "latitude", "longitude", "no"])
    sums = pd.DataFrame([("s", 60.0, 15.0, no, [no * 1.0, no * 2.0]) for no in (1, 2, 3)], columns=["station", "latitude", "longitude", "no", "sums"])
    added = fc._block_adder([(12, 3.0)], (480.0,), ["Ys", "Ns"])(targets, sums)
    assert added[["no", "hour", "Ys", "Ns"]].to_numpy().tolist() == [[1, 12, 1, 2], [2, 12, 2, 4], [3, 12, 3, 6]]
    assert len(measured) == 1


def shuffle_keys(df) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan(df).split("== Initial Plan ==")[0])


def test_validation_shuffles_the_readings_once(t):
    by_day = [keys for keys in shuffle_keys(quality.validate_readings(t.temperature, t.stations)) if "date#" in keys]
    assert len(by_day) == 1


def test_conflicts_are_found_with_one_shuffle(t):
    assert len(shuffle_keys(quality.conflicting_readings(t.temperature))) == 1


def test_merge_shuffles_the_stored_readings_once_by_year(spark, t):
    feed = t.temperature.limit(100).withColumn("line_id", F.monotonically_increasing_id())
    merged = quality.merge_readings(t.temperature, feed)
    assert "Join" not in plan(merged)
    assert len([keys for keys in shuffle_keys(merged) if "year#" in keys]) == 1


def test_pairs_of_a_dense_register_come_from_many_tasks(spark):
    # Made-up register: 600 stations in one cell.
    rows = [(f"s{i}", 60 + i % 30 / 100, 15 + i // 30 / 100) for i in range(600)]
    points = spark.createDataFrame(rows, "station string, latitude double, longitude double")
    pairs = pairs_within(points, points, 13_000.0)
    shares = pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in shares) == 600 * 599
    assert len(shares) > 1 and max(r["count"] for r in shares) < 600 * 599 * 0.8


def test_regional_extremes_read_the_readings_once(spark, sf001):
    files = re.findall(r"Location: \S+ ?\S*?(\w+)\.parquet", plan(climate_jobs.regional_daily_extremes(spark, sf001)))
    assert files.count("temperature_readings") == 1
