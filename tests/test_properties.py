"""Properties of queries whose output is not fixed exactly, and failure behaviour."""

from collections import Counter
import math
import random

import pytest
from pyspark.sql import functions as F

from fjallstat.jobs import climate as climate_jobs
from fjallstat.jobs import company as company_jobs
from fjallstat.jobs import forecast as forecast_jobs
from fjallstat.functions.geo import haversine_km
from fjallstat.operators.positions import nearest_neighbors
from fjallstat.operators.sampling import sample_by_key
from fjallstat.plans import climate
from fjallstat.plans import company
from fjallstat.plans import forecast as fc
from fjallstat.schemas import EMPLOYEES, PARTS, SUPPLIERS
from fjallstat.session import new_folder
from fjallstat.sources.sinks import read_text_result, write_text
from fjallstat.sources.tables import Tables
from fjallstat.sources.text import read_readings_text
from tests.oracle import assert_rows_match


def test_dominant_stations_within_bounds(spark, sf01):
    temps = Tables(spark, sf01).temperature
    got = {r.station: r.n_rows for r in climate_jobs.approx_dominant_stations(spark, sf01).collect()}
    exact = {r.station: r["count"] for r in temps.groupBy("station").count().collect()}
    n = sum(exact.values())
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * n


def test_approx_station_counts_within_five_percent(spark, sf01):
    approx = {(r.year, r.month): r.n_stations for r in climate_jobs.approx_monthly_station_counts(spark, sf01).collect()}
    exact = {(r.year, r.month): r.n_stations for r in climate_jobs.monthly_warm_station_counts(spark, sf01).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        assert abs(approx[k] - e) <= math.ceil(0.05 * e)


def test_approx_quantiles_are_values_near_target_rank(spark, sf01):
    got = climate_jobs.approx_monthly_temperature_quantiles(spark, sf01).toPandas()
    temps = Tables(spark, sf01).temperature.where("value is not null and date >= '1950-01-01' and date < '2015-01-01'")
    pdf = temps.select(F.year("date").alias("year"), F.month("date").alias("month"), "value").toPandas()
    for (y, m), grp in pdf.groupby(["year", "month"]):
        vals = sorted(grp["value"])
        n = len(vals)
        row = got[(got.year == y) & (got.month == m)].iloc[0]
        assert row.n_values == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} {v} is not a value of {y}-{m}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_sample_is_repeatable_whole_slots_and_sized(spark, sf01):
    temps = Tables(spark, sf01).temperature
    keys = ["station", "date", "time"]
    a = sample_by_key(temps.repartition(7), keys, 0.1, 0)
    b = sample_by_key(temps.repartition(3, "station"), keys, 0.1, 0)
    ra = sorted(tuple(map(str, r)) for r in a.collect())
    rb = sorted(tuple(map(str, r)) for r in b.collect())
    assert ra == rb
    kept = a.select(*keys).distinct()
    n_slots = temps.select(*keys).distinct().count()
    k = kept.count()
    assert abs(k - 0.1 * n_slots) <= 4 * math.sqrt(n_slots * 0.1 * 0.9)
    whole = temps.join(kept, [temps[c].eqNullSafe(kept[c]) for c in keys], "left_semi").count()
    assert whole == a.count()
    other = sample_by_key(temps, keys, 0.1, 1).select(*keys).distinct()
    overlap = other.join(kept, [other[c].eqNullSafe(kept[c]) for c in keys], "left_semi").count()
    assert overlap < 0.3 * k


def test_results_do_not_depend_on_partitioning(spark, sf01):
    temps = Tables(spark, sf01).temperature
    a = [tuple(r) for r in climate.monthly_exceedances(temps).collect()]
    b = [tuple(r) for r in climate.monthly_exceedances(temps.repartition(13)).collect()]
    assert a == b
    c = [tuple(r) for r in climate.monthly_mean_temperature(temps).collect()]
    d = [tuple(r) for r in climate.monthly_mean_temperature(temps.repartition(5, "date")).collect()]
    assert c == d


def test_bandwidth_grid_scores_the_backtest(spark, sf01):
    grid = forecast_jobs.forecast_bandwidth_selection(spark, sf01).cache()
    assert grid.count() == 54
    bt = forecast_jobs.forecast_backtest(spark, sf01).toPandas()
    row = grid.where("kernel = 'sum' and width_km = 480 and width_days = 6 and width_hours = 3").first()
    errs = bt["abs_error_sum"].dropna()
    assert row.n_pairs == len(errs) > 0
    assert row.mae == pytest.approx(errs.mean(), rel=1e-9)
    for kernel in ("sum", "product"):
        rows = grid.where(F.col("kernel") == kernel).toPandas()
        assert rows["best"].any() and set(rows[rows.best].index) == set(rows[rows.mae == rows["mae"].min()].index)


def test_forecast_lines_round_trip(spark, sf001):
    lines = forecast_jobs.write_forecast_lines(spark, sf001).toPandas()
    both = {r.hour: r for r in forecast_jobs.compare_kernel_forecasts(spark, sf001).collect()}
    for kernel, col in (("sum", "sum_prediction"), ("product", "product_prediction")):
        mine = lines[lines.kernel == kernel]
        assert len(mine) == len(fc.DEFAULT_HOURS)
        for line in mine.line:
            t, p = line.split("\t")
            assert float(p) == getattr(both[int(t[:2])], col)


def test_sampled_forecast_uses_the_sample(spark, sf001):
    t = Tables(spark, sf001)
    sampled = sample_by_key(t.temperature, ["station", "date", "time"], 0.1, 0)
    want = {r.hour: r for r in fc.kernel_forecasts(fc.forecast_features(sampled, t.stations)).collect()}
    got = {r.hour: r for r in forecast_jobs.sampled_kernel_forecast(spark, sf001).collect()}
    for h in fc.DEFAULT_HOURS:
        assert got[h].sum_prediction == pytest.approx(want[h].sum_prediction, rel=1e-12, abs=1e-12)


def test_text_export_keeps_order(spark, sf01):
    temps = Tables(spark, sf01).temperature
    df = climate.monthly_mean_temperature(temps)
    path = new_folder(spark, "test_export")
    write_text(df, path)
    import glob

    lines = []
    for part in sorted(glob.glob(path.replace("file:", "") + "/part-*")):
        with open(part) as fh:
            lines += [ln.rstrip("\n") for ln in fh]
    want = [f"{r.year};{r.month};{r.station};{r.avg_temp!r}" for r in df.collect()]
    assert lines == want
    with pytest.raises(Exception):
        write_text(df, path)


def test_malformed_reading_text_fails_fast(spark, tmp_path):
    # Made-up reading lines; the second has a comma decimal on purpose.
    good = tmp_path / "good.csv"
    good.write_text("900;2014-07-01;12:00:00;25.0;G\n")
    assert read_readings_text(spark, str(good)).count() == 1
    bad = tmp_path / "bad.csv"
    bad.write_text("900;2014-07-01;12:00:00;25,0;G\n")
    with pytest.raises(Exception):
        read_readings_text(spark, str(bad)).collect()


def test_name_lookups_fail_on_ambiguous_names(spark):
    # Made-up suppliers, items and parts whose names match twice ignoring case.
    suppliers = spark.createDataFrame([(1, "Acme", 1), (2, "ACME", 2)], SUPPLIERS)
    items = spark.createDataFrame([(10, "x", 1, 5, 1, 1)], "id bigint, name string, dept bigint, price bigint, qoh bigint, supplier bigint")
    with pytest.raises(Exception, match="(?i)scalar|more than one row"):
        company.supplier_items_by_name(items, suppliers, "acme").collect()
    assert company.supplier_items_join(items, suppliers, "acme").count() == 1
    parts = spark.createDataFrame([(1, "Card Reader", "red", 5, 1), (2, "card reader", "blue", 7, 0), (3, "big", "black", 9, 0)], PARTS)
    with pytest.raises(Exception, match="(?i)scalar|more than one row"):
        company.heavier_parts(parts, "card reader").collect()
    assert sorted(tuple(r) for r in company.heavier_parts_pairs(parts, "card reader").collect()) == [
        ("big", "black"),
        ("big", "black"),
        ("card reader", "blue"),
    ]


def _brute_depth(rows):
    managers = {}
    bad = set()
    for i, _, _, m, _, _ in rows:
        if i in managers and managers[i] != m:
            bad.add(i)
        managers[i] = m
    out = {}
    for i in managers:
        seen, cur, steps = set(), i, 0
        while True:
            if cur in bad or cur not in managers or cur in seen:
                out[i] = (None, None)
                break
            seen.add(cur)
            if managers[cur] is None:
                out[i] = (cur, steps)
                break
            cur, steps = managers[cur], steps + 1
    return out


def test_reporting_depth_matches_walk(spark):
    # Made-up hierarchy: a chain of 40, a cycle, an unknown manager and an id whose rows disagree.
    rows = [(1, "Top, A", 1, None, 1950, 1980)]
    rows += [(i, f"E{i}, X", 1, i - 1, 1950, 1980) for i in range(2, 41)]
    rows += [(100, "C, A", 1, 101, 1950, 1980), (101, "C, B", 1, 102, 1950, 1980), (102, "C, C", 1, 100, 1950, 1980)]
    rows += [(103, "C, D", 1, 100, 1950, 1980)]
    rows += [(200, "U, A", 1, 999, 1950, 1980), (201, "U, B", 1, 200, 1950, 1980)]
    rows += [(300, "I, A", 1, 1, 1950, 1980), (300, "I, A", 1, 2, 1950, 1980), (301, "I, B", 1, 300, 1950, 1980)]
    rows += [(5, "E5, X", 1, 4, 1950, 1980)]
    df = spark.createDataFrame(rows, EMPLOYEES)
    got = {r.id: (r.top_id, r.depth) for r in company.reporting_depth(df).collect()}
    assert got == _brute_depth(rows)


def test_nearest_neighbors_match_brute_force(spark):
    rnd = random.Random(7)
    pts = [(f"s{i:03d}", rnd.uniform(-89, 89), rnd.uniform(-180, 180)) for i in range(60)]
    pts += [("n1", 55.0, 13.0), ("n2", 55.0001, 13.0), ("n3", 55.0, 13.0001), ("p1", 89.9, 0.0), ("p2", 89.9, 180.0)]
    df = spark.createDataFrame(pts, "station string, latitude double, longitude double")
    got = {(r.station, r["rank"]): (r.neighbor, r.km) for r in nearest_neighbors(df, 3).collect()}
    pairs = df.alias("a").join(df.alias("b"), F.col("a.station") != F.col("b.station")).select(
        F.col("a.station").alias("s"),
        F.col("b.station").alias("n"),
        haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")).alias("km"),
    ).toPandas()
    for s, grp in pairs.groupby("s"):
        top = grp.sort_values(["km", "n"]).head(3)
        for rank, (_, r) in enumerate(top.iterrows(), start=1):
            assert got[(s, rank)][0] == r.n
            assert got[(s, rank)][1] == pytest.approx(r.km, rel=1e-12)


def test_batch_runners_cover_every_question(spark, sf001):
    answers = company_jobs.run_company_questions(spark, sf001).collect()
    assert len(answers) == 14
    for answer in answers:
        stored = spark.read.parquet(answer["folder"])
        expected = getattr(company_jobs, answer["name"])(spark, sf001)
        assert stored.count() == answer["n_rows"] and Counter(map(repr, stored.collect())) == Counter(map(repr, expected.collect()))
    climate_runs = climate_jobs.run_climate_questions(spark, sf001).collect()
    assert [r.question for r in climate_runs] == [1, 1, 1, 2, 2, 3, 4, 5]
    for run in climate_runs:
        expected = getattr(climate_jobs, run["name"])(spark, sf001)
        stored = read_text_result(spark, run["folder"], expected.schema)
        assert stored.count() == run["n_rows"]
        assert_rows_match([tuple(r) for r in stored.collect()], [tuple(r) for r in expected.collect()])


def test_forecast_features_ignore_later_readings(spark, sf001):
    t = Tables(spark, sf001)
    base = fc.kernel_forecasts(fc.forecast_features(t.temperature, t.stations)).collect()
    later = t.temperature.where(F.col("date") >= F.lit("2014-11-04").cast("date")).withColumn("value", F.lit(99.0))
    mixed = t.temperature.where(F.col("date") < F.lit("2014-11-04").cast("date")).unionByName(later)
    again = fc.kernel_forecasts(fc.forecast_features(mixed, t.stations)).collect()
    assert [tuple(r) for r in base] == [tuple(r) for r in again]
    for r in base:
        if r.sum_prediction is not None:
            vals = fc.forecast_features(t.temperature, t.stations).agg(F.min("value"), F.max("value")).first()
            assert vals[0] <= r.sum_prediction <= vals[1]
            break


def test_week_width_grid_scores_its_backtest(spark, sf01):
    grid = forecast_jobs.forecast_bandwidth_selection_over_dates(spark, sf01)
    assert grid.count() == 54
    bt = forecast_jobs.forecast_backtest_over_dates(spark, sf01).toPandas()
    row = grid.where("kernel = 'product' and width_km = 480 and width_days = 6 and width_hours = 3").first()
    errs = bt["abs_error_product"].dropna()
    assert row.n_pairs == len(errs) > 0
    assert row.mae == pytest.approx(errs.mean(), rel=1e-9)


def test_nearest_neighbors_break_ties_by_station_text(spark):
    # Made-up register: twelve stations at one position, a ring around it and two far away.
    pts = [(f"c{i:02d}", 60.0, 15.0) for i in range(12)]
    pts += [(f"r{i}", 60.0 + 0.01 * (i % 3), 15.0 + 0.01 * (i // 3)) for i in range(9)]
    pts += [("far1", -40.0, 170.0), ("far2", 10.0, -60.0)]
    df = spark.createDataFrame(pts, "station string, latitude double, longitude double")
    got = {(r.station, r["rank"]): (r.neighbor, r.km) for r in nearest_neighbors(df, 3).collect()}
    pairs = df.alias("a").join(df.alias("b"), F.col("a.station") != F.col("b.station")).select(
        F.col("a.station").alias("s"),
        F.col("b.station").alias("n"),
        haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")).alias("km"),
    ).toPandas()
    assert len(got) == 3 * len(pts)
    for s, grp in pairs.groupby("s"):
        top = grp.sort_values(["km", "n"]).head(3)
        for rank, (_, r) in enumerate(top.iterrows(), start=1):
            assert got[(s, rank)][0] == r.n
