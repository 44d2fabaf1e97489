"""Register periods, missing days, step changes, return levels and teams on small tables made up for the tests."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fjallstat.operators.daily import exact_mean, exact_sum
from fjallstat.plans import neighbours
from fjallstat.plans.dropout import dropout_cover
from fjallstat.plans.register import readings_by_period, register_periods
from fjallstat.plans.return_levels import precipitation_return_levels
from fjallstat.plans.station_sketches import MonthlyStationCounts
from fjallstat.plans.teams import team_payroll
from fjallstat.plans.trends import robust_trend
from fjallstat.schemas import EMPLOYEES, READINGS, STATIONS, SUPPLY
from fjallstat.session import new_folder


def day(text):
    return dt.date.fromisoformat(text) if text else None


def register(spark, rows):
    """(station, latitude, longitude, active_from, active_to) as register rows."""
    return spark.createDataFrame([(s, None, None, lat, lon, day(a), day(b), None) for s, lat, lon, a, b in rows], STATIONS)


def readings(spark, rows):
    return spark.createDataFrame([(s, day(d) if isinstance(d, str) else d, "12:00:00", v, "G") for s, d, v in rows], READINGS)


def test_an_open_period_comes_back_when_a_later_one_ends(spark):
    stations = register(spark, [
        ("1", 60.0, 15.0, "2000-01-01", None),
        ("1", 61.0, 15.0, "2005-01-01", "2006-12-31"),
        ("1", 61.0, 15.0, "2005-01-01", "2005-06-30"),
        ("1", 62.0, 15.0, None, None),
        ("2", None, 15.0, "2001-01-01", "2001-01-01"),
        ("3", 60.0, 15.0, "2001-01-02", "2001-01-01"),
    ])
    found = register_periods(stations).orderBy("station", "first_day").collect()
    assert [(r["station"], str(r["first_day"]), str(r["last_day"]), r["latitude"]) for r in found] == [
        ("1", "2000-01-01", "2004-12-31", 60.0),
        ("1", "2005-01-01", "2006-12-31", 61.0),
        ("1", "2007-01-01", "9999-12-31", 60.0),
        ("2", "2001-01-01", "2001-01-01", None),
    ]
    temps = readings(spark, [
        ("1", "2004-12-31", 1.0), ("1", "2005-01-01", 5.0), ("1", "2010-01-01", 4.0), ("1", "2010-01-01", None), ("1", "1999-12-31", None),
        ("2", "2001-01-01", 2.0), ("9", "2001-01-01", 3.0), ("9", "2001-01-01", 3.0),
    ])
    found = readings_by_period(temps, stations).orderBy("station", "active_from").select("station", "active_from", "n_rows", "mean_temp")
    assert [tuple(r) for r in found.collect()] == [
        ("1", None, 1, None),
        ("1", day("2000-01-01"), 3, 2.5),
        ("1", day("2005-01-01"), 1, 5.0),
        ("2", day("2001-01-01"), 1, 2.0),
        ("9", None, 2, 3.0),
    ]


def test_missing_day_takes_the_neighbours_departure(spark):
    stations = register(spark, [("a", 60.0, 15.0, "2000-01-01", None), ("b", 60.1, 15.0, "2000-01-01", None), ("c", None, 15.0, "2000-01-01", None)])
    temps = [("a", "2001-03-01", 10.0), ("a", "2001-03-01", 10.0), ("a", "2001-03-04", 14.0), ("b", "2001-03-01", 0.0), ("b", "2001-03-02", 6.0)]
    temps += [("c", "2001-03-01", 1.0), ("c", "2001-03-09", 1.0), ("b", "2001-03-03", None)]
    found = neighbours.estimate_missing_days(readings(spark, temps), stations).collect()
    # a's normal for March is 12; b's is 3, so b is 3 above its normal on the second.
    assert [tuple(r) for r in found] == [("a", day("2001-03-02"), 1, 15.0)]


def test_a_step_at_one_station_stands_out(spark):
    stations = [(str(i), 60 + i / 10, 15.0, "1990-01-01", None) for i in range(4)]
    stations[0] = ("0", 60.0, 15.0, "1990-01-01", "2001-12-31")
    stations.append(("0", 60.01, 15.0, "2002-01-01", None))
    temps = [
        (str(i), dt.date(year, month, 1), month + year % 3 * 2.0 + (1.5 if i == 0 and year >= 2002 else 0.0))
        for i in range(4) for year in range(2000, 2005) for month in range(1, 13) if (i, year, month) != (3, 2002, 7)
    ]
    found = neighbours.step_changes(readings(spark, temps), register(spark, stations)).collect()
    assert [(r["station"], r["year"], round(r["step"], 9), r["n_neighbors"], r["relocated"]) for r in found] == [("0", 2002, 1.5, 2, True)]


def test_return_levels_of_equal_maxima_and_of_few_years(spark):
    rows = [("same", dt.date(2000 + i, 5, 1), 0.1) for i in range(10)] + [("few", dt.date(2000 + i, 5, 1), 9.0) for i in range(9)]
    rows += [("grows", dt.date(2000 + i, 5, 1), float(i)) for i in range(12)] + [("grows", dt.date(2000, 6, 1), None)]
    found = {r["station"]: r for r in precipitation_return_levels(readings(spark, rows)).collect()}
    assert set(found) == {"same", "grows"}
    assert tuple(found["same"])[1:] == (10, 0.1, 0.1, 0.1, 0.1)
    grows, beta = found["grows"], statistics.stdev(range(12)) * 6**0.5 / 3.141592653589793
    assert grows["level_10"] == pytest.approx(5.5 + beta * (2.2503673273 - 0.5772156649))
    assert grows["level_10"] < grows["level_50"] < grows["level_100"]


def plain_teams(rows):
    managers, salaries = {}, {}
    for number, salary, manager in rows:
        if number is not None:
            managers.setdefault(number, set()).add(manager)
            salaries.setdefault(number, []).append(salary)
    manager = {i: m.pop() if len(m) == 1 else None for i, m in managers.items()}
    teams = {}
    for start in manager:
        seen, at = {start}, manager[start]
        while at in manager and at not in seen:
            seen.add(at)
            teams.setdefault(at, []).append(start)
            at = manager[at]
    pay = {i: max((s for s in own if s is not None), default=None) for i, own in salaries.items()}
    return sorted(
        (m, sum(manager[i] == m for i in team), len(team), sum(known) if (known := [pay[i] for i in team if pay[i] is not None]) else None)
        for m, team in teams.items()
    )


@pytest.mark.parametrize("seed", range(4))
def test_teams_with_circles_equal_a_plain_walk(spark, seed):
    pick = random.Random(seed)
    rows = [(i, pick.choice([None, 100, 250 + i]), pick.choice([None, i, i // 2, pick.randrange(60)] if i % 3 else [i - 1])) for i in range(1, 50)]
    rows += [(100 + i, 10, 100 + (i + 1) % 7) for i in range(7)] + [(200 + i, 10, 199 + i) for i in range(30)] + [(None, 5, 1), (3, 999, None), (5, 1, 5)]
    table = [(i, None, salary, manager, None, None) for i, salary, manager in rows]
    found = team_payroll(spark.createDataFrame(table, EMPLOYEES))
    assert sorted(map(tuple, found.collect())) == plain_teams(rows)
    assert team_payroll(spark.createDataFrame([], EMPLOYEES)).count() == 0


def test_exact_sums_take_every_value(spark):
    def both(values):
        table = spark.createDataFrame([(v,) for v in values], "value double")
        return tuple(table.agg(exact_sum("value"), exact_mean("value")).first())

    nan = both([1.5, float("nan")])
    assert all(x != x for x in nan)
    assert both([2e9, 1.0, None]) == (2000000001.0, 1000000000.5)
    assert both([1e25, 1e25]) == (2e25, 1e25) and both([None]) == (None, None)
    assert both([0.1, 0.2]) == (0.3, 0.15) and both([0.1] * 3)[1] == both([0.1] * 7)[1] == 0.1
    assert both([float("inf"), 1.0])[0] == float("inf")


def test_days_with_nan_stay_out_of_no_sum(spark):
    days = readings(spark, [("1", "2001-01-01", 1.5), ("1", "2001-01-01", float("nan")), ("1", "2001-01-02", 1e10)])
    totals = dict(days.groupBy("date").agg(exact_sum(F.col("value")).alias("total")).collect())
    assert totals[day("2001-01-02")] == 1e10 and totals[day("2001-01-01")] != totals[day("2001-01-01")]


def test_one_wild_year_hardly_moves_the_robust_trend(spark):
    def trend(values):
        rows = [("1", dt.date(1990 + i, 1, 1), v) for i, v in enumerate(values)]
        return robust_trend(readings(spark, rows)).first()

    steady = [0.1 * i for i in range(20)]
    wild = [*steady[:10], 60.0, *steady[11:]]
    assert trend(steady)["slope"] == pytest.approx(0.1) and trend(wild)["slope"] == pytest.approx(0.1, abs=0.01)
    assert trend(steady)["significant"] and trend(wild)["significant"]
    # 20 rising years: S is 190 and its variance 950.
    assert trend(steady)["z"] == pytest.approx(189 / 950**0.5)
    level = trend([3.0] * 12)
    assert (level["slope"], level["z"], level["significant"]) == (0.0, 0.0, False)
    assert trend([1.0] * 9) is None


@pytest.mark.parametrize("large", [0, 1, 3])
def test_substitutes_equal_a_plain_comparison(spark, large):
    pick = random.Random(large)
    parts = {s: {int(pick.paretovariate(0.7)) % 60 for _ in range(pick.randrange(1, 30))} for s in range(25)} | {90: {1000}, 91: {1001, 1002}}
    rows = [(s, p, None, None) for s, own in parts.items() for p in own for _ in range(pick.randrange(1, 3))] + [(92, None, None, 1), (None, 5, None, 1)]
    found = {r["supplier"]: tuple(r)[1:] for r in dropout_cover(spark.createDataFrame(rows, SUPPLY), large).collect()}
    expected = {92: (0, 0, None, 0)}
    for s, own in parts.items():
        shared = max((len(own & theirs), -o) for o, theirs in parts.items() if o != s)
        sole = sum(all(p not in theirs for o, theirs in parts.items() if o != s) for p in own)
        expected[s] = (len(own), sole, -shared[1] if shared[0] else None, shared[0])
    assert found == expected


def test_sketches_of_batches_merge(spark):
    def batch(first, last, value=12.0):
        return spark.range(first, last).selectExpr("cast(id AS string) AS station", "date'2001-07-01' AS date", f"{value} AS value")

    once, twice = (MonthlyStationCounts(spark, new_folder(spark, "counts")) for _ in range(2))
    assert once.apply(batch(0, 20_000), "all")
    assert twice.apply(batch(0, 12_000), "1") and twice.apply(batch(8_000, 20_000), "2") and not twice.apply(batch(0, 9), "2")
    assert twice.apply(batch(30_000, 40_000, 10.0), "cold")
    counts = twice.monthly().collect()
    assert counts == once.monthly().collect() and [tuple(r)[:2] for r in counts] == [(2001, 7)]
    assert abs(counts[0]["n_stations"] - 20_000) <= 1_000
