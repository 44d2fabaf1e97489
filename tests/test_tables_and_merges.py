"""Table materialization and merges: all-or-nothing fills, quarantines and reruns."""

import datetime as dt

from pyspark.sql import functions as F

from fjallstat.jobs import company as company_jobs
from fjallstat.plans import quality as qc
from fjallstat.plans import tables as tb
from fjallstat.schemas import DEPTS, ITEMS, PARSED_STATIONS, STATIONS, SUPPLIERS
from fjallstat.session import new_folder
from fjallstat.sources.feed import STATIONS_FILE, lines_of, parse_station_lines, valid_rows
from fjallstat.sources.tables import Tables
from tests.oracle import assert_rows_match


def rows(df):
    return [tuple(r) for r in df.collect()]


def _shop(spark):
    depts = spark.createDataFrame([(1, "Toys", 1, 1, None), (2, "Books", 1, 2, None)], DEPTS)
    suppliers = spark.createDataFrame([(10, "Acme", None), (11, "Birch", None)], SUPPLIERS)
    return depts, suppliers


def test_cheap_items_fill_when_clean(spark):
    depts, suppliers = _shop(spark)
    items = spark.createDataFrame(
        [(1, "ball", 1, 100, 5, 10), (2, "book", 2, 900, 1, 11), (3, "kite", 1, 200, 0, None), (4, "lamp", None, 50, 2, 10)], ITEMS
    )
    out = tb.materialize_cheap_items(spark, items, depts, suppliers, "test_cheap", new_folder(spark, "t_cheap"))
    assert out.inserted
    assert sorted(rows(out.table)) == [(1, "ball", 1, 100, 5, 10), (3, "kite", 1, 200, 0, None), (4, "lamp", None, 50, 2, 10)]
    assert [f.dataType.simpleString() for f in spark.table("test_cheap").schema.fields][:2] == ["bigint", "string"]


def test_cheap_items_insert_nothing_on_violation(spark):
    depts, suppliers = _shop(spark)
    # Made-up rows: a repeated id, an unknown supplier and a 21-character name.
    items = spark.createDataFrame(
        [(1, "ball", 1, 100, 5, 10), (1, "ball", 1, 100, 5, 10), (2, "x" * 21, 1, 10, 1, 99), (3, "book", 2, 9000, 1, 11)], ITEMS
    )
    out = tb.materialize_cheap_items(spark, items, depts, suppliers, "test_cheap2", new_folder(spark, "t_cheap2"))
    assert not out.inserted
    assert out.table.count() == 0
    assert {r.rule for r in out.violations.collect()} == {"duplicate_id", "name_too_long", "unknown_supplier"}


def test_valid_cheap_items_may_have_negative_ids(spark):
    depts, suppliers = _shop(spark)
    items = spark.createDataFrame([(-1, "ball", 1, 100, 5, 10), (2, "book", 2, -5, 1, 11), (3, "kite", 1, 9000, 0, None)], ITEMS)
    folders = new_folder(spark, "t_valid"), new_folder(spark, "t_rejected")
    out = tb.materialize_valid_cheap_items(spark, items, depts, suppliers, "test_valid", folders[0], "test_rejected", folders[1])
    assert rows(out) == [(-1, "ball", 1, 100, 5, 10)]
    assert [r.reason for r in spark.table("test_rejected").collect()] == ["negative_price"]


def test_valid_cheap_items_rerun_gives_same_table(spark, data_root):
    data_dir = f"{data_root}/odd"
    first = rows(company_jobs.materialize_valid_cheap_items(spark, data_dir))
    second = rows(company_jobs.materialize_valid_cheap_items(spark, data_dir))
    assert_rows_match(first, second)
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids)) and None not in ids
    rejected = spark.table(company_jobs.REJECTED_ITEMS_TABLE)
    assert rejected.where(F.col("reason") == "").count() == 0
    cands = company_jobs.items_below_average_price(spark, data_dir).count()
    assert len(first) + rejected.count() == cands


def test_conflicts_in_repeated_and_odd_readings(spark):
    # Made-up readings, some deliberately invalid.
    day, nan = dt.date(2000, 1, 1), float("nan")
    readings = [
        *[("a", day, "6:00:00", 1.0), ("a", day, "06:00:00", 2.0), ("a", day, "06:00:00", 2.0), ("a", day, "06:00:00", None)],
        *[("b", day, "06:00:00", 1.0), ("b", day, "6:00:00", 1.0), ("b", day, "07:00:00", 2.0)],
        *[("c", day, "06:00:00", 0.0), ("c", day, "06:00:00", -0.0), ("c", day, "07:00:00", nan), ("c", day, "07:00:00", nan)],
        *[("d", day, "06:00:00", 3.0), ("d", day, "06:00:00", 1.0), ("d", day, "06:00:00", nan), ("d", day, "06:00:00", nan)],
        *[("e", day, "24:00:00", 1.0), ("e", day, "24:00:00", 2.0), ("e", day, None, 1.0), ("e", day, None, 2.0)],
        *[(None, None, "06:00:00", 1.0), (None, None, "06:00:00", 2.0)],
    ]
    table = spark.createDataFrame([(*r, "G") for r in readings], "station string, date date, time string, value double, quality string")
    found = qc.conflicting_readings(table).select("station", "time", "n_rows", "n_values", "min_value", F.col("max_value").cast("string"))
    expected = [("a", "06:00:00", 3, 2, 1.0, "2.0"), ("d", "06:00:00", 4, 3, 1.0, "NaN"), (None, "06:00:00", 2, 2, 1.0, "2.0")]
    assert_rows_match(rows(found), expected)
    assert qc.conflicting_readings(table.limit(0)).count() == 0


def test_position_upsert_twice_changes_nothing(spark, sf01):
    t = Tables(spark, sf01)
    feed = valid_rows(parse_station_lines(lines_of(t.raw_lines, STATIONS_FILE)), PARSED_STATIONS.fieldNames())
    once = qc.merge_positions(qc.register_positions(t.stations), feed)
    twice = qc.merge_positions(once, feed)
    assert_rows_match(rows(twice), rows(once))
    assert once.select("station").distinct().count() == once.count()


def test_register_positions_need_one_clean_pair(spark):
    st = spark.createDataFrame(
        [
            ("1", "A", 1.0, 58.0, 14.0, dt.date(1950, 1, 1), dt.date(1980, 12, 31), 1.0),
            ("1", "A", 1.0, 58.1, 14.0, dt.date(1981, 1, 1), None, 1.0),
            ("2", "B", 1.0, None, 14.0, dt.date(1950, 1, 1), None, 1.0),
            ("3", "C", 1.0, 60.0, 15.0, dt.date(1950, 1, 1), dt.date(1960, 1, 1), 1.0),
            ("3", "C", 1.0, 60.0, 15.0, dt.date(1961, 1, 1), None, 1.0),
        ],
        STATIONS,
    )
    assert rows(qc.register_positions(st)) == [("3", 60.0, 15.0, "register")]
