"""The feed line parser against a plain-Python validator of the same rules.

Every line here is made up by the test: random mixes of valid fields,
byte-order marks, padding, carriage returns, extra or missing fields,
impossible dates, comma decimals and signs.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fjallstat.functions.timeparse import is_valid_time, seconds_of_day
from fjallstat.sources.feed import parse_reading_lines, parse_station_lines

DIGITS = re.compile(r"[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME = re.compile(r"([01]?[0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")
SIGNED = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
UNSIGNED = re.compile(r"[0-9]+(\.[0-9]+)?")
QUALITY = re.compile(r"[A-Za-z]?")
SPACE = " \t\r\n\x0b\x0c"


def expected_reading(line: str, signed: bool):
    if line.startswith("﻿"):
        line = line[1:]
    f = [x.strip(SPACE) for x in line.split(";")]
    if len(f) != 5 or not DIGITS.fullmatch(f[0]) or not DATE.fullmatch(f[1]):
        return None
    try:
        d = dt.date.fromisoformat(f[1])
    except ValueError:
        return None
    m = TIME.fullmatch(f[2])
    if not m or not (SIGNED if signed else UNSIGNED).fullmatch(f[3]) or not QUALITY.fullmatch(f[4]):
        return None
    t = f"{int(m.group(1)):02d}:{m.group(2)}:{m.group(3)}"
    return (f[0], d, t, float(f[3]), f[4] or None)


def expected_station(line: str):
    if line.startswith("﻿"):
        line = line[1:]
    f = [x.strip(SPACE) for x in line.split(";")]
    if len(f) < 5 or not DIGITS.fullmatch(f[0]) or not SIGNED.fullmatch(f[3]) or not SIGNED.fullmatch(f[4]):
        return None
    lat, lon = float(f[3]), float(f[4])
    if not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return None
    return (f[0], lat, lon)


pad = st.sampled_from(["", " ", "  ", "\r", " \r", "\t"])
station = st.one_of(st.from_regex(r"0?[0-9]{4,6}", fullmatch=True), st.sampled_from(["", "12a", "-5", "station"]))
day = st.one_of(
    st.dates(dt.date(1940, 1, 1), dt.date(2020, 12, 31)).map(str),
    st.sampled_from(["2015-02-30", "1955-13-01", "2001-1-05", "20010105", ""]),
)
clock = st.one_of(
    st.builds(lambda h, m, s, z: (f"{h:02d}" if z else str(h)) + f":{m:02d}:{s:02d}", st.integers(0, 25), st.integers(0, 61), st.integers(0, 59), st.booleans()),
    st.sampled_from(["24:00:00", "6:0:00", "06:00", ""]),
)
number = st.one_of(
    st.decimals(-60, 120, places=1, allow_nan=False).map(str),
    st.sampled_from(["3,5", "+2.0", "-0.0", ".5", "5.", "", "1e3"]),
)
quality = st.sampled_from(["", "G", "Y", "g", "GG", "1", "quality"])


@st.composite
def reading_line(draw):
    fields = [draw(station), draw(day), draw(clock), draw(number), draw(quality)]
    fields = [draw(pad) + f + draw(pad) for f in fields]
    extra = draw(st.sampled_from([0, 0, 0, -1, 1]))
    if extra == 1:
        fields.append("extra")
    elif extra == -1:
        fields.pop()
    bom = "﻿" if draw(st.booleans()) and draw(st.booleans()) else ""
    return bom + ";".join(fields)


@st.composite
def station_line(draw):
    lat = draw(st.one_of(st.decimals(-95, 95, places=4, allow_nan=False).map(str), st.sampled_from(["", "58,4", "N"])))
    lon = draw(st.one_of(st.decimals(-190, 190, places=4, allow_nan=False).map(str), st.sampled_from(["", "x"])))
    fields = [draw(station), "Name", "2.0", lat, lon] + draw(st.sampled_from([[], ["1950-01-01", "", "12.0"], ["junk" * 50]]))
    if draw(st.booleans()) and draw(st.booleans()):
        fields = fields[:4]
    return ";".join(draw(pad) + f + draw(pad) for f in fields)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading_line(), min_size=150, max_size=150), st.booleans())
def test_reading_parser_matches_rules(spark, lines, signed):
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: r for r in parse_reading_lines(df, signed).collect()}
    for i, ln in enumerate(lines):
        want = expected_reading(ln, signed)
        r = got[i]
        if want is None:
            assert r.reason is not None, ln
        else:
            assert r.reason is None, (ln, r.reason)
            assert (r.station, r.date, r.time, r.value, r.quality) == want, ln


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(station_line(), min_size=100, max_size=100))
def test_station_parser_matches_rules(spark, lines):
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: r for r in parse_station_lines(df).collect()}
    for i, ln in enumerate(lines):
        want = expected_station(ln)
        r = got[i]
        if want is None:
            assert r.reason is not None, ln
        else:
            assert r.reason is None and (r.station, r.latitude, r.longitude) == want, ln


def test_nothing_may_follow_a_field(spark):
    # Fields followed by characters that count as line ends but not as blanks.
    lines = [f"123{end};2015-01-01;06:00:00;1.0;G" for end in ("\u0085", "\u2028")] + ["123;2015-01-01;06:00:00\u0085;1.0;G"]
    table = spark.createDataFrame([(i, None, None, line) for i, line in enumerate(lines)], "line_id long, file string, received timestamp_ntz, line string")
    assert [r["reason"] for r in parse_reading_lines(table).orderBy("line_id").collect()] == ["bad_station", "bad_station", "bad_time"]
    station = spark.createDataFrame([(1, "123\u0085;a;1;60.0;15.0")], "line_id long, line string")
    assert parse_station_lines(station).first()["reason"] == "bad_station"


def test_a_time_with_a_line_break_is_invalid(spark):
    times = spark.createDataFrame([("06:00:00\n",), ("6:00:00",)], "time string")
    assert [tuple(r) for r in times.select(is_valid_time("time"), seconds_of_day("time")).collect()] == [(False, None), (True, 21600)]
