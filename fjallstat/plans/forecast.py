"""Kernel-regression (Nadaraya-Watson) temperature forecasts.

For a target place, date and hour, every usable earlier reading ``y`` gets
three Gaussian weights: by great-circle distance of its station (km), by
whole days before the target date, and by hours between its time of day and
the forecast hour (no wrap past midnight).  The forecast is
``sum(w * y) / sum(w)`` with ``w`` the sum or the product of the three.

Only the hour weight depends on the forecast hour, so readings are first
reduced to one row per (time of day) with the place and day weights folded
in; the eleven forecast hours are then a literal array exploded over that
small aggregate.  Both kernels come out of the same aggregation, from one
scan of the readings.

For many targets at once (every station, or a grid of widths) readings are
reduced to per-station sums; the target-independent parts of the additive
kernel are summed once.  Every target still meets every station near enough
for a place weight above zero, but in blocks: a task multiplies the weights
between a block of targets and a block of stations, a matrix, with the
stations' sums, so no row is made for a pair.  The weights don't depend on the
date, so the dates of a week or so share them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjallstat.functions.geo import distance_matrix_km, haversine_km
from fjallstat.functions.kernels import gaussian, hour_distance
from fjallstat.functions.timeparse import date_lit, is_valid_time, seconds_of_day
from fjallstat.operators.positions import pairs_within, positioned_stations
from fjallstat.operators.sampling import sample_by_key
from fjallstat.session import work_root

# Forecast hours: 00:00, then 04:00 to 22:00 every two hours.
DEFAULT_HOURS = (0, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22)
# Target place and date of the standard forecast.
DEFAULT_TARGET = (58.4274, 14.826, dt.date(2014, 11, 4))
# exp(-x) is exactly 0.0 in double precision for every x above this.
UNDERFLOW_EXPONENT = 746.0
# Pairs of a reading's day and a target date that are sent to every task.
MOST_BROADCAST_DAYS = 1_000_000
# Targets of one date and stations whose weights one block holds at most, on average.
TARGET_BLOCK, STATION_BLOCK = 2048, 8192
# Target dates that share the weights of a block.
DATE_BLOCK = 8
# Weights that a task computes at a time.
WEIGHTS_AT_ONCE = 1_000_000
# Degrees of latitude and longitude that an area spans, and the km from its centre within which it lies.
AREA_DEGREES = 30
AREA_KM = AREA_DEGREES * 111.2


@dataclass(frozen=True)
class Widths:
    """Kernel widths: place in km, date in days, time of day in hours."""

    km: float = 480.0
    days: float = 6.0
    hours: float = 3.0


@dataclass(frozen=True)
class Target:
    """Place, date and kernel widths (km, days, hours) of a forecast."""

    latitude: float = DEFAULT_TARGET[0]
    longitude: float = DEFAULT_TARGET[1]
    date: dt.date = DEFAULT_TARGET[2]
    km: float = Widths.km
    days: float = Widths.days
    hours: float = Widths.hours


def usable_readings(temps: DataFrame, positions: DataFrame) -> DataFrame:
    """Readings a forecast may use: a value, a valid time and a positioned station.

    Columns: station, date, seconds, value, latitude, longitude.  The
    positions side has one row per station and is small, so adaptive
    execution broadcasts it and the readings are never shuffled for the join.
    """
    r = temps.where(F.col("value").isNotNull() & is_valid_time("time")).select(
        "station", "date", seconds_of_day("time").alias("seconds"), "value"
    )
    return r.join(positions, "station", "inner")


def forecast_features(
    temps: DataFrame,
    stations: DataFrame,
    latitude: float = DEFAULT_TARGET[0],
    longitude: float = DEFAULT_TARGET[1],
    target_date: dt.date | str = DEFAULT_TARGET[2],
    include_target_day: bool = False,
    fraction: float = 1.0,
    seed: int = 0,
    on_missing: str = "drop",
) -> DataFrame:
    """Usable readings before the target date with their distances to the target.

    The distance is computed once per station, before the join.  With
    ``fraction < 1`` readings are first sampled by (station, date, time)
    slot, repeatably.  With ``include_target_day`` readings on the target
    date are kept as well (the forecast decides per hour which count).
    Readings of stations without a position are left out
    (``on_missing="drop"``), kept with a null km (``"keep"``) or fail the job (``"raise"``).
    Columns: station, date, seconds, value, km, days.
    """
    if on_missing not in ("drop", "keep", "raise"):
        raise ValueError("on_missing must be 'drop', 'keep' or 'raise'")
    if fraction < 1.0:
        temps = sample_by_key(temps, ["station", "date", "time"], fraction, seed)
    positions = positioned_stations(stations)
    positions = positions.select(
        "station",
        haversine_km(F.col("latitude"), F.col("longitude"), F.lit(float(latitude)), F.lit(float(longitude))).alias("km"),
    )
    d = date_lit(target_date)
    keep = F.col("date") <= d if include_target_day else F.col("date") < d
    r = (
        temps.where(F.col("value").isNotNull() & keep & is_valid_time("time"))
        .select("station", "date", seconds_of_day("time").alias("seconds"), "value")
    )
    if on_missing == "raise":
        joined = r.join(positions, "station", "left").withColumn(
            "km",
            F.when(F.col("km").isNull(), F.raise_error(F.concat(F.lit("no position for station "), F.col("station")))).otherwise(
                F.col("km")
            ),
        )
    else:
        joined = r.join(positions, "station", "left" if on_missing == "keep" else "inner")
    return joined.select("station", "date", "seconds", "value", "km", F.datediff(d, F.col("date")).alias("days"))


def _hours_array(hours) -> Column:
    return F.array(*[F.lit(int(h)) for h in hours])


def _hour_grid(df: DataFrame, hours) -> DataFrame:
    """One row per forecast hour, generated inside the JVM."""
    return df.sparkSession.range(1).select(F.explode(_hours_array(hours)).alias("hour"))


def _sums_by_time(rows: DataFrame, time_col: str, kp, kd, same_day) -> DataFrame:
    y = F.col("value")
    a = kp + kd
    p = kp * kd
    return rows.groupBy(time_col, same_day.alias("same_day")).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum(y).alias("sy"),
        F.sum(a).alias("sa"),
        F.sum(a * y).alias("say"),
        F.sum(p).alias("sp"),
        F.sum(p * y).alias("spy"),
    )


def time_of_day_sums(
    temps: DataFrame,
    stations: DataFrame,
    latitude: float = DEFAULT_TARGET[0],
    longitude: float = DEFAULT_TARGET[1],
    target_date: dt.date | str = DEFAULT_TARGET[2],
    widths: Widths = Widths(),
    include_target_day: bool = False,
    fraction: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Place- and day-weighted sums of usable readings per time of day.

    The place weight is computed once per station on the small positions
    side; readings are grouped by their time text before it is parsed, so
    the time check and parse run once per distinct time rather than once
    per reading.  Columns: seconds, same_day, n, sy, sa, say, sp, spy.
    """
    if fraction < 1.0:
        temps = sample_by_key(temps, ["station", "date", "time"], fraction, seed)
    positions = positioned_stations(stations).select(
        "station",
        gaussian(
            haversine_km(F.col("latitude"), F.col("longitude"), F.lit(float(latitude)), F.lit(float(longitude))), widths.km
        ).alias("kp"),
    )
    d = date_lit(target_date)
    keep = F.col("date") <= d if include_target_day else F.col("date") < d
    rows = temps.where(F.col("value").isNotNull() & keep & F.col("time").isNotNull()).join(positions, "station", "inner")
    kd = gaussian(F.datediff(d, F.col("date")), widths.days)
    same_day = (F.col("date") == d) if include_target_day else F.lit(False)
    by_text = _sums_by_time(rows, "time", F.col("kp"), kd, same_day)
    return by_text.where(is_valid_time("time")).withColumn("seconds", seconds_of_day("time")).drop("time")


def forecasts_from_sums(sums: DataFrame, widths: Widths = Widths(), hours=DEFAULT_HOURS) -> DataFrame:
    """Both kernel forecasts per hour from per-time-of-day sums.

    A same-day group counts for hour h only when its time is before h.
    Every hour gets a row; a prediction is null when no reading counts or
    the weight sum is 0.  Columns: hour, sum_prediction, product_prediction.
    """
    per_hour = sums.withColumn("hour", F.explode(_hours_array(hours))).where(
        ~F.col("same_day") | (F.col("seconds") < F.col("hour") * 3600)
    )
    kh = gaussian(hour_distance(F.col("seconds"), F.col("hour")), widths.hours)
    totals = per_hour.groupBy("hour").agg(
        F.sum(F.col("say") + kh * F.col("sy")).alias("sum_num"),
        F.sum(F.col("sa") + kh * F.col("n")).alias("sum_den"),
        F.sum(kh * F.col("spy")).alias("prod_num"),
        F.sum(kh * F.col("sp")).alias("prod_den"),
    )
    out = _hour_grid(sums, hours).join(totals, "hour", "left")
    return out.select(
        "hour",
        F.try_divide("sum_num", "sum_den").alias("sum_prediction"),
        F.try_divide("prod_num", "prod_den").alias("product_prediction"),
    ).orderBy("hour")


def kernel_forecasts(
    features: DataFrame,
    widths: Widths = Widths(),
    hours=DEFAULT_HOURS,
    include_target_day: bool = False,
) -> DataFrame:
    """Both kernel forecasts per hour from forecast features (see :func:`forecast_features`).

    With ``include_target_day`` a reading on the target date (days = 0)
    counts for hour h only when its time is before h.
    """
    kp = gaussian(F.col("km"), widths.km)
    kd = gaussian(F.col("days"), widths.days)
    same_day = (F.col("days") == 0) if include_target_day else F.lit(False)
    return forecasts_from_sums(_sums_by_time(features, "seconds", kp, kd, same_day), widths, hours)


def compare_forecasts(forecasts: DataFrame) -> DataFrame:
    """Both forecasts per hour and their difference (null when either is null)."""
    return forecasts.withColumn("difference", F.col("sum_prediction") - F.col("product_prediction"))


def multi_target_forecasts(
    temps: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    target_date: dt.date | str | None = None,
    hours=DEFAULT_HOURS,
    km_widths=(480.0,),
    day_widths=(6.0,),
    hour_widths=(3.0,),
    least_weight: float = 0.0,
) -> DataFrame:
    """Both kernel forecasts for many targets, dates, hours and width combinations.

    ``targets`` has target_id, latitude, longitude and either a ``date``
    column or one shared ``target_date``; each target uses readings dated
    strictly before its date.  Readings are never paired with targets, and
    collapse to sums per (station, time of day, target date).
    A reading is added only to its next target date and to those near enough
    for a day weight above 0; running totals carry it on to later dates (see
    :func:`_dates_ahead`).  The sums per (station, date, hour, widths) are
    register-sized and checkpointed, so both of their consumers read them
    instead of rescanning the readings.  Every (target, hour, widths)
    combination gets a row; a prediction is null when the weights add up to 0
    or less than ``least_weight``.  Columns: target_id, date, hour, width_km,
    width_days, width_hours, sum_prediction, product_prediction.
    """
    spark = temps.sparkSession
    work_root(spark)
    if "date" in targets.columns:
        targets = targets.select("target_id", "latitude", "longitude", F.col("date").alias("td"))
    else:
        if target_date is None:
            raise ValueError("targets need a date column or a target_date")
        targets = targets.select("target_id", "latitude", "longitude", date_lit(target_date).alias("td"))
    targets = targets.checkpoint()
    by_day = targets.groupBy("td").agg(F.count("*").alias("n"))
    first, last, n_dates, most_targets = by_day.agg(F.min("td"), F.max("td"), F.count("td"), F.max("n")).first()
    if not n_dates:
        id_type = targets.schema["target_id"].dataType
        fields = [T.StructField("target_id", id_type), T.StructField("date", T.DateType()), T.StructField("hour", T.IntegerType())]
        fields += [T.StructField(c, T.DoubleType()) for c in ("width_km", "width_days", "width_hours", "sum_prediction", "product_prediction")]
        return spark.createDataFrame([], T.StructType(fields))
    in_order = Window.orderBy("td")
    # One row per calendar day at most, however many targets there are.
    dates = targets.where("td IS NOT NULL").select("td").distinct().select(
        "td", F.row_number().over(in_order).alias("no"), F.lag("td").over(in_order).alias("previous")
    )
    targets = targets.join(dates.select("td", "no"), "td", "left")
    positions = positioned_stations(stations).checkpoint()
    reach_days = _reach_days(day_widths)
    ahead = _dates_ahead(dates, reach_days)
    if n_dates * reach_days < MOST_BROADCAST_DAYS:
        ahead = F.broadcast(ahead)
    per_time = _station_time_sums(temps.where(F.col("date") < F.lit(last)), positions, ahead, first, day_widths)
    by_hour = F.array(*[F.struct(F.lit(int(h)).alias("hour"), F.lit(float(wh)).alias("wh")) for h in hours for wh in hour_widths])
    expanded = per_time.select("*", seconds_of_day("time").alias("seconds"), F.explode(by_hour).alias("hw")).select(
        "*", "hw.*"
    )
    kh = gaussian(hour_distance(F.col("seconds"), F.col("hour")), F.col("wh"))
    sh_aggs = [F.sum("Y").alias("Ys"), F.sum("N").alias("Ns"), F.sum(kh * F.col("Y")).alias("_h1"), F.sum(kh * F.col("N")).alias("_h2")]
    for i in range(len(day_widths)):
        sh_aggs += [
            F.sum(f"_ky{i}").alias(f"_gy{i}"),
            F.sum(f"_kn{i}").alias(f"_gn{i}"),
            F.sum(kh * F.col(f"_ky{i}")).alias(f"_p1{i}"),
            F.sum(kh * F.col(f"_kn{i}")).alias(f"_p2{i}"),
        ]
    by_date = expanded.groupBy("station", "no", "hour", "wh").agg(*sh_aggs)
    day_weighted = [c for c in by_date.columns if c.startswith(("_g", "_p"))]
    station_hour = _carried_on(by_date, ["station", "hour", "wh"], ["Ys", "Ns", "_h1", "_h2"], day_weighted, n_dates).checkpoint()
    n_days = range(len(day_widths))
    global_sums = [F.sum(F.col(f"_g{v}{i}") + F.col(h)).alias(f"G{v}{i}") for i in n_days for v, h in (("y", "_h1"), ("n", "_h2"))]
    global_terms = station_hour.groupBy("no", "hour", "wh").agg(*global_sums)

    weighted = ["Ys", "Ns", *[f"_p{k}{i}" for i in n_days for k in (1, 2)]]
    placed = targets.select("target_id", "latitude", "longitude", "no").where("no IS NOT NULL").distinct()
    times = sorted({(int(h), float(wh)) for h in hours for wh in hour_widths})
    sums = station_hour.select("station", "no", "hour", "wh", *weighted)
    near = _place_weighted(placed, positions, sums, times, km_widths, most_targets)
    grid_combos = F.array(
        *[
            F.struct(F.lit(int(h)).alias("hour"), F.lit(float(wh)).alias("wh"), F.lit(float(wk)).alias("wkm"))
            for h in hours
            for wh in hour_widths
            for wk in km_widths
        ]
    )
    grid = targets.select("target_id", "td", "no", F.explode(grid_combos).alias("c")).select("target_id", "td", "no", "c.*")
    joined = grid.join(near, ["target_id", "no", "hour", "wh", "wkm"], "left").join(global_terms, ["no", "hour", "wh"], "left")
    per_width = F.array(
        *[
            F.struct(
                F.lit(float(wd)).alias("wd"),
                F.col(f"Gy{i}").alias("GN"),
                F.col(f"Gn{i}").alias("GD"),
                F.col(f"_p1{i}").alias("Q1"),
                F.col(f"_p2{i}").alias("Q2"),
            )
            for i, wd in enumerate(day_widths)
        ]
    )
    joined = joined.select("target_id", "td", "hour", "wh", "wkm", F.col("Ys").alias("PN"), F.col("Ns").alias("PD"), F.inline(per_width))
    zero = F.lit(0.0)
    has_data = F.col("GD").isNotNull()

    def ratio(weighted: Column, weights: Column) -> Column:
        return F.when(weights >= least_weight, F.try_divide(weighted, weights))

    return joined.select(
        "target_id",
        F.col("td").alias("date"),
        F.col("hour").cast("int").alias("hour"),
        F.col("wkm").alias("width_km"),
        F.col("wd").alias("width_days"),
        F.col("wh").alias("width_hours"),
        ratio(F.coalesce(F.col("PN"), zero) + F.col("GN"), F.coalesce(F.col("PD"), zero) + F.col("GD")).alias("sum_prediction"),
        F.when(has_data, ratio(F.coalesce(F.col("Q1"), zero), F.coalesce(F.col("Q2"), zero))).alias("product_prediction"),
    )


def _station_time_sums(temps: DataFrame, positions: DataFrame, ahead: DataFrame, first: dt.date, day_widths) -> DataFrame:
    """Positioned stations' readings added up per time of day for the target dates they count for.

    ``ahead`` is that of :func:`_dates_ahead`; days before it count for the
    ``first`` target date alone, with a day weight of 0, so these readings,
    mostly nearly all, are added up without being matched with any date.
    Readings are added up before they meet the register, so they are not
    shuffled by station however large it is.
    Columns: station, no, time, N and Y (number and sum of readings new to
    the date), and _kn and _ky (the same, weighted by day) for each day width.
    The first date can have two rows for a time.
    """
    rows = temps.where(F.col("value").isNotNull() & F.col("time").isNotNull())
    since = F.date_sub(F.lit(first), _reach_days(day_widths))
    early = rows.where(F.col("date") < since).groupBy("station", "time").agg(F.count("*").cast("double").alias("N"), F.sum("value").alias("Y"))
    early = early.withColumn("no", F.lit(1))
    later = ahead.select("date", F.posexplode("ahead").alias("later", "target"))
    weights = [gaussian(F.datediff("target.td", "date"), wd).alias(f"_k{i}") for i, wd in enumerate(day_widths)]
    later = later.select("date", F.col("target.no").alias("no"), (F.col("later") == 0).alias("is_next"), *weights)
    aggs = [
        F.sum(F.when(F.col("is_next"), 1.0).otherwise(0.0)).alias("N"),
        F.sum(F.when(F.col("is_next"), F.col("value")).otherwise(0.0)).alias("Y"),
    ]
    for i in range(len(day_widths)):
        # Not simply 0: an infinite reading leaves no forecast, however old it is.
        early = early.withColumn(f"_kn{i}", F.lit(0.0)).withColumn(f"_ky{i}", F.col("Y") * 0.0)
        aggs += [F.sum(f"_k{i}").alias(f"_kn{i}"), F.sum(F.col(f"_k{i}") * F.col("value")).alias(f"_ky{i}")]
    late = rows.where(F.col("date") >= since).join(later, "date").groupBy("station", "no", "time").agg(*aggs)
    # With N in the condition, times are checked once they are grouped, not reading by reading.
    valid = F.when(F.col("N") >= 0, is_valid_time("time"))
    return early.unionByName(late).where(valid).join(positions.select("station"), "station", "left_semi")


def _place_weighted(
    targets: DataFrame, positions: DataFrame, sums: DataFrame, times: list[tuple[int, float]], km_widths, most_targets: int
) -> DataFrame:
    """Stations' sums added up for each target and place width, weighted by the stations' distance to it.

    ``targets`` has target_id, latitude, longitude and no; ``sums`` has
    station, no, hour, wh and the columns to add up, with a row for each of
    the ``times`` (hour and wh, ascending).  Targets and stations meet in
    blocks of their areas and of up to ``DATE_BLOCK`` dates; areas too far
    apart for a weight above 0 don't meet.  ``most_targets`` is the largest
    number of targets with one ``no``.
    Columns: target_id, no, hour, wh, wkm and those of the sums.
    """
    spark = sums.sparkSession
    reach = max(km_widths) * math.sqrt(UNDERFLOW_EXPONENT) + 2 * AREA_KM
    areas = pairs_within(_area_centres(targets), _area_centres(positions), reach, include_self=True)
    areas = F.broadcast(areas.select(F.col("station").alias("area"), F.col("neighbor").alias("other")).checkpoint())
    values = [c for c in sums.columns if c not in ("station", "no", "hour", "wh")]
    parts = {"part": 1 + most_targets // TARGET_BLOCK, "other_part": 1 + positions.count() // STATION_BLOCK}

    def part_of(key: str, name: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts[name])).cast("int").alias(name)

    def every_part(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts[name] - 1))).alias(name)

    dates = F.floor((F.col("no") - 1) / DATE_BLOCK).alias("dates")
    block = ["dates", "area", "other", "part", "other_part"]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A block takes long for its few bytes, so adaptive execution must not put many into one task.
    probe = targets.withColumn("area", _area()).join(areas, "area").select("*", dates, part_of("target_id", "part"), every_part("other_part"))
    by_time = F.sort_array(F.collect_list(F.struct("hour", "wh", F.array(*values).alias("sums"))))
    build = sums.groupBy("station", "no").agg(F.flatten(by_time["sums"]).alias("sums"))
    build = build.join(positions.withColumn("other", _area()), "station").join(areas, "other")
    build = build.select("*", dates, part_of("station", "other_part"), every_part("part"))
    id_type = targets.schema["target_id"].dataType
    fields = [T.StructField("target_id", id_type), T.StructField("no", T.IntegerType()), T.StructField("hour", T.IntegerType())]
    fields += [T.StructField(c, T.DoubleType()) for c in ("wh", "wkm", *values)]
    blocks = probe.repartition(n, *block).groupBy(*block).cogroup(build.repartition(n, *block).groupBy(*block))
    added = blocks.applyInPandas(_block_adder(times, km_widths, values), T.StructType(fields))
    return added.groupBy("target_id", "no", "hour", "wh", "wkm").agg(*[F.sum(c).alias(c) for c in values])


def _area() -> Column:
    """The area of a position, named by the latitude and longitude of its centre."""
    centres = [(F.floor(F.col(c) / AREA_DEGREES) + 0.5) * AREA_DEGREES for c in ("latitude", "longitude")]
    return F.concat_ws(" ", F.least(centres[0], F.lit(90.0 - AREA_DEGREES / 2)), centres[1])


def _area_centres(points: DataFrame) -> DataFrame:
    named = points.select(_area().alias("station")).distinct()
    centre = F.split("station", " ")
    return named.select("station", centre[0].cast("double").alias("latitude"), centre[1].cast("double").alias("longitude"))


def _block_adder(times: list[tuple[int, float]], km_widths, values: list[str]) -> Callable:
    """Adds up one block's sums for each of its targets: the weights, as a matrix, times the sums of the target's date."""
    columns = ["target_id", "no", "hour", "wh", "wkm", *values]

    def add_up(targets: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        if targets.empty or sums.empty:
            return pd.DataFrame(columns=columns)
        row, stations = pd.factorize(sums["station"])
        positions = sums.drop_duplicates("station")[["latitude", "longitude"]].to_numpy().T
        by_date = {}
        for no, at in sums.groupby("no").indices.items():
            by_date[no] = np.zeros((len(stations), len(times) * len(values)))
            by_date[no][row[at]] = np.stack(sums["sums"].to_numpy()[at])
        places, place = np.unique(targets[["latitude", "longitude"]].to_numpy(), axis=0, return_inverse=True)
        at_once = 1 + WEIGHTS_AT_ONCE // len(stations)
        out = []
        for start in range(0, len(places), at_once):
            km = distance_matrix_km(*places[start : start + at_once].T, *positions)
            here = (place >= start) & (place < start + at_once) & targets["no"].isin(list(by_date))
            dates = targets[here].assign(place=place[here] - start).groupby("no")
            for width in km_widths:
                weights = np.exp(-np.square(km / width))
                for no, some in dates:
                    added = weights[some["place"]] @ by_date[no]
                    rows = pd.DataFrame(added.reshape(-1, len(values)), columns=values)
                    rows["target_id"] = some["target_id"].repeat(len(times)).to_numpy()
                    rows["hour"], rows["wh"] = np.tile(np.array(times).T, len(some))
                    out.append(rows.assign(no=no, wkm=float(width))[columns])
        return pd.concat(out) if out else pd.DataFrame(columns=columns)

    return add_up


def _reach_days(day_widths) -> int:
    """Days after which a reading's day weight is 0 for every width."""
    return math.ceil(max(day_widths) * math.sqrt(UNDERFLOW_EXPONENT))


def _dates_ahead(dates: DataFrame, reach: int) -> DataFrame:
    """For each calendar day, the target dates that readings of that day are added to.

    These are the next target date and all others within ``reach`` days.
    ``dates`` has td, no (counted from 1 in order) and previous.  Days before
    the first row's reach have no row.
    Columns: date, ahead (array of no and td, ascending).
    """
    since = F.least(F.date_sub("td", reach), "previous")
    days = dates.select(F.explode(F.sequence(since, F.date_sub("td", 1))).alias("date"), F.struct("no", "td").alias("target"))
    return days.groupBy("date").agg(F.sort_array(F.collect_list("target")).alias("ahead"))


def _carried_on(sums: DataFrame, keys: list[str], running: list[str], own: list[str], n_dates: int) -> DataFrame:
    """Sums per target date number ``no``, with those in ``running`` added up over all dates so far.

    A date without new readings gets the totals of the date before, and 0 in
    the columns ``own``.
    """
    in_order = Window.partitionBy(*keys).orderBy("no")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.coalesce(F.lead("no").over(in_order), F.lit(n_dates + 1))
    totals = sums.select(*keys, "no", *own, *[F.sum(c).over(so_far).alias(c) for c in running], following.alias("following"))
    carried = totals.withColumn("at", F.explode(F.sequence(F.col("no"), F.col("following") - 1)))
    return carried.select(
        *keys, F.col("at").alias("no"), *running, *[F.when(F.col("at") == F.col("no"), F.col(c)).otherwise(0.0).alias(c) for c in own]
    )


def station_targets(stations: DataFrame) -> DataFrame:
    """Every positioned station as a forecast target: target_id, latitude, longitude."""
    return positioned_stations(stations).select(F.col("station").alias("target_id"), "latitude", "longitude")


def _as_dates(on_date) -> list[dt.date]:
    values = on_date if isinstance(on_date, (list, tuple)) else [on_date]
    return [dt.date.fromisoformat(v) if isinstance(v, str) else v for v in values]


def hourly_observations(temps: DataFrame, stations: DataFrame, on_date, hours=DEFAULT_HOURS) -> DataFrame:
    """Observed means at grid hours on one or more dates: station, date, hour, n_obs, observed.

    Only usable readings (value, valid time, positioned station) whose time
    is exactly on a grid hour count.  The date list is pushed to the scan.
    """
    positions = positioned_stations(stations)
    dates = _as_dates(on_date)
    r = usable_readings(temps.where(F.col("date").isin(dates)), positions)
    on_hour = r.where(F.col("seconds") % 3600 == 0).withColumn("hour", (F.col("seconds") / 3600).cast("int"))
    on_hour = on_hour.where(F.col("hour").isin([int(h) for h in hours]))
    return on_hour.groupBy("station", "date", "hour").agg(F.count(F.lit(1)).alias("n_obs"), F.avg("value").alias("observed"))


def backtest(
    temps: DataFrame,
    stations: DataFrame,
    on_date=DEFAULT_TARGET[2],
    hours=DEFAULT_HOURS,
    km_widths=(480.0,),
    day_widths=(6.0,),
    hour_widths=(3.0,),
) -> DataFrame:
    """Forecasts at each observing station, date and hour against the observed mean.

    ``on_date`` is one date or a list; each forecast uses readings dated
    strictly before its own date.  Columns: station, date, hour, width_km,
    width_days, width_hours, n_obs, observed, predicted_sum,
    predicted_product, abs_error_sum, abs_error_product.
    """
    work_root(temps.sparkSession)
    obs = hourly_observations(temps, stations, on_date, hours).checkpoint()
    positions = station_targets(stations)
    targets = obs.select(F.col("station").alias("target_id"), "date").distinct().join(positions, "target_id")
    preds = multi_target_forecasts(temps, stations, targets, None, hours, km_widths, day_widths, hour_widths)
    preds = preds.withColumnRenamed("target_id", "station")
    return obs.join(preds, ["station", "date", "hour"]).select(
        "station",
        "date",
        "hour",
        "width_km",
        "width_days",
        "width_hours",
        "n_obs",
        "observed",
        F.col("sum_prediction").alias("predicted_sum"),
        F.col("product_prediction").alias("predicted_product"),
        F.abs(F.col("sum_prediction") - F.col("observed")).alias("abs_error_sum"),
        F.abs(F.col("product_prediction") - F.col("observed")).alias("abs_error_product"),
    )


def bandwidth_scores(backtested: DataFrame) -> DataFrame:
    """Mean absolute error per kernel and width combination, marking the best.

    Columns: kernel, width_km, width_days, width_hours, n_pairs, mae, best.
    """
    keys = ["width_km", "width_days", "width_hours"]
    long = backtested.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("sum").alias("kernel"), F.col("abs_error_sum").alias("err")),
                F.struct(F.lit("product").alias("kernel"), F.col("abs_error_product").alias("err")),
            )
        ).alias("k"),
    ).select(*keys, "k.kernel", "k.err")
    scores = long.groupBy("kernel", *keys).agg(F.count("err").alias("n_pairs"), F.avg("err").alias("mae"))
    least = F.min("mae").over(Window.partitionBy("kernel"))
    return (
        scores.withColumn("best", F.coalesce(F.col("mae") == least, F.lit(False)))
        .select("kernel", *keys, "n_pairs", "mae", "best")
    )
