"""Climate summaries over temperature and precipitation readings.

Each function takes reading DataFrames (station, date, time, value,
quality) and returns a DataFrame; nothing is collected.  Rows with a null
value are ignored throughout.  Year filters are date ranges so they reach
the Parquet scan, and every grouping uses built-in aggregates with a
map-side partial step, so a station that delivers a large share of the rows
is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.functions.timeparse import hour_of_day, in_years
from fjallstat.operators.daily import daily_range, daily_totals, exact_mean, exact_sum, valued
from fjallstat.operators.ranking import extreme_rows
from fjallstat.operators.series import gaps, runs_summary
from fjallstat.plans.regions import clean_region_lists, region_station_set


def _in_range(readings: DataFrame, first: int, last: int) -> DataFrame:
    return valued(readings).where(in_years(first, last))


def annual_extremes(temps: DataFrame, first: int = 1950, last: int = 2014, order_by: str = "max_temp") -> DataFrame:
    """Lowest and highest reading of each year: year, min_temp, max_temp.

    One aggregate computes both extremes in a single scan and shuffle.
    Ordered by ``order_by`` descending, then year.
    """
    out = (
        _in_range(temps, first, last)
        .groupBy(F.year("date").alias("year"))
        .agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
    )
    return out.orderBy(F.desc(order_by), F.asc("year"))


def annual_extremes_by_station(temps: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """Each station's lowest and highest value per year: year, station, min_temp, max_temp."""
    return (
        _in_range(temps, first, last)
        .groupBy(F.year("date").alias("year"), "station")
        .agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
    )


def annual_extreme_stations(temps: DataFrame, kind: str = "max", first: int = 1950, last: int = 2014) -> DataFrame:
    """Every station that recorded its year's maximum (or minimum), once each.

    Readings are first reduced to one extreme per (year, station), then
    ``rank() == 1`` per year keeps every tied station.  Columns: year,
    station, value; value descending, then year and station.
    """
    agg = F.max("value") if kind == "max" else F.min("value")
    per_station = _in_range(temps, first, last).groupBy(F.year("date").alias("year"), "station").agg(agg.alias("value"))
    return extreme_rows(per_station, ["year"], "value", kind).orderBy(F.desc("value"), "year", "station")


def _above(readings: DataFrame, threshold: float, inclusive: bool) -> DataFrame:
    v = F.col("value")
    return readings.where(v >= threshold if inclusive else v > threshold)


def monthly_exceedances(
    temps: DataFrame, threshold: float = 10.0, inclusive: bool = False, first: int = 1950, last: int = 2014
) -> DataFrame:
    """Readings above the threshold per month: year, month, n_readings.

    Months with none have no row.  Ordered by n_readings descending, then
    year and month.
    """
    return _monthly_sums(_above(_in_range(temps, first, last), threshold, inclusive), F.lit(1))


def _monthly_sums(rows: DataFrame, n: Column) -> DataFrame:
    return (
        rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.sum(n).alias("n_readings"))
        .orderBy(F.desc("n_readings"), "year", "month")
    )


def station_day_summary(temps: DataFrame, threshold: float = 10.0) -> DataFrame:
    """What the climate questions need of each station-day: min_temp, max_temp and n_above.

    n_above counts the readings above the threshold.  Columns: station,
    date, then these.
    """
    n_above = F.count_if(F.col("value") > threshold).alias("n_above")
    return valued(temps).groupBy("station", "date").agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"), n_above)


def extreme_readings(days: DataFrame) -> DataFrame:
    """The lowest and the highest reading of each station-day: station, date, value.

    They can stand in for all readings wherever only extremes matter.
    """
    return days.select("station", "date", F.explode(F.array("min_temp", "max_temp")).alias("value"))


def monthly_exceedances_of_days(days: DataFrame, first: int = 1950, last: int = 2014) -> DataFrame:
    """As :func:`monthly_exceedances`, from :func:`station_day_summary`."""
    return _monthly_sums(days.where(in_years(first, last) & (F.col("n_above") > 0)), F.col("n_above"))


def monthly_exceeding_stations(
    temps: DataFrame, threshold: float = 10.0, inclusive: bool = False, first: int = 1950, last: int = 2014
) -> DataFrame:
    """Distinct stations with a reading above the threshold per month: year, month, n_stations."""
    return (
        _above(_in_range(temps, first, last), threshold, inclusive)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count_distinct("station").alias("n_stations"))
        .orderBy(F.desc("n_stations"), "year", "month")
    )


def approx_monthly_exceeding_stations(
    temps: DataFrame,
    threshold: float = 10.0,
    inclusive: bool = False,
    first: int = 1950,
    last: int = 2014,
    rsd: float = 0.01,
) -> DataFrame:
    """As :func:`monthly_exceeding_stations` with a HyperLogLog++ distinct count.

    The sketch is merged map-side, so no (month, station) pairs are shuffled;
    the set of months is exact, each count has relative standard error ``rsd``.
    """
    return (
        _above(_in_range(temps, first, last), threshold, inclusive)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.approx_count_distinct("station", rsd).alias("n_stations"))
    )


def monthly_mean_temperature(temps: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """Mean over observed days of the daily midrange, per station and month.

    A day with readings 10, 25 and 22 contributes 17.5: this is not the
    mean of the readings.  Two aggregates, the second over one row per
    station-day.  Columns: year, month, station, avg_temp; avg_temp
    descending, then the keys.
    """
    return _monthly_means(temps, first, last).orderBy(F.desc("avg_temp"), "year", "month", "station")


def _monthly_means(temps: DataFrame, first: int, last: int) -> DataFrame:
    days = daily_range(_in_range(temps, first, last))
    by_month = days.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station")
    return by_month.agg(exact_mean("midrange").alias("avg_temp"))


def monthly_temperature_anomalies(temps: DataFrame, first: int = 1960, last: int = 2014) -> DataFrame:
    """Each station-month's mean against the station's mean for that calendar month.

    Columns: station, year, month, avg_temp, climatology, anomaly.
    """
    means = _monthly_means(temps, first, last)
    clim = means.groupBy("station", "month").agg(F.avg("avg_temp").alias("climatology"))
    return (
        means.join(clim, ["station", "month"])
        .withColumn("anomaly", F.col("avg_temp") - F.col("climatology"))
        .select("station", "year", "month", "avg_temp", "climatology", "anomaly")
    )


def max_daily_totals(precip: DataFrame) -> DataFrame:
    """Each station's largest daily precipitation total: station, max_daily_precip."""
    return daily_totals(precip).groupBy("station").agg(F.max("total_mm").alias("max_daily_precip"))


def screen_stations(
    temps: DataFrame,
    precip: DataFrame,
    temp_band: tuple[float, float] = (25.0, 30.0),
    precip_band: tuple[float, float] = (100.0, 200.0),
    inclusive: bool = True,
) -> DataFrame:
    """Stations whose all-time maximum and largest daily total both lie in band.

    Both sides are aggregated to one row per station and filtered before the
    join, so the join only meets qualifying stations.  Columns: station,
    max_temp, max_daily_precip; station text descending.
    """

    def band(c: str, lo: float, hi: float):
        col = F.col(c)
        return (col >= lo) & (col <= hi) if inclusive else (col > lo) & (col < hi)

    tmax = valued(temps).groupBy("station").agg(F.max("value").alias("max_temp")).where(band("max_temp", *temp_band))
    pmax = max_daily_totals(precip).where(band("max_daily_precip", *precip_band))
    return tmax.join(pmax, "station").select("station", "max_temp", "max_daily_precip").orderBy(F.desc("station"))


def regional_monthly_precipitation(
    precip: DataFrame, region_stations: DataFrame, region: str = "Valmark", first: int = 1993, last: int = 2016
) -> DataFrame:
    """Monthly totals averaged over the region's stations that reported that month.

    The region's station list is cleaned and made distinct, then used as a
    semi-join, so a station listed twice never counts twice.  Columns: year,
    month, avg_precip; newest month first.
    """
    ids = region_station_set(region_stations, region)
    monthly = (
        _in_range(precip, first, last)
        .join(ids, "station", "left_semi")
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station")
        .agg(exact_sum("value").alias("total"))
    )
    return (
        monthly.groupBy("year", "month")
        .agg(F.avg("total").alias("avg_precip"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def regional_monthly_mean_temperature(
    temps: DataFrame, region_stations: DataFrame, region: str = "Valmark", first: int = 1960, last: int = 2014
) -> DataFrame:
    """Mean of the station monthly means over a region's listed stations.

    Columns: year, month, n_stations, avg_temp.
    """
    ids = region_station_set(region_stations, region)
    listed = _in_range(temps, first, last).join(ids, "station", "left_semi")
    means = daily_range(listed).groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "station").agg(
        exact_mean("midrange").alias("avg_temp")
    )
    return means.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("n_stations"), F.avg("avg_temp").alias("avg_temp")
    )


def frost_and_summer_days(temps: DataFrame, frost_below: float = 0.0, summer_from: float = 25.0) -> DataFrame:
    """Per station and year: reporting days, frost days and summer days."""
    days = daily_range(temps)
    return days.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("min_temp") < frost_below, 1)).alias("frost_days"),
        F.count(F.when(F.col("max_temp") >= summer_from, 1)).alias("summer_days"),
    )


def heat_wave_runs(temps: DataFrame, threshold: float = 25.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days whose maximum reaches the threshold.

    Columns: station, start_date, end_date, n_days, peak_temp.
    """
    hot = daily_range(temps).where(F.col("max_temp") >= threshold).select("station", "date", "max_temp")
    return (
        runs_summary(hot, peak_col="max_temp")
        .where(F.col("n_days") >= min_days)
        .select("station", "start_date", "end_date", "n_days", F.col("peak").alias("peak_temp"))
    )


def longest_dry_spell(precip: DataFrame) -> DataFrame:
    """Each station's longest run of consecutive days with a total of exactly 0.

    Among equally long spells the earliest wins.  Columns: station, n_days,
    start_date, end_date.
    """
    dry = daily_totals(precip).where(F.col("total_mm") == 0.0).select("station", "date")
    runs = runs_summary(dry)
    best = runs.groupBy("station").agg(
        F.max(F.struct(F.col("n_days"), F.negative(F.unix_date("start_date")).alias("neg"), "start_date", "end_date")).alias("b")
    )
    return best.select("station", F.col("b.n_days").alias("n_days"), F.col("b.start_date").alias("start_date"), F.col("b.end_date").alias("end_date"))


def station_temperature_trend(temps: DataFrame, min_years: int = 10) -> DataFrame:
    """Least-squares slope of each station's annual mean against the year.

    Columns: station, n_years, first_year, last_year, slope (degrees per year).
    """
    annual = valued(temps).groupBy("station", F.year("date").alias("year")).agg(F.avg("value").alias("mean"))
    return (
        annual.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.regr_slope(F.col("mean"), F.col("year").cast("double")).alias("slope"),
        )
        .where(F.col("n_years") >= min_years)
    )


def station_annual_summary(temps: DataFrame) -> DataFrame:
    """Per station and year: readings, reporting days, min, max and mean value.

    Aggregates per station-day first so distinct days need no separate
    distinct count.
    """
    per_day = valued(temps).groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"), F.sum("value").alias("s")
    )
    return per_day.groupBy("station", F.year("date").alias("year")).agg(
        F.sum("n").alias("n_readings"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("lo").alias("min_temp"),
        F.max("hi").alias("max_temp"),
        (F.sum("s") / F.sum("n")).alias("mean_temp"),
    )


def monthly_station_precipitation(precip: DataFrame) -> DataFrame:
    """Per station and month: total, reporting days and wet days."""
    days = daily_totals(precip)
    return days.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        exact_sum("total_mm").alias("total_mm"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(F.col("total_mm") > 0.0, 1)).alias("wet_days"),
    )


def station_max_daily_precipitation(precip: DataFrame) -> DataFrame:
    """Each station's wettest day total, the first date it occurred and how often."""
    days = daily_totals(precip)
    top = days.groupBy("station").agg(F.max("total_mm").alias("max_daily_precip"))
    return (
        days.join(top, "station")
        .where(F.col("total_mm") == F.col("max_daily_precip"))
        .groupBy("station", "max_daily_precip")
        .agg(F.min("date").alias("max_date"), F.count(F.lit(1)).alias("n_max_days"))
    )


def station_reading_coverage(temps: DataFrame) -> DataFrame:
    """How long and how densely each station reported, counting every row."""
    per_day = temps.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("nv")
    )
    return per_day.groupBy("station").agg(
        F.sum("n").alias("n_rows"),
        F.sum("nv").alias("n_valued"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_distinct(F.year("date")).alias("n_years"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def reporting_gaps(temps: DataFrame, min_gap: int = 30) -> DataFrame:
    """Gaps of at least ``min_gap`` days between consecutive dates with a value."""
    days = valued(temps).select("station", "date").distinct()
    return gaps(days, min_gap)


def hourly_profile(temps: DataFrame) -> DataFrame:
    """Mean value per station and hour of day, over readings with a valid time.

    Readings are summed per (station, time text) first, so the time check
    and parse run once per distinct time of day, not once per reading.
    """
    per_time = valued(temps).groupBy("station", "time").agg(F.count(F.lit(1)).alias("_n"), F.sum("value").alias("_s"))
    hour = hour_of_day("time")
    return (
        per_time.where(hour.isNotNull())
        .groupBy("station", hour.alias("hour"))
        .agg(F.sum("_n").alias("n_readings"), (F.sum("_s") / F.sum("_n")).alias("mean_temp"))
    )


def approx_monthly_quantiles(
    temps: DataFrame, first: int = 1950, last: int = 2014, probs: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per month from mergeable sketches.

    ``percentile_approx`` returns values present in the data, with rank error
    at most n / accuracy.  Columns: year, month, n_values, p10, p50, p90.
    """
    q = F.percentile_approx("value", list(probs), accuracy)
    out = (
        _in_range(temps, first, last)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
    )
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select("year", "month", "n_values", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def dominant_stations(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of all rows, with their row counts.

    The per-station count is a partial aggregate over the pruned station
    column only; its output has one row per station, and the total is the
    sum of those counts, so the whole job is one narrow scan and one small
    shuffle.  Columns: station, n_rows.
    """
    counts = readings.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).scalar()
    return counts.where(F.col("n_rows") >= F.lit(share) * total).select("station", "n_rows")


def heating_degree_days(temps: DataFrame, base: float = 17.0) -> DataFrame:
    """Monthly heating degree days per station: sum of ``max(0, base - daily midrange)``.

    The daily mean is the midrange of the day's readings, as in the monthly
    means; the sum is exact.  Columns: station, year, month, n_days, hdd.
    """
    days = daily_range(temps)
    deficit = F.greatest(F.lit(base) - F.col("midrange"), F.lit(0.0))
    return days.groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), exact_sum(deficit).alias("hdd")
    )


def wet_spell_runs(precip: DataFrame, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with precipitation above 0.

    Columns: station, start_date, end_date, n_days, total_mm.
    """
    wet = daily_totals(precip).where(F.col("total_mm") > 0.0).select("station", "date", "total_mm")
    runs = runs_summary(wet, extra_aggs=[exact_sum("total_mm").alias("total_mm")])
    return runs.where(F.col("n_days") >= min_days).select("station", "start_date", "end_date", "n_days", "total_mm")


def monthly_precipitation_anomalies(precip: DataFrame) -> DataFrame:
    """Each station-month's precipitation total against the station's mean for that calendar month.

    Columns: station, year, month, total_mm, climatology, anomaly.
    """
    monthly = daily_totals(precip).groupBy("station", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        exact_sum("total_mm").alias("total_mm")
    )
    clim = monthly.groupBy("station", "month").agg(F.avg("total_mm").alias("climatology"))
    return (
        monthly.join(clim, ["station", "month"])
        .withColumn("anomaly", F.col("total_mm") - F.col("climatology"))
        .select("station", "year", "month", "total_mm", "climatology", "anomaly")
    )


def frost_free_season(temps: DataFrame, frost_below: float = 0.0) -> DataFrame:
    """Per station and year: last spring frost, first autumn frost and the days between.

    A frost day has a daily minimum below ``frost_below``.  Spring is January
    to June and autumn July to December.  frost_free_days counts the days
    strictly between the two frosts, null when either is missing.  Columns:
    station, year, last_spring_frost, first_autumn_frost, frost_free_days.
    """
    frost = daily_range(temps).where(F.col("min_temp") < frost_below).select("station", "date")
    spring = F.month("date") <= 6
    out = frost.groupBy("station", F.year("date").alias("year")).agg(
        F.max(F.when(spring, F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(~spring, F.col("date"))).alias("first_autumn_frost"),
    )
    return out.withColumn(
        "frost_free_days", (F.datediff("first_autumn_frost", "last_spring_frost") - 1).cast("int")
    )


def growing_degree_days(temps: DataFrame, base: float = 5.0) -> DataFrame:
    """Per station and year: growing degree days, the sum of ``max(0, daily midrange - base)``.

    Columns: station, year, n_days, gdd (an exact sum).
    """
    days = daily_range(temps)
    excess = F.greatest(F.col("midrange") - F.lit(base), F.lit(0.0))
    return days.groupBy("station", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_days"), exact_sum(excess).alias("gdd")
    )


def regional_daily_extremes(temps: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Per region and day, the lowest and highest reading and every station holding it.

    Readings join the cleaned region lists (a station listed in two regions
    counts in both), are reduced to one minimum and maximum per (region,
    date, station), and ``rank() == 1`` per (region, date) keeps ties.
    Columns: region, date, kind ('min' or 'max'), value, station.
    """
    lists = clean_region_lists(region_stations)
    per_station = (
        valued(temps)
        .join(lists, "station")
        .groupBy("region", "date", "station")
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    )
    low = F.struct(F.lit("min").alias("kind"), F.col("lo").alias("value"), F.col("lo").alias("_order"))
    high = F.struct(F.lit("max").alias("kind"), F.col("hi").alias("value"), (-F.col("hi")).alias("_order"))
    both = per_station.select("region", "date", "station", F.inline(F.array(low, high)))
    extremes = extreme_rows(both, ["region", "date", "kind"], "_order", "min")
    return extremes.select("region", "date", "kind", "value", "station")


__all__ = [
    "annual_extremes",
    "annual_extremes_by_station",
    "annual_extreme_stations",
    "monthly_exceedances",
    "station_day_summary",
    "extreme_readings",
    "monthly_exceedances_of_days",
    "monthly_exceeding_stations",
    "approx_monthly_exceeding_stations",
    "monthly_mean_temperature",
    "monthly_temperature_anomalies",
    "max_daily_totals",
    "screen_stations",
    "regional_monthly_precipitation",
    "regional_monthly_mean_temperature",
    "frost_and_summer_days",
    "heat_wave_runs",
    "longest_dry_spell",
    "station_temperature_trend",
    "station_annual_summary",
    "monthly_station_precipitation",
    "station_max_daily_precipitation",
    "station_reading_coverage",
    "reporting_gaps",
    "hourly_profile",
    "approx_monthly_quantiles",
    "dominant_stations",
    "heating_degree_days",
    "wet_spell_runs",
    "monthly_precipitation_anomalies",
    "frost_free_season",
    "growing_degree_days",
    "regional_daily_extremes",
    "daily_range",
    "daily_totals",
]
