"""Climate questions over the readings tables of a data folder.

Years, thresholds and regions named in a job's description are its defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjallstat.jobs.common import export_text
from fjallstat.plans import climate, maps
from fjallstat.plans.regions import clean_region_lists
from fjallstat.plans.return_levels import precipitation_return_levels as return_levels
from fjallstat.plans.trends import robust_trend
from fjallstat.session import new_folder
from fjallstat.sources.sinks import read_text_result, write_text
from fjallstat.sources.tables import Tables


def annual_temperature_extremes(
    spark: SparkSession, data_dir: str, *, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Lowest and highest reading per year, 1950-2014, exported as text."""
    t = Tables(spark, data_dir)
    df = climate.annual_extremes(t.temperature, first_year, last_year)
    return export_text(spark, df, "annual_temperature_extremes", [F.desc("max_temp"), "year"])


def annual_extremes_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's lowest and highest value per year, 1950-2014."""
    return climate.annual_extremes_by_station(Tables(spark, data_dir).temperature)


def annual_max_temperature_stations(
    spark: SparkSession, data_dir: str, *, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Stations holding each year's highest reading, ties kept, exported as text."""
    df = climate.annual_extreme_stations(Tables(spark, data_dir).temperature, "max", first_year, last_year)
    return export_text(spark, df, "annual_max_temperature_stations", [F.desc("value"), "year", "station"])


def annual_min_temperature_stations(
    spark: SparkSession, data_dir: str, *, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Stations holding each year's lowest reading, ties kept, exported as text."""
    df = climate.annual_extreme_stations(Tables(spark, data_dir).temperature, "min", first_year, last_year)
    return export_text(spark, df, "annual_min_temperature_stations", [F.desc("value"), "year", "station"])


def monthly_warm_reading_counts(
    spark: SparkSession, data_dir: str, *, threshold: float = 10.0, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Readings above 10 degrees per month, 1950-2014, exported as text."""
    df = climate.monthly_exceedances(Tables(spark, data_dir).temperature, threshold, False, first_year, last_year)
    return export_text(spark, df, "monthly_warm_reading_counts", [F.desc("n_readings"), "year", "month"])


def monthly_warm_reading_counts_inclusive(
    spark: SparkSession, data_dir: str, *, threshold: float = 10.0, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Readings at or above 10 degrees per month, 1950-2014."""
    return climate.monthly_exceedances(Tables(spark, data_dir).temperature, threshold, True, first_year, last_year)


def monthly_warm_station_counts(
    spark: SparkSession, data_dir: str, *, threshold: float = 10.0, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Distinct stations with a reading above 10 degrees per month, exported as text."""
    df = climate.monthly_exceeding_stations(Tables(spark, data_dir).temperature, threshold, False, first_year, last_year)
    return export_text(spark, df, "monthly_warm_station_counts", [F.desc("n_stations"), "year", "month"])


def monthly_warm_station_counts_inclusive(
    spark: SparkSession, data_dir: str, *, threshold: float = 10.0, first_year: int = 1950, last_year: int = 2014
) -> DataFrame:
    """Distinct stations with a reading at or above 10 degrees per month."""
    return climate.monthly_exceeding_stations(Tables(spark, data_dir).temperature, threshold, True, first_year, last_year)


def approx_monthly_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based count of stations above 10 degrees per month."""
    return climate.approx_monthly_exceeding_stations(Tables(spark, data_dir).temperature)


def monthly_station_mean_temperature(
    spark: SparkSession, data_dir: str, *, first_year: int = 1960, last_year: int = 2014
) -> DataFrame:
    """Mean daily midrange per station and month, 1960-2014, exported as text."""
    df = climate.monthly_mean_temperature(Tables(spark, data_dir).temperature, first_year, last_year)
    return export_text(spark, df, "monthly_station_mean_temperature", [F.desc("avg_temp"), "year", "month", "station"])


def monthly_station_mean_temperature_from_1950(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily midrange per station and month, 1950-2014."""
    return climate.monthly_mean_temperature(Tables(spark, data_dir).temperature, 1950, 2014)


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-month means against each station's calendar-month climatology."""
    return climate.monthly_temperature_anomalies(Tables(spark, data_dir).temperature)


def screen_stations_heat_and_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with maximum in [25, 30] and wettest day in [100, 200] mm, exported as text."""
    t = Tables(spark, data_dir)
    df = climate.screen_stations(t.temperature, t.precipitation, inclusive=True)
    return export_text(spark, df, "screen_stations_heat_and_rain", [F.desc("station")])


def screen_stations_heat_and_rain_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the closed-band screen, with both bands open."""
    t = Tables(spark, data_dir)
    return climate.screen_stations(t.temperature, t.precipitation, inclusive=False)


def regional_monthly_precipitation(
    spark: SparkSession, data_dir: str, *, region: str = "Valmark", first_year: int = 1993, last_year: int = 2016
) -> DataFrame:
    """Mean monthly precipitation over the Valmark stations, 1993-2016, exported as text."""
    t = Tables(spark, data_dir)
    df = climate.regional_monthly_precipitation(t.precipitation, t.region_stations, region, first_year, last_year)
    return export_text(spark, df, "regional_monthly_precipitation", [F.desc("year"), F.desc("month")])


def regional_monthly_mean_temperature(
    spark: SparkSession, data_dir: str, *, region: str = "Valmark", first_year: int = 1960, last_year: int = 2014
) -> DataFrame:
    """Mean of station monthly means over the Valmark stations, 1960-2014."""
    t = Tables(spark, data_dir)
    return climate.regional_monthly_mean_temperature(t.temperature, t.region_stations, region, first_year, last_year)


def load_region_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, distinct station ids per region."""
    return clean_region_lists(Tables(spark, data_dir).region_stations)


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest, highest and midrange temperature per station-day."""
    return climate.daily_range(Tables(spark, data_dir).temperature)


def daily_precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation per station-day."""
    return climate.daily_totals(Tables(spark, data_dir).precipitation)


def frost_and_summer_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting, frost and summer days per station and year."""
    return climate.frost_and_summer_days(Tables(spark, data_dir).temperature)


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive days reaching 25 degrees."""
    return climate.heat_wave_runs(Tables(spark, data_dir).temperature, 25.0, 3)


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's longest run of consecutive dry reported days."""
    return climate.longest_dry_spell(Tables(spark, data_dir).precipitation)


def station_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of annual means for stations with ten or more years."""
    return climate.station_temperature_trend(Tables(spark, data_dir).temperature, 10)


def station_annual_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, days, min, max and mean per station and year."""
    return climate.station_annual_summary(Tables(spark, data_dir).temperature)


def monthly_station_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly total, reporting days and wet days per station."""
    return climate.monthly_station_precipitation(Tables(spark, data_dir).precipitation)


def station_max_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's wettest day total, first date and number of such days."""
    return climate.station_max_daily_precipitation(Tables(spark, data_dir).precipitation)


def station_reading_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, value, day and year counts and date span per station."""
    return climate.station_reading_coverage(Tables(spark, data_dir).temperature)


def temperature_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of 30 days or more between dates with a temperature value."""
    return climate.reporting_gaps(Tables(spark, data_dir).temperature, 30)


def hourly_temperature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per station and hour of day."""
    return climate.hourly_profile(Tables(spark, data_dir).temperature)


def approx_monthly_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile per month, 1950-2014."""
    return climate.approx_monthly_quantiles(Tables(spark, data_dir).temperature)


def approx_dominant_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations delivering at least 1% of the temperature rows."""
    return climate.dominant_stations(Tables(spark, data_dir).temperature, 0.01)


def export_results_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the monthly station means as ordered text part files and reads them back."""
    df = climate.monthly_mean_temperature(Tables(spark, data_dir).temperature, 1960, 2014)
    return export_text(spark, df, "export", [F.desc("avg_temp"), "year", "month", "station"])


def run_climate_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the five climate questions and writes each result to its own new folder.

    The questions: annual extremes (with the stations holding them), warm
    readings and warm stations per month, monthly station means, the heat
    and rain screen, and the regional monthly precipitation.  Each readings
    table is read once, into a summary of station-days that all questions
    use.  Returns one row per written result: question, name, folder, n_rows.
    """
    t = Tables(spark, data_dir)
    base, summary = new_folder(spark, "climate_questions"), new_folder(spark, "station_days")
    climate.station_day_summary(t.temperature).write.parquet(f"{summary}/temperature")
    climate.daily_totals(t.precipitation).write.parquet(f"{summary}/precipitation")
    days = spark.read.parquet(f"{summary}/temperature")
    temps = climate.extreme_readings(days)
    precip = spark.read.parquet(f"{summary}/precipitation").withColumnRenamed("total_mm", "value")
    results = [
        (1, "annual_temperature_extremes", climate.annual_extremes(temps)),
        (1, "annual_max_temperature_stations", climate.annual_extreme_stations(temps, "max")),
        (1, "annual_min_temperature_stations", climate.annual_extreme_stations(temps, "min")),
        (2, "monthly_warm_reading_counts", climate.monthly_exceedances_of_days(days)),
        (2, "monthly_warm_station_counts", climate.monthly_exceeding_stations(temps)),
        (3, "monthly_station_mean_temperature", climate.monthly_mean_temperature(temps)),
        (4, "screen_stations_heat_and_rain", climate.screen_stations(temps, precip)),
        (5, "regional_monthly_precipitation", climate.regional_monthly_precipitation(precip, t.region_stations)),
    ]
    rows = []
    for number, name, df in results:
        path = f"{base}/{name}"
        write_text(df, path)
        rows.append((number, name, path, read_text_result(spark, path, df.schema).count()))
    return spark.createDataFrame(rows, "question int, name string, folder string, n_rows bigint")


def heating_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly heating degree days per station against a 17 degree base."""
    return climate.heating_degree_days(Tables(spark, data_dir).temperature, 17.0)


def wet_spell_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive wet days per station, with their totals."""
    return climate.wet_spell_runs(Tables(spark, data_dir).precipitation, 3)


def monthly_precipitation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly station precipitation against the station's calendar-month mean."""
    return climate.monthly_precipitation_anomalies(Tables(spark, data_dir).precipitation)


def frost_free_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last spring frost, first autumn frost and frost-free days per station and year."""
    return climate.frost_free_season(Tables(spark, data_dir).temperature)


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing degree days above 5 degrees per station and year."""
    return climate.growing_degree_days(Tables(spark, data_dir).temperature, 5.0)


def regional_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest reading per region and day, with the stations holding them."""
    t = Tables(spark, data_dir)
    return climate.regional_daily_extremes(t.temperature, t.region_stations)


def precipitation_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily precipitation that each station should expect once in 10, 50 and 100 years."""
    return return_levels(Tables(spark, data_dir).precipitation)


def robust_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trend of annual means with a rank test, for stations with ten or more years."""
    return robust_trend(Tables(spark, data_dir).temperature, 10)


def monthly_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean temperatures at whole degrees of latitude 55-69 and longitude 11-24."""
    t = Tables(spark, data_dir)
    return maps.monthly_temperature_grid(t.temperature, t.stations)


def regional_climate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly temperature, anomaly and precipitation of every region, exported as text."""
    t = Tables(spark, data_dir)
    report = maps.regional_climate_report(t.temperature, t.precipitation, t.region_stations)
    return export_text(spark, report, "regional_climate_report", ["region", "year"])
