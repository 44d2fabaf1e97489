"""Kernel-regression temperature forecasts over a data folder.

The standard forecast is for latitude 58.4274, longitude 14.826 on
2014-11-04 at eleven times of day, with widths 480 km, 6 days and 3 hours,
from readings dated strictly before the target date.  The jobs for a single
place take another one as ``target``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjallstat.functions.timeparse import in_years
from fjallstat.plans import forecast as fc
from fjallstat.plans import temperature_model as tm
from fjallstat.session import new_folder
from fjallstat.sources.sinks import format_lines, write_lines
from fjallstat.sources.tables import Tables

log = logging.getLogger(__name__)

# Width grid scored by the bandwidth selection.
KM_WIDTHS = (240.0, 480.0, 960.0)
DAY_WIDTHS = (3.0, 6.0, 12.0)
HOUR_WIDTHS = (1.5, 3.0, 6.0)


def forecast_features(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Usable readings before the target date with km, days and seconds.

    Readings of stations without a position are left out.  Their number is
    the observed metric ``left_out`` of ``forecast_features``, which Spark
    reports to the session's query listeners when the result is computed, so
    a shrinking register shows up without a pass of its own.
    """
    t = Tables(spark, data_dir)
    found = fc.forecast_features(t.temperature, t.stations, target.latitude, target.longitude, target.date, on_missing="keep")
    counted = found.observe("forecast_features", F.count_if(F.col("km").isNull()).alias("left_out"))
    return counted.where("km IS NOT NULL").select("station", "date", "seconds", "value", "km", "days")


def _forecast(
    spark: SparkSession, data_dir: str, same_day: bool, target: fc.Target = fc.Target(), fraction: float = 1.0
) -> DataFrame:
    t = Tables(spark, data_dir)
    widths = fc.Widths(target.km, target.days, target.hours)
    sums = fc.time_of_day_sums(
        t.temperature, t.stations, target.latitude, target.longitude, target.date, widths, same_day, fraction
    )
    return fc.forecasts_from_sums(sums, widths, fc.DEFAULT_HOURS)


def kernel_forecast_sum(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Additive-kernel forecast per hour: hour, prediction."""
    return _forecast(spark, data_dir, False, target).select("hour", F.col("sum_prediction").alias("prediction"))


def kernel_forecast_product(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Product-kernel forecast per hour: hour, prediction."""
    return _forecast(spark, data_dir, False, target).select("hour", F.col("product_prediction").alias("prediction"))


def kernel_forecast_sum_same_day(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Additive-kernel forecast that also uses earlier readings of the target day."""
    return _forecast(spark, data_dir, True, target).select("hour", F.col("sum_prediction").alias("prediction"))


def kernel_forecast_product_same_day(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Product-kernel forecast that also uses earlier readings of the target day."""
    return _forecast(spark, data_dir, True, target).select("hour", F.col("product_prediction").alias("prediction"))


def compare_kernel_forecasts(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Both forecasts per hour and their difference, from one aggregation."""
    return fc.compare_forecasts(_forecast(spark, data_dir, False, target))


def sampled_kernel_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forecasts from a repeatable 10% sample of reading slots (seed 0)."""
    return _forecast(spark, data_dir, False, fraction=0.1)


def write_forecast_lines(spark: SparkSession, data_dir: str, *, target: fc.Target = fc.Target()) -> DataFrame:
    """Writes ``HH:mm:ss<TAB>prediction`` lines, one folder per kernel.

    Returns the lines read back: kernel, line.
    """
    base = new_folder(spark, "forecast_lines")
    both = _forecast(spark, data_dir, False, target).checkpoint()
    hhmmss = F.format_string("%02d:00:00", F.col("hour"))
    out = []
    for kernel, col in (("sum", "sum_prediction"), ("product", "product_prediction")):
        lines = format_lines(both.orderBy("hour").select(hhmmss.alias("time"), F.col(col).alias("p")), ["time", "p"])
        path = write_lines(lines, f"{base}/{kernel}")
        out.append(spark.read.text(path).select(F.lit(kernel).alias("kernel"), F.col("value").alias("line")))
    return out[0].unionByName(out[1]).orderBy("kernel", "line")


def forecast_at_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive-kernel forecast at every positioned station: station, hour, prediction."""
    t = Tables(spark, data_dir)
    targets = fc.station_targets(t.stations)
    preds = fc.multi_target_forecasts(t.temperature, t.stations, targets, fc.DEFAULT_TARGET[2])
    return preds.select(F.col("target_id").alias("station"), "hour", F.col("sum_prediction").alias("prediction"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forecasts against observed grid-hour means per station on the target date."""
    t = Tables(spark, data_dir)
    bt = fc.backtest(t.temperature, t.stations, fc.DEFAULT_TARGET[2])
    return bt.drop("date", "width_km", "width_days", "width_hours")


def forecast_backtest_over_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both forecasts against observed grid-hour means for each day of 2014-11-01 to 2014-11-07."""
    t = Tables(spark, data_dir)
    week = [fc.DEFAULT_TARGET[2].replace(day=d) for d in range(1, 8)]
    return fc.backtest(t.temperature, t.stations, week).drop("width_km", "width_days", "width_hours")


def _width_grid_scores(spark: SparkSession, data_dir: str, dates) -> DataFrame:
    t = Tables(spark, data_dir)
    bt = fc.backtest(t.temperature, t.stations, dates, fc.DEFAULT_HOURS, KM_WIDTHS, DAY_WIDTHS, HOUR_WIDTHS)
    scores = fc.bandwidth_scores(bt)
    combos = spark.createDataFrame(
        [(k, a, b, c) for k in ("sum", "product") for a in KM_WIDTHS for b in DAY_WIDTHS for c in HOUR_WIDTHS],
        "kernel string, width_km double, width_days double, width_hours double",
    )
    keys = ["kernel", "width_km", "width_days", "width_hours"]
    return combos.join(scores, keys, "left").select(
        *keys,
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        "mae",
        F.coalesce(F.col("best"), F.lit(False)).alias("best"),
    )


def forecast_bandwidth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest error of 27 width combinations per kernel, best marked per kernel."""
    return _width_grid_scores(spark, data_dir, fc.DEFAULT_TARGET[2])


def forecast_bandwidth_selection_over_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The width grid scored over every (station, date, hour) of 2014-11-01 to 2014-11-07."""
    week = [fc.DEFAULT_TARGET[2].replace(day=d) for d in range(1, 8)]
    return _width_grid_scores(spark, data_dir, week)


def learn_temperature_model(spark: SparkSession, data_dir: str, *, year: int = 2014, folder: str = "") -> DataFrame:
    """Learns the usual temperature from all earlier years and predicts the readings of ``year``.

    The model is stored in ``folder``/model, and the mean absolute errors of
    the model and of a monthly mean in ``folder``/judgement; a new folder is
    made where it is left out.  Columns: station, date, seconds, value, prediction.
    """
    folder = folder or new_folder(spark, "temperature-model")
    t = Tables(spark, data_dir)
    past = tm.modelled_readings(t.temperature.where(F.col("date") < F.lit(dt.date(year, 1, 1))), t.stations)
    model = tm.train_temperature_model(past)
    model.write().save(f"{folder}/model")
    unseen = tm.modelled_readings(t.temperature.where(in_years(year, year)), t.stations)
    predicted = tm.predict(model, unseen)
    judged = tm.judge(predicted, past)
    log.info("mean absolute error in %d: %s, of the monthly mean: %s", year, judged.model, judged.baseline)
    spark.createDataFrame([(judged.model, judged.baseline)], "model double, baseline double").write.parquet(f"{folder}/judgement")
    return predicted
