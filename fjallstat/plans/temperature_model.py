"""A model of the temperature to expect at a place, date and time of day, learned from past readings."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.operators.positions import positioned_stations
from fjallstat.plans.forecast import usable_readings
from fjallstat.session import work_root


@dataclass(frozen=True)
class Judgement:
    """Mean absolute errors of the model and of the learning readings' mean for the calendar month."""

    model: float | None
    baseline: float | None


def modelled_readings(temps: DataFrame, stations: DataFrame, lowest: float = -60.0, highest: float = 50.0) -> DataFrame:
    """Readings to learn from or to judge by: station, date, seconds, value, latitude and longitude.

    They have a value within bounds, a valid time and a station with one clear position.
    """
    return usable_readings(temps.where(F.col("value").between(lowest, highest)), positioned_stations(stations))


def _features(day_of_year: Column) -> Column:
    """The yearly and the daily cycle, each with its first overtone, and how both change with the place."""
    one = [F.lit(1.0)]
    year, day = _cycle(day_of_year / 365.25), _cycle(F.col("seconds") / 86400)
    # Measured from the middle of the country, so that the features are of like size.
    place = [F.col("latitude") - 60, F.col("longitude") - 15]
    features = [a * b * c for a in one + year for b in one + day for c in one + place]
    # The first is constant; the model has an intercept of its own.
    return array_to_vector(F.array(*features[1:]))


def _cycle(share: Column) -> list[Column]:
    return [f(share * (2 * math.pi * n)) for n in (1, 2) for f in (F.sin, F.cos)]


def train_temperature_model(readings: DataFrame) -> LinearRegressionModel:
    """Least squares over all readings (see modelled_readings); write().save(path) stores the model.

    Readings of one place, day of the year and time have the same features.
    Their mean, weighted by their number, stands for them and gives the same model.
    """
    work_root(readings.sparkSession)
    alike = readings.groupBy("latitude", "longitude", F.dayofyear("date").alias("day_of_year"), "seconds")
    means = alike.agg(F.count("*").cast("double").alias("readings"), F.avg("value").alias("value"))
    # The sums over features take long for few bytes, so all cores share them.
    means = means.repartition(readings.sparkSession.sparkContext.defaultParallelism).checkpoint()
    rows = means.select("readings", "value", _features(F.col("day_of_year")).alias("features"))
    return LinearRegression(labelCol="value", weightCol="readings", regParam=1e-6, solver="normal").fit(rows)


def predict(model: LinearRegressionModel, readings: DataFrame) -> DataFrame:
    """The readings with their prediction: station, date, seconds, value, prediction."""
    found = model.transform(readings.withColumn("features", _features(F.dayofyear("date"))))
    return found.select("station", "date", "seconds", "value", "prediction")


def judge(predicted: DataFrame, learned_from: DataFrame) -> Judgement:
    """Compares predictions with the values and with a baseline; `predicted` has date, value and prediction."""
    month = F.month("date").alias("month")
    baseline = learned_from.groupBy(month).agg(F.avg("value").alias("usual"))
    errors = predicted.select(month, "value", "prediction").join(baseline, "month", "left")
    return Judgement(*errors.agg(F.avg(F.abs(F.col("prediction") - F.col("value"))), F.avg(F.abs(F.col("usual") - F.col("value")))).first())

