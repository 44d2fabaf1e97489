"""The learned temperature model: as good as asked for, and blind to the year it is judged on."""

import datetime as dt

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import functions as F

from fjallstat.jobs.forecast import learn_temperature_model
from fjallstat.session import new_folder
from fjallstat.sources.tables import Tables, table_path


def test_model_beats_the_monthly_mean_and_never_sees_the_year(spark, data_root):
    data_dir, changed = f"{data_root}/odd", new_folder(spark, "changed")
    t, folder = Tables(spark, data_dir), new_folder(spark, "model")
    found = learn_temperature_model(spark, data_dir, folder=folder)
    judged = spark.read.parquet(f"{folder}/judgement").first()
    assert judged["model"] <= 0.8 * judged["baseline"]
    assert LinearRegressionModel.load(f"{folder}/model").numFeatures == 74
    assert found.where("prediction IS NULL OR year(date) <> 2014").isEmpty()

    # The same readings, with every value of the judged year and later altered.
    later = F.col("date") >= F.lit(dt.date(2014, 1, 1))
    altered = t.temperature.withColumn("value", F.when(later, F.col("value") / 2 + 1).otherwise(F.col("value")))
    altered.write.parquet(table_path(changed, "temperature_readings"))
    t.stations.write.parquet(table_path(changed, "stations"))
    slots = ["station", "date", "seconds"]
    again = learn_temperature_model(spark, changed).groupBy(slots).agg(F.min("prediction").alias("again"))
    both = found.join(again, slots)
    assert both.count() > 0 and both.where(F.abs(F.col("prediction") - F.col("again")) > 1e-6).isEmpty()
