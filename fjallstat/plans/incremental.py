"""Monthly station means kept up to date batch by batch.

The store keeps two Parquet tables partitioned by year, the daily minimum
and maximum per station-day and the monthly means of daily midranges, plus
a log of applied batches.  A new batch only rewrites the years it touches:
its daily extremes merge with the stored ones (minimum of minima, maximum
of maxima, which applying twice cannot change), and only the (year, month,
station) means it touches are recomputed from the merged days.  A batch id
already in the log is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjallstat.functions.timeparse import in_years
from fjallstat.operators.daily import exact_mean
from fjallstat.session import work_root
from fjallstat.sources.store import finish_replacement, path_exists, replace_partitions

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("min_temp", T.DoubleType()),
        T.StructField("max_temp", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("applied_at", T.TimestampType()),
    ]
)


class MonthlyMeanStore:
    def __init__(self, spark: SparkSession, root: str, first: int = 1960, last: int = 2014):
        self.spark = spark
        self.root = root.rstrip("/")
        self.first, self.last = first, last
        self.daily_path = f"{self.root}/daily"
        self.monthly_path = f"{self.root}/monthly"
        self.log_path = f"{self.root}/batches"

    def log(self) -> DataFrame:
        """The applied batches: batch_id, n_rows, applied_at."""
        if not path_exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def was_applied(self, batch_id: str) -> bool:
        return not self.log().where(F.col("batch_id") == batch_id).isEmpty()

    def applied(self) -> set[str]:
        """Ids of the applied batches (one row per batch, so small)."""
        return {r.batch_id for r in self.log().select("batch_id").collect()}

    def monthly(self) -> DataFrame:
        """The stored means: year, month, station, avg_temp."""
        return self.spark.read.parquet(self.monthly_path).select(
            F.col("year").cast("int").alias("year"), "month", "station", "avg_temp"
        )

    def apply(self, readings: DataFrame, batch_id: str) -> bool:
        """Applies one batch of readings; returns False when it was applied before."""
        if self.was_applied(batch_id):
            return False
        work_root(self.spark)
        finish_replacement(self.spark, self.daily_path, "year")
        finish_replacement(self.spark, self.monthly_path, "year")
        rows = readings.where(F.col("value").isNotNull() & in_years(self.first, self.last))
        days = (
            rows.groupBy("station", "date")
            .agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
            .withColumn("year", F.year("date"))
            .checkpoint()
        )
        n_rows = readings.count()
        years = [r[0] for r in days.select("year").distinct().collect()]
        if years:
            merged = days
            if path_exists(self.spark, self.daily_path):
                stored = self.spark.read.schema(DAILY_SCHEMA).parquet(self.daily_path).where(F.col("year").isin(years))
                merged = (
                    stored.unionByName(days)
                    .groupBy("station", "date", "year")
                    .agg(F.min("min_temp").alias("min_temp"), F.max("max_temp").alias("max_temp"))
                )
            merged = merged.select(*DAILY_SCHEMA.fieldNames()).checkpoint()
            touched = days.select("year", F.month("date").alias("month"), "station").distinct()
            fresh = (
                merged.withColumn("month", F.month("date"))
                .join(touched, ["year", "month", "station"], "left_semi")
                .groupBy("year", "month", "station")
                .agg(exact_mean((F.col("min_temp") + F.col("max_temp")) / 2).alias("avg_temp"))
            )
            monthly = fresh
            if path_exists(self.spark, self.monthly_path):
                stored_m = self.spark.read.parquet(self.monthly_path).where(F.col("year").isin(years))
                kept = stored_m.join(touched, ["year", "month", "station"], "left_anti")
                monthly = kept.select("year", "month", "station", "avg_temp").unionByName(fresh)
            replace_partitions(monthly, self.monthly_path, "year")
            replace_partitions(merged, self.daily_path, "year")
        entry = self.spark.createDataFrame([(batch_id, n_rows, dt.datetime.now())], LOG_SCHEMA)
        entry.write.mode("append").parquet(self.log_path)
        return True
