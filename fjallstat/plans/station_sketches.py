"""Monthly counts of stations kept up to date batch by batch, from stored sketches.

A sketch stands for the set of stations seen in a month; it stays small
however many there are, and sketches of several batches merge without going
back to the readings.  Each batch has a folder of its own in the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjallstat.functions.timeparse import in_years
from fjallstat.sources.store import path_exists

# 2^14 registers: the standard error of a count is below 1%.
_REGISTERS = 14


class MonthlyStationCounts:
    """Counts of the stations with a reading above a threshold, in a folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, threshold: float = 10.0, first: int = 1950, last: int = 2014):
        self.spark, self.root = spark, root.rstrip("/")
        self.threshold, self.first, self.last = threshold, first, last

    def apply(self, readings: DataFrame, batch_id: str) -> bool:
        """Adds a batch of readings; False, and nothing changes, if the store has a batch of this name.

        A batch that was cut off can be applied again: a station added twice counts once.
        """
        path = f"{self.root}/batch={batch_id}"
        if path_exists(self.spark, f"{path}/_SUCCESS"):
            return False
        warm = readings.where((F.col("value") > self.threshold) & in_years(self.first, self.last))
        # Two sketches a month: counts then always come from merged sketches, and don't depend on the batches.
        half = F.pmod(F.xxhash64("station"), F.lit(2)).alias("half")
        months = warm.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), half)
        months.agg(F.hll_sketch_agg("station", _REGISTERS).alias("stations")).write.mode("append").parquet(path)
        return True

    def monthly(self) -> DataFrame:
        """The counts over all batches: year, month, n_stations.  Months without a warm reading have no row."""
        sketches = self.spark.read.parquet(self.root)
        merged = sketches.groupBy("year", "month").agg(F.hll_union_agg("stations").alias("stations"))
        return merged.select("year", "month", F.hll_sketch_estimate("stations").alias("n_stations"))
