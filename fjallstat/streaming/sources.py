"""Streaming sources over folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(
    spark: SparkSession, folder: str, schema: T.StructType, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files of a folder as a stream, typed by ``schema``.

    ``file_glob`` picks the files of one table when a folder holds several;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
