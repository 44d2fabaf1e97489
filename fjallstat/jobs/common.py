"""Helpers shared by the job entry points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from fjallstat.session import new_folder
from fjallstat.sources.sinks import read_text_result, write_text


def export_text(spark: SparkSession, df: DataFrame, label: str, order: list[Column | str]) -> DataFrame:
    """Writes a sorted result as semicolon-separated text in a new folder.

    Returns the rows read back from the written files with the result's
    schema and order, so the heavy plan runs once and what the caller sees
    is exactly what was written.
    """
    path = new_folder(spark, label)
    write_text(df, path)
    return read_text_result(spark, path, df.schema).orderBy(*order)
