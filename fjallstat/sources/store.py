"""Parquet folders used as tables: existence checks and idempotent appends."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder rather than one file; an error if it does not exist."""
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def replace_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    """Replaces the partitions of a Parquet table that ``rows`` touches, whole, and keeps the others.

    ``rows`` may read the table itself.  They are first written beside it;
    only then are the partitions overwritten.  If the overwrite is cut off,
    the copy is complete, and :func:`finish_replacement` repeats it, so no
    stored row is lost.
    """
    spark = rows.sparkSession
    copy = f"{path}.replacement"
    rows.write.mode("overwrite").parquet(copy)
    _overwrite_partitions(spark.read.parquet(copy), path, partition_col)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(copy)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def finish_replacement(spark: SparkSession, path: str, partition_col: str) -> None:
    """Repeats an overwrite that a crash may have cut off; call it before reading a table to update it.

    The copy stays until the next replacement writes over it, which changes
    nothing: repeating the same overwrite gives the same table.
    """
    copy = f"{path}.replacement"
    if path_exists(spark, f"{copy}/_SUCCESS"):
        _overwrite_partitions(spark.read.parquet(copy), path, partition_col)


def _overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> None:
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty DataFrame of ``schema`` if absent."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(
    spark: SparkSession, rows: DataFrame, path: str, key: str, schema: T.StructType, key_floor=None
) -> int:
    """Appends the rows whose ``key`` the table does not hold yet; returns how many.

    Rerunning with the same rows appends nothing, so a retried load never
    duplicates.  The stored keys are listed when the plan is built and the
    appended files appear only when the write commits, so the write never
    sees its own output.  The new rows are persisted (keeping their lineage,
    so a lost executor recomputes them) for the count and the write.  With
    ``key_floor`` (the smallest key among ``rows``) only stored keys from the
    floor up are compared, which Parquet statistics turn into skipped files
    when keys grow with delivery order.
    """
    existing = read_or_empty(spark, path, schema).select(key)
    if key_floor is not None:
        existing = existing.where(F.col(key) >= F.lit(key_floor))
    new = rows.select(*schema.fieldNames()).join(existing, key, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = new.count()
        if n or not path_exists(spark, path):
            new.write.mode("append").parquet(path)
    finally:
        new.unpersist()
    return n
