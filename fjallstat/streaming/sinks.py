"""Idempotent micro-batch sinks for ``foreachBatch``.

Spark replays an unfinished micro-batch with the same data after a
restart, so every sink here gives the same table when a batch is written
twice:

* :func:`upsert_by_key` replaces rows by key with the current values a
  stateful aggregation emits in update mode;
* :func:`merge_by_key` merges rows with the stored ones by smallest and
  largest values;
* :func:`append_new_by_key` appends only rows whose key is not stored yet;
* :func:`overwrite_epoch` writes each epoch into its own folder, replacing
  that folder on replay;
* :func:`append_unseen` does the same with the rows that no earlier epoch holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fjallstat.session import work_root
from fjallstat.sources.store import append_new, finish_replacement, path_exists, replace_partitions


def upsert_by_key(path: str, keys: list[str], partition_col: str) -> Callable[[DataFrame, int], None]:
    """A batch function that upserts rows into a Parquet table partitioned by ``partition_col``.

    Only the partitions a batch touches are read and rewritten (dynamic
    partition overwrite); rows of those partitions whose key is not in the
    batch are kept.  Rows are rebalanced by the partition column, so a partition
    is written by few tasks and adaptive execution splits one that is
    oversized.  The merged rows are written beside the table before the
    overwrite, and an overwrite that a crash cut off is repeated before the
    replayed batch, so neither loses stored rows.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        work_root(spark)
        batch = batch.checkpoint()
        if batch.isEmpty():
            return
        finish_replacement(spark, path, partition_col)
        merged = batch
        if path_exists(spark, path):
            touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
            stored = spark.read.parquet(path).where(F.col(partition_col).isin(touched))
            kept = stored.join(batch.select(*keys), keys, "left_anti")
            merged = kept.unionByName(batch)
        replace_partitions(merged, path, partition_col)

    return write


def merge_by_key(path: str, keys: list[str], merges: dict[str, Callable], partition_col: str) -> Callable[[DataFrame, int], None]:
    """A batch function that merges rows with those stored under the same key, column by column.

    ``merges`` names an aggregate for each column.  They must be ones that a
    repeated row doesn't change, such as the largest value, since Spark can
    repeat a batch.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        work_root(spark)
        merged = _merged(batch, [*keys, partition_col], merges).checkpoint()
        finish_replacement(spark, path, partition_col)
        if merged.isEmpty():
            return
        if path_exists(spark, path):
            touched = [r[0] for r in merged.select(partition_col).distinct().collect()]
            stored = spark.read.parquet(path).where(F.col(partition_col).isin(touched))
            merged = _merged(stored.unionByName(merged), [*keys, partition_col], merges)
        replace_partitions(merged, path, partition_col)

    return write


def _merged(rows: DataFrame, keys: list[str], merges: dict[str, Callable]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[merge(c).alias(c) for c, merge in merges.items()])


def append_new_by_key(path: str, key: str, schema: T.StructType) -> Callable[[DataFrame, int], None]:
    """A batch function that appends rows whose ``key`` the table lacks."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            floor = batch.agg(F.min(key)).first()[0]
            if floor is not None:
                append_new(spark, batch, path, key, schema, key_floor=floor)
        finally:
            batch.unpersist()

    return write


def overwrite_epoch(path: str) -> Callable[[DataFrame, int], None]:
    """A batch function that writes each epoch into ``path/epoch=<id>``, replacing it on replay."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")

    return write


def append_unseen(path: str, schema: T.StructType, date_col: str = "date", value_col: str = "value") -> Callable[[DataFrame, int], None]:
    """A batch function that writes each distinct row once, in the folder of the first epoch that brings it.

    Rows are equal when all columns of ``schema`` are, nulls included;
    ``value_col`` keeps the sign of a zero, which grouping drops.  Only
    stored rows between the batch's first and last ``date_col`` are read.
    A batch is compared in parts, as many as its size asks for.
    """
    write_epoch = overwrite_epoch(path)
    columns = schema.fieldNames()
    others = [c for c in columns if c != value_col]

    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Grouping holds the rows of a part twice, so there are two parts for each one that is read.
        parts = max(2 * batch.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
        spread = batch.repartition(parts, *others)
        rows = spread.groupBy(*columns).agg(F.min(value_col).alias("as_read")).withColumn(value_col, F.col("as_read")).select(*columns)
        if epoch_id and path_exists(spark, path):
            first, last = batch.agg(F.min(date_col), F.max(date_col)).first()
            stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])).parquet(path)
            in_reach = F.col(date_col).isNull() | F.col(date_col).between(F.lit(first), F.lit(last))
            earlier = stored.where((F.col("epoch") < epoch_id) & in_reach).select(*[F.col(c).alias(f"_{c}") for c in columns])
            rows = rows.join(earlier, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_anti")
        write_epoch(rows, epoch_id)

    return write
