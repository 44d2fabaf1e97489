"""Compression of vectors to short codes: one codebook for each part of the vectors.

Vectors are cut into equal consecutive parts, and each part is replaced by the
number of its nearest codebook entry.  Codebooks are learned by Lloyd's rounds:
assign every part, then move each entry to the mean of its parts.  All of it
runs on integers, so the result doesn't depend on how the vectors are dealt
over the tasks.

The parts are put into trees once and written down.  A round compares these
trees with a tree of the codebook (see part_trees), adds up sums within the
tasks and sends one row per entry and task to the shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.part_trees import Tree, build_tree, nearest_entries
from fjallstat.session import new_folder

#: Components beyond this have squared distances that no long can hold.
GREATEST = 2.0**17

_BLOCK = 4096
_LEAF = 64
_TREE = {"order": np.int32, "points": np.int32, "low": np.int32, "high": np.int32, "sums": np.int64}
_TREE_TYPE = pa.list_(pa.struct([(name, pa.binary()) for name in _TREE]))
_TREES = f"trees array<struct<{','.join(f'{name}:binary' for name in _TREE)}>>"


@dataclass(frozen=True)
class Codebooks:
    """The entries as integers: entries[part, entry, position]."""

    entries: np.ndarray
    scale: int

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Vectors close to those that had these codes (a row of entry numbers each)."""
        parts = [own[codes[:, i]] for i, own in enumerate(self.entries)]
        return (np.concatenate(parts, axis=1) + 0.5) / self.scale

    def sha256(self) -> str:
        """A digest of all components as decimal numbers, comma-joined in order."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers below GREATEST."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < GREATEST, F.lit(False)) & ~F.isnan(x)), F.lit(False))


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, with the codebooks: (vec_id, label, codes, error).

    `vectors` has vec_id, embedding and label; other columns are left out.
    Each component x counts as the integer floor(scale * x).  The codebooks
    start as the parts of the vectors with the smallest vec_ids (equal ones:
    the smaller vector first).  After each round an entry is the floored mean
    of its parts; an entry without parts stays.  codes holds an entry number
    for each part, and error the squared distance in integers.

    Left out are vectors that are null, hold nulls or components that aren't
    finite or reach GREATEST, or whose length isn't the most frequent one
    that can be cut into equal parts.  Without any vector the result is empty.
    """
    spark = vectors.sparkSession
    kept = vectors.select("vec_id", "label", "embedding").where(usable_vector(F.col("embedding")))
    lengths = kept.groupBy(F.size("embedding").alias("length")).count().where((F.col("length") > 0) & (F.col("length") % parts == 0))
    length = lengths.orderBy(F.desc("count"), "length").first()
    if length is None:
        result = kept.select("vec_id", "label", F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return result.where("false"), Codebooks(np.zeros((parts, 0, 0), dtype=np.int64), scale)
    kept = kept.where(F.size("embedding") == length["length"])
    first = kept.orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()
    start = _integers(np.array([row["embedding"] for row in first]), scale)
    books = np.stack(np.split(start, parts, axis=1))

    folder = new_folder(spark, "part-trees")
    named = ", ".join(f"{c}s array<{kept.schema[c].dataType.simpleString()}>" for c in ("vec_id", "label"))
    kept.mapInArrow(_trees_of(parts, scale), f"{named}, {_TREES}").write.parquet(folder)
    blocks = spark.read.parquet(folder)
    for _ in range(rounds):
        books = _moved(blocks.select("trees"), books)
    simple = ", ".join(f"{c} {kept.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    coded = blocks.mapInArrow(_coded_by(books), f"{simple}, codes array<int>, error long")
    return coded, Codebooks(books, scale)


def _integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int64)


def _trees_of(parts: int, scale: int):
    """Turns rows into blocks: the ids and labels of up to 4,096 vectors, and a tree for each part."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK):
                block = batch.slice(at, _BLOCK)
                vectors = _integers(block.column(2).flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1), scale)
                trees = [build_tree(own, _LEAF) for own in np.split(vectors, parts, axis=1)]
                stored = [{name: getattr(tree, name).astype(kind).tobytes() for name, kind in _TREE.items()} for tree in trees]
                one = pa.array([0, block.num_rows], pa.int32())
                columns = [pa.ListArray.from_arrays(one, block.column(i)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([stored], _TREE_TYPE)], names=["vec_ids", "labels", "trees"])

    return build


def _read_tree(stored: dict[str, bytes], size: int) -> Tree:
    """A tree written by _trees_of, its points of `size` components each."""
    arrays = {name: np.frombuffer(stored[name], dtype=kind).astype(np.int64) for name, kind in _TREE.items()}
    return Tree(_LEAF, arrays.pop("order"), **{name: array.reshape(-1, size) for name, array in arrays.items()})


def _moved(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry at the floored mean of its parts."""
    parts, entries, size = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, size + 1), dtype=np.int64)
        for batch in batches:
            for trees in batch.column(0):
                for total, stored, own in zip(totals, trees.as_py(), books, strict=True):
                    _, sums, counts = nearest_entries(_read_tree(stored, size), own)
                    total += np.column_stack([sums, counts])
        part, entry = np.nonzero(totals[:, :, -1])
        rows = [pa.array(part), pa.array(entry), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, names=["part", "entry", "total"])

    added = blocks.mapInArrow(add_up, "part long, entry long, total array<long>").groupBy("part", "entry")
    # One row for each entry: their number is a setting and doesn't grow with the vectors.
    moved = books.copy()
    for row in added.agg(F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(size + 1)]).alias("total")).collect():
        *sums, count = row["total"]
        moved[row["part"], row["entry"]] = np.array(sums) // count
    return moved


def _coded_by(books: np.ndarray):
    """Turns blocks back into rows: vec_id, label, the nearest entries and the error."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                block = batch.slice(at, 1)
                vec_ids, labels = block.column(0).flatten(), block.column(1).flatten()
                codes = np.empty((len(vec_ids), len(books)), dtype=np.int32)
                error = np.zeros(len(vec_ids), dtype=np.int64)
                for i, (stored, own) in enumerate(zip(block.column(2)[0].as_py(), books, strict=True)):
                    tree = _read_tree(stored, own.shape[1])
                    nearest, _, _ = nearest_entries(tree, own)
                    codes[tree.order, i] = nearest
                    error[tree.order] += ((tree.points - own[nearest]) ** 2).sum(axis=1)
                columns = [vec_ids, labels, pa.array(list(codes), pa.list_(pa.int32())), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "codes", "error"])

    return code


def with_label_error(coded: DataFrame) -> DataFrame:
    """The coded vectors with label_error, the error summed over equal labels (nulls are equal here).

    Labels with a thousandth of all rows or more are a thousand at most, so
    their sums are broadcast; the rows of such a label never meet in one
    task.  The other labels are joined by a shuffle.
    """
    coded = coded.checkpoint()
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count("*").alias("rows")).checkpoint()
    frequent = F.col("rows") * 1000 >= coded.count()
    large = totals.where(frequent).select(F.col("label").alias("large"), F.col("label_error").alias("large_error"))
    small = totals.where(~frequent).select(F.col("label").alias("small"), F.col("label_error").alias("small_error"))
    found = coded.join(F.broadcast(large), F.col("label").eqNullSafe(F.col("large")), "left").drop("large")
    rest = found.where("large_error IS NULL").drop("large_error")
    rest = rest.join(small, F.col("label").eqNullSafe(F.col("small"))).drop("small")
    return found.where("large_error IS NOT NULL").withColumnRenamed("large_error", "label_error").union(
        rest.withColumnRenamed("small_error", "label_error")
    )
