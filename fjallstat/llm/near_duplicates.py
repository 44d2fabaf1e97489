"""Near-duplicate documents: a Jaccard join on word n-grams by MinHash banding.

Documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  Equal texts form one class first, so a text copied a
million times is compared once.  Classes whose MinHash signatures agree in a
band of rows are candidates.  Candidates that hang together are gathered, in
blocks of bounded size, and every pair in them is compared on the full n-gram
sets.  Only each class's number of links and a spanning set of links leave a
task, never the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.components import connected_components
from fjallstat.llm.words import ngram_hashes, utf8_texts, word_hashes

#: Classes in a block; a task compares two blocks at most.
BLOCK = 256
#: n-grams compared at a time, which bounds the memory of a comparison.
COLUMNS = 4096


def band_shape(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """Bands and rows that find a pair at the threshold with the given probability.

    More rows in a band mean fewer false candidates, so the shape with the
    most rows that needs no more than `most_hashes` hashes is taken.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall lie between 0 and 1")
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at {threshold}")
    return best


def near_duplicate_classes(
    docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Each document's group of near duplicates and its number of links.

    Returns doc_id, class_id (the smallest doc_id of the documents that hang
    together by links), n_links (long; the other documents at or above the
    threshold, copies included), text_class (long; equal for equal word
    sequences), text_key (xxhash64 of the text) and kept (true for the row that
    stands for its group, and for its exact repeats), one row for each row of
    `docs`.

    Null and blank texts have no words; they are copies of each other and
    link to nothing else.  Texts shorter than an n-gram count as one n-gram.
    Repeated rows count as documents of their own.  A group without any
    doc_id has a null class_id.  Other columns of `docs` are not read.
    """
    bands, rows = band_shape(threshold, recall)
    signed = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
        .mapInArrow(_signer(size, bands, rows), "doc_id long, text_key long, text_class long, bands array<long>")
        .checkpoint()
    )
    classes = signed.groupBy("text_class").agg(
        F.min("doc_id").alias("first_id"), _key_of_first("text_key", "doc_id").alias("first_key"), F.count("*").alias("copies")
    )

    families = connected_components(_candidate_links(signed))
    compared = _compare(docs, signed, classes, families, size, threshold).checkpoint()
    links = compared.groupBy("text_class").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(compared.select(F.col("text_class").alias("a"), F.col("linked").alias("b")))

    found = (
        classes.join(links, "text_class", "left")
        .join(groups.withColumnRenamed("node", "text_class"), "text_class", "left")
        .withColumn("component", F.coalesce("component", "text_class"))
    )
    heads = found.groupBy("component").agg(
        F.min("first_id").alias("class_id"), _key_of_first("first_key", "first_id").alias("kept_key")
    )
    found = (
        found.join(heads, "component")
        .select("text_class", "class_id", "kept_key", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .checkpoint()
    )
    kept = F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("kept_key"))
    return signed.join(found, "text_class").select("doc_id", "class_id", "n_links", "text_class", "text_key", kept.alias("kept"))


def _key_of_first(key: str, doc_id: str) -> Column:
    """The text key that goes with the smallest doc_id, or the smallest key if no row has a doc_id."""
    return F.coalesce(F.min_by(key, doc_id), F.min(key))


def keep_one_of_each(docs: DataFrame, size: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """The documents without their near duplicates: the smallest doc_id of each group stays.

    All columns of `docs` are kept.  Of rows that repeat a doc_id and its
    text, one stays.  A row without a doc_id stays only if its whole group
    has none, and then one of them does.
    """
    classes = near_duplicate_classes(docs, size, threshold, recall)
    dropped = classes.where("NOT kept").select(F.col("doc_id").alias("dropped_id"), F.col("text_key").alias("dropped_key")).distinct()
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_key") == F.col("dropped_key"))
    return rows.join(dropped, same, "left_anti").dropDuplicates(["doc_id", "text_key"]).select("document.*")


def _text_class(text: bytes) -> int:
    """A 63-bit name for a text's word sequence."""
    return int.from_bytes(blake2b(b" ".join(text.split()), digest_size=8).digest(), "little") >> 1


def _signer(size: int, bands: int, rows: int):
    """A task that gives each document its text class and the hash of each band."""
    multipliers = np.random.default_rng(11).integers(1, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def band_hashes(text: bytes) -> np.ndarray:
        grams = ngram_hashes(word_hashes(text), size)
        if len(grams) == 0:
            return np.empty(0, dtype=np.int64)
        short = (grams >> np.uint64(32)).astype(np.uint32)
        lowest = np.full(bands * rows, 2**32 - 1, dtype=np.uint32)
        for start in range(0, len(short), 2048):
            part = short[start : start + 2048]
            np.minimum(lowest, np.multiply.outer(multipliers, part).min(axis=1), out=lowest)
        out = np.arange(bands, dtype=np.uint64)
        for row in range(rows):
            out = (out ^ lowest[row::rows]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out.view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8_texts(batch.column(2))
            hashes = [band_hashes(text) for text in texts]
            ends = np.cumsum([0, *map(len, hashes)], dtype=np.int32)
            values = np.concatenate([np.empty(0, dtype=np.int64), *hashes])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).cast(pa.int64()),
                    batch.column(1),
                    pa.array([_text_class(text) for text in texts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                names=["doc_id", "text_key", "text_class", "bands"],
            )

    return sign


def _candidate_links(signed: DataFrame) -> DataFrame:
    """Links (a, b) from each class to the smallest class that shares a band with it."""
    members = signed.select("text_class", F.explode("bands").alias("band")).distinct()
    heads = members.groupBy("band").agg(F.min("text_class").alias("head"), F.count("*").alias("n")).where("n > 1")
    return members.join(heads, "band").select(F.col("text_class").alias("a"), F.col("head").alias("b"))


def _compare(
    docs: DataFrame, signed: DataFrame, classes: DataFrame, families: DataFrame, size: int, threshold: float
) -> DataFrame:
    """(text_class, n_links, linked) from comparing all pairs of classes in each family.

    A family larger than a block is dealt into blocks, and each two blocks
    meet in a task of their own.  A class gets one row from each task, with
    the number of documents it links to there and one class it hangs with.
    """
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks"))
    members = (
        families.withColumnRenamed("node", "text_class")
        .join(blocks, "component")
        .join(classes, "text_class")
        .withColumn("block", F.pmod(F.xxhash64("text_class"), "blocks"))
        .checkpoint()
    )
    named = docs.select("doc_id", "text").join(members.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    unnamed = docs.select("doc_id", "text").where("doc_id IS NULL").distinct()
    texts = named.union(unnamed).mapInArrow(_name_texts, "text_class long, text binary")
    dealt = (
        members.join(texts, "text_class")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .select("component", "low", "high", "text_class", "block", "copies", "text")
    )
    return dealt.groupBy("component", "low", "high").applyInPandas(
        _comparer(size, threshold), "text_class long, n_links long, linked long"
    )


def _name_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8_texts(batch.column(1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([_text_class(text) for text in texts], pa.int64()), pa.array(texts, pa.binary())],
            names=["text_class", "text"],
        )


def similarities(sets: list[np.ndarray]) -> np.ndarray:
    """The Jaccard similarity of every two sets of n-gram hashes."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    grams, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = np.bincount(columns, minlength=len(grams)) > 1
    position = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], position[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), COLUMNS):
        first, last = np.searchsorted(columns, [start, start + COLUMNS])
        present = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        present[rows[first:last], columns[first:last] - start] = 1
        common += present @ present.T
    np.fill_diagonal(common, sizes)
    return common / (sizes[:, None] + sizes[None, :] - common)


def _comparer(size: int, threshold: float):
    def compare(members: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates("text_class").sort_values("text_class", ignore_index=True)
        names = members["text_class"].to_numpy()
        blocks = members["block"].to_numpy()
        sets = [np.unique(ngram_hashes(word_hashes(text), size)) for text in members["text"]]
        linked = similarities(sets) >= threshold
        if members["low"].iloc[0] != members["high"].iloc[0]:
            linked &= blocks[:, None] != blocks[None, :]
        np.fill_diagonal(linked, False)
        counts = linked.astype(np.int64) @ members["copies"].to_numpy()
        return pd.DataFrame({"text_class": names, "n_links": counts, "linked": names[_roots(linked)]})

    return compare


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row the smallest row that it hangs together with."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = [first] if root[first] < 0 else []
        while reached:
            root[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0)).tolist()
    return root
