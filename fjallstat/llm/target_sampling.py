"""Draws documents that resemble a target corpus: importance resampling on hashed word n-grams.

Each feature bucket gains by how much more frequent it is in the target than
in the documents.  A document weighs the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest scores draws without
replacement, each document in proportion to its importance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.radix_sort import with_ranks
from fjallstat.llm.words import utf8_texts

#: Words are runs of ASCII letters (in lower case), digits and all other characters beyond ASCII.
_AS_WORDS = bytes(ord(c.lower()) if (c := chr(i)).isalnum() or i > 127 else 32 for i in range(128)) + bytes(range(128, 256))


def feature_buckets(text: bytes, longest: int, buckets: int) -> tuple[np.ndarray, int]:
    """The bucket of each run of 1 to `longest` words, repeats included, and the number of words."""
    words = text.translate(_AS_WORDS).split()
    runs = list(map(crc32, words))
    found = list(runs)
    for size in range(2, longest + 1):
        # A checksum goes on where that of the run without its last word ended.
        runs = [crc32(b" " + word, run) for run, word in zip(runs, words[size - 1 :])]
        found += runs
    return np.array(found, dtype=np.int64) % buckets, len(words)


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in utf8_texts(batch.column(0)):
                total += np.bincount(feature_buckets(text, longest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    # One row for each bucket, however many documents there are.
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the source, one added to each count."""
    buckets = len(source)
    of_source, of_target = int(source.sum()) + buckets, int(target.sum()) + buckets
    ratios = [(int(t) + 1) * of_source / ((int(s) + 1) * of_target) for s, t in zip(source, target, strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number, floored, that depends on doc_id and seed alone."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Importance of every document, and ranks of those drawn: (doc_id, n_features, weight, score, rank).

    `docs` has a long doc_id and text, `target` a text.  Of the documents with
    `least_words` words or more, `percent` percent are drawn (rounded down),
    highest score first, ties to the smaller doc_id; the others have no rank.
    Null texts are empty; a text without words weighs 0.  Rows with one
    doc_id are separate documents with the same noise, and those without one
    come last among equals.  To get the texts, join by doc_id.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    kind = pa.struct([("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8_texts(texts):
            own, words = feature_buckets(text, longest, buckets)
            rows.append((words, len(own), int(gains[own].sum()) // max(len(own), 1)))
        return pa.array([dict(zip(("n_words", "n_features", "weight"), row)) for row in rows], kind)

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), weigh("text").alias("found")).select("doc_id", "found.*")
    scored = scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).checkpoint()
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = with_ranks(scored.where(enough).withColumn("descending", -F.col("score")), ["descending", "doc_id"]).drop("descending")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.union(others).select("doc_id", "n_features", "weight", "score", "rank")
