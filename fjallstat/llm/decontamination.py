"""Finding benchmark passages in documents by greedy string tiling.

Running Karp-Rabin tiling marks the longest runs of words that a document and
a benchmark item share, longest first and never overlapping, until no run of
the least length is left.  The share of the item's words under tiles tells a
leak, also when its passages stand in another order or far apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.words import ngram_hashes, utf8_texts, word_hashes

#: Bytes of benchmark text that a task holds; a larger benchmark is searched for in several portions.
PORTION_BYTES = 16_000_000

_TILE = pa.struct([("document", pa.int32()), ("item", pa.int32()), ("words", pa.int32())])
_LEAKS = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))]))
_LEAKS_DDL = "array<struct<item_id:bigint,coverage:double,tiles:array<struct<document:int,item:int,words:int>>>>"


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_run: int = 5, coverage: float = 0.5) -> DataFrame:
    """Documents that hold passages of benchmark items.

    Returns doc_id, item_id, coverage (the share of the item's words under
    tiles) and tiles (the first word in the document and in the item, from 0,
    and the length), one row for each document and item at or above the
    coverage.  Shared runs of fewer than `least_run` words don't count; an
    item with fewer words counts as one run.

    Null and blank texts on either side never match.  Items with equal texts
    are one item, named by their smallest item_id.  Repeated documents each
    get their rows.
    """
    found = [docs.select("doc_id", leaks.alias("leaks")) for leaks in _searches(benchmark, least_run, coverage)]
    return reduce(DataFrame.union, found).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_run: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents without benchmark passages, with their columns as they were."""
    for number, leaks in enumerate(_searches(benchmark, least_run, coverage)):
        # What one portion leaves is written before the next one, so that no task holds two of them.
        docs = (docs.checkpoint() if number else docs).where(F.size(leaks) == 0)
    return docs


def _searches(benchmark: DataFrame, least_run: int, coverage: float) -> Iterator[Column]:
    """For each portion of the items, those that a document's text covers.

    A portion is of bounded size and sent to the tasks once, so the documents
    are neither shuffled nor joined.
    """
    items = benchmark.where("text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = 1 + held // PORTION_BYTES
    dealt = items.withColumn("portion", F.pmod(F.xxhash64("text"), F.lit(portions)))
    for portion in range(portions):
        rows = dealt.where(F.col("portion") == portion).collect()
        shared = benchmark.sparkSession.sparkContext.broadcast([(row["item_id"], row["text"].encode()) for row in rows])
        yield _tiling_udf(shared, least_run, coverage)(F.col("text"))


def _tiling_udf(shared, least_run: int, coverage: float):
    @F.arrow_udf(_LEAKS_DDL)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = BenchmarkItems(shared.value, least_run)
        for batch in batches:
            yield pa.array([items.found_in(text, coverage) for text in utf8_texts(batch)], _LEAKS)

    return leaks


class BenchmarkItems:
    """Benchmark items with an index of their runs of words."""

    def __init__(self, items: list[tuple[int, bytes]], least_run: int):
        held = [(name, word_hashes(text.lower())) for name, text in items]
        held = [(name, words) for name, words in held if len(words)]
        self.names = [name for name, _ in held]
        self.words = [words for _, words in held]
        self.least = np.array([min(least_run, len(words)) for words in self.words], dtype=np.int64)
        self.seeds = {}
        for length in np.unique(self.least):
            own = np.flatnonzero(self.least == length)
            runs = [ngram_hashes(self.words[i], length) for i in own]
            seeds = np.concatenate(runs)
            order = np.argsort(seeds, kind="stable")
            item = np.repeat(own, [len(r) for r in runs])[order]
            at = np.concatenate([np.arange(len(r)) for r in runs])[order]
            self.seeds[int(length)] = seeds[order], item, at

    def found_in(self, text: bytes, coverage: float) -> list[dict]:
        """The items that a text covers, with their tiles."""
        words = word_hashes(text.lower())
        out = []
        for length, (seeds, item, at) in self.seeds.items():
            if len(words) < length:
                continue
            runs = ngram_hashes(words, length)
            hits = np.flatnonzero(seeds[np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)] == runs)
            if len(hits) == 0:
                continue
            hits = hits[np.argsort(runs[hits], kind="stable")]
            shared, first, number = np.unique(runs[hits], return_index=True, return_counts=True)
            begin, end = np.searchsorted(seeds, shared), np.searchsorted(seeds, shared, side="right")
            run = np.repeat(np.arange(len(shared)), end - begin)
            entries = _ranges(begin, end - begin)
            order = np.lexsort((at[entries], item[entries]))
            run, entries = run[order], entries[order]
            for own in np.split(np.arange(len(entries)), np.flatnonzero(np.diff(item[entries])) + 1):
                name, places = item[entries[own[0]]], at[entries[own]]
                # Tiles cover no more of an item than the shared runs do, which a common phrase alone ends here.
                most = length + np.minimum(np.diff(places), length).sum()
                if most < coverage * len(self.words[name]):
                    continue
                times = number[run[own]]
                tiles = greedy_tiles(hits[_ranges(first[run[own]], times)], np.repeat(places, times), length)
                covered = sum(tile["words"] for tile in tiles) / len(self.words[name])
                if covered >= coverage:
                    out.append({"item_id": self.names[name], "coverage": covered, "tiles": tiles})
        return out


def _ranges(first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """`number` integers counted up from each `first`, one range after the other."""
    return np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())


def greedy_tiles(document: np.ndarray, item: np.ndarray, least: int) -> list[dict]:
    """Tiles from the places where runs of `least` words match.

    `document` and `item` hold the first words of each matching run.  The
    longest match is taken first, of equals the first in the document, then
    in the item; its words are marked and take no part in later tiles.
    """
    tiles = []
    while len(document):
        order = np.lexsort((document, document - item))
        document, item = document[order], item[order]
        starts = np.flatnonzero(np.diff(document - item, prepend=np.nan) + (np.diff(document, prepend=-2) != 1))
        lengths = np.diff(starts, append=len(document)) + least - 1
        best = np.lexsort((item[starts], document[starts], -lengths))[0]
        d, i, n = int(document[starts[best]]), int(item[starts[best]]), int(lengths[best])
        tiles.append({"document": d, "item": i, "words": n})
        free = (document + least <= d) | (document >= d + n)
        free &= (item + least <= i) | (item >= i + n)
        document, item = document[free], item[free]
    return tiles
