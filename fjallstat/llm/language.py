"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams, ranked.  A document's own
ranking is compared to each profile: every n-gram adds the distance between
its two ranks, or the greatest distance if the profile lacks it.  The language
with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.llm.words import utf8_texts

#: The answer for texts without a letter.
UNDETERMINED = "und"

_BITS = np.uint64(21)
_SPACE = np.uint64(32)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    out = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            out[code] = ord(lower) if len(lower) == 1 else code
    return out


def ngram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The runs of one to three characters in a text's words, and how often each occurs.

    Words are runs of letters in lower case with a space on either side; runs
    that cross a space aren't counted.
    """
    codes = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    codes = np.concatenate([[32], _letters()[codes], [32]]).astype(np.uint64)
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    space = codes == _SPACE
    pairs = codes[:-1] << _BITS | codes[1:]
    triples = pairs[:-1] << _BITS | codes[2:]
    runs = np.sort(np.concatenate([codes[~space], pairs, triples[~space[1:-1]]])) if len(codes) > 1 else codes[:0]
    starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])) if len(runs) else np.empty(0, dtype=np.int64)
    return runs[starts], np.diff(starts, append=len(runs))


def ranked(runs: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by code point."""
    return runs[np.argsort(-counts, kind="stable")[:length]]


def learn_profiles(docs: DataFrame, length: int = 300, documents: int = 2_000) -> dict[str, np.ndarray]:
    """A profile for each language named in lang, from the texts with that lang.

    Of each language about `documents` documents are read, chosen by a hash of
    the doc_id, or all if it has fewer; their n-gram counts are added up by
    Spark.  Rows without lang or text teach nothing.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    shares = known.groupBy("lang").agg((F.lit(documents) / F.count("*")).alias("share"))
    # One row for each language, like the profiles that this returns.  So no text is shuffled.
    chosen = known.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64(F.lit(9), "doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    counted = chosen.select("lang", "text").mapInArrow(_count_texts, "lang string, run long, n long")
    in_lang = Window.partitionBy("lang").orderBy(F.desc("n"), "run")
    top = (
        counted.groupBy("lang", "run")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(in_lang))
        .where(F.col("rank") <= length)
        .toPandas()
        .sort_values(["lang", "rank"])
    )
    return {lang: own["run"].to_numpy(dtype=np.uint64) for lang, own in top.groupby("lang")}


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8_texts(batch.column(1)), strict=True):
            runs, counts = ngram_counts(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(runs.astype(np.int64)), pa.array(counts)],
                names=["lang", "run", "n"],
            )


class RankProfiles:
    """Profiles side by side, to compare a text with all of them at once."""

    def __init__(self, profiles: dict[str, np.ndarray], length: int):
        self.langs, self.length = sorted(profiles), length
        self.runs = np.unique(np.concatenate([np.empty(0, dtype=np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.langs), len(self.runs) + 1), -1)
        for own, lang in zip(self.ranks, self.langs, strict=True):
            own[np.searchsorted(self.runs, profiles[lang])] = np.arange(len(profiles[lang]))

    def nearest(self, text: bytes) -> tuple[str, float]:
        """The language with the least out-of-place distance, and 1 less its share of the greatest."""
        own = ranked(*ngram_counts(text), self.length)
        if len(own) == 0 or not self.langs:
            return UNDETERMINED, 0.0
        column = np.minimum(np.searchsorted(self.runs, own), len(self.runs) - 1)
        column[self.runs[column] != own] = len(self.runs)
        ranks = self.ranks[:, column]
        distances = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(distances.argmin())
        return self.langs[best], 1 - distances[best] / (self.length * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], length: int = 300) -> DataFrame:
    """The documents with lang_pred and score (0 to 1, higher for a closer profile).

    Null texts and texts without a letter get `und` and 0.  Equal distances go
    to the first language by code point.  Columns of `docs` with these names
    are replaced; the others are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = RankProfiles(shared.value, length)
        for batch in batches:
            found = [known.nearest(text) for text in utf8_texts(batch)]
            yield pa.array([{"lang_pred": lang, "score": score} for lang, score in found], kind)

    row = docs.select(F.struct("*").alias("document"), nearest("text").alias("found"))
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return row.select(*kept, "found.lang_pred", "found.score")
