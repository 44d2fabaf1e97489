"""Document fingerprints by winnowing.

All runs of `size` words of a text are hashed.  Of every `window` consecutive
hashes the least is kept, the rightmost of equal ones, together with its
position.  So any passage of size + window - 1 words that two texts share
leaves a hash that both keep, and nothing shorter than `size` words matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.llm.words import word_array

#: The last bits of a hash make room for its place, so that one comparison finds the rightmost least hash.
_PLACES = 2**28


def fingerprint(text: Column, size: int = 5, window: int = 8) -> Column:
    """The kept hashes of a text, in order: array<struct<hash:long, position:int>>.

    Positions count words from 0.  A text with fewer than `size` words has one
    hash, that of all its words; null texts and texts without words have
    none.  Blanks between words make no difference, case does.
    """
    words = F.transform(word_array(text), lambda word: F.xxhash64(word))
    return _let(words, lambda hashed: _let(_run_hashes(hashed, size), lambda runs: _winnow(runs, window)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes, 0 to 1; two empty fingerprints are alike."""

    def compare(both: Column) -> Column:
        shared = F.size(F.array_intersect(both["a"], both["b"]))
        return F.coalesce(F.try_divide(shared, F.size(both["a"]) + F.size(both["b"]) - shared), F.lit(1.0))

    return _let(F.struct(_hashes(a).alias("a"), _hashes(b).alias("b")), compare)


def _hashes(kept: Column) -> Column:
    return F.array_distinct(kept["hash"])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once for each row, however often body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _from(values: Column, place: int) -> Column:
    """The elements from a place (counted from 0) on."""
    return F.slice(values, place + 1, F.greatest(F.size(values) - place, F.lit(0))) if place else values


def _run_hashes(words: Column, size: int) -> Column:
    """One hash for each run of `size` words; nulls beyond the end of a short text don't count."""
    runs = F.arrays_zip(*[_from(words, i).alias(f"word{i}") for i in range(size)])
    whole = F.slice(runs, F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.transform(whole, lambda run: F.xxhash64(run))


def _winnow(runs: Column, window: int) -> Column:
    def ranked(run: Column, at: Column) -> Column:
        return run.bitwiseAND(F.lit(-_PLACES)).bitwiseOR(_PLACES - 1 - at)

    def keep(least: Column) -> Column:
        place = (_PLACES - 1 - least.bitwiseAND(F.lit(_PLACES - 1))).cast("int")
        return _let(place, lambda at: F.struct(F.get(runs, at).alias("hash"), at.alias("position")))

    full = F.greatest(F.size(runs) - window + 1, F.lit(1))
    return F.transform(F.array_distinct(F.slice(_sliding_least(F.transform(runs, ranked), window), F.lit(1), full)), keep)


def _sliding_least(values: Column, window: int) -> Column:
    """The least of each value and the window - 1 after it, from those of windows half as wide."""
    if window == 1:
        return values
    half = (window + 1) // 2
    return _let(
        _sliding_least(values, half), lambda least: F.zip_with(least, _from(least, window - half), lambda a, b: F.least(a, b))
    )


def described(kept: Column) -> Column:
    """A fingerprint as text: hash:position in hexadecimal digits, comma-joined."""
    return F.array_join(F.transform(kept, lambda k: F.concat_ws(":", F.hex(k["hash"]), F.hex(k["position"]))), ",")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Each text beside that of the next smaller doc_id: (doc_id, text, next_text).

    After the smallest doc_id comes the greatest; null counts as the smallest
    number, and null texts count as empty.  Rows that share a doc_id share
    their next text; where the next doc_id has several rows, their least text
    counts.

    Only ids are sorted.  Each range of ids finds its neighbours by itself,
    and a table with one row for each range links the ranges.  Both joins read
    the texts with the same columns and keys, so Spark shuffles them once for both.
    """
    least = F.lit(-(2**63))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ids = rows.select("doc_id").distinct().repartitionByRange(F.desc("doc_id"))
    ids = ids.withColumn("range", F.spark_partition_id()).checkpoint()
    in_order = Window.orderBy("range")
    first = ids.groupBy("range").agg(F.max("doc_id").alias("first"))
    after = first.select("range", F.coalesce(F.lead("first").over(in_order), F.first("first").over(in_order)).alias("after"))
    in_range = Window.partitionBy("range").orderBy(F.desc("doc_id"))
    next_id = F.coalesce(F.lead("doc_id").over(in_range), F.col("after"))
    links = ids.join(F.broadcast(after), "range").select(F.col("doc_id").alias("before"), next_id.alias("doc_id"))
    texts = rows.join(links, "doc_id").groupBy(F.col("before").alias("doc_id")).agg(F.min("text").alias("next_text"))
    return rows.join(texts, "doc_id").select(F.nullif("doc_id", least).alias("doc_id"), "text", "next_text")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """How much of a fingerprint outlives an edit: each document beside a version with a new ending.

    The last third of each text (in characters, rounded down) gives way to as
    many characters from the start of the next text, or all it has.  Returns
    doc_id, n_chars, edited, the fingerprints of the text and of the edited
    text, and the text's likeness to the edited (near_edited) and to the next
    text (near_next).  Null texts count as empty.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - third), F.substring("next_text", F.lit(1), third))
    rows = with_next_text(docs).withColumn("n_chars", F.length("text")).withColumn("edited", edited)
    prints = F.transform(F.array("text", "edited", "next_text"), lambda version: fingerprint(version))
    return rows.withColumn("prints", prints).select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited",
        F.get("prints", F.lit(0)).alias("fingerprint"),
        F.get("prints", F.lit(1)).alias("edited_fingerprint"),
        likeness(F.get("prints", F.lit(0)), F.get("prints", F.lit(1))).alias("near_edited"),
        likeness(F.get("prints", F.lit(0)), F.get("prints", F.lit(2))).alias("near_next"),
    )
