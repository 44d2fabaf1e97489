"""Spans of pattern matches in texts, found by SQL expressions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,kind:string,hit:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, kind: str, pattern: str | Column) -> Column:
    """All matches of a pattern, leftmost first and without overlap.

    Start and end count code points from 0, the end exclusive.  The text
    between the matches and the matches themselves are taken out by two
    passes and their lengths added up, so the cost of a text without matches
    is one search.  A match is never empty.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit")
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), piece["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))
    found = F.aggregate(pieces, begin, add, lambda state: state["found"])
    return F.when(F.regexp_like(text, pattern), F.filter(found, lambda span: span["hit"].isNotNull())).otherwise(no_spans())


def described(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def by_start(spans: Column, kinds: list[str]) -> Column:
    """Spans sorted by start, those with one start by kind in the listed order."""
    return _sorted(spans, lambda s: (s["start"], _place(s, kinds)))


def by_kind(spans: Column, kinds: list[str]) -> Column:
    """Spans sorted by kind in the listed order, those of one kind by start."""
    return _sorted(spans, lambda s: (_place(s, kinds), s["start"]))


def _place(span: Column, kinds: list[str]) -> Column:
    return F.array_position(F.array(*map(F.lit, kinds)), span["kind"]).cast("int")


def _sorted(spans: Column, keys) -> Column:
    def keyed(span: Column) -> Column:
        first, second = keys(span)
        return F.struct(first.alias("first"), second.alias("second"), span.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, keyed)), lambda k: k["span"])
