"""Quality rules in a short-circuit cascade.

A document is rejected by the first rule that it breaks, and later rules are
not evaluated for it.  So the order of the rules decides the cost, not the
result: each rule's cost and share of rejections are measured on a sample, and
the rules with most rejections for their cost come first.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.words import word_array

#: Words in a window that counts as repeated when it occurs twice.
WINDOW = 5

_WITHOUT_LETTERS = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
_FOLLOWED_BY_ITSELF = r"(?<![^\x20\x09-\x0D])([^\x20\x09-\x0D]++)(?=[\x20\x09-\x0D]++\1(?![^\x20\x09-\x0D]))"


def with_word_counts(docs: DataFrame) -> DataFrame:
    """The documents with counts of their words, symbols and repeats, all long.

    n_words; word_chars (characters in words); n_symbols (characters of
    ``#*$%&|<>``); n_dup_lines (lines with a word that equal an earlier line);
    n_repeat_words (words in 5-word windows that occur twice or more, the
    first occurrence included).  A null text has none of these.  Columns of
    `docs` with these names are replaced, the others are kept.

    Windows are compared by 64-bit hashes; only texts in which one occurs
    twice are searched for their places.
    """
    text = F.coalesce("text", F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = [c for c in docs.columns if c.lower() not in names]
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    counted = docs.select(F.struct(*kept).alias("document"), text.alias("text"), lines.alias("lines"), word_array(text).alias("words"))
    counted = counted.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes().alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    at = F.transform("windows", lambda w, i: F.struct(w.alias("hash"), i.alias("at")))
    counted = counted.withColumn("ordered", F.when(repeats, F.sort_array(at))).drop("windows")
    counted = counted.withColumn("repeated", _repeated_windows()).drop("ordered")
    return counted.select("document.*", *names[:4], _covered_words().alias("n_repeat_words"))


def _window_hashes() -> Column:
    windows = F.sequence(F.lit(0), F.size("words") - WINDOW)
    hashes = F.transform(windows, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    return F.when(F.size("words") >= WINDOW, hashes).otherwise(F.array().cast("array<bigint>"))


def _repeated_windows() -> Column:
    """First words of the windows that stand next to an equal one in `ordered`, ascending."""

    def repeated(window: Column, i: Column) -> Column:
        before, after = F.get("ordered", i - 1)["hash"], F.get("ordered", i + 1)["hash"]
        return before.eqNullSafe(window["hash"]) | after.eqNullSafe(window["hash"])

    return F.sort_array(F.transform(F.filter("ordered", repeated), lambda w: w["at"]))


def _covered_words() -> Column:
    """Words under the windows that begin at `repeated`; each adds those before the next one begins."""
    own = F.transform("repeated", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", i + 1) - at, F.lit(WINDOW))))
    return F.coalesce(F.aggregate(own, F.lit(0), lambda total, words: total + words), F.lit(0)).cast("long")


def default_rules() -> dict[str, Column]:
    """Rules on text and the counts of `with_word_counts`; each is true for a document that breaks it."""
    words = F.greatest("n_words", F.lit(1))
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]+", ""))
    bare = F.regexp_count("text", F.lit(_WITHOUT_LETTERS))
    stutters = F.regexp_count("text", F.lit(_FOLLOWED_BY_ITSELF))
    return {
        "many_symbols": F.col("n_symbols") > 0.1 * words,
        "repeated_lines": F.col("n_dup_lines") > 0.5 * (1 + F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))),
        "odd_word_length": ~(F.col("word_chars") / words).between(2, 20),
        "mostly_capitals": capitals > 0.5 * F.col("word_chars"),
        "words_without_letters": bare > 0.5 * words,
        "stuttering": stutters > 0.3 * words,
    }


def rule_order(docs: DataFrame, rules: Mapping[str, Column], sample_documents: int = 1_000, seed: int = 17) -> list[str]:
    """The rules' names, those with most rejections for their measured cost first.

    Each rule runs alone over a sample of about `sample_documents` documents,
    whose word counts are made beforehand.  Only the order, and so the cost
    of a cascade, depends on the sample.
    """
    share = min(1.0, sample_documents / max(1, docs.count()))
    sample = with_word_counts(docs.sample(share, seed)).persist()
    sample.count()
    ranks = {}
    for name, broken in rules.items():
        rejected = sample.agg(F.avg(_broken(broken))).first()[0] or 0.0
        ranks[name] = rejected / _cost(sample, broken)
    sample.unpersist()
    return sorted(ranks, key=lambda name: -ranks[name])


def _broken(rule: Column) -> Column:
    return F.coalesce(rule, F.lit(False)).cast("int")


def _cost(sample: DataFrame, rule: Column, most: int = 64) -> float:
    """Seconds that a rule takes over the sample, without those that any query takes.

    The sample is gone through again and again in one query, at most `most`
    times, until the rule takes as long as a query without one.
    """

    def seconds(expression: Column, times: int) -> float:
        again = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(times))).alias("time"))
        began = time.perf_counter()
        again.agg(F.sum(_broken(expression))).first()
        return time.perf_counter() - began

    times = 1
    while True:
        seconds(rule, times)
        empty, own = seconds(F.col("time") < 0, times), seconds(rule, times)
        if own >= 2 * empty or times >= most:
            return max(own - empty, 1e-4) / times
        times *= 8


def cascade(rules: Mapping[str, Column], order: list[str]) -> Column:
    """The name of the first rule in the order that a document breaks, null if it keeps all."""
    return reduce(lambda rest, name: F.when(rules[name], name).otherwise(rest), reversed(order), F.lit(None).cast("string"))


def screen(docs: DataFrame, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """The documents with their word counts, base_failed and kept.

    base_failed: fewer than ten words, or over a fifth of them in repeated
    windows.  kept: not base_failed, and no rule of the cascade broken.  Null
    and empty texts fail.  Columns of `docs` with these names are replaced.
    """
    rules = rules or default_rules()
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    counted = with_word_counts(docs)
    order = rule_order(docs, rules)
    kept = F.when(F.col("base_failed"), False).otherwise(cascade(rules, order).isNull())
    return counted.withColumn("base_failed", failed).withColumn("kept", kept)
