"""Groups of texts that say nearly the same, found by SQL expressions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fjallstat.llm.components import connected_components


def groups_of_alike(texts: DataFrame, threshold: float = 0.65, sketch: int = 16) -> DataFrame:
    """Texts grouped by the pairs of adjacent terms that they share: (text_key, context).

    `texts` has distinct long text_keys and terms (array<string>).  Two texts
    are alike when the Jaccard similarity of their pairs reaches the
    threshold; context is the least text_key of those that hang together.

    The `sketch` smallest hashes of a text's pairs stand for it.  Texts alike
    share most of them.  Each text is compared on all pairs with the first
    text of every such hash, so comparisons grow with the texts and not with
    the square of a group.
    """
    paired = texts.select("text_key", _pair_hashes(F.col("terms")).alias("pairs")).checkpoint()
    parts = paired.select("text_key", F.explode(F.slice("pairs", 1, sketch)).alias("part"))
    first = parts.groupBy("part").agg(F.min("text_key").alias("first"), F.count("*").alias("texts")).where("texts > 1")
    near = parts.join(first.drop("texts"), "part").where("text_key <> first").select("text_key", "first").distinct()
    firsts = paired.select(F.col("text_key").alias("first"), F.col("pairs").alias("first_pairs"))
    shared = F.size(F.array_intersect("pairs", "first_pairs"))
    alike = shared >= threshold * (F.size("pairs") + F.size("first_pairs") - shared)
    links = near.join(paired, "text_key").join(firsts, "first").where(alike)
    found = connected_components(links.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    found = found.select(F.col("node").alias("text_key"), "component")
    return texts.select("text_key").join(found, "text_key", "left").select("text_key", F.coalesce("component", "text_key").alias("context"))


def _pair_hashes(terms: Column) -> Column:
    """The distinct hashes of all terms with the one after them (the last: with none), in order."""
    after = F.slice(terms, F.lit(2), F.greatest(F.size(terms) - 1, F.lit(0)))
    return F.array_sort(F.array_distinct(F.transform(F.arrays_zip(terms.alias("term"), after.alias("after")), lambda pair: F.xxhash64(pair))))
