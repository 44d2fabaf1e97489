"""Connected components of a graph of links, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Names each node's component by its smallest node.

    `links` has long columns a and b; direction, repeats and self-links don't
    matter.  Returns (node, component), one row for each node with a link to
    another; no links give no rows.

    Each pass first ties every node's larger neighbours to its smallest
    neighbour, then ties all smaller neighbours to that one too.  The number
    of links never grows, long chains shrink by a constant factor in each
    pass, and the work is minimum aggregates and joins, so a node with very
    many neighbours is never gathered in one place.  Each pass is written to
    the checkpoint folder, so a lost executor costs at most one pass.
    """
    links = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _fingerprint(links)) != before:
        before = state
        links = _tie_smaller(_tie_larger(links)).checkpoint()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    return tuple(row)


def _tie_larger(links: DataFrame) -> DataFrame:
    """(a, b) with a > b: for every node, its larger neighbours tied to its smallest."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _tie_smaller(links: DataFrame) -> DataFrame:
    """(a, b) with a > b: for every node, itself and its smaller neighbours tied to the smallest."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    others = links.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.union(smallest.select("a", F.col("root").alias("b"))).distinct()
