"""What is lost when a supplier drops out, and who could take over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjallstat.operators.ranking import top_k
from fjallstat.session import work_root


def dropout_cover(supply: DataFrame, large: int = 50) -> DataFrame:
    """Each supplier's parts, those that nobody else delivers, and the best substitute.

    The substitute delivers most of the supplier's parts (ties: the smallest
    id) and covers n_covered of them; it is null where nobody delivers any.
    Columns: supplier, n_parts, n_sole_parts, substitute, n_covered.

    Suppliers are not all compared with each other.  The ``large`` ones with
    most parts come first and set a mark for everyone.  Others can only
    match it if they deliver that many parts at all, and such pairs are few.
    """
    work_root(supply.sparkSession)
    delivered = supply.where("supplier IS NOT NULL AND part IS NOT NULL").select("supplier", "part").distinct().checkpoint()
    sizes = delivered.groupBy("supplier").agg(F.count("*").alias("n_parts")).checkpoint()
    sole = delivered.groupBy("part").agg(F.count("*").alias("suppliers"), F.min("supplier").alias("supplier")).where("suppliers = 1")
    sole = sole.groupBy("supplier").agg(F.count("*").alias("n_sole_parts"))

    largest = sizes.orderBy(F.desc("n_parts"), "supplier").limit(large).select(F.col("supplier").alias("other"))
    offers = delivered.withColumnRenamed("supplier", "other")
    by_large = _shared(delivered, offers.join(F.broadcast(largest), "other", "left_semi")).checkpoint()
    mark = by_large.groupBy("supplier").agg(F.max("n_covered").alias("mark"))
    marked = delivered.join(mark, "supplier", "left").select("supplier", "part", F.coalesce("mark", F.lit(1)).alias("mark"))
    rest = offers.join(F.broadcast(largest), "other", "left_anti").join(sizes.withColumnRenamed("supplier", "other"), "other")
    by_rest = _shared(marked, rest, F.col("n_parts") >= F.col("mark"))

    best = top_k(by_large.union(by_rest), ["supplier"], [F.desc("n_covered"), F.asc("other")], 1)
    everyone = supply.where("supplier IS NOT NULL").select("supplier").distinct()
    return (
        everyone.join(sizes, "supplier", "left")
        .join(sole, "supplier", "left")
        .join(best, "supplier", "left")
        .select("supplier", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_parts", "n_sole_parts")], F.col("other").alias("substitute"), F.coalesce("n_covered", F.lit(0)).alias("n_covered"))
    )


def _shared(delivered: DataFrame, offers: DataFrame, worth=None) -> DataFrame:
    """(supplier, other, n_covered): how many of a supplier's parts each other one delivers too."""
    other_one = F.col("supplier") != F.col("other")
    pairs = delivered.join(offers.withColumnRenamed("part", "offered"), (F.col("part") == F.col("offered")) & other_one & (F.lit(True) if worth is None else worth))
    return pairs.groupBy("supplier", "other").agg(F.count("*").alias("n_covered"))
