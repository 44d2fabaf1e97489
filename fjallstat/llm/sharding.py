"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands on a ring at many places (virtual nodes).  A key belongs to
the next shard clockwise; if that one is full, it goes on to the next that has
room.  Keys that lie close together on the ring form an arc and move together,
so the assignment works on a table of arcs, whose size doesn't depend on the
number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Arcs of the ring.
ARCS = 4096
#: Places of each shard on the ring.
VIRTUAL_NODES = 64


def shard_documents(docs: DataFrame, size: Column, shards: int = 8, slack: float = 0.0005) -> DataFrame:
    """The documents with their shard (from 0) and slot (from 0 in each shard, without gaps).

    `size` is a positive long.  No shard gets more than (1 + slack) times the
    mean size, unless an arc fits nowhere; such an arc goes to the emptiest
    shard.  Large arcs are placed first, so that small ones even out the rest.
    A new, lost or changed document, or one shard more, moves few others.

    Documents are placed by doc_id, or by their size where it is null; rows
    that share a doc_id stay together.  Columns of `docs` named shard or slot
    are replaced; the others are kept.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    placed = docs.select(F.struct(*kept).alias("document"), "doc_id", size.cast("long").alias("size"))
    placed = placed.withColumn("arc", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("size"))), F.lit(ARCS)))
    arcs = assign_arcs(placed.groupBy("arc").agg(F.sum("size").alias("size"), F.count("*").alias("documents")), shards, slack)
    in_shard = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    arcs = arcs.withColumn("first_slot", F.coalesce(F.sum("documents").over(in_shard), F.lit(0)))
    in_arc = Window.partitionBy("arc").orderBy("doc_id", "size")
    # At most ARCS rows, so the broadcast is small for any number of documents.
    found = placed.withColumn("place", F.row_number().over(in_arc)).join(
        F.broadcast(arcs.select("arc", "shard", "first_slot")), "arc"
    )
    return found.select("document.*", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))


def ring(shards: int) -> Column:
    """The virtual nodes of all shards in clockwise order: array<struct<at, shard>>."""

    def node(number: Column) -> Column:
        at = F.pmod(F.xxhash64(F.lit("node"), number), F.lit(ARCS))
        return F.struct(at.alias("at"), F.floor(number / VIRTUAL_NODES).cast("int").alias("shard"))

    return F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(shards * VIRTUAL_NODES - 1)), node))


def assign_arcs(arcs: DataFrame, shards: int, slack: float) -> DataFrame:
    """A shard for each arc; `arcs` has arc, size and documents, ARCS rows at most.

    Each placement depends on how full the shards are by then, so the arcs are
    put in one array and placed one after the other.
    """
    arc = F.struct((-F.col("size")).alias("order"), "arc", "size", "documents")
    packed = arcs.groupBy().agg(F.array_sort(F.collect_list(arc)).alias("arcs"), F.sum("size").alias("total"))
    limit = F.ceil(F.col("total") * (1 + slack) / shards)

    def with_shards_clockwise(a: Column) -> Column:
        ahead = F.concat(F.filter("ring", lambda n: n["at"] >= a["arc"]), F.col("ring"))
        return a.withField("clockwise", F.array_distinct(F.transform(ahead, lambda n: n["shard"])))

    def place(state: Column, a: Column) -> Column:
        loads = state["loads"]
        with_room = F.filter(a["clockwise"], lambda s: F.get(loads, s) + a["size"] <= F.col("limit"))
        emptiest = (F.array_position(loads, F.array_min(loads)) - 1).cast("int")

        def put(shard: Column) -> Column:
            filled = F.transform(loads, lambda load, s: F.when(s == shard, load + a["size"]).otherwise(load))
            return F.struct(filled.alias("loads"), F.array_append(state["shards"], shard).alias("shards"))

        return F.get(F.transform(F.array(F.coalesce(F.get(with_room, F.lit(0)), emptiest)), put), F.lit(0))

    empty = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("shards")
    )
    return (
        packed.withColumns({"ring": ring(shards), "limit": limit})
        .withColumn("arcs", F.transform("arcs", with_shards_clockwise))
        .withColumn("shards", F.aggregate("arcs", empty, place, lambda state: state["shards"]))
        .select(F.explode(F.arrays_zip("arcs", "shards")).alias("placed"))
        .select("placed.arcs.arc", "placed.arcs.documents", F.col("placed.shards").alias("shard"))
    )
