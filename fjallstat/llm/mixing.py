"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source gets a target number of words.  The mix is made of blocks with
equal numbers of words; blocks go to the sources by highest quotients, and
each source's blocks go to its shards by the same rule, which gives every
shard an integer quota.  A shard lays its documents out in a seeded order and
takes blocks from the front, once round or more.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjallstat.llm.words import word_array
from fjallstat.session import new_folder

_QUOTAS = "source string, shard long, source_size long, target double, rounds long, rest long"


@dataclass(frozen=True)
class MixSettings:
    """How much of each source the mix takes.

    weights: given to the sources in code-point order (null last), over and
    over.  share: the mix's words as a share of all words.  most_repeats:
    times that a source may be taken.  block: words in a block.  shard_words:
    words in a shard, as long as that gives `most_shards` at most.
    """

    weights: Sequence[float] = (5, 2, 1)
    share: float = 1.5
    most_repeats: int = 2
    block: int = 16
    shard_words: int = 2_000_000
    most_shards: int = 10_000
    seed: int = 7


def seats(votes: Sequence[float], total: int) -> list[int]:
    """Divides `total` seats by Sainte-Laguë's highest quotients votes / (2 n + 1).

    Equal quotients go to the earlier entry.  A divisor that leaves a few
    seats over places most of them at once, so any total takes equal time.
    """
    if total <= 0 or sum(votes) <= 0:
        return [0] * len(votes)
    placed = max(0.0, total - len(votes) / 2 - 1) / math.fsum(votes)
    out = [max(0, math.ceil(v * placed - 0.5)) for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, out, strict=True)) if v > 0]
    heapq.heapify(queue)
    for _ in range(total - sum(out)):
        _, i = queue[0]
        out[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * out[i] + 1), i))
    return out


def source_targets(sizes: Sequence[int], settings: MixSettings = MixSettings()) -> list[float]:
    """Target words of each source, given their sizes in weight order.

    The sources share the mix by weight.  A source stops at `most_repeats`
    times its size, and its excess is shared anew until none is above.
    """
    weights = [settings.weights[i % len(settings.weights)] for i in range(len(sizes))]
    limits = [settings.most_repeats * n for n in sizes]
    targets, left, open_sources = [0.0] * len(sizes), settings.share * sum(sizes), set(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if unit * weights[i] > limits[i]}
        for i in full or open_sources:
            targets[i] = float(limits[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def mix(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The documents with the number of words that the mix takes from each.

    Adds size (words of the text, 0 for null), source_size, target (of its
    source) and taken (repeats counted; `most_repeats` times the size at
    most); columns of `docs` with these names are replaced.  At most one
    document of each shard and source is cut, where its last block ends.

    Equal rows are taken equally often.  Documents without words take 0.
    """
    placed = (
        docs.select("doc_id", "source", "text")
        .withColumn("size", F.size(word_array(F.col("text"))).cast("long"))
        .select("source", "size", _place(settings.seed).alias("place"))
        .groupBy("source", "place", "size")
        .agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    sources = placed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("size")).collect()
    shards = min(settings.most_shards, 1 + sum(row["size"] for row in sources) // settings.shard_words)
    cuts = _cuts(placed, _quotas(placed, sources, shards, settings), shards)

    cuts = cuts.select(F.struct("*").alias("cut"))
    row = docs.select(F.struct("*").alias("document"), "doc_id", "source", "text")
    row = row.withColumn("place", _place(settings.seed)).withColumn("size", F.size(word_array(F.col("text"))).cast("long"))
    found = row.join(cuts, F.col("source").eqNullSafe(F.col("cut.source")) & (_shard(shards) == F.col("cut.shard")))
    taken = F.col("size") * F.col("cut.rounds") + (
        F.when(F.col("cut.place").isNull() | (F.col("place") < F.col("cut.place")), F.col("size"))
        .when(F.col("place") == F.col("cut.place"), F.least("size", "cut.words"))
        .otherwise(0)
    )
    added = {"size": F.col("size"), "source_size": F.col("cut.source_size"), "target": F.col("cut.target"), "taken": taken}
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return found.select(*kept, *[column.alias(name) for name, column in added.items()])


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The rows of the mix, with the columns of `docs`.

    A document that is taken twice comes twice.  Where a block ends inside a
    document, that copy's text ends there too.
    """
    chosen = mix(docs.select(F.struct("*").alias("document"), "doc_id", "source", "text"), settings).where("taken > 0")
    copies = chosen.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size"))
    pieces = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    text = F.when(words == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), ""))
    return copies.select(*[text.alias(c) if c.lower() == "text" else F.col("document")[c].alias(c) for c in docs.columns])


def _place(seed: int) -> Column:
    """A document's seeded place in the order of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("place"), F.lit(shards))


def _quotas(placed: DataFrame, sources: list, shards: int, settings: MixSettings) -> DataFrame:
    """For each source and shard, how often all its words are taken and how many more."""
    sources = sorted(sources, key=lambda row: (row["source"] is None, row["source"] or ""))
    targets = source_targets([row["size"] for row in sources], settings)
    blocks = seats(targets, round(sum(targets) / settings.block))
    plan = {row["source"]: (row["size"], t, b) for row, t, b in zip(sources, targets, blocks, strict=True)}

    def divide(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("shard", ignore_index=True)
        name = own["source"].iloc[0]
        size, target, number = plan[None if pd.isna(name) else name]
        quota = pd.Series(seats(own["words"].tolist(), number), dtype="int64") * settings.block
        most = own["words"] * settings.most_repeats
        left, quota = int((quota - most).clip(lower=0).sum()), quota.clip(upper=most)
        # What a shard can't give is shared by room among the others, in words; none gets more than its room.
        room = most - quota
        quota += pd.Series(seats(room.tolist(), min(left, int(room.sum()))), dtype="int64")
        words = own["words"].clip(lower=1)
        return own.assign(source_size=size, target=target, rounds=quota // words, rest=quota % words).drop(columns="words")

    words = F.sum(F.col("size") * F.col("copies")).alias("words")
    return placed.groupBy("source", _shard(shards).alias("shard")).agg(words).groupBy("source").applyInPandas(divide, _QUOTAS)


def _cuts(placed: DataFrame, quotas: DataFrame, shards: int) -> DataFrame:
    """The quotas with the place where each shard's last round ends.

    Documents before the place are taken once more, those at the place give
    `words` words, later ones none.  The table has a row for each source and
    shard; it is written and read again, so that Spark knows its size when it
    joins it to the documents.
    """
    in_shard = Window.partitionBy("source", "shard").orderBy("place")
    ends = placed.where("size > 0").withColumn("shard", _shard(shards)).withColumn("end", F.sum(F.expr("size * copies")).over(in_shard))
    ends = ends.withColumn("start", F.expr("end - size * copies")).withColumnRenamed("source", "of").withColumnRenamed("shard", "at")
    inside = F.col("source").eqNullSafe(F.col("of")) & F.expr("shard = at AND rest >= start AND rest < end")
    cuts = quotas.join(ends, inside, "left").select(*quotas.columns, "place", F.expr("(rest - start) div copies").alias("words"))
    folder = new_folder(placed.sparkSession, "mix")
    cuts.write.parquet(folder)
    return placed.sparkSession.read.parquet(folder)
