"""Global ranks of rows by integer keys: a least-significant-digit radix sort over Spark tasks.

Rows hold their place in the current order and are handled in blocks of equal
size.  A pass counts the digits of each block, turns the counts into the place
where each block's rows with a digit begin, and moves every row there.  Rows
with one digit keep their order, so passes from the last digit to the first
leave the rows sorted by the whole key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 8,192 rows a block and at most 1,024 counts for them.
_BLOCK_BITS = 13
_DIGIT_BITS = 10
_AT, _BLOCK, _DIGIT = "sorted_at", "sorted_block", "sorted_digit"


def with_ranks(rows: DataFrame, keys: list[str], name: str = "rank") -> DataFrame:
    """The rows with their rank (1, 2, 3...) by the ascending long columns `keys`.

    Rows equal in all keys have different ranks, in any order.  Nulls come
    last.  A column called `name` is replaced.  Every pass is checkpointed.
    """
    packed = _packed(rows, keys)
    columns = [c for c in rows.columns if c.lower() != name.lower()]
    state = rows.select(*columns, *[key.alias(f"sorted_key{i}") for i, (key, _) in enumerate(packed)])
    state = state.withColumn(_AT, F.monotonically_increasing_id()).checkpoint()
    for i, (_, bits) in enumerate(packed):
        passes = -(-bits // _DIGIT_BITS)
        width = -(-bits // passes)
        for shift in range(0, bits, width):
            digit = F.shiftright(f"sorted_key{i}", shift).bitwiseAND(F.lit(2**width - 1)).cast("int")
            state = _moved(state, digit).checkpoint()
    return state.select(*columns, (F.col(_AT) + 1).alias(name))


def _packed(rows: DataFrame, keys: list[str]) -> list[tuple[Column, int]]:
    """The keys as few non-negative longs with their numbers of bits, the least significant first."""
    ends = rows.agg(*[f(k) for k in keys for f in (F.min, F.max)]).first()
    parts = []
    for i, key in enumerate(keys):
        low, high = (end or 0 for end in ends[2 * i : 2 * i + 2])
        if high - low < 2**62:
            parts.append((F.coalesce(F.col(key) - low, F.lit(high - low + 1)), (high - low + 1).bit_length()))
        else:
            # The upper half in its own right, since the whole range is too wide for a difference.
            upper = F.coalesce(F.shiftright(key, 32) + 2**31, F.lit(2**32))
            parts += [(upper, 33), (F.coalesce(F.col(key).bitwiseAND(F.lit(2**32 - 1)), F.lit(0)), 32)]
    packed: list[tuple[Column, int]] = []
    for column, bits in reversed(parts):
        column = column.cast("long")
        if packed and packed[-1][1] + bits < 64:
            lower, used = packed.pop()
            packed.append((F.shiftleft(column, used).bitwiseOR(lower), used + bits))
        else:
            packed.append((column, bits))
    return packed


def _moved(state: DataFrame, digit: Column) -> DataFrame:
    """One counting-sort pass: each row at its place in the order by digit."""
    state = state.withColumns({_BLOCK: F.shiftright(_AT, _BLOCK_BITS), _DIGIT: digit})
    counts = state.groupBy(_BLOCK, _DIGIT).agg(F.count("*").alias("rows"))
    before = Window.orderBy(_DIGIT).rowsBetween(Window.unboundedPreceding, -1)
    # At most 1,024 digits, however many rows there are.
    first = counts.groupBy(_DIGIT).agg(F.sum("rows").alias("rows")).select(_DIGIT, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    earlier = Window.partitionBy(_DIGIT).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(F.broadcast(first), _DIGIT)
    offsets = offsets.select(F.col(_BLOCK).alias("block"), F.col(_DIGIT).alias("digit"), (F.col("first") + F.col("earlier")).alias("begin"))
    moved = state.groupBy(_BLOCK).cogroup(offsets.groupBy("block")).applyInArrow(_place, state.schema)
    return moved.drop(_BLOCK, _DIGIT)


def _place(block: pa.Table, offsets: pa.Table) -> pa.Table:
    """The rows of a block with their new places."""
    block = block.take(np.argsort(block[_AT].to_numpy()))
    digits = block[_DIGIT].to_numpy().astype(np.uint16)
    order = np.argsort(digits, kind="stable")
    begin = np.zeros(2**_DIGIT_BITS, dtype=np.int64)
    begin[offsets["digit"].to_numpy()] = offsets["begin"].to_numpy()
    counts = np.bincount(digits, minlength=len(begin))
    within = np.arange(len(digits)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = np.empty(len(digits), dtype=np.int64)
    places[order] = begin[digits[order]] + within
    return block.set_column(block.schema.get_field_index(_AT), _AT, pa.array(places))
