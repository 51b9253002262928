"""Long ordered groups cut into blocks, so that no task ever holds a whole group.

A conversation (or any other ordered group) may hold a large share of all rows.
Its places are therefore counted per span of turn numbers, and what each block
needs to know of the blocks before or after it is passed on by halving: pairs of
blocks are joined until one is left, then the answers go back down. A group of
n blocks takes log2(n) steps; groups of one block take no part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tables import stored

SPAN = 1024           # turn numbers whose rows are ordered together
HEAVY_SHARE = 1000    # a key with more than one row in so many is heavy; there can be no more such keys than this


def placed(rows: DataFrame, *ties: str) -> DataFrame:
    """``rows`` with ``place``: 1 to n in each ``conv_id``, by ``turn`` (NULL first), then by ``ties``."""
    spans = rows.withColumn("span", F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-1 << 62)))
    before = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spans.groupBy("conv_id", "span").agg(F.count("*").alias("size"))
    sizes = sizes.select("conv_id", "span", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("conv_id", "span").orderBy(F.asc_nulls_first("turn"), *ties)
    return (spans.withColumn("place", F.row_number().over(inside)).join(sizes, ["conv_id", "span"])
            .withColumn("place", F.col("place") + F.col("earlier")).drop("span", "earlier"))


def carried(parts: DataFrame, blocks: int, join: Callable[[Column, Column], Column], start: Column,
            upward: bool = False) -> DataFrame:
    """What the blocks before each block come to: ``parts(conv_id, block, value)`` to ``(conv_id, block, carry)``.

    Values are joined in order, from ``start``; with ``upward``, those after a block
    count instead. Blocks are numbered from 0 without gaps and ``blocks`` is the
    most that any group has. Groups of one block are left out: their carry is ``start``.
    """
    even = F.col("block") % 2 == 0
    pairs = (parts.groupBy("conv_id", F.floor(F.col("block") / 2).alias("pair"))
             .agg(F.max(F.when(even, F.col("value"))).alias("left"), F.max(F.when(~even, F.col("value"))).alias("right"))
             .where("pair > 0 OR right IS NOT NULL"))
    alone = F.col("right").isNull()
    if blocks > 2:
        pairs = stored(pairs, "blocks")
        both = F.when(alone, F.col("left")).otherwise(join(F.col("left"), F.col("right")))
        above = carried(pairs.select("conv_id", F.col("pair").alias("block"), both.alias("value")), (blocks + 1) // 2, join, start, upward)
        pairs = pairs.join(above.withColumnRenamed("block", "pair"), ["conv_id", "pair"], "left").withColumn("carry", F.coalesce("carry", start))
    else:
        pairs = pairs.withColumn("carry", start)
    carry, left, right = F.col("carry"), F.col("left"), F.col("right")
    first, second = (F.when(alone, carry).otherwise(join(right, carry)), carry) if upward else (carry, join(carry, left))
    halves = F.array(F.struct((F.col("pair") * 2).alias("block"), first.alias("carry")),
                     F.struct((F.col("pair") * 2 + 1).alias("block"), second.alias("carry")))
    return pairs.select("conv_id", F.explode(F.when(alone, F.slice(halves, 1, 1)).otherwise(halves)).alias("half")).select("conv_id", "half.*")


def joined_on_skewed_key(rows: DataFrame, facts: DataFrame, key: str, counts: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``facts`` (one row per ``key``), however many rows share a key.

    ``counts(key, size)`` says how many rows have each key. Keys with more than a
    thousandth of all rows, so at most a thousand, meet their rows by broadcast.
    Rows without facts are dropped. Both tables are read twice: store them first.
    """
    total = counts.agg(F.sum("size")).first()[0] or 0
    heavy = counts.where(F.col("size") * HEAVY_SHARE > total).select(key)
    known = F.broadcast(facts.join(F.broadcast(heavy), key))
    return (rows.join(known, key)
            .unionByName(rows.join(F.broadcast(heavy), key, "left_anti").join(facts, key)))
