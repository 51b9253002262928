"""Results that depend on the order of rows, for groups that no single task could sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import hour_start, seconds_between

SEQS_PER_BLOCK = 65_536
ROWS_PER_BLOCK = 4_096


def numbered(rows: DataFrame, group: str, block: Column, *order: str) -> DataFrame:
    """``rows`` with ``position`` (1 to n in each ``group``) and ``latest`` (the greatest ``ts`` so far).

    Only rows of one ``block`` are sorted together; blocks must follow ``order``. What
    came before a block is added from one summary row for each.
    """
    rows = rows.withColumn("block", block)
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "block").agg(F.count("*").alias("size"), F.max("ts").alias("last"))
    blocks = blocks.select(group, "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.max("last").over(earlier).alias("reached"))
    inside = Window.partitionBy(group, "block").orderBy(*order)
    so_far = inside.rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("position", F.row_number().over(inside)).withColumn("latest", F.max("ts").over(so_far)).join(blocks, [group, "block"])
            .withColumn("position", F.col("position") + F.col("before")).withColumn("latest", F.greatest("latest", "reached"))
            .drop("block", "before", "reached"))


def resequenced(messages: DataFrame) -> DataFrame:
    """Each producer's messages once, in publish order, with the moment from which they can be handed on in order."""
    # Ties end at the delivery id: rows with the same one are copies.
    first = F.min(F.struct("ts", "delivery_id", "body")).alias("first")
    rows = messages.where(F.col("producer").isNotNull()).groupBy("producer", "seq").agg(first).select("producer", "seq", "first.*")
    rows = numbered(rows, "producer", F.floor(F.col("seq") / SEQS_PER_BLOCK), "seq").withColumnRenamed("latest", "ready_at")
    return rows.select("producer", "seq", "position", "delivery_id", "ts", "ready_at", seconds_between("ready_at", "ts").alias("held_s"), "body")


def with_baseline(readings: DataFrame, n: int) -> DataFrame:
    """``readings(device, ts, delivery_id, reading)`` with ``baseline``: the mean of the ``n`` readings before each.

    A device's readings are cut into blocks of equal length. The last ``n`` of a
    block are also sent to the next one, whose first rows look back on them.
    """
    length = max(ROWS_PER_BLOCK, n)
    rows = numbered(readings, "device", hour_start("ts"), "ts", "delivery_id").drop("latest")
    block = F.floor((F.col("position") - 1) / length)
    ahead = F.floor((F.col("position") - 1 + n) / length)
    rows = rows.withColumn("own", block).withColumn("block", F.explode(F.when(ahead > block, F.array(block, block + 1)).otherwise(F.array(block))))
    before = Window.partitionBy("device", "block").orderBy("position").rowsBetween(-n, -1)
    return rows.withColumn("baseline", F.avg("reading").over(before)).where("block = own").drop("own", "block", "position")


def with_last(rows: DataFrame, value: Column, group: str) -> DataFrame:
    """``rows`` with ``last``: of the non-NULL structs ``value`` of the group's rows up to the same ``ts``, the greatest.

    ``value`` must start with ``ts``. Rows of one hour are sorted together; one
    summary row for each hour carries its greatest value to the hours after it.
    """
    rows = rows.withColumn("value", value).withColumn("block", hour_start("ts"))
    earlier = Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(group, "block").agg(F.max("value").alias("newest")).select(group, "block", F.max("newest").over(earlier).alias("carried"))
    # Rows with equal times see each other.
    inside = Window.partitionBy(group, "block").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("last", F.max("value").over(inside)).join(blocks, [group, "block"])
            .withColumn("last", F.coalesce("last", "carried")).drop("value", "block", "carried"))
