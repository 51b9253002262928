"""Put documents into shards of nearly equal size, equal texts together."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import load, stored

ROW_BYTES = 8  # what a document costs besides its text
ROWS_PER_BLOCK = 50_000


def longest_first(sizes: list[tuple], shards: int) -> list[tuple]:
    """``(item..., size)`` rows, largest first, each to the shard that holds least so far: rows of ``(item..., shard)``."""
    loads = [(0, shard) for shard in range(shards)]
    out = []
    for *item, size in sorted(sizes, key=lambda row: (-row[-1], row[:-1])):
        held, shard = loads[0]
        heapq.heapreplace(loads, (held + size, shard))
        out.append((*item, shard))
    return out


def balanced_shards(docs: DataFrame, shards: int, fineness: int = 1000) -> DataFrame:
    """Longest-processing-time scheduling of groups of equal texts over ``shards`` shards.

    A group is all documents of one text (NULL counts as empty). Groups larger
    than ``1 / (shards * fineness)`` of the corpus are scheduled one by one;
    there are at most ``shards * fineness`` of them. All smaller groups are
    dealt by hash into as many bundles, and each bundle is scheduled as one
    item. So the heap handles a bounded number of items at any corpus size, and
    shards differ by about one bundle. A group larger than a fair share fills
    a shard of its own.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per input row (repeated ids included): ``doc_id``, ``size`` (UTF-8 bytes and
    8 more), ``text_crc32``, ``law`` (``bytes``), ``shard``, ``slot`` (gapless
    from 0 in each shard) and ``grown_shard`` (NULL under this law). An empty
    table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sharding")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundles = shards * fineness
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    alone = F.col("size") * bundles > F.lit(int(total))
    items = (groups.groupBy(alone.alias("alone"),
                            F.when(alone, F.col("group")).otherwise(F.pmod("group", F.lit(bundles))).alias("item"))
             .agg(F.sum("size").alias("size")).collect())
    placed = longest_first([(bool(r[0]), r[1], r[2]) for r in items], shards)

    def homes(of: bool, key: str, name: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame([x[1:] for x in placed if x[0] is of], f"{key} long, {name} int"))

    rows = (rows.withColumn("bundle", F.pmod("group", F.lit(bundles)))
            .join(homes(True, "group", "own"), "group", "left")
            .join(homes(False, "bundle", "shared"), "bundle", "left")
            .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard")))
    return _slots(rows, max(1, count // (shards * ROWS_PER_BLOCK))).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def _slots(rows: DataFrame, blocks: int) -> DataFrame:
    """Number the rows of each shard from 0, block by block, so no task sorts a whole shard."""
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)))
    before = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
              .select("shard", "block", (F.sum("n").over(
                  Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, 0))
                  - F.col("n")).alias("before")))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size"))
    return (rows.withColumn("inside", inside).join(before, ["shard", "block"])
            .withColumn("slot", (F.col("before") + F.col("inside") - 1).cast("long")))


def shard_documents(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """All documents over ``shards`` shards of nearly equal bytes."""
    return balanced_shards(load(spark, root, "documents"), shards)
