"""Delivery-level reports: redeliveries, poison loops, sequence gaps, ordering, lateness.

Producer-keyed reports are the ones where one busy producer can hold a large
share of all rows. They never put a producer's rows into one window: rows are
first cut into fixed-width blocks (of sequence numbers or of time), each block
is handled on its own, and only per-block summaries -- one row per block -- are
ordered per producer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import MICROS_PER_SECOND, micros_between, seconds_between, utc_day
from quayside.operators.common import deliveries

QUEUE = ["broker", "vhost", "queue"]

# Width of the blocks that bound per-task work in producer-keyed reports.
SEQ_BLOCK = 1 << 16
TIME_BLOCK_MICROS = 3_600 * MICROS_PER_SECOND


def redelivery_rate_per_queue(messages: DataFrame) -> DataFrame:
    """Per queue: deliveries, those flagged redelivered, and their share."""
    d = deliveries(messages, *QUEUE, "redelivered")
    return (d.groupBy(*QUEUE)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"))
            .withColumn("rate", (F.col("redelivered") / F.col("deliveries")).cast("double")))


def poison_messages(messages: DataFrame, threshold: int = 3) -> DataFrame:
    """Messages delivered at least ``threshold`` times on one queue."""
    d = deliveries(messages, *QUEUE, "message_id", "ts").where(F.col("message_id").isNotNull())
    return (d.groupBy(*QUEUE, "message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where(F.col("deliveries") >= threshold))


def redelivery_delay_stats(messages: DataFrame) -> DataFrame:
    """Per queue: how long later deliveries of a message waited after its first.

    Per message the delays sum to ``sum(ts) - n * min(ts)`` and the largest is
    ``max(ts) - min(ts)``, so two aggregations suffice and no rows are sorted.
    """
    d = deliveries(messages, *QUEUE, "message_id", "ts").where(F.col("message_id").isNotNull())
    us = F.unix_micros("ts")
    per_msg = (d.groupBy(*QUEUE, "message_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min(us).alias("lo"), F.max(us).alias("hi"),
                    F.sum(us.cast("decimal(38,0)")).alias("total"))
               .where(F.col("n") >= 2))
    return (per_msg.groupBy(*QUEUE)
            .agg(F.sum(F.col("n") - 1).alias("redeliveries"),
                 F.sum(F.col("total") - F.col("n") * F.col("lo")).alias("delay_us"),
                 F.max(F.col("hi") - F.col("lo")).alias("max_us"))
            .select(*QUEUE, "redeliveries",
                    (F.col("delay_us").cast("double") / F.col("redeliveries") / MICROS_PER_SECOND)
                    .alias("avg_delay_s"),
                    (F.col("max_us") / F.lit(float(MICROS_PER_SECOND))).alias("max_delay_s")))


def seq_gaps_per_producer(messages: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Runs of sequence numbers a producer never delivered, as [gap_start, gap_end].

    Gaps inside a block come from ordering that block's distinct numbers; gaps
    across blocks come from ordering the per-block (min, max) summaries.
    """
    seqs = (messages.where(F.col("producer").isNotNull() & F.col("seq").isNotNull())
            .select("producer", "seq").distinct()
            .withColumn("blk", F.floor(F.col("seq") / F.lit(block))))
    inner_w = Window.partitionBy("producer", "blk").orderBy("seq")
    inner = (seqs.withColumn("nxt", F.lead("seq").over(inner_w))
             .where(F.col("nxt") > F.col("seq") + 1)
             .select("producer", (F.col("seq") + 1).alias("gap_start"), (F.col("nxt") - 1).alias("gap_end")))
    blocks = seqs.groupBy("producer", "blk").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    outer_w = Window.partitionBy("producer").orderBy("blk")
    outer = (blocks.withColumn("next_lo", F.lead("lo").over(outer_w))
             .where(F.col("next_lo") > F.col("hi") + 1)
             .select("producer", (F.col("hi") + 1).alias("gap_start"), (F.col("next_lo") - 1).alias("gap_end")))
    return (inner.unionByName(outer)
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def out_of_order_arrivals(messages: DataFrame, block_micros: int = TIME_BLOCK_MICROS) -> DataFrame:
    """Per producer: first deliveries that arrived after a later-numbered message.

    A row is out of order when the greatest seq among the producer's rows with
    a strictly earlier ts exceeds its own. That prefix maximum is split into the
    part from earlier time blocks (from per-block maxima) and the part from
    earlier rows of the same block (a range window over the block only).
    """
    rows = (deliveries(messages, "producer", "seq", "ts", "redelivered", queued=False)
            .where(F.col("producer").isNotNull() & ~F.col("redelivered"))
            .withColumn("us", F.unix_micros("ts"))
            .withColumn("blk", F.floor(F.col("us") / F.lit(block_micros))))
    block_max = rows.groupBy("producer", "blk").agg(F.max("seq").alias("blk_max"))
    before_w = (Window.partitionBy("producer").orderBy("blk")
                .rowsBetween(Window.unboundedPreceding, -1))
    earlier_blocks = block_max.select("producer", "blk", F.max("blk_max").over(before_w).alias("prior_max"))
    within_w = (Window.partitionBy("producer", "blk").orderBy("us")
                .rangeBetween(Window.unboundedPreceding, -1))
    flagged = (rows.withColumn("within_max", F.max("seq").over(within_w))
               .join(earlier_blocks, ["producer", "blk"])
               .withColumn("late", F.greatest("within_max", "prior_max") > F.col("seq")))
    return (flagged.groupBy("producer")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(F.when(F.col("late"), 1)).alias("out_of_order")))


def late_arrivals(messages: DataFrame, lateness_seconds: float = 3_600) -> DataFrame:
    """Per exchange and UTC day: deliveries that arrived more than the bound after publishing."""
    d = (deliveries(messages, "broker", "vhost", "exchange", "published_at", "ts", queued=False)
         .where(F.col("published_at").isNotNull()))
    delay_us = micros_between("ts", "published_at")
    late = d.where(delay_us > F.lit(int(lateness_seconds * MICROS_PER_SECOND)))
    return (late.groupBy("broker", "vhost", "exchange", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("late"),
                 F.max(seconds_between("ts", "published_at")).alias("max_delay_s")))


def message_id_conflicts(messages: DataFrame) -> DataFrame:
    """Producer message ids reused for different bodies within one broker and vhost."""
    # Bodies are compared by SHA-256 digest and length: equal bodies always
    # agree, and the shuffle carries the digest instead of the body.
    rows = (messages.where(F.col("message_id").isNotNull())
            .withColumn("digest", F.sha2(F.col("body"), 256))
            .withColumn("size", F.octet_length("body")))
    # One aggregation keyed by id: the distinct count plans as a partial
    # aggregation by (id, digest, size) before a single shuffle on the id, and
    # the exchange set per id is bounded by the number of exchanges.
    key = ["broker", "vhost", "message_id"]
    return (rows.groupBy(*key)
            .agg(F.count_distinct("digest", "size").alias("bodies"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.array_sort(F.collect_set("exchange")).alias("exchanges"))
            .where(F.col("bodies") >= 2)
            .select(*key, "bodies", "row_count", "exchanges"))


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """One row per (broker, vhost, queue, exchange, message_id); rows without an id pass through.

    Never keyed by body: equal bodies can be different messages.
    """
    keys = ["broker", "vhost", "queue", "exchange", "message_id"]
    rest = [c for c in messages.columns if c not in keys]
    rows = messages.where(F.col("message_id").isNotNull())
    if rows.isStreaming:
        keyed = rows.dropDuplicates(keys)
    else:
        # Batch: keep the earliest delivery of each key (by ts, then delivery_id), so reruns agree.
        first = F.min_by(F.struct(*rest), F.struct("ts", "delivery_id")).alias("kept")
        keyed = rows.groupBy(*keys).agg(first).select(*keys, "kept.*").select(*messages.columns)
    return keyed.unionByName(messages.where(F.col("message_id").isNull()))
