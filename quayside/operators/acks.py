"""Acknowledgement reports: backlog, unsettled deliveries, latency, consumer shares, depth.

Deliveries are queued message rows, one per distinct delivery_id. Acks are
first reduced to one row per delivery_id and then joined, so both sides of
the join are hash-partitioned on delivery_id by their own aggregations and the
join adds no further shuffle. Acks for unknown deliveries drop out of inner
joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.time import MICROS_PER_HOUR, hour_start, millis_between, seconds_between
from quayside.operators.common import deliveries

QUEUE = ["broker", "vhost", "queue"]
REJECTIONS = ["nack", "reject"]


def ack_state(acks: DataFrame) -> DataFrame:
    """Per delivery_id: whether it was acked, rejected, finally dropped, first ack and first settlement."""
    outcome = F.col("outcome")
    return acks.groupBy("delivery_id").agg(
        F.max((outcome == "ack").cast("int")).alias("has_ack"),
        F.max(outcome.isin(REJECTIONS).cast("int")).alias("has_reject"),
        F.max((outcome.isin(REJECTIONS) & (F.coalesce(F.col("requeue"), F.lit(True)) == F.lit(False)))
              .cast("int")).alias("has_drop"),
        F.min(F.when(outcome == "ack", F.col("acked_at"))).alias("first_ack_at"),
        F.min("acked_at").alias("settled_at"),
    )


def queue_backlog(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Per queue: deliveries, acked, rejected (no ack but a nack/reject) and pending (no acks row)."""
    d = deliveries(messages, *QUEUE)
    joined = d.join(ack_state(acks), "delivery_id", "left")
    has_ack = F.coalesce(F.col("has_ack"), F.lit(0)) == 1
    has_reject = F.coalesce(F.col("has_reject"), F.lit(0)) == 1
    return joined.groupBy(*QUEUE).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(has_ack, 1)).alias("acked"),
        F.count(F.when(~has_ack & has_reject, 1)).alias("rejected"),
        F.count(F.when(F.col("has_ack").isNull(), 1)).alias("pending"),
    )


def unacked_deliveries(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Deliveries a consumer restart would receive again.

    A delivery stays when it has no 'ack' row and no nack/reject without requeue
    (a NULL requeue counts as requeue).
    """
    settled = acks.where((F.col("outcome") == "ack") |
                         (F.col("outcome").isin(REJECTIONS) &
                          (F.coalesce(F.col("requeue"), F.lit(True)) == F.lit(False))))
    d = deliveries(messages, *QUEUE, "message_id", "ts")
    return (d.join(settled.select("delivery_id"), "delivery_id", "left_anti")
            .select("delivery_id", *QUEUE, "message_id", "ts"))


def ack_latency_quantiles(messages: DataFrame, acks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per queue: acked deliveries and approximate p50/p90/p99 of time to first ack, in ms.

    ``percentile_approx`` keeps a fixed-size summary per queue; its rank error is
    at most 1/accuracy of the queue's count.
    """
    first_ack = (acks.where(F.col("outcome") == "ack")
                 .groupBy("delivery_id").agg(F.min("acked_at").alias("first_ack_at")))
    lat = (deliveries(messages, *QUEUE, "ts").join(first_ack, "delivery_id")
           .select(*QUEUE, millis_between("first_ack_at", "ts").alias("ms")))
    q = F.percentile_approx("ms", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy(*QUEUE).agg(F.count(F.lit(1)).alias("acked"), q.alias("q"))
            .select(*QUEUE, "acked",
                    F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")))


def repeated_acks(acks: DataFrame) -> DataFrame:
    """Deliveries with two or more distinct acks rows (identical log lines count once)."""
    return (acks.distinct().groupBy("delivery_id")
            .agg(F.count(F.lit(1)).alias("acks"),
                 F.array_sort(F.collect_set("outcome")).alias("outcomes"),
                 F.min("acked_at").alias("first_at"),
                 F.max("acked_at").alias("last_at"))
            .where(F.col("acks") >= 2))


def consumer_share_per_queue(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """How competing consumers share each queue's acknowledged deliveries."""
    acked = (acks.where(F.col("outcome") == "ack").select("delivery_id", "consumer_tag").distinct()
             .join(deliveries(messages, *QUEUE), "delivery_id"))
    per_consumer = acked.groupBy(*QUEUE, "consumer_tag").agg(F.count(F.lit(1)).alias("acked"))
    per_queue = acked.groupBy(*QUEUE).agg(F.count_distinct("delivery_id").alias("queue_acked"))
    return (per_consumer.join(per_queue, QUEUE)
            .select(*QUEUE, "consumer_tag", "acked",
                    (F.col("acked") / F.col("queue_acked")).cast("double").alias("share")))


def queue_depth_timeline(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Hourly depth per queue: received minus settled by the end of each hour.

    Each delivery contributes +1 received at the first hour end after its ts and
    +1 settled at the first hour end after both its ts and its earliest acks row.
    Increments are aggregated per (queue, hour end) and turned into running
    totals over a generated hour axis, so the window sees one row per hour, not
    one per delivery.
    """
    hour = F.expr(f"INTERVAL {MICROS_PER_HOUR // 1_000_000} SECONDS")
    settle = ack_state(acks).select("delivery_id", "settled_at")
    d = deliveries(messages, *QUEUE, "ts").join(settle, "delivery_id", "left")
    received = d.select(*QUEUE, (hour_start("ts") + hour).alias("hour_end"),
                        F.lit(1).alias("r"), F.lit(0).alias("s"))
    settled = (d.where(F.col("settled_at").isNotNull())
               .select(*QUEUE, (hour_start(F.greatest("ts", "settled_at")) + hour).alias("hour_end"),
                       F.lit(0).alias("r"), F.lit(1).alias("s")))
    steps = (received.unionByName(settled).groupBy(*QUEUE, "hour_end")
             .agg(F.sum("r").alias("r"), F.sum("s").alias("s")))
    span = (d.groupBy(*QUEUE).agg((hour_start(F.min("ts")) + hour).alias("lo"),
                                   (hour_start(F.max("ts")) + hour).alias("hi")))
    axis = span.select(*QUEUE, F.explode(F.sequence("lo", "hi", hour)).alias("hour_end"))
    w = Window.partitionBy(*QUEUE).orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    # Steps never fall before a queue's first hour (a settlement counts from its
    # delivery's hour on); steps after its last hour are outside the timeline.
    timeline = axis.join(steps, [*QUEUE, "hour_end"], "left").na.fill(0, ["r", "s"])
    return (timeline
            .withColumn("received", F.sum("r").over(w).cast("bigint"))
            .withColumn("settled", F.sum("s").over(w).cast("bigint"))
            .select(*QUEUE, "hour_end", "received", "settled",
                    (F.col("received") - F.col("settled")).alias("depth")))


def ack_clock_skew(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Per consumer: distinct matched acks, those stamped before the delivery, and the worst gap."""
    d = deliveries(messages, "ts", queued=False).withColumnRenamed("ts", "delivered_at")
    matched = acks.distinct().join(d, "delivery_id")
    early = F.col("acked_at") < F.col("delivered_at")
    return (matched.groupBy("consumer_tag")
            .agg(F.count(F.when(early, 1)).alias("skewed"),
                 F.count(F.lit(1)).alias("matched"),
                 F.max(F.when(early, seconds_between("delivered_at", "acked_at"))).alias("worst_s"))
            .where(F.col("skewed") > 0))


def orphan_acks(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Per consumer: acks whose delivery_id never landed."""
    landed = messages.select("delivery_id").distinct()
    orphans = acks.join(landed, "delivery_id", "left_anti")
    return (orphans.groupBy("consumer_tag")
            .agg(F.count_distinct("delivery_id").alias("orphans"),
                 F.min("acked_at").alias("first_at"),
                 F.max("acked_at").alias("last_at")))


def inflight_peak_per_consumer(messages: DataFrame, acks: DataFrame, block_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Per consumer: the most deliveries it held unacknowledged at once -- what a prefetch limit caps.

    A delivery counts as held by each consumer that sent an acks row for it,
    from the delivery's ts until that consumer's first acks row (never before
    ts). The peak is a sweep over +1/-1 events; a release and an arrival at the
    same instant do not overlap. Each (consumer, hour block) is swept on its
    own, so a busy consumer is spread over many tasks; of a block only its net
    change and its highest level go on, and the blocks before it are added there.
    """
    held = (acks.groupBy("delivery_id", "consumer_tag").agg(F.min("acked_at").alias("released_at"))
            .join(deliveries(messages, "ts"), "delivery_id"))
    start, end = F.unix_micros("ts"), F.unix_micros(F.greatest("ts", "released_at"))
    events = (held.select("consumer_tag", F.inline(F.array(F.struct(start.alias("t"), F.lit(1).alias("delta")),
                                                           F.struct(end.alias("t"), F.lit(-1).alias("delta")))))
              .withColumn("blk", F.floor(F.col("t") / F.lit(block_micros))))
    within = (Window.partitionBy("consumer_tag", "blk").orderBy("t", "delta")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = (events.withColumn("run", F.sum("delta").over(within)).groupBy("consumer_tag", "blk")
              .agg(F.sum("delta").alias("net"), F.count(F.when(F.col("delta") == 1, 1)).alias("arrived"),
                   F.max(F.struct("run", (-F.col("t")).alias("neg_t"))).alias("top")))
    before = Window.partitionBy("consumer_tag").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("top.run") + F.coalesce(F.sum("net").over(before), F.lit(0))
    return (blocks.select("consumer_tag", "arrived", F.struct(level.alias("inflight"), "top.neg_t").alias("top"))
            .groupBy("consumer_tag").agg(F.sum("arrived").alias("deliveries"), F.max("top").alias("top"))
            .select("consumer_tag", "deliveries", F.col("top.inflight").cast("bigint").alias("peak_inflight"),
                    F.timestamp_micros(-F.col("top.neg_t")).alias("peak_at")))


def decode_failure_loops(messages: DataFrame, acks: DataFrame, min_deliveries: int = 2) -> DataFrame:
    """Messages a queue keeps handing back: every delivery rejected with requeue, none acknowledged.

    A consumer that cannot decode a body and returns it to the queue receives
    it again and again. Per delivery, its acks rows decide: ``requeued`` when it
    has a nack/reject with requeue (NULL requeue counts as requeue), ``acked``
    when it has an 'ack'. A message (broker, vhost, queue, message_id) loops
    when it has at least ``min_deliveries`` deliveries, all requeued, none
    acked. Rows without message_id cannot be matched across deliveries.
    """
    per_delivery = acks.groupBy("delivery_id").agg(
        F.max((F.col("outcome").isin(REJECTIONS) & F.coalesce(F.col("requeue"), F.lit(True))).cast("int"))
        .alias("requeued"),
        F.max((F.col("outcome") == "ack").cast("int")).alias("acked"))
    d = (deliveries(messages, *QUEUE, "message_id", "ts").where(F.col("message_id").isNotNull())
         .join(per_delivery, "delivery_id", "left"))
    return (d.groupBy(*QUEUE, "message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count(F.when(F.col("requeued") == 1, 1)).alias("requeued"),
                 F.count(F.when(F.col("acked") == 1, 1)).alias("acked"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .where((F.col("deliveries") >= min_deliveries) & (F.col("requeued") == F.col("deliveries"))
                   & (F.col("acked") == 0))
            .select(*QUEUE, "message_id", "deliveries", "first_ts", "last_ts"))
