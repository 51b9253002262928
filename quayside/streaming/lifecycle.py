"""The fate of every queued message, kept up to date while deliveries and acknowledgements stream in.

An acknowledgement names a delivery, and a message may have several deliveries,
so neither stream alone knows a message. Each micro-batch writes what it learnt
about single deliveries: when they came, or how they were answered. Readers fold
these facts, so a late acknowledgement or redelivery corrects the message's row,
and the order of the streams doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import seconds_between
from quayside.streaming.runner import read_batches, write_batch

MESSAGE = ["broker", "vhost", "queue", "message_id", "digest"]
FACTS = ("delivery_id long, broker string, vhost string, queue string, message_id string, digest string, ts timestamp, "
         "done_at timestamp, dead_at timestamp")


def delivery_facts(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """Both streams as one: a row says that a delivery came, was acknowledged, or was rejected for good."""
    came = messages.where("queue IS NOT NULL").select(
        "delivery_id", *MESSAGE[:4], F.sha2("body", 256).alias("digest"), "ts")
    final = F.col("outcome").isin("nack", "reject") & ~F.coalesce("requeue", F.lit(True))
    answered = acks.select("delivery_id", F.when(F.col("outcome") == "ack", F.col("acked_at")).alias("done_at"),
                           F.when(final, F.col("acked_at")).alias("dead_at")).where("done_at IS NOT NULL OR dead_at IS NOT NULL")
    return came.unionByName(answered, allowMissingColumns=True)


def _folded(facts: DataFrame) -> DataFrame:
    """One row for each delivery. Copies of a delivery are equal, so any of their values will do."""
    return facts.groupBy("delivery_id").agg(*[F.max(c).alias(c) for c in [*MESSAGE, "ts"]], *[F.min(c).alias(c) for c in ["done_at", "dead_at"]])


def fact_writer(out: str):
    """``foreachBatch`` function writing what a micro-batch tells about each delivery."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(_folded(batch), out, batch_id)
    return write


def read_lifecycles(spark: SparkSession, out: str) -> DataFrame:
    """Every message so far: its deliveries, and whether it is ``done``, ``dead`` or still ``waiting``.

    Deliveries of one queue with the same message id and body are one message;
    a delivery without a message id is a message of its own. Answers to
    deliveries that never landed are left out.
    """
    known = _folded(read_batches(spark, out, f"{FACTS}, batch_id long")).where("queue IS NOT NULL")
    alone = F.when(F.col("message_id").isNull(), F.col("delivery_id")).alias("alone")
    rows = known.groupBy(*MESSAGE, alone).agg(
        F.min("delivery_id").alias("first_delivery_id"), F.count("*").alias("deliveries"), F.min("ts").alias("first_ts"),
        F.min("done_at").alias("done_at"), F.min("dead_at").alias("dead_at"))
    fate = F.when(F.col("done_at").isNotNull(), "done").when(F.col("dead_at").isNotNull(), "dead").otherwise("waiting")
    rows = rows.withColumn("fate", fate).withColumn("settled_at", F.coalesce("done_at", "dead_at"))
    return rows.select("first_delivery_id", *MESSAGE[:4], "deliveries", "first_ts", "fate", "settled_at",
                       seconds_between("settled_at", "first_ts").alias("took_s"))
