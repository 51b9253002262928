"""Publishing outbox rows to exchanges, and routing them to queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.text import encode_text
from quayside.functions.time import batch_start
from quayside.operators.common import rebalanced
from quayside.operators.routing import route_while_bound
from quayside.operators.words import word_count
from quayside.schema import MESSAGE_COLUMNS, MESSAGE_PARTITIONS, MESSAGES
from quayside.session import fresh_work_dir
from quayside.sources.tables import read_table, stream_folder, stream_table
from quayside.streaming.runner import finish, read_batches, run_foreach_batch, write_batch

PUBLISHER = ["broker", "vhost", "exchange"]
OUTBOX_HEADER = "x-outbox-id"


def outbox_messages(outbox: DataFrame, batch_id: int = 0) -> DataFrame:
    """Exchange-level message rows for outbox rows with text (rows with NULL text are not published).

    ``seq`` increases in publish order per publisher (broker, vhost, exchange):
    the micro-batch id in the high bits, then the row's rank within its
    publisher's minute, offset by the publisher's earlier minutes. Ranking inside
    minutes bounds the work of one window partition even for the busiest
    publisher. ``delivery_id`` is ``-(outbox_id + 1)``: negative ids are
    reserved for published rows, so they never collide with landed deliveries.
    The outbox id also travels as a header.
    """
    rows = outbox.where(F.col("text").isNotNull()).withColumn("minute", batch_start("created_at", 60))
    per_minute = rows.groupBy(*PUBLISHER, "minute").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*PUBLISHER).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_minute.select(*PUBLISHER, "minute", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank_w = Window.partitionBy(*PUBLISHER, "minute").orderBy("created_at", "outbox_id")
    ranked = (rows.withColumn("rank", F.row_number().over(rank_w))
              .join(offsets, [*PUBLISHER, "minute"]))
    return ranked.select(
        (-(F.col("outbox_id") + 1)).alias("delivery_id"),
        "broker", "vhost", F.lit(None).cast("string").alias("queue"), "exchange",
        F.lit("").alias("routing_key"), "message_id", F.lit(None).cast("string").alias("producer"),
        (F.lit(int(batch_id)) * F.lit(1 << 32) + F.col("offset") + F.col("rank")).cast("bigint").alias("seq"),
        F.col("created_at").alias("published_at"), F.col("created_at").alias("ts"),
        F.lit(False).alias("redelivered"), F.lit("text/plain; charset=utf-8").alias("content_type"),
        F.array(F.struct(F.lit(OUTBOX_HEADER).alias("key"), F.col("outbox_id").cast("string").alias("value")))
        .alias("headers"),
        encode_text("text").alias("body"))


def publish_stream(spark: SparkSession, outbox_stream: DataFrame, table: str, checkpoint: str):
    """Publish an outbox stream into a message table folder, one replay-safe folder per micro-batch."""
    def write(df, bid):
        write_batch(rebalanced(outbox_messages(df, bid), *MESSAGE_PARTITIONS), table, bid, MESSAGE_PARTITIONS)
    return finish(run_foreach_batch(outbox_stream, write, checkpoint))


def read_published(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(table).select(*MESSAGE_COLUMNS)


def publish_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Publish each outbox row with text as one exchange-level message and read the rows back."""
    work = fresh_work_dir(spark, "publish")
    publish_stream(spark, stream_table(spark, root, "outbox"), f"{work}/messages", f"{work}/checkpoint")
    rows = read_published(spark, f"{work}/messages")
    outbox_id = F.filter("headers", lambda h: h["key"] == OUTBOX_HEADER)[0]["value"].cast("bigint")
    return rows.select(outbox_id.alias("outbox_id"), "broker", "vhost", "queue", "exchange", "routing_key",
                       "message_id", "ts", "body")


def route_to_table(messages: DataFrame, bindings: DataFrame, table: str) -> None:
    """Write one copy of each exchange-level row per queue bound at its arrival, partitioned per queue."""
    routed = rebalanced(route_while_bound(messages, bindings).select(*MESSAGE_COLUMNS), *MESSAGE_PARTITIONS)
    routed.write.mode("errorifexists").partitionBy(*MESSAGE_PARTITIONS).parquet(table)


def route_published_messages(spark: SparkSession, root: str) -> DataFrame:
    """Route exchange-level messages into per-queue partitions and read the copies back."""
    work = fresh_work_dir(spark, "route")
    route_to_table(read_table(spark, root, "messages"), read_table(spark, root, "bindings"), f"{work}/routed")
    return (spark.read.schema(MESSAGES).parquet(f"{work}/routed")
            .select("delivery_id", "broker", "vhost", "queue", "exchange", "message_id", "ts", "body"))


def outbox_to_queue_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Publish the outbox, route it to the queues bound at publish time, stream the queues and count words."""
    work = fresh_work_dir(spark, "outbox_words")
    published = f"{work}/published"
    publish_stream(spark, stream_table(spark, root, "outbox"), published, f"{work}/publish_checkpoint")
    routed = f"{work}/routed"
    route_to_table(read_published(spark, published), read_table(spark, root, "bindings"), routed)
    out = f"{work}/counts"

    def write(df, bid):
        write_batch(word_count(df, "broker", "vhost", "queue"), out, bid)

    finish(run_foreach_batch(stream_folder(spark, routed), write, f"{work}/checkpoint"))
    return (read_batches(spark, out, "broker string, vhost string, queue string, word string, n bigint, "
                                     "batch_id long")
            .groupBy("broker", "vhost", "queue", "word").agg(F.sum("n").cast("bigint").alias("n")))
