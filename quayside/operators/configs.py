"""Reports over configured stream definitions (option maps)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import utc_instant
from quayside.functions.options import has_option, option_keys, resolve
from quayside.operators.common import broadcast_if_small

RESOLVED = ["stream_id", "valid", "broker", "vhost", "source_kind", "source_name",
            "prefetch", "prefetch_warning", "unknown_keys", "decoder"]


def resolve_stream_options(configs: DataFrame) -> DataFrame:
    """Every definition resolved by the connector's precedence rules; passwords never appear."""
    return (configs.select("stream_id", resolve("options").alias("r"),
                           F.coalesce(F.col("decoder"), F.lit("text")).alias("decoder"))
            .select("stream_id", "r.valid", "r.broker", "r.vhost", "r.source_kind", "r.source_name",
                    "r.prefetch", "r.prefetch_warning", "r.unknown_keys", "decoder"))


def valid_streams(configs: DataFrame) -> DataFrame:
    return resolve_stream_options(configs).where(F.col("valid"))


def unknown_option_keys(configs: DataFrame) -> DataFrame:
    """Unknown option keys and how many definitions (without a broker URI) use each."""
    rows = configs.where(~has_option("options", "broker.uri"))
    keys = rows.select("stream_id", F.explode(resolve("options")["unknown_keys"]).alias("key"))
    return keys.groupBy("key").agg(F.count_distinct("stream_id").alias("streams"))


def competing_streams(configs: DataFrame) -> DataFrame:
    """Queues that several valid definitions read: the broker deals each only a share of the messages."""
    queues = valid_streams(configs).where("source_kind = 'queue'").withColumnRenamed("source_name", "queue")
    readers = queues.groupBy("broker", "vhost", "queue").agg(
        F.array_sort(F.collect_set("stream_id")).alias("stream_ids"), F.array_sort(F.collect_set("decoder")).alias("decoders"))
    return (readers.withColumn("streams", F.size("stream_ids").cast("bigint")).where("streams > 1")
            .select("broker", "vhost", "queue", "streams", "stream_ids", "decoders"))


def idle_configured_streams(configs: DataFrame, messages: DataFrame) -> DataFrame:
    """Valid definitions whose queue (or exchange subscription) has no landed row at all.

    The message side is reduced, in one scan, to its distinct sources, a table
    the size of the broker topology, so the anti-join never touches message rows.
    """
    streams = valid_streams(configs).select("stream_id", "broker", "vhost", "source_kind", "source_name")
    queued = F.col("queue").isNotNull()
    seen = messages.select(
        "broker", "vhost",
        F.when(queued, F.lit("queue")).otherwise(F.lit("exchange")).alias("source_kind"),
        F.when(queued, F.col("queue")).otherwise(F.col("exchange")).alias("source_name")).distinct()
    return (streams.join(seen, ["broker", "vhost", "source_kind", "source_name"], "left_anti")
            .select("stream_id", "broker", "vhost", "source_kind", "source_name"))


def streams_with_rows(configs: DataFrame, messages: DataFrame, since=None) -> DataFrame:
    """Every valid definition's rows, tagged with stream_id and decoder (a row read by two streams appears twice).

    A queue source matches rows of its (broker, vhost, queue); an exchange
    source matches NULL-queue rows of its (broker, vhost, exchange) from
    ``since`` on. Both kinds meet the messages in one equi-join on (broker,
    vhost, source_kind, source_name), so every message row is scanned and
    probed once. The resolved definitions are broadcast after a size check, so
    message rows are never shuffled.
    """
    streams = broadcast_if_small(valid_streams(configs).select(
        "stream_id", "decoder", "broker", "vhost", "source_kind", "source_name"), bounded_by=configs)
    queued = F.col("queue").isNotNull()
    subscribed = F.col("queue").isNull()
    if since is not None:
        subscribed = subscribed & (F.col("ts") >= utc_instant(since))
    keyed = (messages.where(queued | subscribed)
             .withColumn("source_kind", F.when(queued, F.lit("queue")).otherwise(F.lit("exchange")))
             .withColumn("source_name", F.when(queued, F.col("queue")).otherwise(F.col("exchange"))))
    return (keyed.join(streams, ["broker", "vhost", "source_kind", "source_name"])
            .drop("source_kind", "source_name"))


def skipped_streams(configs: DataFrame) -> DataFrame:
    """Definitions that cannot open a stream (no source, or a bad port), by stream_id and key names."""
    return (configs.select("stream_id", resolve("options")["valid"].alias("valid"),
                           option_keys("options").alias("keys"))
            .where(~F.col("valid")).select("stream_id", "keys"))
