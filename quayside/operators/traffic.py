"""Traffic reports: windows of arrival time, hourly volume, content types, intake metrics, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import is_valid_text
from quayside.functions.time import MICROS_PER_SECOND, floor_micros, hour_start
from quayside.operators.common import body_bytes

QUEUE = ["broker", "vhost", "queue"]


def batch_windows(messages: DataFrame, seconds: float = 1) -> DataFrame:
    """Queued rows per tumbling window of arrival time, counted from the epoch."""
    step = int(round(seconds * MICROS_PER_SECOND))
    start = floor_micros("ts", step)
    return (messages.where(F.col("queue").isNotNull())
            .groupBy(start.alias("window_start"), *QUEUE)
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(body_bytes()).alias("body_bytes"))
            .select("window_start",
                    F.timestamp_micros(F.unix_micros("window_start") + F.lit(step)).alias("window_end"),
                    *QUEUE, "messages", "body_bytes"))


def per_batch_totals(messages: DataFrame, by: list[str] | None = None, seconds: float = 1) -> DataFrame:
    """Rows and body bytes per one-second batch (and ``by`` group)."""
    by = by or []
    step = int(round(seconds * MICROS_PER_SECOND))
    return (messages.groupBy(floor_micros("ts", step).alias("batch_start"), *by)
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(body_bytes()).alias("body_bytes")))


def hourly_exchange_volume(messages: DataFrame) -> DataFrame:
    """Rows, bytes and queued rows per exchange and hour of arrival."""
    return (messages.groupBy("broker", "vhost", "exchange", hour_start("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(body_bytes()).alias("body_bytes"),
                 F.count("queue").alias("queued")))


def content_type_mix(messages: DataFrame) -> DataFrame:
    """Rows and bytes per queue and declared content type, taken exactly as stored."""
    return (messages.groupBy(*QUEUE, "content_type")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(body_bytes()).alias("body_bytes")))


def intake_metrics(messages: DataFrame) -> list:
    """Aggregate expressions describing intake: rows, bytes, redeliveries, non-text bodies, first/last."""
    return [
        F.count(F.lit(1)).alias("messages"),
        F.sum(body_bytes()).alias("body_bytes"),
        F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"),
        F.count(F.when(~is_valid_text("body"), 1)).alias("invalid_text"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    ]


def observe_intake(stream: DataFrame, name: str = "intake") -> DataFrame:
    """Publish rows, bytes, redeliveries and non-text bodies of every trigger as progress metrics.

    The values appear in ``query.lastProgress["observedMetrics"][name]``.
    """
    return stream.observe(name,
                          F.count(F.lit(1)).alias("messages"),
                          F.sum(body_bytes()).alias("body_bytes"),
                          F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"),
                          F.count(F.when(~is_valid_text("body"), 1)).alias("invalid_text"))


def stream_metrics(messages: DataFrame) -> DataFrame:
    """Intake per queue or exchange subscription (a NULL queue is its own group)."""
    return messages.groupBy(*QUEUE, "exchange").agg(*intake_metrics(messages))


def body_size_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exchange: exact count and largest size, approximate p50/p95/p99 of body size."""
    size = body_bytes()
    q = F.percentile_approx(size, [0.5, 0.95, 0.99], accuracy)
    return (messages.groupBy("broker", "vhost", "exchange")
            .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max(size).alias("max_bytes"))
            .select("broker", "vhost", "exchange", "messages",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"),
                    "max_bytes"))
