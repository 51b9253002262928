"""Sessions of devices: runs of readings without a long silence between them.

Each micro-batch writes the sessions that its own rows form. A row that comes
late may lie inside a written session, extend it or join two of them, so
readers merge what lies closer together than the gap. Merging gives the same
sessions for any order of the input and any split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.decoders import decode_telemetry
from quayside.functions.time import MICROS_PER_SECOND, hour_start, seconds_between
from quayside.streaming.runner import read_batches, write_batch

SESSIONS = "device string, session_start timestamp, session_end timestamp, readings bigint, batch_id long"


def device_readings(messages: DataFrame, exchange: str) -> DataFrame:
    """Telemetry that an exchange subscription saw, of rows that name their device: the reading may be NULL."""
    rows = messages.where((F.col("exchange") == exchange) & F.col("queue").isNull())
    return (rows.select("delivery_id", "ts", decode_telemetry("body").alias("t"))
            .select("delivery_id", "ts", "t.device", "t.reading").where("device IS NOT NULL"))


def merged_sessions(parts: DataFrame, gap_seconds: int, *within: str) -> DataFrame:
    """Join sessions of a device that are at most ``gap_seconds`` apart, among rows equal in ``within``."""
    keys = ["device", *within]
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros(reached) > gap_seconds * MICROS_PER_SECOND
    numbered = parts.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("session", F.sum("new").over(order))
    return (numbered.groupBy(*keys, "session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("readings").alias("readings"))
            .drop("session", *within))


def session_writer(out: str, gap_seconds: int):
    """``foreachBatch`` function writing the sessions within each micro-batch.

    Readings are first merged per hour, so a device that sends most of them is
    spread over many tasks and only its hourly sessions meet in one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("device", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"),
                            F.lit(1).cast("long").alias("readings"), hour_start("ts").alias("hour"))
        write_batch(merged_sessions(merged_sessions(rows, gap_seconds, "hour"), gap_seconds), out, batch_id)
    return write


def read_sessions(spark: SparkSession, out: str, gap_seconds: int) -> DataFrame:
    """All sessions so far, with the silence before each (NULL for a device's first)."""
    sessions = merged_sessions(read_batches(spark, out, SESSIONS).drop("batch_id"), gap_seconds)
    before = F.lag("session_end").over(Window.partitionBy("device").orderBy("session_start"))
    return sessions.withColumn("silent_before_s", seconds_between("session_start", before))
