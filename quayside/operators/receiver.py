"""Receiver log reports and redaction.

Lines logged twice share a log_id and are one line. Redaction removes the
password of every amqp/amqps URI and the value of every ``spark.rabbitmq.*``
option before the text is kept or shared; it is idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.cols import as_col
from quayside.functions.time import hour_start, utc_day
from quayside.operators.common import broadcast_if_small
from quayside.operators.configs import valid_streams
from quayside.operators.routing import EXCHANGE

FAILURES = ["consumer_cancelled", "channel_shutdown", "connect_failed"]

# userinfo "user:password@" of an amqp/amqps URI: the password is replaced.
URI_PASSWORD = r"(amqps?://[^\s:@/?#]*:)[^\s@/?#]*@"
# "spark.rabbitmq.NAME=VALUE": VALUE runs to the next white space or the end.
OPTION_VALUE = r"(spark\.rabbitmq\.[^\s=]+=)\S*"
MASK = "***"


def redact(text) -> Column:
    t = F.regexp_replace(as_col(text), URI_PASSWORD, "$1" + MASK + "@")
    return F.regexp_replace(t, OPTION_VALUE, "$1" + MASK)


def log_lines(log: DataFrame) -> DataFrame:
    """One row per log_id."""
    return log.dropDuplicates(["log_id"])


def redact_receiver_log(log: DataFrame) -> DataFrame:
    """One redacted row per log_id. Texts are redacted before rows are shuffled, so no shuffle file holds a password."""
    return log_lines(log.select("log_id", "ts", "stream_id", "level", "event", redact("message").alias("message")))


def receiver_restart_counts(log: DataFrame) -> DataFrame:
    ev = F.col("event")
    return (log_lines(log).groupBy("stream_id", utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(ev == "restart", 1)).alias("restarts"),
                 F.count(F.when(ev.isin(FAILURES), 1)).alias("failures"),
                 F.count(F.when(ev == "decode_error", 1)).alias("decode_errors")))


def receiver_error_report(log: DataFrame) -> DataFrame:
    return (log_lines(log).groupBy("event", F.upper("level").alias("level"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("stream_id").alias("streams"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


# Receiver log events after which a stream's subscription is gone, and those
# showing it is consuming again.
DOWN_EVENTS = ["stopped", "restart", "consumer_cancelled", "channel_shutdown", "connect_failed"]
UP_EVENTS = ["started", "received"]


def downtimes(log: DataFrame) -> DataFrame:
    """Per stream, the periods [down_at, up_at) between a failure or stop and the next sign of life.

    Every down line starts a period ending at the stream's next 'started' or
    'received' line (NULL when none follows); down lines sharing that end merge
    into one period from the earliest. Only state lines are ordered per stream,
    so a stream that logs every message still sorts few rows.
    """
    state = (log_lines(log).where(F.col("stream_id").isNotNull() & F.col("event").isin(DOWN_EVENTS + UP_EVENTS))
             .select("stream_id", "ts", F.col("event").isin(UP_EVENTS).alias("up")))
    # Latest first, so that the next sign of life is a running minimum.
    after = (Window.partitionBy("stream_id").orderBy(F.desc("ts"), "up")
             .rowsBetween(Window.unboundedPreceding, -1))
    downs = (state.withColumn("up_at", F.min(F.when(F.col("up"), F.col("ts"))).over(after))
             .where(~F.col("up")))
    return downs.groupBy("stream_id", "up_at").agg(F.min("ts").alias("down_at")).select("stream_id", "down_at", "up_at")


def subscription_backlog_loss(log: DataFrame, configs: DataFrame, messages: DataFrame) -> DataFrame:
    """Per exchange-subscription stream: copies published while its receiver was down.

    A subscription's private queue lives only as long as its connection, so
    every exchange-level row of the stream's broker, vhost and exchange with ts
    inside a downtime period is lost to that subscriber. Periods of one stream
    never overlap, so a row counts once per stream. ``downtimes`` counts the
    periods that lost rows; streams without lost rows give no row.

    Single messages are compared only with periods that start or end in their
    hour. The hours that a period covers as a whole are added from one count per
    exchange and hour, so long downtimes cost no more than short ones.
    """
    subs = (valid_streams(configs).where(F.col("source_kind") == "exchange")
            .select("stream_id", "broker", "vhost", F.col("source_name").alias("exchange")))
    first, last = hour_start("down_at").alias("first_hour"), hour_start("up_at").alias("last_hour")
    periods = broadcast_if_small(downtimes(log).join(subs, "stream_id").select("*", first, last))
    rows = messages.where(F.col("queue").isNull()).select(*EXCHANGE, "ts", hour_start("ts").alias("hour"))
    hours = rows.groupBy(*EXCHANGE, "hour").agg(F.count("*").alias("lost"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    inside = (F.col("hour") > F.col("first_hour")) & (F.col("last_hour").isNull() | (F.col("hour") < F.col("last_hour")))
    whole = hours.join(periods, EXCHANGE).where(inside)
    edges = periods.withColumn("hour", F.explode(F.array_distinct(F.array_compact(F.array("first_hour", "last_hour")))))
    part = (rows.join(edges, [*EXCHANGE, "hour"])
            .where((F.col("ts") >= F.col("down_at")) & (F.col("up_at").isNull() | (F.col("ts") < F.col("up_at"))))
            .withColumns({"lost": F.lit(1).cast("bigint"), "first_ts": F.col("ts"), "last_ts": F.col("ts")}))
    found = ["stream_id", *EXCHANGE, "down_at", "lost", "first_ts", "last_ts"]
    return (whole.select(found).union(part.select(found)).groupBy("stream_id", *EXCHANGE)
            .agg(F.count_distinct("down_at").alias("downtimes"), F.sum("lost").alias("lost"),
                 F.min("first_ts").alias("first_lost_ts"), F.max("last_ts").alias("last_lost_ts")))
