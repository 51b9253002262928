"""Declared schemas of the tables the library reads and writes.

Reading with a declared schema avoids footer-based inference on large tables
and is required for streaming file sources.
"""

from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("broker", T.StringType()),
    T.StructField("vhost", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("routing_key", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("producer", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("redelivered", T.BooleanType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("headers", T.ArrayType(HEADER)),
    T.StructField("body", T.BinaryType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]

ACKS = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("consumer_tag", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("requeue", T.BooleanType()),
    T.StructField("acked_at", T.TimestampType()),
])

BINDINGS = T.StructType([
    T.StructField("broker", T.StringType()),
    T.StructField("vhost", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("routing_key", T.StringType()),
    T.StructField("exchange_type", T.StringType()),
    T.StructField("bound_at", T.TimestampType()),
    T.StructField("unbound_at", T.TimestampType()),
])

STREAM_CONFIGS = T.StructType([
    T.StructField("stream_id", T.LongType()),
    T.StructField("options", T.ArrayType(HEADER)),
    T.StructField("decoder", T.StringType()),
    T.StructField("storage_level", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

RECEIVER_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("stream_id", T.LongType()),
    T.StructField("executor", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("message", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("outbox_id", T.LongType()),
    T.StructField("broker", T.StringType()),
    T.StructField("vhost", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TABLES = {
    "messages": MESSAGES,
    "acks": ACKS,
    "bindings": BINDINGS,
    "stream_configs": STREAM_CONFIGS,
    "receiver_log": RECEIVER_LOG,
    "outbox": OUTBOX,
}

# Partition columns of a landed message table: one directory per queue, so a
# queue read prunes every other queue's files.
MESSAGE_PARTITIONS = ["broker", "vhost", "queue"]
