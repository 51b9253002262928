"""Batch decoding and word jobs over whole tables or one queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.decoders import decode_telemetry, decode_with, json_fields
from quayside.functions.text import decode_int as int_of
from quayside.functions.text import encode_text as utf8_of
from quayside.operators import routing as RT
from quayside.operators import words as W
from quayside.operators.common import deliveries, on_queue
from quayside.operators.delivery import drop_redeliveries
from quayside.operators.json_tables import read_values, write_json_tables
from quayside.plans.targets import TELEMETRY_EXCHANGE, TEXT_QUEUE
from quayside.session import fresh_work_dir
from quayside.sources.tables import read_table

QUEUE = ["broker", "vhost", "queue"]


def _queue(spark, root, target):
    return on_queue(read_table(spark, root, "messages"), *target)


def body_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every row's body bytes with its delivery id, envelope dropped."""
    return W.project_body(read_table(spark, root, "messages"))


def decode_text(spark: SparkSession, root: str) -> DataFrame:
    """Every body decoded as UTF-8, invalid sequences replaced."""
    return W.decoded_text(read_table(spark, root, "messages"))


def decode_int(spark: SparkSession, root: str) -> DataFrame:
    """Every body as a 32-bit decimal integer, NULL when it is not one."""
    return read_table(spark, root, "messages").select("delivery_id", int_of("body").alias("value"))


def encode_text(spark: SparkSession, root: str) -> DataFrame:
    """Outbox text as UTF-8 body bytes."""
    return read_table(spark, root, "outbox").select("outbox_id", utf8_of("text").alias("body"))


def split_space_runs(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """A queue's texts split on runs of spaces."""
    return W.space_run_tokens(_queue(spark, root, target))


def split_single_space(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """A queue's texts split on every single space."""
    return W.single_space_tokens(_queue(spark, root, target))


def explode_tokens(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """One row per word of a queue's messages, with its position."""
    return W.explode_tokens(_queue(spark, root, target))


def word_pairs(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """Every word of a queue's messages paired with a weight of one."""
    return W.word_pairs(_queue(spark, root, target))


def word_count(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """Occurrences of each word over a queue's messages."""
    return W.word_count(_queue(spark, root, target))


def distinct_words(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """Number of distinct words over a queue's messages."""
    return W.distinct_words(_queue(spark, root, target))


def dedup_then_word_count(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """Word count of a queue after dropping redelivered copies by (exchange, message_id)."""
    return W.word_count(drop_redeliveries(_queue(spark, root, target)))


def top_words_per_queue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every queue."""
    queued = read_table(spark, root, "messages").where(F.col("queue").isNotNull())
    return W.top_words(queued, QUEUE, k)


def approx_distinct_words_per_queue(spark: SparkSession, root: str) -> DataFrame:
    """Word occurrences and a sketch estimate of distinct words per queue."""
    queued = read_table(spark, root, "messages").where(F.col("queue").isNotNull())
    return W.approx_distinct_words(queued, QUEUE)


def approx_heavy_words(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all queued text, with their counts."""
    queued = read_table(spark, root, "messages").where(F.col("queue").isNotNull())
    return W.heavy_words(queued, share)


def trending_words(spark: SparkSession, root: str, k: int = 10, hours: int = 24) -> DataFrame:
    """Words that rise on each exchange, hour by hour, against the day before."""
    place = ["broker", "vhost", "exchange"]
    seen = deliveries(read_table(spark, root, "messages").where("queue IS NULL"), *place, "ts", "body", queued=False)
    return W.trending_words(seen, place, k, hours)


def routed_word_count_per_queue(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per queue over the copies routed to it at arrival."""
    routed = RT.route_while_bound(read_table(spark, root, "messages"), read_table(spark, root, "bindings"))
    return W.word_count(routed, *QUEUE)


def decode_json_fields(spark: SparkSession, root: str, exchange: str = TELEMETRY_EXCHANGE) -> DataFrame:
    """Telemetry JSON bodies of ``exchange`` as typed columns, with parse_ok."""
    rows = read_table(spark, root, "messages").where(F.col("exchange") == F.lit(exchange))
    return rows.select("delivery_id", decode_telemetry("body").alias("j")).select("delivery_id", "j.*")


def device_reading_summary(spark: SparkSession, root: str, exchange: str = TELEMETRY_EXCHANGE) -> DataFrame:
    """Per device: counted telemetry rows, sum of integer k, and reading average, min and max."""
    rows = (read_table(spark, root, "messages")
            .where((F.col("exchange") == F.lit(exchange)) & F.col("queue").isNull())
            .select("delivery_id", "body").dropDuplicates(["delivery_id"]))
    j = rows.select(decode_telemetry("body").alias("j")).where(F.col("j.parse_ok") & F.col("j.device").isNotNull())
    return (j.groupBy(F.col("j.device").alias("device"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum(F.col("j.k").cast("bigint")).alias("k_sum"),
                 F.avg("j.reading").alias("reading_avg"),
                 F.min("j.reading").alias("reading_min"),
                 F.max("j.reading").alias("reading_max")))


def payload_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Which fields the JSON bodies of every exchange hold, with their types and how often each occurs."""
    place = ["broker", "vhost", "exchange"]
    fields = decode_with(json_fields, "array<struct<field:string,json_type:string>>")
    rows = deliveries(read_table(spark, root, "messages"), *place, "body", queued=False)
    found = (rows.select(*place, F.explode(fields("body")).alias("f")).groupBy(*place, "f.field", "f.json_type")
             .agg(F.count("*").alias("bodies")))
    # The object itself, with an empty pointer, stands once for every body counted.
    whole = F.max(F.when(F.col("field") == "", F.col("bodies"))).over(Window.partitionBy(*place))
    return found.withColumn("share", F.col("bodies") / whole).where("field != ''")


def json_exchange_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write a typed table for the JSON messages of every exchange, and return the values of all of them."""
    return read_values(spark, write_json_tables(read_table(spark, root, "messages"), fresh_work_dir(spark, "json_tables")))
