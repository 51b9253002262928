"""Per-batch computations written under batch ids from ``foreachBatch``.

A "batch" of the connector is one second of arrival time: ``batch_start`` is
``ts`` truncated to the second. Micro-batches of the streaming query are a
delivery mechanism only -- the rows of one second may arrive in several
micro-batches, in any order. So each micro-batch writes *partial* results
keyed by ``batch_start`` under its own batch id (overwritten on replay), and
readers fold the partials: additive measures are summed, distinct counts are
taken over the folded per-word rows. No streaming state store holds every
second ever seen, and a replayed micro-batch can never double a count.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import words_of
from quayside.functions.time import batch_start
from quayside.operators.common import body_bytes
from quayside.sources.readers import with_decoding
from quayside.streaming.runner import batch_path, read_batches, write_batch

WORD_COUNTS = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def batch_word_counts(rows: DataFrame) -> DataFrame:
    """(batch_start, word, n) for the rows at hand."""
    return (rows.select(batch_start("ts").alias("batch_start"), F.explode(words_of("body")).alias("word"))
            .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))


def word_count_writer(out: str):
    """``foreachBatch`` function writing each micro-batch's per-second word counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_word_counts(batch), out, batch_id)
    return write


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-second word counts folded over all micro-batches."""
    return (read_batches(spark, out, WORD_COUNTS).groupBy("batch_start", "word")
            .agg(F.sum("n").cast("bigint").alias("n")))


def preview(counts: DataFrame, rows: int = 10) -> DataFrame:
    """At most ``rows`` true rows of each batch's word counts (a group limit per batch)."""
    w = Window.partitionBy("batch_start").orderBy(F.col("n").desc(), F.col("word"))
    return counts.withColumn("r", F.row_number().over(w)).where(F.col("r") <= rows).drop("r")


def latest_counts_writer(state: str):
    """``foreachBatch`` function keeping, per word, the count from the latest second containing it.

    State is a snapshot table per micro-batch (``<state>/batch_id=<id>``), built
    from the previous snapshot and this micro-batch: a later second replaces
    the stored one, the same second adds to it, an earlier one is ignored.
    Replays rebuild the same snapshot from the same predecessor.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counts = batch_word_counts(batch)
        newest = (counts.groupBy("word").agg(F.max(F.struct("batch_start", "n")).alias("top"))
                  .select("word", F.col("top.batch_start").alias("new_start"), F.col("top.n").alias("new_n")))
        if batch_id > 0:
            prev = spark.read.schema("word string, batch_start timestamp, n bigint").parquet(
                batch_path(state, batch_id - 1))
        else:
            prev = spark.createDataFrame([], "word string, batch_start timestamp, n bigint")
        merged = prev.join(newest, "word", "full_outer")
        later = F.col("batch_start").isNull() | (F.col("new_start") > F.col("batch_start"))
        same = F.col("new_start") == F.col("batch_start")
        snapshot = merged.select(
            "word",
            F.when(F.col("new_start").isNull(), F.col("batch_start"))
             .when(later, F.col("new_start")).otherwise(F.col("batch_start")).alias("batch_start"),
            F.when(F.col("new_start").isNull(), F.col("n"))
             .when(later, F.col("new_n"))
             .when(same, F.col("n") + F.col("new_n")).otherwise(F.col("n")).alias("n"))
        write_batch(snapshot, state, batch_id)
    return write


def read_latest_counts(spark: SparkSession, state: str, last_batch_id: int | None = None) -> DataFrame:
    """The newest snapshot of the latest-count state (found from the folder when no id is given)."""
    if last_batch_id is None:
        ids = spark.read.schema("word string, batch_id long").parquet(state).agg(F.max("batch_id")).head()[0]
        if ids is None:
            return spark.createDataFrame([], "word string, batch_start timestamp, n bigint")
        last_batch_id = int(ids)
    return (spark.read.schema("word string, batch_start timestamp, n bigint")
            .parquet(batch_path(state, last_batch_id)).select("word", "batch_start", "n"))


def running_totals(counts: DataFrame, day_micros: int = 86_400_000_000) -> DataFrame:
    """Cumulative count of each word up to and including every second it occurs in.

    Two-level prefix sum: per word and day the running total inside the day,
    plus the total of the word's earlier days (from one row per word and day).
    A word that dominates the traffic is thus spread over one task per day.
    """
    with_day = counts.withColumn("day", F.floor(F.unix_micros("batch_start") / F.lit(day_micros)))
    day_tot = with_day.groupBy("word", "day").agg(F.sum("n").alias("day_n"))
    before = Window.partitionBy("word").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = day_tot.select("word", "day", F.coalesce(F.sum("day_n").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("word", "day").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return (with_day.withColumn("run", F.sum("n").over(inside))
            .join(offsets, ["word", "day"])
            .select("batch_start", "word", (F.col("run") + F.col("offset")).cast("bigint").alias("total")))


def multi_output_writer(word_out: str, totals_out: str, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Decode each micro-batch once, cache it, and feed two outputs from the cached rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = batch.select(batch_start("ts").alias("batch_start"),
                               body_bytes().alias("size"), words_of("body").alias("words")).persist(level)
        try:
            counts = (decoded.select("batch_start", F.explode("words").alias("word"))
                      .groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n")))
            write_batch(counts, word_out, batch_id)
            totals = decoded.groupBy("batch_start").agg(
                F.count(F.lit(1)).alias("messages"), F.sum("size").alias("body_bytes"),
                F.sum(F.size("words")).cast("bigint").alias("words"))
            write_batch(totals, totals_out, batch_id)
        finally:
            decoded.unpersist()
    return write


def read_multi_output(spark: SparkSession, word_out: str, totals_out: str) -> DataFrame:
    totals = (read_batches(spark, totals_out,
                           "batch_start timestamp, messages bigint, body_bytes bigint, words bigint, batch_id long")
              .groupBy("batch_start")
              .agg(F.sum("messages").cast("bigint").alias("messages"),
                   F.sum("body_bytes").cast("bigint").alias("body_bytes"),
                   F.sum("words").cast("bigint").alias("words")))
    distinct = (read_word_counts(spark, word_out).groupBy("batch_start")
                .agg(F.count(F.lit(1)).alias("distinct_words")))
    return (totals.join(distinct, "batch_start", "left")
            .select("batch_start", "messages", "body_bytes", "words",
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def queue_totals_writer(out: str):
    """Per (second, queue) row and byte totals of each micro-batch, replay-safe."""
    def write(batch: DataFrame, batch_id: int) -> None:
        totals = (batch.where(F.col("queue").isNotNull())
                  .groupBy(batch_start("ts").alias("batch_start"), "broker", "vhost", "queue")
                  .agg(F.count(F.lit(1)).alias("messages"), F.sum(body_bytes()).alias("body_bytes")))
        write_batch(totals, out, batch_id)
    return write


def read_queue_totals(spark: SparkSession, out: str) -> DataFrame:
    return (read_batches(spark, out, "batch_start timestamp, broker string, vhost string, queue string, "
                                     "messages bigint, body_bytes bigint, batch_id long")
            .groupBy("batch_start", "broker", "vhost", "queue")
            .agg(F.sum("messages").cast("bigint").alias("messages"),
                 F.sum("body_bytes").cast("bigint").alias("body_bytes")))


def int_decode_writer(good_out: str, quarantine_out: str, sums_out: str | None = None):
    """Decode integer bodies; good rows to one table, undecodable rows (with body and reason) to quarantine.

    Nothing stops or loops on a bad message: it is written aside and the batch
    goes on. With ``sums_out`` the per-second good count, bad count and sum of
    good values are written as well.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoding(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(decoded.where(~F.col("quarantined"))
                        .select("delivery_id", "ts", "value", "quarantined", "error"), good_out, batch_id)
            write_batch(decoded.where(F.col("quarantined"))
                        .select("delivery_id", "ts", "body", "quarantined", "error"), quarantine_out, batch_id)
            if sums_out is not None:
                sums = decoded.groupBy(batch_start("ts").alias("batch_start")).agg(
                    F.count(F.when(~F.col("quarantined"), 1)).alias("good"),
                    F.count(F.when(F.col("quarantined"), 1)).alias("bad"),
                    F.sum(F.col("value").cast("bigint")).alias("total"))
                write_batch(sums, sums_out, batch_id)
        finally:
            decoded.unpersist()
    return write


def read_int_sums(spark: SparkSession, sums_out: str) -> DataFrame:
    return (read_batches(spark, sums_out, "batch_start timestamp, good bigint, bad bigint, total bigint, "
                                          "batch_id long")
            .groupBy("batch_start")
            .agg(F.sum("good").cast("bigint").alias("good"), F.sum("bad").cast("bigint").alias("bad"),
                 F.sum("total").cast("bigint").alias("total")))


def compact_word_counts(spark: SparkSession, out: str, dest: str, through_batch: int) -> str:
    """Fold the per-batch word counts of batches up to ``through_batch`` into one table.

    Writes ``<dest>/through=<through_batch>`` (a new folder; nothing is
    rewritten or removed). Readers pass it to :func:`read_word_counts` and
    then read only later batch folders, so reading a long-running stream's
    output stays proportional to recent batches, not to its whole history.
    """
    folded = (read_batches(spark, out, WORD_COUNTS).where(F.col("batch_id") <= F.lit(int(through_batch)))
              .groupBy("batch_start", "word").agg(F.sum("n").cast("bigint").alias("n")))
    path = f"{dest.rstrip('/')}/through={int(through_batch)}"
    folded.write.mode("errorifexists").parquet(path)
    return path


def read_compacted_word_counts(spark: SparkSession, out: str, compacted: str, through_batch: int) -> DataFrame:
    """Per-second word counts from a compaction plus the batches written after it."""
    later = (read_batches(spark, out, WORD_COUNTS).where(F.col("batch_id") > F.lit(int(through_batch)))
             .select("batch_start", "word", "n"))
    base = spark.read.schema("batch_start timestamp, word string, n bigint").parquet(compacted)
    return (base.unionByName(later).groupBy("batch_start", "word")
            .agg(F.sum("n").cast("bigint").alias("n")))
