"""Streaming jobs: each reads the message table as a stream and returns what its sink wrote.

Queries run with an available-now trigger on a fresh checkpoint below
``spark.checkpoint.dir`` and finish when every input row is consumed; run on a
processing-time trigger they are the long-running jobs of a live deployment.

Jobs that take a ``folder`` keep their checkpoint, state, start time and output
there. Run again with the same folder, also after a failure, they go on with what
has come in since and return everything written so far.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import decode_text
from quayside.operators import configs as C
from quayside.operators.delivery import drop_redeliveries as drop_redelivered_rows
from quayside.operators.traffic import intake_metrics, observe_intake
from quayside.plans.targets import (HOST, INT_QUEUE, INT_QUEUE_DEFAULT_VHOST, INT_STREAM_ID, PORT, SINCE,
                                    TELEMETRY_EXCHANGE, TEXT_EXCHANGE, TEXT_QUEUE)
from quayside.schema import MESSAGE_COLUMNS, MESSAGE_PARTITIONS, MESSAGES
from quayside.session import fresh_work_dir
from quayside.sources.readers import Source, by_host, by_options, by_uri, prefetch_limit, read_source
from quayside.sources.tables import read_table, stream_folder, stream_queue, stream_table
from quayside.streaming import batches as B
from quayside.streaming.configured import configured_writer, read_configured
from quayside.streaming.lifecycle import delivery_facts, fact_writer, read_lifecycles
from quayside.streaming.recovery import pinned_value, run_with_restart, stop_at
from quayside.streaming.runner import finish, read_batches, run_foreach_batch, run_to_sink, write_batch
from quayside.streaming.sessions import device_readings, read_sessions, session_writer

log = logging.getLogger(__name__)


def _messages_stream(spark, root, **limits) -> DataFrame:
    return stream_table(spark, root, "messages", **limits)


def _queue_source(target) -> Source:
    broker, vhost, queue = target
    return Source(broker, vhost, "queue", queue)


def _sink_and_read(spark: SparkSession, stream: DataFrame, work: str, partition_by=None) -> DataFrame:
    finish(run_to_sink(stream, f"{work}/out", f"{work}/checkpoint", partition_by))
    return spark.read.parquet(f"{work}/out")


# --- landing -----------------------------------------------------------------

def land(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str,
         max_records_per_file: int | None = None, spread: int = 1) -> None:
    """Append a message stream, checkpointed, to a table partitioned by broker, vhost and queue.

    Rows are hash-partitioned by (broker, vhost, queue, salt) before writing,
    with ``salt`` one of ``spread`` values derived from delivery_id: each queue
    is written by at most ``spread`` tasks per micro-batch, so a micro-batch
    makes a few files per queue instead of one per queue and input task, and a
    queue holding a large share of the traffic is split over ``spread`` writers.
    Raise ``spread`` where one queue dominates a micro-batch.
    """
    salt = F.pmod(F.xxhash64("delivery_id"), F.lit(max(1, int(spread))))
    stream = stream.repartition(*[F.col(c) for c in MESSAGE_PARTITIONS], salt)
    writer = (stream.select(*MESSAGE_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", table).option("checkpointLocation", checkpoint)
              .partitionBy(*MESSAGE_PARTITIONS).trigger(availableNow=True))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    finish(writer.start())


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(MESSAGES).parquet(table).select(*MESSAGE_COLUMNS)


def land_message_stream(spark: SparkSession, root: str, spread: int = 4) -> DataFrame:
    """Land every message row, byte for byte, in a partitioned, checkpointed table and read it back."""
    work = fresh_work_dir(spark, "land")
    land(spark, _messages_stream(spark, root), f"{work}/table", f"{work}/checkpoint", spread=spread)
    return read_landed(spark, f"{work}/table")


# --- per-batch word counts ---------------------------------------------------

def _word_counts(spark, stream: DataFrame, work: str, writer=None) -> DataFrame:
    out = f"{work}/counts"
    finish(run_foreach_batch(stream, writer or B.word_count_writer(out), f"{work}/checkpoint"))
    return B.read_word_counts(spark, out)


def queue_word_count_per_batch(spark: SparkSession, root: str, target=TEXT_QUEUE, folder: str | None = None) -> DataFrame:
    """Words per one-second batch of one queue, each batch counted on its own."""
    work = folder or fresh_work_dir(spark, "queue_word_count")
    rows = _queue_source(target).select(_messages_stream(spark, root))
    return _word_counts(spark, rows, work)


def exchange_word_count_per_batch(spark: SparkSession, root: str, target=TEXT_EXCHANGE, since: str = SINCE,
                                  prefetch=None, folder: str | None = None) -> DataFrame:
    """Words per one-second batch of an exchange subscription, from a start time kept across restarts."""
    work = folder or fresh_work_dir(spark, "exchange_word_count")
    pinned = pinned_value(spark, work, "since", since)
    src = Source(target[0], target[1], "exchange", target[2], None, pinned)
    limits = {"max_files_per_trigger": 1} if prefetch else {}
    return _word_counts(spark, src.select(_messages_stream(spark, root, **limits)), work)


def batch_preview(spark: SparkSession, root: str, target=TEXT_QUEUE, rows: int = 10) -> DataFrame:
    """At most ``rows`` true rows of every one-second batch's word counts."""
    return B.preview(queue_word_count_per_batch(spark, root, target), rows)


def latest_count_by_word(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """Per word, the count from the latest batch containing it, upserted after every micro-batch."""
    work = fresh_work_dir(spark, "latest_by_word")
    state = f"{work}/state"
    seen = []

    def write(df, bid):
        B.latest_counts_writer(state)(df, bid)
        seen.append(bid)

    rows = _queue_source(target).select(_messages_stream(spark, root))
    finish(run_foreach_batch(rows, write, f"{work}/checkpoint"))
    if not seen:
        return spark.createDataFrame([], "word string, batch_start timestamp, n bigint")
    return B.read_latest_counts(spark, state, max(seen))


def running_word_totals(spark: SparkSession, root: str, target=TEXT_QUEUE, folder: str | None = None) -> DataFrame:
    """Running totals of every word after each one-second batch; with ``folder``, a later run reads new messages only."""
    return B.running_totals(queue_word_count_per_batch(spark, root, target, folder))


def resume_after_restart(spark: SparkSession, root: str, target=TEXT_QUEUE, files: int = 4,
                         stop_batch: int = 1) -> DataFrame:
    """Stop the per-batch word count during a batch, restart it on its checkpoint, finish.

    The queue's rows are landed as ``files`` files so the stream takes several
    micro-batches (one file per trigger). The stopped batch is replayed after
    the restart and overwrites the output it had already written.
    """
    work = fresh_work_dir(spark, "resume")
    landed = f"{work}/landed"
    rows = _queue_source(target).select(read_table(spark, root, "messages"))
    rows.repartitionByRange(files, "ts", "delivery_id").write.parquet(landed)
    out, checkpoint = f"{work}/counts", f"{work}/checkpoint"
    writer = stop_at(B.word_count_writer(out), stop_batch, during=True)

    def start():
        return run_foreach_batch(stream_folder(spark, landed, max_files_per_trigger=1), writer, checkpoint)

    run_with_restart(start, finish)
    return B.read_word_counts(spark, out)


def bounded_intake_word_count(spark: SparkSession, root: str, target=TEXT_QUEUE, max_messages=100,
                              max_files=None, max_bytes=None) -> DataFrame:
    """Word count of a queue taken in under an intake limit; the limit paces, never changes, the result.

    ``max_messages`` (a prefetch count) bounds the rows per landed file, and one
    file is taken per trigger; ``max_files``/``max_bytes`` bound a trigger
    directly. Zero, negative or unparsable limits mean no limit.
    """
    work = fresh_work_dir(spark, "bounded_intake")
    per_file = prefetch_limit(max_messages)
    files = prefetch_limit(max_files)
    size = prefetch_limit(max_bytes)
    if per_file:
        landed = f"{work}/landed"
        land(spark, _queue_source(target).select(_messages_stream(spark, root)), landed,
             f"{work}/land_checkpoint", max_records_per_file=per_file)
        stream = stream_folder(spark, landed, max_files_per_trigger=files or 1, max_bytes_per_trigger=size)
        stream = _queue_source(target).select(stream)
    else:
        stream = _queue_source(target).select(
            _messages_stream(spark, root, max_files_per_trigger=files, max_bytes_per_trigger=size))
    counts = _word_counts(spark, stream, work)
    return counts.groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))


def decode_once_multi_output(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """Per-second totals and per-second word counts, both from one cached decode of each micro-batch."""
    work = fresh_work_dir(spark, "multi_output")
    rows = _queue_source(target).select(_messages_stream(spark, root))
    words_out, totals_out = f"{work}/word_counts", f"{work}/totals"
    finish(run_foreach_batch(rows, B.multi_output_writer(words_out, totals_out), f"{work}/checkpoint"))
    return B.read_multi_output(spark, words_out, totals_out)


def batch_output_replay_safe(spark: SparkSession, root: str, replay_batch: int = 0) -> DataFrame:
    """Per-second queue totals written under batch ids; a replayed batch replaces its own output."""
    work = fresh_work_dir(spark, "replay_safe")
    out, checkpoint = f"{work}/totals", f"{work}/checkpoint"
    writer = stop_at(B.queue_totals_writer(out), replay_batch, during=True)
    run_with_restart(lambda: run_foreach_batch(_messages_stream(spark, root), writer, checkpoint), finish)
    return B.read_queue_totals(spark, out)


# --- integer decoding with quarantine ----------------------------------------

def _decode_ints(spark, rows: DataFrame, work: str, sums: bool = False):
    good, bad = f"{work}/good", f"{work}/quarantine"
    sums_out = f"{work}/sums" if sums else None
    finish(run_foreach_batch(rows, B.int_decode_writer(good, bad, sums_out), f"{work}/checkpoint"))
    return good, bad, sums_out


def decode_int_with_quarantine(spark: SparkSession, root: str, target=INT_QUEUE) -> DataFrame:
    """Good rows and quarantined rows (with a reason) of one queue's integer bodies."""
    work = fresh_work_dir(spark, "int_quarantine")
    good, bad, _ = _decode_ints(spark, _queue_source(target).select(_messages_stream(spark, root)), work)
    g = read_batches(spark, good, "delivery_id long, ts timestamp, value int, quarantined boolean, "
                                  "error string, batch_id long")
    q = read_batches(spark, bad, "delivery_id long, ts timestamp, body binary, quarantined boolean, "
                                 "error string, batch_id long")
    return (g.select("delivery_id", "value", "quarantined", "error")
            .unionByName(q.select("delivery_id", F.lit(None).cast("int").alias("value"), "quarantined", "error")))


def int_sum_per_queue_batch(spark: SparkSession, root: str, target=INT_QUEUE) -> DataFrame:
    """Per one-second batch: good and bad integer bodies and the sum of good values."""
    work = fresh_work_dir(spark, "int_sums")
    _, _, sums = _decode_ints(spark, _queue_source(target).select(_messages_stream(spark, root)), work, True)
    return B.read_int_sums(spark, sums)


def _typed(spark, root, src: Source, job: str) -> DataFrame:
    work = fresh_work_dir(spark, job)
    good, _, _ = _decode_ints(spark, src.select(_messages_stream(spark, root)), work)
    return read_batches(spark, good, "delivery_id long, ts timestamp, value int, quarantined boolean, "
                                     "error string, batch_id long").select("delivery_id", "ts", "value")


def _text(spark, root, src: Source, job: str) -> DataFrame:
    work = fresh_work_dir(spark, job)
    rows = read_source(_messages_stream(spark, root), src, "text")
    return _sink_and_read(spark, rows, work).select("delivery_id", "ts", "value")


# --- the connector's source forms ----------------------------------------------

def read_queue(spark: SparkSession, root: str, target=TEXT_QUEUE) -> DataFrame:
    """The backlog and every later row of one named queue, body bytes unchanged."""
    work = fresh_work_dir(spark, "read_queue")
    rows = read_source(_messages_stream(spark, root), _queue_source(target), "binary")
    return _sink_and_read(spark, rows, work).select("delivery_id", "seq", "ts", "value")


def subscribe_exchange(spark: SparkSession, root: str, target=TEXT_EXCHANGE, since: str = SINCE,
                       folder: str | None = None) -> DataFrame:
    """Every copy published to an exchange from the subscription time on; the time is kept across restarts."""
    work = folder or fresh_work_dir(spark, "subscribe")
    pinned = pinned_value(spark, work, "since", since)
    src = Source(target[0], target[1], "exchange", target[2], None, pinned)
    rows = read_source(_messages_stream(spark, root), src, "binary")
    return _sink_and_read(spark, rows, work).select("delivery_id", "seq", "ts", "value")


def read_text_by_host(spark: SparkSession, root: str, host: str = HOST, port=PORT, queue: str | None = TEXT_QUEUE[2],
                      exchange: str | None = TEXT_EXCHANGE[2], user=None, password=None, prefetch=0,
                      since: str = SINCE) -> DataFrame:
    """Text stream named by host and port on the default vhost: the queue, else the exchange from ``since``."""
    return _text(spark, root, by_host(host, port, queue, exchange, user, password, prefetch, since), "text_by_host")


def read_typed_by_host(spark: SparkSession, root: str, host: str = HOST, port=PORT,
                       queue: str | None = INT_QUEUE_DEFAULT_VHOST[2], exchange: str | None = None,
                       user="guest", password="guest", prefetch=10, since: str = SINCE) -> DataFrame:
    """Integer stream named by host and port; undecodable bodies go to quarantine, not to the output."""
    return _typed(spark, root, by_host(host, port, queue, exchange, user, password, prefetch, since), "typed_by_host")


def read_text_by_uri(spark: SparkSession, root: str, uri: str = f"amqp://{HOST}/%2F", queue: str | None = "",
                     exchange: str | None = TEXT_EXCHANGE[2], prefetch=0, since: str = SINCE) -> DataFrame:
    """Text stream named by a broker URI: the queue, else the exchange from ``since``."""
    return _text(spark, root, by_uri(uri, queue, exchange, prefetch, since), "text_by_uri")


def read_typed_by_uri(spark: SparkSession, root: str, uri: str = f"amqp://reader:secret@{HOST}:{PORT}/billing",
                      queue: str | None = INT_QUEUE[2], exchange: str | None = None, prefetch=100,
                      since: str = SINCE) -> DataFrame:
    """Integer stream named by a broker URI; undecodable bodies go to quarantine, not to the output."""
    return _typed(spark, root, by_uri(uri, queue, exchange, prefetch, since), "typed_by_uri")


def read_typed_by_options(spark: SparkSession, root: str, stream_id: int = INT_STREAM_ID,
                          since: str = SINCE) -> DataFrame:
    """Typed (integer) stream of one configured definition, validated before any read; without the definition, no rows."""
    configs = read_table(spark, root, "stream_configs").where(F.col("stream_id") == F.lit(stream_id))
    row = configs.select("options").head()
    if row is None:
        log.warning("no stream definition %s", stream_id)
        return spark.createDataFrame([], "delivery_id long, ts timestamp, value int")
    src = by_options(row["options"], since)
    return _typed(spark, root, src, "typed_by_options")


def read_text_by_options(spark: SparkSession, root: str, since: str = SINCE) -> DataFrame:
    """Text rows of every valid configured stream at once, tagged with stream_id.

    Invalid definitions are reported (ids and key names only) and skipped.
    """
    configs = read_table(spark, root, "stream_configs")
    skipped = C.skipped_streams(configs)
    work = fresh_work_dir(spark, "text_by_options")
    skipped.write.parquet(f"{work}/skipped")
    log.warning("skipped %d invalid stream definitions; see %s/skipped",
                spark.read.parquet(f"{work}/skipped").count(), work)
    rows = (C.streams_with_rows(configs, _messages_stream(spark, root), since)
            .select("stream_id", "delivery_id", "ts", decode_text("body").alias("value")))
    return _sink_and_read(spark, rows, work).select("stream_id", "delivery_id", "ts", "value")


def run_configured_streams(spark: SparkSession, root: str, since: str = SINCE, decoders=None, folder: str | None = None) -> DataFrame:
    """Every valid definition's rows, each decoded as configured; rejected bodies are set aside with their reason.

    ``decoders`` are those of the caller (see :data:`quayside.streaming.configured.DECODERS`).
    """
    work = folder or fresh_work_dir(spark, "configured")
    outputs = f"{work}/values", f"{work}/rejected"
    writer = configured_writer(read_table(spark, root, "stream_configs"), pinned_value(spark, work, "since", since), *outputs, decoders)
    finish(run_foreach_batch(_messages_stream(spark, root), writer, f"{work}/checkpoint"))
    return read_configured(spark, *outputs)


def device_sessions(spark: SparkSession, root: str, exchange: str = TELEMETRY_EXCHANGE, gap_seconds: int = 1800,
                    folder: str | None = None) -> DataFrame:
    """Sessions of each device on a telemetry exchange, separated by more than ``gap_seconds`` of silence."""
    work = folder or fresh_work_dir(spark, "sessions")
    rows = device_readings(_messages_stream(spark, root).dropDuplicates(["delivery_id"]), exchange)
    finish(run_foreach_batch(rows, session_writer(f"{work}/sessions", gap_seconds), f"{work}/checkpoint"))
    return read_sessions(spark, f"{work}/sessions", gap_seconds)


# --- de-duplication and event time ---------------------------------------------

def drop_redeliveries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Redelivered copies removed by (broker, vhost, queue, exchange, message_id), with state in the checkpoint."""
    work = folder or fresh_work_dir(spark, "drop_redeliveries")
    rows = drop_redelivered_rows(_messages_stream(spark, root))
    return _sink_and_read(spark, rows, work).select(*MESSAGE_COLUMNS)


def message_lifecycle(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every queued message from first delivery to its fate, from the streams of deliveries and acknowledgements."""
    work = folder or fresh_work_dir(spark, "message_lifecycle")
    facts = delivery_facts(_messages_stream(spark, root), stream_table(spark, root, "acks"))
    finish(run_foreach_batch(facts, fact_writer(f"{work}/facts"), f"{work}/checkpoint"))
    return read_lifecycles(spark, f"{work}/facts")


def dedup_within_watermark(spark: SparkSession, root: str, bound: str = "1 hour") -> DataFrame:
    """Redelivered copies dropped while keeping per-id state only for ``bound`` after first sight.

    Rows arriving more than ``bound`` behind the newest arrival time seen may be
    dropped by the watermark; on input that is not in arrival order prefer
    :func:`drop_redeliveries`.
    """
    work = fresh_work_dir(spark, "dedup_watermark")
    stream = _messages_stream(spark, root)
    keys = ["broker", "vhost", "queue", "exchange", "message_id"]
    keyed = (stream.where(F.col("message_id").isNotNull()).withWatermark("ts", bound)
             .dropDuplicatesWithinWatermark(keys))
    rows = keyed.unionByName(stream.where(F.col("message_id").isNull()))
    return _sink_and_read(spark, rows, work).select(*MESSAGE_COLUMNS)


def event_time_window_counts(spark: SparkSession, root: str, window: str = "1 hour",
                             lateness: str = "1 hour") -> DataFrame:
    """Rows per exchange and event-time window of published_at, closed by a watermark.

    Windows are emitted once the watermark passes their end; rows later than
    ``lateness`` behind the newest published_at are dropped.
    """
    work = fresh_work_dir(spark, "event_time_windows")
    counts = (_messages_stream(spark, root).where(F.col("published_at").isNotNull())
              .withWatermark("published_at", lateness)
              .groupBy(F.window("published_at", window).alias("w"), "broker", "vhost", "exchange")
              .agg(F.count(F.lit(1)).alias("messages"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "broker", "vhost", "exchange", "messages"))
    return _sink_and_read(spark, counts, work)


def stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Intake per queue or subscription, with per-trigger totals published as progress metrics."""
    work = fresh_work_dir(spark, "stream_metrics")
    out = f"{work}/metrics"
    stream = observe_intake(_messages_stream(spark, root))
    keys = ["broker", "vhost", "queue", "exchange"]

    def write(df, bid):
        write_batch(df.groupBy(*keys).agg(*intake_metrics(df)), out, bid)

    query = finish(run_foreach_batch(stream, write, f"{work}/checkpoint"))
    for p in query.recentProgress:
        log.info("batch %s intake %s", p.batchId, p.observedMetrics.get("intake"))
    parts = read_batches(spark, out)
    return (parts.groupBy(*keys)
            .agg(F.sum("messages").cast("bigint").alias("messages"),
                 F.sum("body_bytes").cast("bigint").alias("body_bytes"),
                 F.sum("redelivered").cast("bigint").alias("redelivered"),
                 F.sum("invalid_text").cast("bigint").alias("invalid_text"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))



# --- live deployment -------------------------------------------------------------

def start_queue_word_count(spark: SparkSession, table: str, target, out: str, checkpoint: str,
                           processing_time: str = "1 second", max_files_per_trigger: int | None = None):
    """Start the per-batch word count of one queue as a long-running stream.

    ``table`` is a landed message table partitioned by broker, vhost and queue;
    only the queue's own folder is listed on each trigger. Each trigger writes its
    per-second counts under ``out/batch_id=<id>``; read them with
    :func:`quayside.streaming.batches.read_word_counts`. Returns the running
    :class:`StreamingQuery`; stop it with ``query.stop()`` and start it again on
    the same ``checkpoint`` to resume.
    """
    rows = stream_queue(spark, table, *target, max_files_per_trigger=max_files_per_trigger)
    return run_foreach_batch(rows, B.word_count_writer(out), checkpoint, available_now=False,
                             processing_time=processing_time)
