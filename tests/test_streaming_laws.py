"""Streaming laws: landing loses and adds nothing across restarts, limits never change results,
a restarted word count equals an uninterrupted one, quarantine splits the input exactly."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from quayside.plans import streams
from quayside.schema import MESSAGE_COLUMNS
from quayside.session import fresh_work_dir
from quayside.sources.tables import read_table, stream_folder, stream_table
from quayside.streaming import batches as B
from quayside.streaming.recovery import stop_at
from quayside.streaming.runner import finish, run_foreach_batch
from tests.conftest import rows_of_spark

TEXT = ("mq1.north.example:5672", "/", "tracker-order.q5")


def test_landing_keeps_the_multiset_and_survives_a_restart(spark, sf001):
    src = read_table(spark, sf001, "messages")
    work = fresh_work_dir(spark, "test_land")
    staged = f"{work}/staged"
    src.repartition(5).write.parquet(staged)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    # Stop after two of five files, then restart on the same checkpoint.
    first = stream_folder(spark, staged, max_files_per_trigger=1)
    q = (first.select(*MESSAGE_COLUMNS).writeStream.format("parquet").option("path", table)
         .option("checkpointLocation", checkpoint).partitionBy("broker", "vhost", "queue")
         .trigger(processingTime="0 seconds").start())
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.2)
    q.stop()
    streams.land(spark, stream_folder(spark, staged), table, checkpoint)
    landed = streams.read_landed(spark, table)
    assert rows_of_spark(landed) == rows_of_spark(src.select(*MESSAGE_COLUMNS))
    assert landed.where(F.col("queue").isNull()).count() == src.where(F.col("queue").isNull()).count()


def test_intake_limits_never_change_the_word_count(spark, sf001):
    base = rows_of_spark(streams.bounded_intake_word_count(spark, sf001, TEXT, max_messages=0))
    for limits in [{"max_messages": 7}, {"max_messages": "abc"}, {"max_messages": 20, "max_files": 2},
                   {"max_messages": -1, "max_bytes": 1}]:
        assert rows_of_spark(streams.bounded_intake_word_count(spark, sf001, TEXT, **limits)) == base


def test_a_queue_without_messages_has_no_words(spark, sf0001):
    for limit in (100, 0):
        counts = streams.bounded_intake_word_count(spark, sf0001, (*TEXT[:2], "no such queue"), max_messages=limit)
        assert counts.columns == ["word", "n"] and counts.count() == 0


def test_a_stream_without_a_definition_has_no_rows(spark, sf0001):
    rows = streams.read_typed_by_options(spark, sf0001, stream_id=-1)
    assert rows.dtypes == [("delivery_id", "bigint"), ("ts", "timestamp"), ("value", "int")] and rows.count() == 0


def test_restart_at_any_batch_equals_an_uninterrupted_run(spark, sf001):
    clean = rows_of_spark(streams.queue_word_count_per_batch(spark, sf001, TEXT))
    for stop in (0, 2):
        for during in (True, False):
            work = fresh_work_dir(spark, "test_resume")
            landed = f"{work}/landed"
            rows = read_table(spark, sf001, "messages").where(
                (F.col("broker") == TEXT[0]) & (F.col("vhost") == TEXT[1]) & (F.col("queue") == TEXT[2]))
            rows.repartition(4).write.parquet(landed)
            out, cp = f"{work}/out", f"{work}/cp"
            writer = stop_at(B.word_count_writer(out), stop, during=during)
            try:
                finish(run_foreach_batch(stream_folder(spark, landed, max_files_per_trigger=1), writer, cp))
            except Exception as err:
                assert "stopped at batch" in str(err)
            finish(run_foreach_batch(stream_folder(spark, landed, max_files_per_trigger=1), writer, cp))
            assert rows_of_spark(B.read_word_counts(spark, out)) == clean


def test_quarantine_plus_good_rows_equal_the_input(spark, sf001):
    got = streams.decode_int_with_quarantine(spark, sf001, ("mq1.north.example:5672", "billing", "notifier-report.q9"))
    ids = collections.Counter(r["delivery_id"] for r in got.collect())
    src = read_table(spark, sf001, "messages").where(
        "broker = 'mq1.north.example:5672' AND vhost = 'billing' AND queue = 'notifier-report.q9'")
    assert ids == collections.Counter(r["delivery_id"] for r in src.collect())
    assert got.where("quarantined AND (error IS NULL OR error = '' OR value IS NOT NULL)").count() == 0
    assert got.where("NOT quarantined AND (error IS NOT NULL OR value IS NULL)").count() == 0


def test_stream_and_batch_reads_agree(spark, sf001):
    streamed = streams.read_queue(spark, sf001, TEXT)
    batch = read_table(spark, sf001, "messages").where(
        (F.col("broker") == TEXT[0]) & (F.col("vhost") == TEXT[1]) & (F.col("queue") == TEXT[2])
    ).select("delivery_id", "seq", "ts", F.col("body").alias("value"))
    assert rows_of_spark(streamed) == rows_of_spark(batch)


def test_streaming_redelivery_cleanup_keeps_one_row_per_key(spark, sf001):
    got = streams.drop_redeliveries(spark, sf001)
    keys = ["broker", "vhost", "queue", "exchange", "message_id"]
    src = read_table(spark, sf001, "messages")
    expected = (src.where("message_id IS NOT NULL").select(*keys).distinct().count()
                + src.where("message_id IS NULL").count())
    assert got.count() == expected
    assert got.where("message_id IS NOT NULL").groupBy(*keys).count().where("count > 1").count() == 0
    assert got.select(*MESSAGE_COLUMNS).subtract(src.select(*MESSAGE_COLUMNS)).count() == 0


def test_subscription_time_is_pinned_across_restarts(spark):
    from quayside.streaming.recovery import pinned_value
    work = fresh_work_dir(spark, "test_pin")
    assert pinned_value(spark, work, "since", "2025-06-02 00:00:00") == "2025-06-02 00:00:00"
    assert pinned_value(spark, work, "since", "2025-06-09 00:00:00") == "2025-06-02 00:00:00"


def test_stream_table_reads_one_file_of_a_folder(spark, sf001):
    s = stream_table(spark, sf001, "outbox")
    assert s.isStreaming and "outbox_id" in s.columns


def test_live_word_count_picks_up_new_files(spark, sf001):
    work = fresh_work_dir(spark, "test_live")
    table, out, cp = f"{work}/table", f"{work}/out", f"{work}/cp"
    rows = read_table(spark, sf001, "messages").where(
        (F.col("broker") == TEXT[0]) & (F.col("vhost") == TEXT[1]) & (F.col("queue") == TEXT[2]))
    first, second = rows.where(F.col("delivery_id") % 2 == 0), rows.where(F.col("delivery_id") % 2 == 1)
    first.write.partitionBy("broker", "vhost", "queue").parquet(table)
    q = streams.start_queue_word_count(spark, table, TEXT, out, cp, processing_time="200 milliseconds")
    try:
        q.processAllAvailable()
        second.write.mode("append").partitionBy("broker", "vhost", "queue").parquet(table)
        q.processAllAvailable()
    finally:
        q.stop()
    assert rows_of_spark(B.read_word_counts(spark, out)) == rows_of_spark(
        streams.queue_word_count_per_batch(spark, sf001, TEXT))


def test_streaming_one_queue_folder_of_a_landed_table(spark, sf001):
    from quayside.sources.tables import stream_queue
    src = read_table(spark, sf001, "messages")
    work = fresh_work_dir(spark, "test_queue_folder")
    streams.land(spark, stream_table(spark, sf001, "messages"), f"{work}/table", f"{work}/cp", spread=2)
    for broker, vhost, queue in [TEXT, ("mq1.north.example:5672", "telemetry", None)]:
        s = stream_queue(spark, f"{work}/table", broker, vhost, queue)
        q = (s.writeStream.format("parquet").option("path", f"{work}/o-{vhost}")
             .option("checkpointLocation", f"{work}/c-{vhost}").trigger(availableNow=True).start())
        q.awaitTermination()
        got = spark.read.parquet(f"{work}/o-{vhost}").select(*MESSAGE_COLUMNS)
        cond = (F.col("broker") == broker) & (F.col("vhost") == vhost) & (
            F.col("queue").isNull() if queue is None else F.col("queue") == queue)
        assert rows_of_spark(got) == rows_of_spark(src.where(cond).select(*MESSAGE_COLUMNS))


def test_publishing_survives_a_stop_during_a_batch(spark, sf001):
    from quayside.plans.publish import outbox_messages, read_published
    from quayside.schema import MESSAGE_PARTITIONS
    from quayside.streaming.recovery import run_with_restart
    from quayside.streaming.runner import write_batch
    work = fresh_work_dir(spark, "test_publish_restart")
    outbox = read_table(spark, sf001, "outbox")
    staged = f"{work}/outbox"
    outbox.repartition(3).write.parquet(staged)
    table, cp = f"{work}/messages", f"{work}/cp"

    def write(df, bid):
        write_batch(outbox_messages(df, bid), table, bid, MESSAGE_PARTITIONS)

    stopping = stop_at(write, 1, during=True)

    def start():
        s = spark.readStream.schema(outbox.schema).option("maxFilesPerTrigger", 1).parquet(staged)
        return run_foreach_batch(s, stopping, cp)

    run_with_restart(start, finish)
    published = read_published(spark, table)
    assert published.count() == outbox.where("text IS NOT NULL").count()
    assert published.select("delivery_id").distinct().count() == published.count()


def test_landing_spreads_a_queue_over_several_writers(spark, sf001):
    import glob

    from quayside.sources.tables import queue_folder
    work = fresh_work_dir(spark, "test_spread")
    # Adaptive execution would coalesce these tiny salted partitions into one
    # writer; switch it off here to see the spread itself.
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        streams.land(spark, stream_table(spark, sf001, "messages"), f"{work}/t", f"{work}/c", spread=4)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    files = glob.glob(f"{queue_folder(f'{work}/t', *TEXT)}/*.parquet")
    assert 2 <= len(files) <= 4


def test_sizing_for_large_inputs():
    from quayside.session import sizing
    conf = sizing(100 * 2 ** 40, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert int(sizing(10 << 20, 8)["spark.sql.shuffle.partitions"]) == 24


def test_compacted_word_counts_equal_the_full_fold(spark, sf001):
    work = fresh_work_dir(spark, "test_compact")
    landed = f"{work}/landed"
    read_table(spark, sf001, "messages").where(
        (F.col("broker") == TEXT[0]) & (F.col("vhost") == TEXT[1]) & (F.col("queue") == TEXT[2])
    ).repartition(4).write.parquet(landed)
    out = f"{work}/out"
    finish(run_foreach_batch(stream_folder(spark, landed, max_files_per_trigger=1), B.word_count_writer(out),
                             f"{work}/cp"))
    path = B.compact_word_counts(spark, out, f"{work}/compacted", 1)
    assert rows_of_spark(B.read_compacted_word_counts(spark, out, path, 1)) == rows_of_spark(
        B.read_word_counts(spark, out))


def test_latest_counts_can_be_read_without_knowing_the_last_batch(spark, sf001):
    work = fresh_work_dir(spark, "test_latest")
    landed = f"{work}/landed"
    read_table(spark, sf001, "messages").where(
        (F.col("broker") == TEXT[0]) & (F.col("vhost") == TEXT[1]) & (F.col("queue") == TEXT[2])
    ).repartition(3).write.parquet(landed)
    state = f"{work}/state"
    finish(run_foreach_batch(stream_folder(spark, landed, max_files_per_trigger=1), B.latest_counts_writer(state),
                             f"{work}/cp"))
    assert rows_of_spark(B.read_latest_counts(spark, state)) == rows_of_spark(
        streams.latest_count_by_word(spark, sf001, TEXT))


def test_intake_is_published_as_progress_metrics(spark, sf001):
    from quayside.operators.traffic import observe_intake
    work = fresh_work_dir(spark, "test_observe")

    def run(df, bid):
        df.write.format("noop").mode("overwrite").save()

    q = finish(run_foreach_batch(observe_intake(stream_table(spark, sf001, "messages")), run, f"{work}/cp"))
    seen = [p.observedMetrics["intake"] for p in q.recentProgress if "intake" in p.observedMetrics]
    src = read_table(spark, sf001, "messages")
    assert sum(r["messages"] for r in seen) == src.count()
    assert sum(r["body_bytes"] for r in seen) == src.selectExpr("sum(octet_length(body))").head()[0]
