"""The connector's own word count: four messages through a queue and through an exchange subscription."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from quayside.operators.words import word_count
from quayside.plans import streams
from quayside.streaming.batches import batch_word_counts, preview, running_totals
from tests.builders import T0, messages_df, write_table

# The connector test suite's four messages; the fourth has three spaces in each gap.
GOLDEN = ["rabbit stream", "spark stream", "stream test", "spark   stream   test"]
EXPECTED = {"rabbit": 1, "spark": 2, "stream": 4, "test": 2}


def _root_with(spark, rows):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_table(messages_df(spark, rows), root, "messages")
    return root


def test_one_batch_word_count(spark):
    df = messages_df(spark, [{"body": t} for t in GOLDEN])
    got = {r["word"]: r["n"] for r in word_count(df).collect()}
    assert got == EXPECTED


def test_queue_stream_in_one_batch(spark):
    root = _root_with(spark, [{"body": t, "ts": T0} for t in GOLDEN])
    got = streams.queue_word_count_per_batch(spark, root, ("localhost:5672", "/", "testQ"))
    assert {r["word"]: r["n"] for r in got.collect()} == EXPECTED


def test_two_batches_are_counted_apart_and_latest_overwrites(spark):
    t1 = T0 + dt.timedelta(seconds=1)
    rows = [{"body": GOLDEN[0], "ts": T0}, {"body": GOLDEN[1], "ts": T0},
            {"body": GOLDEN[2], "ts": t1}, {"body": GOLDEN[3], "ts": t1}]
    root = _root_with(spark, rows)
    target = ("localhost:5672", "/", "testQ")
    per_batch = {(r["batch_start"], r["word"]): r["n"]
                 for r in streams.queue_word_count_per_batch(spark, root, target).collect()}
    assert per_batch == {(T0, "rabbit"): 1, (T0, "spark"): 1, (T0, "stream"): 2,
                         (t1, "spark"): 1, (t1, "stream"): 2, (t1, "test"): 2}
    latest = {r["word"]: r["n"] for r in streams.latest_count_by_word(spark, root, target).collect()}
    assert latest == {"rabbit": 1, "spark": 1, "stream": 2, "test": 2}
    totals = {(r["batch_start"], r["word"]): r["total"]
              for r in streams.running_word_totals(spark, root, target).collect()}
    assert totals[(t1, "stream")] == 4 and totals[(t1, "spark")] == 2 and totals[(T0, "rabbit")] == 1


def test_exchange_subscription_sees_no_backlog(spark):
    since = T0 + dt.timedelta(seconds=5)
    rows = ([{"body": "old backlog", "queue": None, "ts": T0}] +
            [{"body": t, "queue": None, "ts": since} for t in GOLDEN])
    root = _root_with(spark, rows)
    got = streams.exchange_word_count_per_batch(spark, root, ("localhost:5672", "/", "golden.exchange"),
                                                since="2025-06-02 00:00:05", prefetch=1)
    assert {r["word"]: r["n"] for r in got.collect()} == EXPECTED


def test_preview_keeps_true_rows_and_at_most_ten(spark):
    words = " ".join(f"w{i}" for i in range(25))
    df = messages_df(spark, [{"body": words}, {"body": "a b"}])
    counts = batch_word_counts(df)
    shown = preview(counts, 10).collect()
    assert len(shown) == 10
    full = {(r["batch_start"], r["word"]): r["n"] for r in counts.collect()}
    assert all(full[(r["batch_start"], r["word"])] == r["n"] for r in shown)


def test_running_totals_cross_days(spark):
    rows = [{"body": "x", "ts": T0 + dt.timedelta(days=d, seconds=s)} for d in range(3) for s in range(2)]
    counts = batch_word_counts(messages_df(spark, rows))
    got = sorted((r["batch_start"], r["total"]) for r in running_totals(counts).collect())
    assert [t for _, t in got] == [1, 2, 3, 4, 5, 6]
    assert counts.agg(F.sum("n")).head()[0] == 6
