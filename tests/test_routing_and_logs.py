"""Routing through overlapping bindings, the routing segments, redaction and other hand-built cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from quayside.operators.delivery import out_of_order_arrivals, seq_gaps_per_producer
from quayside.operators.receiver import redact, redact_receiver_log
from quayside.schema import BINDINGS
from tests.builders import T0, messages_df


def _bindings(spark, rows):
    full = [("b", "/", ex, q, "", "fanout", T0 + dt.timedelta(hours=s), None if u is None else T0 + dt.timedelta(hours=u))
            for ex, q, s, u in rows]
    return spark.createDataFrame(full, BINDINGS)


def test_redaction_removes_secrets_and_is_idempotent(spark):
    # Log lines and passwords below are made up for the test.
    lines = ["connecting to amqp://svc:s3cr3t@mq1:5672/%2F (attempt 1)",
             "option not recognised: spark.rabbitmq.ssl=30\n\ttrace",
             "uri amqps://u:pa:ss@h/v and spark.rabbitmq.broker.uri=amqp://a:b@c",
             "no secrets here"]
    df = spark.createDataFrame([(t,) for t in lines], "m string")
    once = [r[0] for r in df.select(redact("m")).collect()]
    assert once == ["connecting to amqp://svc:***@mq1:5672/%2F (attempt 1)",
                    "option not recognised: spark.rabbitmq.ssl=***\n\ttrace",
                    "uri amqps://u:***@h/v and spark.rabbitmq.broker.uri=***",
                    "no secrets here"]
    twice = [r[0] for r in spark.createDataFrame([(t,) for t in once], "m string").select(redact("m")).collect()]
    assert twice == once


def test_seq_gaps_span_blocks(spark):
    seqs = [1, 2, 5, 9, 70000, 70001, 200000]
    m = messages_df(spark, [{"seq": s, "producer": "p"} for s in seqs] + [{"seq": 2, "producer": "p"}])
    got = sorted((r["gap_start"], r["gap_end"], r["missing"]) for r in seq_gaps_per_producer(m, block=1 << 16).collect())
    assert got == [(3, 4, 2), (6, 8, 3), (10, 69999, 69990), (70002, 199999, 129998)]


def test_out_of_order_uses_strictly_earlier_arrivals_across_blocks(spark):
    rows = [(1, 0), (5, 1), (3, 2), (4, 2), (2, 7200)]  # (seq, seconds after T0)
    m = messages_df(spark, [{"seq": s, "ts": T0 + dt.timedelta(seconds=t), "producer": "p"} for s, t in rows])
    r = out_of_order_arrivals(m, block_micros=3_600_000_000).head()
    assert (r["row_count"], r["out_of_order"]) == (5, 3)
    tie = messages_df(spark, [{"seq": 2, "producer": "p"}, {"seq": 1, "producer": "p"}])
    assert out_of_order_arrivals(tie).head()["out_of_order"] == 0
    assert m.where(F.col("producer") == "p").count() == 5


def test_subscription_backlog_loss_on_built_rows(spark):
    from quayside.operators.receiver import subscription_backlog_loss
    from quayside.schema import RECEIVER_LOG, STREAM_CONFIGS
    p = "spark.rabbitmq."
    # A made-up exchange subscription that goes down twice, and a queue stream that is ignored.
    configs = spark.createDataFrame([
        (1, [{"key": p + "exchange.name", "value": "x"}], None, None, None, T0),
        (2, [{"key": p + "queue.name", "value": "q"}], None, None, None, T0)], STREAM_CONFIGS)

    def h(hours):
        return T0 + dt.timedelta(hours=hours)

    log = spark.createDataFrame([
        (1, h(1), 1, "e", "WARN", "channel_shutdown", "m"), (2, h(2), 1, "e", "INFO", "restart", "m"),
        (3, h(3), 1, "e", "INFO", "started", "m"), (3, h(3), 1, "e", "INFO", "started", "m"),
        (4, h(5), 1, "e", "WARN", "connect_failed", "m"), (5, h(6), 1, "e", "INFO", "received", "m"),
        (6, h(1), 2, "e", "WARN", "stopped", "m")], RECEIVER_LOG)
    msgs = messages_df(spark, [{"broker": "localhost:5672", "queue": None, "exchange": "x", "ts": h(t)}
                               for t in (0.5, 1.5, 2.5, 3.5, 5.5, 7)])
    r = subscription_backlog_loss(log, configs, msgs).collect()
    assert [(x["stream_id"], x["downtimes"], x["lost"]) for x in r] == [(1, 2, 3)]


def test_log_texts_are_redacted_before_they_are_shuffled(spark):
    log = spark.createDataFrame([], "log_id long, ts timestamp, stream_id string, level string, event string, message string")
    plan = redact_receiver_log(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("regexp_replace")
