"""Naming a source by host, URI or option map: the connector's construction rules."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from quayside.functions.options import resolve
from quayside.sources.readers import by_host, by_options, by_uri, prefetch_limit

P = "spark.rabbitmq."


def test_host_form_reads_queue_on_default_vhost():
    s = by_host("localhost", 5672, "testQ", user="guest", password="guest", prefetch=10)
    assert (s.broker, s.vhost, s.kind, s.name, s.prefetch) == ("localhost:5672", "/", "queue", "testQ", 10)


def test_queue_wins_over_exchange_and_empty_queue_means_exchange():
    assert by_host("h", 1, "q", "x").kind == "queue"
    s = by_host("h", 1, "", "x", since="2025-06-02")
    assert (s.kind, s.name, s.since) == ("exchange", "x", "2025-06-02")


@pytest.mark.parametrize("queue", [None, ""])
def test_neither_queue_nor_exchange_is_rejected(queue):
    with pytest.raises(ValueError):
        by_host("localhost", 5672, queue)
    with pytest.raises(ValueError):
        by_options({P + "broker.host": "localhost", P + "broker.port": "5672"})


def test_uri_form_parses_broker_and_vhost():
    # Credentials in these URIs are made up for the test.
    assert by_uri("amqp://u:p@mq.example:5673/billing", "q").broker == "mq.example:5673"
    assert by_uri("amqps://mq.example/%2F", "q").broker == "mq.example:5671"
    assert by_uri("amqps://mq.example/%2F", "q").vhost == "/"
    assert by_uri("amqp://mq.example", "q").vhost == "/"
    assert by_uri("amqp://mq.example/a%2Bb+c", "q").vhost == "a+b+c"


def test_uri_wins_over_host_keys():
    s = by_options({P + "broker.uri": "amqp://mq1:5672/v", P + "broker.host": "other", P + "broker.port": "x",
                    P + "exchange.name": "ex"})
    assert (s.broker, s.vhost, s.kind) == ("mq1:5672", "v", "exchange")


def test_bad_port_is_rejected_at_call_time():
    with pytest.raises(ValueError):
        by_host("h", "56x2", "q")


@pytest.mark.parametrize("value,limit", [(0, None), (-1, None), ("abc", None), (" 10", None), ("", None),
                                         ("10", 10), (3, 3), ("+5", 5)])
def test_prefetch_rules(value, limit):
    assert prefetch_limit(value) == limit


def test_last_pair_wins_and_unknown_keys_only_warn():
    s = by_options([{"key": P + "queue.name", "value": "a"}, {"key": P + "Queue.Name", "value": "z"},
                    {"key": P + "queue.name", "value": "b"}])
    assert s.name == "b"


OPTS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]))


def _resolve(spark, pairs):
    df = spark.createDataFrame([([{"key": k, "value": v} for k, v in pairs],)],
                               T.StructType([T.StructField("options", OPTS)]))
    return df.select(resolve("options").alias("r")).select("r.*").head().asDict()


def test_column_rules_agree_with_python_rules(spark):
    # Credentials in these option maps are made up for the test.
    cases = [
        [(P + "broker.uri", "amqp://u:secret@mq1:5672/%2F"), (P + "queue.name", "q1"), (P + "prefetch.count", "abc")],
        [(P + "broker.host", "mq2"), (P + "broker.port", "5680"), (P + "virtualhost", "ops"),
         (P + "exchange.name", "ex"), (P + "heartbeat", "30"), (P + "prefetch.count", "0")],
        [(P + "broker.uri", "amqps://mq3/billing"), (P + "queue.name", ""), (P + "exchange.name", "e")],
    ]
    for pairs in cases:
        r = _resolve(spark, pairs)
        s = by_options(dict(pairs))
        assert r["valid"] and (r["broker"], r["vhost"], r["source_kind"], r["source_name"]) == (
            s.broker, s.vhost, s.kind, s.name)
        assert r["prefetch"] == s.prefetch
    assert _resolve(spark, cases[0])["prefetch_warning"] is True
    assert _resolve(spark, cases[1])["unknown_keys"] == [P + "heartbeat"]
    assert _resolve(spark, cases[0])["unknown_keys"] == []


def test_invalid_definitions_have_no_source(spark):
    r = _resolve(spark, [(P + "broker.port", "56x2"), (P + "queue.name", "q")])
    assert r["valid"] is False and r["broker"] is None and r["source_kind"] is None
    r = _resolve(spark, [(P + "broker.host", "h")])
    assert r["valid"] is False


def test_password_never_in_resolved_output(spark):
    # The password is made up for the test.
    r = _resolve(spark, [(P + "broker.uri", "amqp://u:hunter2@mq1/v"), (P + "password", "hunter2"),
                         (P + "queue.name", "q")])
    assert "hunter2" not in repr(r)


def test_fail_mode_raises_on_the_first_undecodable_body(spark):
    from tests.builders import messages_df
    from quayside.sources.readers import Source, read_source
    good = messages_df(spark, [{"body": "12"}, {"body": "-3"}])
    src = Source("localhost:5672", "/", "queue", "testQ")
    assert [r["value"] for r in read_source(good, src, "int", on_error="fail").collect()] == [12, -3]
    bad = messages_df(spark, [{"body": "12"}, {"body": "1.5"}])
    with pytest.raises(Exception, match="undecodable body"):
        read_source(bad, src, "int", on_error="fail").collect()
    assert [r["value"] for r in read_source(bad, src, "int").collect()] == [12]


def test_readers_give_the_same_rows_batch_and_stream(spark, sf001):
    from quayside.sources.readers import read_conf, read_host, read_uri
    from quayside.session import fresh_work_dir
    from tests.conftest import rows_of_spark
    batch = read_host(spark, sf001, "mq1.north.example", 5672, "tracker-order.q5", streaming=False)
    via_uri = read_uri(spark, sf001, "amqp://mq1.north.example:5672/%2F", "tracker-order.q5", streaming=False)
    via_conf = read_conf(spark, sf001, {P + "broker.host": "mq1.north.example", P + "queue.name": "tracker-order.q5"},
                         streaming=False)
    assert rows_of_spark(batch) == rows_of_spark(via_uri) == rows_of_spark(via_conf)
    stream = read_host(spark, sf001, "mq1.north.example", 5672, "tracker-order.q5", prefetch=1)
    out = fresh_work_dir(spark, "test_readers")
    q = (stream.writeStream.format("parquet").option("path", f"{out}/o").option("checkpointLocation", f"{out}/c")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert rows_of_spark(spark.read.parquet(f"{out}/o").select(*batch.columns)) == rows_of_spark(batch)


@pytest.mark.parametrize("name,expected", [("MEMORY_AND_DISK_SER_2", "MEMORY_AND_DISK_2"),
                                           ("memory_only", "MEMORY_ONLY"), (" DISK_ONLY_3 ", "DISK_ONLY_3"),
                                           (None, "MEMORY_AND_DISK_2"), ("FAST", "MEMORY_AND_DISK_2")])
def test_storage_levels(name, expected):
    from pyspark import StorageLevel
    from quayside.streaming.runner import storage_level
    assert storage_level(name) == getattr(StorageLevel, expected)


URI_CASES = {
    "amqp://MQ1.North.Example:5672/%2Fops": ("MQ1.North.Example:5672", "/ops"),
    "amqp://someone:p%40ss@Mq2:5673": ("Mq2:5673", "/"),
    "amqp://[2001:DB8::1]:5672/v": ("[2001:DB8::1]:5672", "v"),
    "amqp://[::1]": ("[::1]:5672", "/"),
}


@pytest.mark.parametrize("uri", URI_CASES)
def test_uri_keeps_the_case_of_host_and_vhost(uri):
    from quayside.sources.readers import parse_uri
    assert parse_uri(uri) == URI_CASES[uri]


def test_a_queue_wins_over_an_exchange_and_the_last_of_repeated_keys_counts():
    from quayside.sources.readers import by_options, by_uri
    pairs = [{"key": P + "queue.name", "value": "first"}, {"key": P + "exchange.name", "value": "orders"},
             {"key": P + "queue.name", "value": "second"}, {"key": P + "broker.uri", "value": "amqp://Mq7/v"}]
    assert by_options(pairs) == by_uri("amqp://Mq7/v", queue="second", exchange="orders")
    assert by_options(pairs) == by_uri("amqp://Mq7/v", queue="second")


@pytest.mark.parametrize("options", [
    {"queue.name": "q", "broker.port": "56x2"}, {"queue.name": "q", "broker.port": ""},
    {"queue.name": "q", "broker.uri": "http://mq1"}, {"queue.name": "q", "broker.uri": "amqp://mq1:port"},
    {"broker.host": "mq1"}])
def test_options_that_name_no_source_are_refused(options):
    from quayside.sources.readers import by_options
    with pytest.raises(ValueError):
        by_options({P + key: value for key, value in options.items()})
