"""Live ingest with a small client in place of a broker: land first, then acknowledge. Messages are made up."""

from __future__ import annotations

import os

import pytest

from quayside.schema import MESSAGES
from quayside.session import fresh_work_dir
from quayside.sources.ingest import Delivery, QueueTarget, consume_once, ingest

TARGET = QueueTarget("localhost:5672", "/", "q")


def client(bodies: list[bytes], folder: str | None = None, fails_at: int | None = None):
    class Client:
        def __init__(self):
            self.given, self.acked = 0, []

        def qos(self, prefetch):
            pass

        def get(self, queue):
            if self.given == fails_at:
                raise ConnectionError("channel closed")
            if self.given == len(bodies):
                return None
            self.given += 1
            return Delivery(self.given, bodies[self.given - 1])

        def ack(self, tag, multiple):
            self.acked.append((tag, multiple, len(os.listdir(folder)) if folder else None))

        def close(self):
            pass

    return Client()


def test_a_file_is_written_before_its_messages_are_acknowledged(tmp_path):
    whole = client([b"a", b"b", b"c"], str(tmp_path))
    assert consume_once(whole, TARGET, str(tmp_path), 1, 50, 2, 0.0)[0] == 2
    assert whole.acked == [(2, True, 1)]
    broken = client([b"a", b"b", b"c"], str(tmp_path), fails_at=1)
    with pytest.raises(ConnectionError):
        consume_once(broken, TARGET, str(tmp_path), 1, 50, None, 0.0)
    assert broken.acked == []


def test_every_message_lands_once_under_its_own_id(spark):
    folder = f"{fresh_work_dir(spark, 'test_ingest')}/landing"
    make = client
    report = ingest(spark, lambda target: make([b"x", b"y", b"z"]), [TARGET, QueueTarget("localhost:5672", "/", "r")], folder, batch_rows=2, idle_seconds=0.0)
    assert sorted(r.messages for r in report.collect()) == [1, 1, 2, 2]
    rows = spark.read.schema(MESSAGES).parquet(folder).collect()
    assert sorted((r.queue, bytes(r.body)) for r in rows) == [(q, b) for q in "qr" for b in (b"x", b"y", b"z")]
    assert len({r.delivery_id for r in rows}) == 6


def test_a_subscription_reads_a_private_queue_with_one_consumer(spark):
    folder = f"{fresh_work_dir(spark, 'test_ingest')}/subscribed"
    make = client

    def connect(target):
        made = make([b"x", b"y"])
        taken = made.get
        made.subscribe = lambda exchange: f"private.{exchange}"
        made.get = lambda queue: taken(queue) if queue == "private.news" else None
        return made

    report = ingest(spark, connect, [QueueTarget("localhost:5672", "/", exchange="news")], folder, consumers_per_queue=3, idle_seconds=0.0)
    assert [r.messages for r in report.collect()] == [2]
    assert {(r.queue, bytes(r.body)) for r in spark.read.schema(MESSAGES).parquet(folder).collect()} == {(None, b"x"), (None, b"y")}
    with pytest.raises(ValueError):
        ingest(spark, connect, [QueueTarget("localhost:5672", "/")], folder)
