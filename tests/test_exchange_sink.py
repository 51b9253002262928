"""Publishing to live exchanges, with a small client in place of a broker. Messages are made up."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from quayside.plans.publish import outbox_messages
from quayside.schema import MESSAGES, OUTBOX
from quayside.session import fresh_work_dir
from quayside.sources.exchange import exchange_sink, publish_rows
from quayside.sources.tables import stream_folder


def clients(folder: str):
    """Clients that confirm a message by writing it to a file of its own."""
    class Client:
        def __init__(self, place):
            self.place = place

        def publish(self, exchange, routing_key, body, message_id, content_type, headers):
            with open(f"{folder}/{uuid.uuid4().hex}", "wb") as f:
                f.write(f"{self.place.vhost} {exchange} {message_id} ".encode() + body)

        def close(self):
            pass

    return Client


def confirmed(folder) -> list[bytes]:
    return sorted((folder / name).read_bytes() for name in os.listdir(folder))


def outbox(spark, n: int):
    return (spark.range(n).select(F.col("id").alias("outbox_id"), F.lit("b:5672").alias("broker"), F.when(F.col("id") % 2 == 0, "/").otherwise("v").alias("vhost"),
                                  F.lit("news").alias("exchange"), F.concat(F.lit("m"), "id").alias("message_id"), F.lit("text é").alias("text"),
                                  F.timestamp_seconds(F.col("id") * 40).alias("created_at")).select(OUTBOX.names))


def expected(n: int) -> list[bytes]:
    return sorted(f"{'v' if i % 2 else '/'} news m{i} text é".encode() for i in range(n))


def test_every_row_of_a_batch_is_confirmed(spark, tmp_path):
    spark.dataSource.register(exchange_sink(clients(str(tmp_path))))
    outbox_messages(outbox(spark, 20)).write.format("exchange").mode("append").save()
    assert confirmed(tmp_path) == expected(20)


def test_a_stream_publishes_new_rows_only(spark, tmp_path):
    spark.dataSource.register(exchange_sink(clients(str(tmp_path))))
    work = fresh_work_dir(spark, "test_exchange_sink")
    rows = outbox_messages(outbox(spark, 10)).select(MESSAGES.names)

    def publish():
        query = (stream_folder(spark, f"{work}/rows").writeStream.format("exchange").option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    rows.where("message_id < 'm5'").write.mode("append").parquet(f"{work}/rows")
    publish()
    assert len(confirmed(tmp_path)) == 5
    rows.where("message_id >= 'm5'").write.mode("append").parquet(f"{work}/rows")
    publish()
    assert confirmed(tmp_path) == expected(10)


def test_a_repeated_task_loses_nothing():
    row = {"broker": "b", "vhost": "/", "exchange": "x", "routing_key": None, "content_type": None, "headers": None}
    rows = [Row(**row, message_id=f"m{i}", body=b"%d" % i) for i in range(4)]
    arrived, closed = [], []

    class Client:
        fails_at = 2

        def publish(self, exchange, routing_key, body, message_id, content_type, headers):
            if len(arrived) == self.fails_at:
                raise ConnectionError("no confirmation")
            arrived.append((message_id, body))

        def close(self):
            closed.append(True)

    with pytest.raises(ConnectionError):
        publish_rows(iter(rows), lambda place: Client())
    Client.fails_at = None
    assert publish_rows(iter(rows), lambda place: Client()).messages == 4
    assert len(arrived) == 6 and set(arrived) == {(r.message_id, r.body) for r in rows}
    assert len(closed) == 2


def test_rows_without_the_needed_columns_are_refused(spark, tmp_path):
    spark.dataSource.register(exchange_sink(clients(str(tmp_path))))
    with pytest.raises(Exception, match="lack"):
        outbox(spark, 1).write.format("exchange").mode("append").save()
