"""Publish message rows to live exchanges, from batch or streaming queries.

    spark.dataSource.register(exchange_sink(amqp_client(base_uris)))
    rows.write.format("exchange").mode("append").save()
    stream.writeStream.format("exchange").option("checkpointLocation", folder).start()

Every task publishes its own rows and ends only when the broker has confirmed
each of them. A task that fails is run again and publishes all its rows again:
a message can arrive twice, but none is lost. Copies carry the same
``message_id``, by which redelivery clean-up removes them.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.datasource import DataSource, DataSourceStreamWriter, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from quayside.sources.ingest import QueueTarget

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEEDED = ("broker", "vhost", "exchange", "routing_key", "message_id", "content_type", "headers", "body")


@dataclass
class Published(WriterCommitMessage):
    messages: int


def publish_rows(rows: Iterator[Row], connect: Callable[[QueueTarget], object]) -> Published:
    """Publish rows one by one, over one connection for each broker and vhost among them."""
    clients, sent = {}, 0
    try:
        for row in rows:
            place = QueueTarget(row.broker, row.vhost)
            if place not in clients:
                clients[place] = connect(place)
            headers = {h.key: h.value for h in row.headers or []}
            clients[place].publish(row.exchange or "", row.routing_key or "", bytes(row.body or b""), row.message_id, row.content_type, headers)
            sent += 1
    finally:
        for client in clients.values():
            client.close()
    return Published(sent)


def exchange_sink(connect: Callable[[QueueTarget], object]) -> type[DataSource]:
    """The data source ``exchange`` over clients from ``connect``, to be registered with a session.

    A client has ``publish(exchange, routing_key, body, message_id, content_type,
    headers)``, which returns once the broker has confirmed the message and raises if it
    refuses it, and ``close()``. Rows need these columns of the message table; others are ignored.
    NULL exchange, routing key and body are published as empty.
    """
    def check(schema: StructType) -> None:
        missing = [c for c in NEEDED if c not in schema.names]
        if missing:
            raise ValueError(f"rows to publish lack {', '.join(missing)}")

    class BatchWriter(DataSourceWriter):
        def write(self, iterator):
            return publish_rows(iterator, connect)

    class StreamWriter(DataSourceStreamWriter):
        def write(self, iterator):
            return publish_rows(iterator, connect)

        def commit(self, messages, batchId):
            pass

        def abort(self, messages, batchId):
            pass

    class ExchangeSink(DataSource):
        @classmethod
        def name(cls):
            return "exchange"

        def writer(self, schema, overwrite):
            check(schema)
            return BatchWriter()

        def streamWriter(self, schema, overwrite):
            check(schema)
            return StreamWriter()

    return ExchangeSink
