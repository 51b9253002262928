"""Live ingest from AMQP queues and exchanges: consumers as Spark tasks.

Each task of ``spark.range(n, numPartitions=n).mapInArrow(...)`` is one
consumer of one queue, or of a private queue bound to one exchange. It connects through a client factory, takes messages
until it holds ``batch_rows`` (bounded by the prefetch count when one is
set) or the queue has been idle for ``idle_seconds``, writes them as one
Parquet file of message-table rows -- under a hidden name first, renamed when
complete -- and only then acknowledges them, all at once up to the last
delivery tag. A task that fails before its acknowledgement leaves its
messages unacknowledged; the broker redelivers them and a retry lands them
again (at least once, never lost), and redelivery clean-up removes the copies.
Tasks return only counts, never message rows, to the driver.

The client is any object with ``qos(prefetch)``, ``get(queue)`` returning a
:class:`Delivery` or ``None``, ``ack(delivery_tag, multiple)``, ``close()``
and, for exchanges, ``subscribe(exchange)`` returning the name of a new private queue. :func:`amqp_client` builds one on the ``pika`` package when it
is installed.
"""

from __future__ import annotations

import datetime as dt
import sys
import secrets
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quayside.session import fresh_work_dir
from quayside.schema import MESSAGE_COLUMNS

# Functions of this module run inside Python workers; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARROW_MESSAGES = pa.schema([
    ("delivery_id", pa.int64()), ("broker", pa.string()), ("vhost", pa.string()), ("queue", pa.string()),
    ("exchange", pa.string()), ("routing_key", pa.string()), ("message_id", pa.string()),
    ("producer", pa.string()), ("seq", pa.int64()), ("published_at", pa.timestamp("us", tz="UTC")),
    ("ts", pa.timestamp("us", tz="UTC")), ("redelivered", pa.bool_()), ("content_type", pa.string()),
    ("headers", pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())]))), ("body", pa.binary()),
])

MAX_PREFETCH = 65_535  # AMQP sends the prefetch count in 16 bits
REPORT_SCHEMA = "consumer long, broker string, vhost string, queue string, messages long, body_bytes long, file string"


@dataclass
class Delivery:
    """One message as a broker hands it to a consumer."""
    delivery_tag: int
    body: bytes
    exchange: str = ""
    routing_key: str | None = ""
    redelivered: bool = False
    message_id: str | None = None
    producer: str | None = None
    seq: int | None = None
    published_at: dt.datetime | None = None
    content_type: str | None = None
    headers: dict = field(default_factory=dict)


@dataclass(frozen=True)
class QueueTarget:
    """A named queue or, without one, a fanout exchange to subscribe to."""
    broker: str  # host:port, never credentials
    vhost: str
    queue: str | None = None
    exchange: str | None = None


def amqp_client(base_uris: dict[str, str]) -> Callable[[QueueTarget], object]:
    """A client factory over the ``pika`` package.

    ``base_uris`` maps each broker (``host:port``) to its ``amqp[s]://user:password@host:port``
    URI; the target's vhost is appended percent-encoded. URIs are never logged.
    """
    from urllib.parse import quote

    def connect(target: QueueTarget):
        uri = f"{base_uris[target.broker].rstrip('/')}/{quote(target.vhost, safe='')}"
        try:
            import pika
        except ImportError as err:
            raise RuntimeError("live ingest needs the 'pika' AMQP client package") from err

        class PikaClient:
            def __init__(self):
                self.conn = pika.BlockingConnection(pika.URLParameters(uri))
                self.channel = self.conn.channel()
                self.pushed = None
                self.confirms = False

            def qos(self, prefetch):
                if prefetch:
                    self.channel.basic_qos(prefetch_count=prefetch)

            def subscribe(self, exchange):
                queue = self.channel.queue_declare("", exclusive=True, auto_delete=True).method.queue
                self.channel.queue_bind(queue, exchange, "")
                return queue

            def publish(self, exchange, routing_key, body, message_id, content_type, headers):
                if not self.confirms:
                    self.channel.confirm_delivery()  # from now on basic_publish waits for the broker
                    self.confirms = True
                self.channel.basic_publish(exchange, routing_key, body, pika.BasicProperties(
                    message_id=message_id, content_type=content_type, headers=headers, delivery_mode=2))

            def get(self, queue):
                # The broker pushes messages, as many as the prefetch count allows.
                if self.pushed is None:
                    self.pushed = self.channel.consume(queue, auto_ack=False, inactivity_timeout=0.01)
                method, props, body = next(self.pushed)
                if method is None:
                    return None
                stamp = (dt.datetime.fromtimestamp(props.timestamp, dt.timezone.utc)
                         if props.timestamp else None)
                return Delivery(method.delivery_tag, body, method.exchange, method.routing_key,
                                method.redelivered, props.message_id, props.app_id, None, stamp,
                                props.content_type, dict(props.headers or {}))

            def ack(self, tag, multiple):
                self.channel.basic_ack(tag, multiple=multiple)

            def close(self):
                # Close each independently so a failing channel close still closes the connection.
                for closer in (self.channel.close, self.conn.close):
                    try:
                        closer()
                    except Exception:
                        pass

        return PikaClient()
    return connect


def _rows(target: QueueTarget, deliveries: list[Delivery], first_id: int, arrived: list) -> pa.Table:
    cols = {c: [] for c in MESSAGE_COLUMNS}
    for i, (d, ts) in enumerate(zip(deliveries, arrived)):
        values = {
            "delivery_id": first_id + i, "broker": target.broker, "vhost": target.vhost, "queue": target.queue,
            "exchange": d.exchange, "routing_key": d.routing_key, "message_id": d.message_id,
            "producer": d.producer, "seq": d.seq, "published_at": d.published_at, "ts": ts,
            "redelivered": d.redelivered, "content_type": d.content_type,
            "headers": [{"key": str(k), "value": None if v is None else str(v)} for k, v in d.headers.items()] or None,
            "body": bytes(d.body),
        }
        for c in MESSAGE_COLUMNS:
            cols[c].append(values[c])
    return pa.table(cols, schema=ARROW_MESSAGES)


def consume_once(client, target: QueueTarget, folder: str, first_id: int, batch_rows: int,
                 prefetch: int | None, idle_seconds: float, clock=time.monotonic,
                 private: str | None = None) -> tuple[int, int, str | None]:
    """Take one batch from ``target``, land it as one file in ``folder``, then acknowledge it.

    ``private`` names the queue that a subscription reads. The prefetch count is the
    size of the batch, so that no more messages wait here than it can take.
    """
    limit = min(batch_rows, prefetch or batch_rows, MAX_PREFETCH)
    client.qos(limit)
    taken, arrived = [], []
    idle_since = clock()
    while len(taken) < limit:
        d = client.get(private or target.queue)
        if d is None:
            if clock() - idle_since >= idle_seconds:
                break
            time.sleep(0.01)
            continue
        taken.append(d)
        arrived.append(dt.datetime.now(dt.timezone.utc))
        idle_since = clock()
    if not taken:
        return 0, 0, None
    table = _rows(target, taken, first_id, arrived)
    fs, base = pa.fs.FileSystem.from_uri(folder) if "://" in folder else (pa.fs.LocalFileSystem(), folder)
    fs.create_dir(base, recursive=True)
    name = f"part-{uuid.uuid4().hex}.parquet"
    hidden = f"{base.rstrip('/')}/_{name}"
    pq.write_table(table, hidden, filesystem=fs)
    fs.move(hidden, f"{base.rstrip('/')}/{name}")
    client.ack(taken[-1].delivery_tag, True)
    return len(taken), sum(len(d.body) for d in taken), name


def ingest(spark: SparkSession, connect: Callable[[QueueTarget], object], targets: list[QueueTarget], folder: str,
           consumers_per_queue: int = 1, batch_rows: int = 10_000, prefetch: int | None = None,
           idle_seconds: float = 1.0, max_batches: int | None = None) -> DataFrame:
    """Run competing consumers over ``targets`` as Spark tasks; returns one report row per landed file.

    A target without a queue subscribes to its exchange: a private queue, gone with
    the connection, gets a copy of every message from then on, and the rows land with
    queue NULL. One consumer reads it, as each further one would get all copies again.

    Each consumer takes batch after batch until its queue stays empty for
    ``idle_seconds``, or until it has landed ``max_batches``. A consumer that finds
    nothing reports one row without a file. The consumers run once, before this
    returns: reading the report again takes nothing from the broker.

    The delivery ids of a file count up from a random 62-bit number, so runs,
    consumers and retried tasks share none. ``folder`` must be shared storage every executor can
    write. The landed files are message-table rows and can be streamed on with
    :func:`quayside.sources.tables.stream_folder`.
    """
    if not targets:
        raise ValueError("no queues to consume")
    if any((t.queue is None) == (t.exchange is None) for t in targets):
        raise ValueError("a target needs either a queue or an exchange")
    places = [t for t in targets for _ in range(1 if t.queue is None else consumers_per_queue)]
    n = len(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for consumer in batch.column("id").to_pylist():
                target = places[consumer]
                client = connect(target)
                landed = 0
                try:
                    private = client.subscribe(target.exchange) if target.queue is None else None
                    while max_batches is None or landed < max_batches:
                        rows, size, name = consume_once(client, target, folder, secrets.randbits(62), batch_rows,
                                                        prefetch, idle_seconds, private=private)
                        if rows or not landed:
                            yield report(consumer, target, rows, size, name)
                        if not rows:
                            break
                        landed += 1
                finally:
                    client.close()

    def report(consumer: int, target: QueueTarget, rows: int, size: int, name: str | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {"consumer": [consumer], "broker": [target.broker], "vhost": [target.vhost],
             "queue": [target.queue], "messages": [rows], "body_bytes": [size], "file": [name]},
            schema=pa.schema([("consumer", pa.int64()), ("broker", pa.string()), ("vhost", pa.string()),
                              ("queue", pa.string()), ("messages", pa.int64()),
                              ("body_bytes", pa.int64()), ("file", pa.string())]))

    path = f"{fresh_work_dir(spark, 'ingest')}/report"
    spark.range(0, n, numPartitions=n).mapInArrow(run, REPORT_SCHEMA).write.parquet(path)
    return spark.read.schema(REPORT_SCHEMA).parquet(path)
