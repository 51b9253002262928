"""Queue and exchange readers over the message table.

Three ways to name a source, as the connector offers: host and port (on the
default vhost), a broker URI, or an option map. Each resolves, on the driver
and before any data is read, to a :class:`Source`: one named queue, or one
exchange subscription from a start time. Selecting it is a filter on broker,
vhost and queue (or exchange) that Catalyst pushes into the Parquet scan --
and, on a table partitioned by broker, vhost and queue, into partition pruning.

The same filters apply to batch and streaming DataFrames, so reading as a
stream and reading as a batch give the same rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.options import (DEFAULT_HOST, DEFAULT_PORT, DEFAULT_TLS_PORT, DEFAULT_VHOST,
                                        KNOWN_KEYS, PREFIX)
from quayside.functions.text import decode_int, decode_text, int_decode_error
from quayside.operators.common import on_exchange, on_queue

log = logging.getLogger(__name__)

Decoder = str | Callable[[str], Column]  # "binary", "text", "int", or a checked decoder of the caller


@dataclass(frozen=True)
class Source:
    """A resolved stream source: a named queue, or an exchange subscription."""
    broker: str
    vhost: str
    kind: str  # "queue" or "exchange"
    name: str
    prefetch: int | None = None
    since: object = None  # subscription start for exchange sources

    def select(self, messages: DataFrame) -> DataFrame:
        """The rows of ``messages`` this source delivers."""
        if self.kind == "queue":
            return on_queue(messages, self.broker, self.vhost, self.name)
        return on_exchange(messages, self.broker, self.vhost, self.name, self.since)


def _pick(broker: str, vhost: str, queue, exchange, prefetch, since) -> Source:
    if queue:
        return Source(broker, vhost, "queue", queue, prefetch_limit(prefetch), None)
    if exchange:
        return Source(broker, vhost, "exchange", exchange, prefetch_limit(prefetch), since)
    raise ValueError("a stream needs a non-empty queue name or an exchange name")


def prefetch_limit(value) -> int | None:
    """Positive prefetch counts limit intake; zero, negative or unparsable mean no limit."""
    if value is None:
        return None
    if isinstance(value, int):
        return value if value > 0 else None
    text = str(value)
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= ch <= "9" for ch in body):
        log.warning("prefetch count is not a number; no limit applied")
        return None
    n = int(text)
    return n if 0 < n <= 2 ** 31 - 1 else None


def parse_port(value) -> int:
    text = str(value)
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= ch <= "9" for ch in body) or not (-(2 ** 31) <= int(text) < 2 ** 31):
        raise ValueError("broker port is not a 32-bit decimal integer")
    return int(text)


def parse_uri(uri: str) -> tuple[str, str]:
    """Broker ``host:port`` and vhost named by an amqp or amqps URI (credentials are ignored)."""
    parts = urlsplit(uri)
    if parts.scheme not in ("amqp", "amqps"):
        raise ValueError("broker URI must use the amqp or amqps scheme")
    # Host names are compared byte for byte, so the host keeps its case and an IPv6 address its brackets.
    place = parts.netloc.rpartition("@")[2]
    host = (place[:place.index("]") + 1] if place.startswith("[") else place.partition(":")[0]) or DEFAULT_HOST
    try:
        port = parts.port
    except ValueError as err:
        raise ValueError("broker URI has an invalid port") from err
    if port is None:
        port = DEFAULT_TLS_PORT if parts.scheme == "amqps" else DEFAULT_PORT
    path = parts.path[1:] if parts.path.startswith("/") else parts.path
    vhost = unquote(path) if path else DEFAULT_VHOST
    return f"{host}:{port}", vhost


def by_host(host: str, port, queue: str | None = None, exchange: str | None = None,
            user: str | None = None, password: str | None = None, prefetch=0, since=None) -> Source:
    """Source named by host and port on the default vhost. Credentials do not select rows."""
    return _pick(f"{host}:{parse_port(port)}", DEFAULT_VHOST, queue, exchange, prefetch, since)


def by_uri(uri: str, queue: str | None = None, exchange: str | None = None, prefetch=0,
           since=None) -> Source:
    """Source named by a broker URI. The URI is never logged: it may hold a password."""
    broker, vhost = parse_uri(uri)
    return _pick(broker, vhost, queue, exchange, prefetch, since)


def by_options(options, since=None) -> Source:
    """Source named by an option map (a dict, or a list of key/value pairs; the last pair wins)."""
    pairs = options.items() if isinstance(options, dict) else [(p["key"], p["value"]) for p in options]
    opts: dict[str, str] = {}
    for key, value in pairs:
        opts[key] = value

    def get(name):
        return opts.get(PREFIX + name)

    if get("broker.uri") is not None:
        broker, vhost = parse_uri(get("broker.uri"))
    else:
        unknown = sorted({k for k in opts if k not in KNOWN_KEYS})
        if unknown:
            log.warning("unknown stream options: %s", ", ".join(unknown))
        port = get("broker.port")
        broker = f"{get('broker.host') or DEFAULT_HOST}:{parse_port(port) if port is not None else DEFAULT_PORT}"
        vhost = get("virtualhost") if get("virtualhost") is not None else DEFAULT_VHOST
    return _pick(broker, vhost, get("queue.name"), get("exchange.name"), get("prefetch.count"), since)


def read_source(messages: DataFrame, source: Source, decoder: Decoder = "binary",
                on_error: str = "quarantine") -> DataFrame:
    """Rows of ``source`` as ``delivery_id, seq, ts, value`` with the body decoded by ``decoder``.

    ``binary`` keeps the body bytes; ``text`` decodes UTF-8 with replacement;
    ``int`` yields 32-bit integers; a function of your own goes through
    :func:`quayside.functions.decoders.checked_decoder`. With ``on_error="quarantine"`` undecodable
    rows are left out (see :func:`split_decoded` for the quarantine side); with
    ``on_error="fail"`` the first undecodable body fails the query once, with
    its delivery id and reason, instead of looping on it.
    """
    rows = source.select(messages)
    if decoder == "binary":
        return rows.select("delivery_id", "seq", "ts", F.col("body").alias("value"))
    if decoder == "text":
        return rows.select("delivery_id", "seq", "ts", decode_text("body").alias("value"))
    if decoder != "int" and not callable(decoder):
        raise ValueError(f"unknown decoder {decoder!r}")
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("undecodable body in delivery "),
                                         F.col("delivery_id").cast("string"), F.lit(": "), F.col("error")))
        return with_decoding(rows, decoder).select(
            "delivery_id", "seq", "ts", F.when(F.col("error").isNull(), F.col("value")).otherwise(failure).alias("value"))
    good, _ = split_decoded(rows, decoder)
    return good.select("delivery_id", "seq", "ts", "value")


def with_decoding(rows: DataFrame, decoder: Decoder = "int") -> DataFrame:
    """Adds ``value`` (decoded or NULL), ``error`` (reason or NULL) and ``quarantined``."""
    if callable(decoder):
        rows = (rows.withColumn("decoded", decoder("body")).withColumn("value", F.col("decoded.value"))
                .withColumn("error", F.col("decoded.error")).drop("decoded"))
    else:
        rows = rows.withColumn("value", decode_int("body")).withColumn("error", int_decode_error("body"))
    return rows.withColumn("quarantined", F.col("error").isNotNull())


def split_decoded(rows: DataFrame, decoder: Decoder = "int") -> tuple[DataFrame, DataFrame]:
    """Good rows and quarantined rows (with their body and reason). Together they equal the input."""
    decoded = with_decoding(rows, decoder)
    return decoded.where(~F.col("quarantined")), decoded.where(F.col("quarantined"))


def _open(spark, root: str, streaming: bool, **limits) -> DataFrame:
    from quayside.sources.tables import read_table, stream_table
    return stream_table(spark, root, "messages", **limits) if streaming else read_table(spark, root, "messages")


def _limits(source: Source) -> dict:
    # A prefetch count bounds what is in flight; on a table source it paces
    # intake to one file per trigger, which never changes the rows.
    return {"max_files_per_trigger": 1} if source.prefetch else {}


def read_host(spark, root: str, host: str, port, queue: str | None = None, exchange: str | None = None,
              user: str | None = None, password: str | None = None, prefetch=0, since=None,
              decoder: Decoder = "text", streaming: bool = True, on_error: str = "quarantine") -> DataFrame:
    """A queue or exchange subscription named by host and port, decoded by ``decoder``."""
    src = by_host(host, port, queue, exchange, user, password, prefetch, since)
    return read_source(_open(spark, root, streaming, **(_limits(src) if streaming else {})), src, decoder, on_error)


def read_uri(spark, root: str, uri: str, queue: str | None = None, exchange: str | None = None, prefetch=0,
             since=None, decoder: Decoder = "text", streaming: bool = True, on_error: str = "quarantine") -> DataFrame:
    """A queue or exchange subscription named by a broker URI, decoded by ``decoder``."""
    src = by_uri(uri, queue, exchange, prefetch, since)
    return read_source(_open(spark, root, streaming, **(_limits(src) if streaming else {})), src, decoder, on_error)


def read_conf(spark, root: str, options, since=None, decoder: Decoder = "text", streaming: bool = True,
              on_error: str = "quarantine") -> DataFrame:
    """A queue or exchange subscription named by an option map, decoded by ``decoder``."""
    src = by_options(options, since)
    return read_source(_open(spark, root, streaming, **(_limits(src) if streaming else {})), src, decoder, on_error)
