"""The connector's option rules, as column expressions over option maps.

A stream definition is a list of ``key``/``value`` pairs. Keys carry the
prefix ``spark.rabbitmq.`` and match exactly (case-sensitive); a repeated key
takes its last pair. ``broker.uri``, when present, alone decides broker and
vhost. A non-empty queue name selects a queue, else a non-empty exchange
name selects an exchange subscription; with neither, or with a port that is
not a 32-bit decimal, the definition is invalid. Values are read only to
resolve them: reports carry key names, never values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.cols import as_col
from quayside.functions.text import DECIMAL_INT

PREFIX = "spark.rabbitmq."

# The option names the connector understands (after the prefix).
KNOWN_OPTIONS = ["broker.uri", "broker.host", "broker.port", "user", "password",
                 "virtualhost", "queue.name", "exchange.name", "prefetch.count"]
KNOWN_KEYS = [PREFIX + name for name in KNOWN_OPTIONS]

DEFAULT_HOST = "localhost"
DEFAULT_PORT = 5672
DEFAULT_TLS_PORT = 5671
DEFAULT_VHOST = "/"

# amqp[s]://[userinfo@]host[:port][/path][?query][#fragment]
URI_PATTERN = r"\A(amqps?)://(?:([^@/?#]*)@)?(\[[^\]]*\]|[^:/?#]*)(?::([0-9]*))?(/[^?#]*)?([?#].*)?\z"


def option(options, name: str) -> Column:
    """Value of the last pair with key ``spark.rabbitmq.<name>``; NULL when absent."""
    key = PREFIX + name
    last = F.try_element_at(F.filter(as_col(options), lambda p: p["key"] == F.lit(key)), F.lit(-1))
    return last["value"]


def has_option(options, name: str) -> Column:
    key = PREFIX + name
    return F.exists(as_col(options), lambda p: p["key"] == F.lit(key))


def parse_int32(text) -> Column:
    """Optional sign and ASCII digits, within 32 bits; NULL otherwise."""
    t = as_col(text)
    return F.when(t.rlike(DECIMAL_INT), t.try_cast("int"))


def percent_decode(text) -> Column:
    """Percent-decoding of a URI path segment ('+' stays '+'); NULL on a bad escape."""
    return F.try_url_decode(F.replace(as_col(text), F.lit("+"), F.lit("%2B")))


def resolve(options) -> Column:
    """Resolve an option list to ``struct<valid, broker, vhost, source_kind, source_name, prefetch,
    prefetch_warning, unknown_keys, has_uri>``."""
    opts = as_col(options)
    uri = option(opts, "broker.uri")
    has_uri = uri.isNotNull()
    matched = uri.rlike(URI_PATTERN)
    scheme = F.regexp_extract(uri, URI_PATTERN, 1)
    u_host = F.regexp_extract(uri, URI_PATTERN, 3)
    u_port_text = F.regexp_extract(uri, URI_PATTERN, 4)
    u_path = F.regexp_extract(uri, URI_PATTERN, 5)
    u_port = F.when(u_port_text == "", F.when(scheme == "amqps", F.lit(DEFAULT_TLS_PORT))
                    .otherwise(F.lit(DEFAULT_PORT))).otherwise(parse_int32(u_port_text))
    u_vhost_raw = F.regexp_replace(u_path, r"\A/", "")
    u_vhost = F.when(u_vhost_raw == "", F.lit(DEFAULT_VHOST)).otherwise(percent_decode(u_vhost_raw))
    u_host = F.when(u_host == "", F.lit(DEFAULT_HOST)).otherwise(u_host)

    host = F.coalesce(option(opts, "broker.host"), F.lit(DEFAULT_HOST))
    port_text = option(opts, "broker.port")
    port = F.when(port_text.isNull(), F.lit(DEFAULT_PORT)).otherwise(parse_int32(port_text))
    vhost_opt = F.coalesce(option(opts, "virtualhost"), F.lit(DEFAULT_VHOST))

    broker_host = F.when(has_uri, u_host).otherwise(host)
    broker_port = F.when(has_uri, F.when(matched, u_port)).otherwise(port)
    vhost = F.when(has_uri, F.when(matched, u_vhost)).otherwise(vhost_opt)

    queue = option(opts, "queue.name")
    exchange = option(opts, "exchange.name")
    kind = (F.when(queue.isNotNull() & (queue != ""), F.lit("queue"))
            .when(exchange.isNotNull() & (exchange != ""), F.lit("exchange")))
    name = F.when(kind == "queue", queue).when(kind == "exchange", exchange)
    valid = kind.isNotNull() & broker_port.isNotNull() & vhost.isNotNull()

    prefetch_text = option(opts, "prefetch.count")
    prefetch_value = parse_int32(prefetch_text)
    unknown = F.array_sort(F.array_distinct(F.transform(
        F.filter(opts, lambda p: ~p["key"].isin(KNOWN_KEYS)), lambda p: p["key"])))
    unknown = F.when(has_uri, F.array().cast("array<string>")).otherwise(unknown)

    def when_valid(c):
        return F.when(valid, c)

    return F.struct(
        valid.alias("valid"),
        when_valid(F.concat(broker_host, F.lit(":"), broker_port.cast("string"))).alias("broker"),
        when_valid(vhost).alias("vhost"),
        when_valid(kind).alias("source_kind"),
        when_valid(name).alias("source_name"),
        F.when(prefetch_value > 0, prefetch_value).alias("prefetch"),
        (prefetch_text.isNotNull() & prefetch_value.isNull()).alias("prefetch_warning"),
        unknown.alias("unknown_keys"),
        has_uri.alias("has_uri"),
    )


def option_keys(options) -> Column:
    """The distinct key names of an option list (names only, never values)."""
    return F.array_distinct(F.transform(as_col(options), lambda p: p["key"]))
