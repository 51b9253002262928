"""One stream that serves every configured definition: its source, its decoder, its storage level.

Definitions are resolved and checked before anything is read. Each micro-batch
meets them in one join; a row that two definitions read is decoded for both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decoders import checked_decoder, json_object
from quayside.functions.text import decode_int, decode_text, int_decode_error
from quayside.operators.configs import streams_with_rows
from quayside.streaming.runner import read_batches, storage_level, write_batch

VALUES = {"text_value": "string", "int_value": "int", "binary_value": "binary"}
DECODED = "stream_id bigint, delivery_id bigint, decoder string, text_value string, int_value int, binary_value binary, batch_id long"
REJECTED = "stream_id bigint, delivery_id bigint, decoder string, body binary, error string, batch_id long"


def _result(value: Column, error: Column) -> Column:
    return F.struct(value.alias("value"), error.alias("error"))


# Name of a decoder in a definition: the column its values go to, and the decoder (body to value and error).
DECODERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "text": ("text_value", lambda body: _result(decode_text(body), F.lit(None).cast("string"))),
    "int": ("int_value", lambda body: _result(decode_int(body), int_decode_error(body))),
    "json": ("text_value", lambda body: checked_decoder(json_object, "string")(body)),
    "binary": ("binary_value", lambda body: _result(body, F.lit(None).cast("string"))),
}


def decoded_by_definition(rows: DataFrame, names: Iterable[str], decoders=None) -> DataFrame:
    """Decode each row's ``body`` by the decoder that its column ``decoder`` names, one of ``names``."""
    known = {name: (decoders or {}).get(name) or DECODERS[name] for name in sorted(names)}
    for name, (_, decode) in known.items():
        # A body goes only to its own decoder: user code never sees another stream's rows.
        rows = rows.withColumn(f"by_{name}", decode(F.when(F.col("decoder") == name, F.col("body"))))

    def own(part: str, column: str | None = None) -> Column:
        nothing = F.lit(None).cast("string" if column is None else VALUES[column])
        return reduce(lambda rest, name: F.when(F.col("decoder") == name, F.col(f"by_{name}")[part]).otherwise(rest),
                      [n for n, (target, _) in known.items() if column in (None, target)], nothing)

    return rows.select("stream_id", "delivery_id", "decoder", "body", own("error").alias("error"), *(own("value", c).alias(c) for c in VALUES))


def configured_writer(configs: DataFrame, since, values_out: str, rejected_out: str, decoders=None):
    """``foreachBatch`` function writing decoded values and rejected bodies of all definitions.

    Definitions without a source, with a bad port or with an unknown decoder are
    left out. ``decoders`` adds decoders of the caller, or replaces built-in ones,
    in the form of :data:`DECODERS`. The decoded rows feed both outputs, so they
    are kept meanwhile at the storage level that their definition asks for;
    definitions with the same level are served together.
    """
    asked = configs.select(F.coalesce("decoder", F.lit("text")).alias("decoder"), "storage_level").distinct().collect()
    usable = {r.decoder for r in asked} & (DECODERS.keys() | (decoders or {}).keys())
    levels: dict = {}
    for row in asked:
        if row.decoder in usable:
            levels.setdefault(str(storage_level(row.storage_level)), set()).add(row.storage_level)

    def write(batch: DataFrame, batch_id: int) -> None:
        for number, (_, names) in enumerate(sorted(levels.items())):
            wanted = F.coalesce("storage_level", F.lit("")).isin([name or "" for name in names])
            served = configs.where(wanted & F.coalesce("decoder", F.lit("text")).isin(sorted(usable)))
            rows = streams_with_rows(served, batch.select("delivery_id", "broker", "vhost", "queue", "exchange", "ts", "body"), since)
            rows = decoded_by_definition(rows, usable, decoders).persist(storage_level(next(iter(names))))
            try:
                write_batch(rows.where("error IS NULL").drop("body", "error"), f"{values_out}/level={number}", batch_id)
                write_batch(rows.where("error IS NOT NULL").drop(*VALUES), f"{rejected_out}/level={number}", batch_id)
            finally:
                rows.unpersist()
    return write


def read_configured(spark: SparkSession, values_out: str, rejected_out: str) -> DataFrame:
    """Decoded and rejected rows together; ``ok`` tells them apart."""
    columns = ["stream_id", "delivery_id", "decoder"]
    good = read_batches(spark, values_out, DECODED).select(*columns, F.lit(True).alias("ok"), *VALUES)
    bad = read_batches(spark, rejected_out, REJECTED).select(
        *columns, F.lit(False).alias("ok"), *(F.lit(None).cast(kind).alias(name) for name, kind in VALUES.items()))
    return good.unionByName(bad)
