"""A table with typed columns for the JSON messages of every exchange.

The schema of each table is learnt from all of its bodies, so only the names and
types of fields reach Spark's driver; the bodies are parsed once and stay on the
executors. An exchange whose field names are data (ids as names, for example)
gets as many columns as it has names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decoders import decode_with
from quayside.functions.json_values import VALUES, json_values
from quayside.operators.common import deliveries

PLACE = ["broker", "vhost", "exchange"]
WRITERS = 8  # tables written at the same time
SQL_TYPES = {"number": "double", "boolean": "boolean", "string": "string"}


def write_json_tables(messages: DataFrame, out: str) -> list[dict]:
    """Write one table below ``out/tables`` for each exchange with JSON objects among its bodies.

    A table has ``delivery_id`` and one column for each field, named by JSON
    Pointer. Column names ignore case in Spark, so of names that differ in case
    alone all but the first get a number. Returns, for each table, its ``place``,
    ``path`` and ``columns`` (name, field, type).
    """
    spark = messages.sparkSession
    rows = (deliveries(messages, *PLACE, "body", queued=False)
            .select("delivery_id", *PLACE, decode_with(json_values, VALUES)("body").alias("found")).where("found IS NOT NULL")
            .withColumn("part", F.xxhash64(*PLACE)))
    rows.write.partitionBy("part").parquet(f"{out}/parsed")
    rows = spark.read.schema(rows.schema).parquet(f"{out}/parsed")
    kinds = F.array_sort(F.collect_set("f.kind")).alias("kinds")
    fields = rows.select("part", *PLACE, F.explode_outer("found").alias("f")).groupBy("part", *PLACE, "f.field").agg(kinds)
    tables = {}
    for row in fields.orderBy(*PLACE, "field").collect():
        place = tuple(row[c] for c in PLACE)
        folder = "/".join(quote(name, safe="") or "(default)" for name in place)
        table = tables.setdefault(place, {"place": place, "part": row.part, "path": f"{out}/tables/{folder}", "columns": []})
        if row.field is not None:
            kind = row.kinds[0] if len(row.kinds) == 1 else "string"
            table["columns"].append((_free_name(row.field, table["columns"]), row.field, kind))

    def write(table: dict) -> None:
        part = rows.where(F.col("part") == table["part"]).withColumn("value", F.map_from_entries(
            F.transform("found", lambda f: F.struct(f["field"], f["text"]))))
        part.select("delivery_id", *[F.col("value")[F.lit(field)].cast(SQL_TYPES[kind]).alias(name)
                                     for name, field, kind in table["columns"]]).write.parquet(table["path"])

    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(write, tables.values()))
    return list(tables.values())


def _free_name(field: str, taken: list[tuple]) -> str:
    names, name, number = {column[0].lower() for column in taken}, field, 1
    while name.lower() in names:
        number += 1
        name = f"{field} ({number})"
    return name


def read_values(spark: SparkSession, tables: list[dict]) -> DataFrame:
    """The values of all tables, one row for each delivery and field."""
    return reduce(DataFrame.union, [_values(spark, table) for table in tables if table["columns"]] or [spark.createDataFrame(
        [], "broker string, vhost string, exchange string, delivery_id long, field string, column_type string, "
            "number_value double, boolean_value boolean, text_value string")])


def _values(spark: SparkSession, table: dict) -> DataFrame:
    schema = ", ".join(["delivery_id long", *[f"`{name.replace('`', '``')}` {SQL_TYPES[kind]}" for name, _, kind in table["columns"]]])

    def value(name: str, field: str, kind: str) -> Column:
        column = F.col(f"`{name.replace('`', '``')}`")
        typed = [(column if kind == k else F.lit(None).cast(SQL_TYPES[k])).alias(f"{k if k != 'string' else 'text'}_value") for k in SQL_TYPES]
        return F.struct(F.lit(field).alias("field"), F.lit(kind).alias("column_type"), *typed)

    rows = spark.read.schema(schema).parquet(table["path"])
    return (rows.select(*[F.lit(name).alias(c) for c, name in zip(PLACE, table["place"])], "delivery_id",
                        F.inline(F.array(*[value(*column) for column in table["columns"]])))
            .where("number_value IS NOT NULL OR boolean_value IS NOT NULL OR text_value IS NOT NULL"))
