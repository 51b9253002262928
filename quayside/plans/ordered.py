"""Jobs that hand on or compare messages in their order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.decoders import DEVICE_READING, decode_with, device_and_reading
from quayside.functions.time import seconds_between
from quayside.operators.ordering import resequenced, with_baseline, with_last
from quayside.plans.targets import TELEMETRY_EXCHANGE
from quayside.session import fresh_work_dir
from quayside.sources.tables import read_table
from quayside.streaming.sessions import device_readings


def resequence_producers(spark: SparkSession, root: str) -> DataFrame:
    """Write each producer's messages in publish order, each once; a busy producer fills several files in a row."""
    path = f"{fresh_work_dir(spark, 'resequence')}/messages"
    rows = resequenced(read_table(spark, root, "messages"))
    rows.repartitionByRange("producer", "seq").sortWithinPartitions("producer", "seq").write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def device_reading_jumps(spark: SparkSession, root: str, n: int = 20, limit: float = 10.0, exchange: str = TELEMETRY_EXCHANGE) -> DataFrame:
    """Every reading beside the mean of the ``n`` before it; those more than ``limit`` off go to ``alerts`` too."""
    work = fresh_work_dir(spark, "reading_jumps")
    rows = device_readings(read_table(spark, root, "messages"), exchange).where(F.abs("reading") < float("inf")).distinct()
    jump = F.coalesce(F.abs(F.col("reading") - F.col("baseline")) > limit, F.lit(False))
    rows = with_baseline(rows, n).select("delivery_id", "device", "ts", "reading", "baseline", jump.alias("alert"))
    rows.write.parquet(f"{work}/readings")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/readings")
    rows.where("alert").write.parquet(f"{work}/alerts")
    return rows


def events_with_last_reading(spark: SparkSession, root: str, exchange: str = TELEMETRY_EXCHANGE) -> DataFrame:
    """Every device message on other exchanges beside the last reading that the device had sent by then."""
    parsed = decode_with(device_and_reading, DEVICE_READING)("body").alias("d")
    rows = (read_table(spark, root, "messages").where("queue IS NULL").select("delivery_id", "exchange", "ts", parsed)
            .select("delivery_id", "exchange", "d.device", "ts", "d.reading").where("device IS NOT NULL").distinct())
    is_reading = F.col("exchange") == exchange
    rows = rows.where(~is_reading | (F.abs("reading") < float("inf")))
    rows = with_last(rows, F.when(is_reading, F.struct("ts", "delivery_id", "reading")), "device").where(~is_reading)
    return rows.select("delivery_id", "exchange", "device", "ts", "last.reading", F.col("last.ts").alias("reading_ts"),
                       seconds_between("ts", "last.ts").alias("age_s"))
