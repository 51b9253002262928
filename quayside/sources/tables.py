"""Loading the landed tables with their declared schemas.

A table named ``name`` lives at ``{root}/{name}.parquet``: either one Parquet
file or a folder of Parquet files (a landed table, possibly partitioned by
broker, vhost and queue). Batch reads accept both. Streaming file sources need
a folder, so a single-file table is streamed from its parent folder with a
file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads. Raises when nothing is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, *,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` below ``root`` with its declared schema.

    ``{root}/{name}.parquet`` may be one file or a folder, partitioned or not, as
    in :func:`read_table`.
    Intake limits are applied per trigger (see :func:`intake_options`).
    """
    reader = spark.readStream.schema(TABLES[name])
    for key, value in intake_options(max_files_per_trigger, max_bytes_per_trigger).items():
        reader = reader.option(key, value)
    if not is_folder(spark, table_path(root, name)):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(table_path(root, name))


def stream_folder(spark: SparkSession, folder: str, name: str = "messages", *,
                  max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed table folder (for example one written by the landing job)."""
    reader = spark.readStream.schema(TABLES[name])
    for key, value in intake_options(max_files_per_trigger, max_bytes_per_trigger).items():
        reader = reader.option(key, value)
    return reader.parquet(folder)


def intake_options(max_files: int | None = None, max_bytes: int | None = None) -> dict[str, str]:
    """File-source options that bound what one trigger takes in.

    Zero or negative limits mean no limit. A file source accepts only one of
    the two limits; files win when both are given.
    """
    if max_files is not None and max_files > 0:
        return {"maxFilesPerTrigger": str(int(max_files))}
    if max_bytes is not None and max_bytes > 0:
        return {"maxBytesPerTrigger": str(int(max_bytes))}
    return {}


# Characters Spark escapes (as %XX) in partition folder names, besides control
# characters: the same rule the Parquet writer applies to partition values.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_value(value) -> str:
    """A partition value as it appears in a folder name written by Spark."""
    if value is None or value == "":
        return NULL_PARTITION
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in value)


def queue_folder(table: str, broker: str, vhost: str, queue: str | None) -> str:
    """The folder of one queue in a landed table partitioned by broker, vhost and queue."""
    return (f"{table.rstrip('/')}/broker={partition_value(broker)}/vhost={partition_value(vhost)}"
            f"/queue={partition_value(queue)}")


def stream_queue(spark: SparkSession, table: str, broker: str, vhost: str, queue: str | None, *,
                 max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream one queue of a landed table, listing only that queue's folder on each trigger.

    ``basePath`` keeps broker, vhost and queue as columns. A NULL ``queue``
    names the exchange-subscription copies.
    """
    from pyspark.sql import functions as F

    reader = spark.readStream.schema(TABLES["messages"]).option("basePath", table)
    for key, value in intake_options(max_files_per_trigger, max_bytes_per_trigger).items():
        reader = reader.option(key, value)
    # The streaming file source re-encodes '%' in folder names, so the escaped
    # folder is matched by a glob with '?' for each '%'; the exact filter below
    # keeps the rows to precisely this queue.
    glob = queue_folder(table, broker, vhost, queue).replace("%", "?")
    exact = (F.col("broker") == F.lit(broker)) & (F.col("vhost") == F.lit(vhost)) & (
        F.col("queue").isNull() if queue is None or queue == "" else F.col("queue") == F.lit(queue))
    return reader.parquet(glob).where(exact)
