"""Starting streaming queries and writing per-batch outputs that survive replays.

Every query runs on a checkpoint below the cluster's shared checkpoint folder.
Outputs written from ``foreachBatch`` go to ``<folder>/batch_id=<id>`` with
overwrite, so a batch that is replayed after a failure replaces its own
output instead of adding to it; readers see exactly one copy of each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output under its batch id, replacing any earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """All per-batch outputs of ``folder``; the ``batch_id`` column tells them apart.

    A stream that found nothing to take in has run no batch and made no folder:
    with a ``schema``, its output is empty.
    """
    if schema is None:
        return spark.read.parquet(folder)
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      name: str | None = None, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start ``fn(batch_df, batch_id)`` over ``stream`` on ``checkpoint``.

    With ``available_now`` the query takes everything present (in as many
    triggers as the source's intake limit allows) and stops; otherwise it runs
    on a processing-time trigger (one second by default, as the connector's
    batches are).
    """
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 second"))
    return writer.start()


def run_to_sink(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Append ``stream`` to a Parquet table at ``path`` with an exactly-once file sink."""
    writer = (stream.writeStream.format("parquet").outputMode(output_mode)
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def finish(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


# Storage levels a stream definition may request. The serialized variants map
# to their plain names: PySpark's levels are always stored serialized.
_LEVEL_ALIASES = {"MEMORY_ONLY_SER": "MEMORY_ONLY", "MEMORY_ONLY_SER_2": "MEMORY_ONLY_2",
                  "MEMORY_AND_DISK_SER": "MEMORY_AND_DISK", "MEMORY_AND_DISK_SER_2": "MEMORY_AND_DISK_2"}
DEFAULT_STORAGE_LEVEL = "MEMORY_AND_DISK_2"


def storage_level(name: str | None):
    """The StorageLevel for a requested name (case and surrounding spaces ignored).

    NULL, empty or unknown names give the default, MEMORY_AND_DISK_2.
    """
    import logging

    from pyspark import StorageLevel
    key = (name or "").strip().upper()
    key = _LEVEL_ALIASES.get(key, key)
    level = getattr(StorageLevel, key, None) if key else None
    if not isinstance(level, StorageLevel):
        if key:
            logging.getLogger(__name__).warning("unknown storage level; using %s", DEFAULT_STORAGE_LEVEL)
        level = getattr(StorageLevel, DEFAULT_STORAGE_LEVEL)
    return level


def start_console_preview(stream: DataFrame, rows: int = 10, processing_time: str = "1 second") -> StreamingQuery:
    """Print the first ``rows`` rows of every micro-batch of ``stream`` (a preview, not an output)."""
    return (stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .outputMode("append")
            .trigger(processingTime=processing_time).start())
