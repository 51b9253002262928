"""Session defaults and scratch locations for jobs that write intermediate data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: UTC for day and hour boundaries, adaptive
# execution for partition coalescing and skewed-join splitting at run time.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Keys seen by a stream outgrow the heap: keep its state on disk.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "quayside",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, per-batch outputs and lineage cuts all live below it,
    so they survive the loss of any executor. Raises when the setting is absent:
    a machine-local default would not survive a lost node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need a shared folder")
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/quayside/{job}/{uuid.uuid4().hex}"


def sizing(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings that keep shuffle and scan partitions within executor memory at a given input size.

    Shuffle partitions start at one per ``target_partition_bytes`` of input
    (at least three waves of the cluster's cores) and adaptive execution
    coalesces them down to ``target_partition_bytes`` each; scans split files
    at 128 MB. For 100 TB on 8,000 cores this gives about 400,000 initial
    partitions coalesced to 256 MB each.
    """
    partitions = max(3 * total_cores, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
    }
