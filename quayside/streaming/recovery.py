"""Stopping and resuming streaming jobs on their checkpoints.

A stream restarted on the same checkpoint continues after its last committed
micro-batch; a micro-batch that was running when the stream stopped is run
again with the same batch id, and per-batch outputs are overwritten by it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to stop a stream at a chosen point."""


def stop_at(fn: Callable[[DataFrame, int], None], batch_id: int, during: bool = True):
    """Wrap a ``foreachBatch`` function so the stream stops once at ``batch_id``.

    ``during=True`` stops after the batch has written its output but before
    the batch is committed, so the restart replays it; ``during=False`` stops
    before the batch does anything. Later runs of the wrapper pass through.
    """
    state = {"stopped": False}

    def run(df: DataFrame, bid: int) -> None:
        if bid == batch_id and not state["stopped"]:
            state["stopped"] = True
            if during:
                fn(df, bid)
            raise StopRequested(f"stopped at batch {bid}")
        fn(df, bid)
    return run


def pinned_value(spark: SparkSession, folder: str, name: str, value: str) -> str:
    """A value stored once beside a checkpoint and read back on every later start.

    An exchange subscription keeps its start time this way: a restart neither
    loses rows published while it was down nor adds rows from before it began.
    """
    path = f"{folder.rstrip('/')}/{name}"

    def kept():
        try:
            return spark.read.schema("value string").json(path).head()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    if kept() is None:
        spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("append").json(path)
    return kept()["value"]


def was_requested_stop(err: BaseException) -> bool:
    """True when a query ended because a :func:`stop_at` wrapper stopped it."""
    return isinstance(err, StopRequested) or "StopRequested" in str(err) or "stopped at batch" in str(err)


def run_with_restart(start: Callable[[], object], finish: Callable[[object], object], restarts: int = 1):
    """Run a query; when it was stopped on request, start it again on its checkpoint (up to ``restarts`` times)."""
    for attempt in range(restarts + 1):
        try:
            return finish(start())
        except Exception as err:
            if not was_requested_stop(err) or attempt == restarts:
                raise
    return None
