"""Building blocks shared by the operators: target selection, delivery sets, safe broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.time import utc_instant

# Upper bound on the rows of a dimension-like side (bindings, resolved stream
# definitions, routing segments) that may be broadcast to every task. Above it
# the join falls back to a shuffle join, where adaptive execution splits skewed
# keys.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bounded_by: DataFrame | None = None,
                       factor: int = 1) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    When ``df`` is derived from a table with at most ``factor`` output rows per
    input row, pass that table as ``bounded_by``: counting it (from Parquet
    footers) proves the bound without running ``df``'s own plan.
    """
    probe = df if bounded_by is None else bounded_by
    limit = max_rows // max(1, factor)
    n = probe.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def same(column: str, value) -> Column:
    """Exact, byte-for-byte equality with a literal; a NULL value matches NULL."""
    if value is None:
        return F.col(column).isNull()
    return F.col(column) == F.lit(value)


def require_name(value, what: str) -> str:
    if value is None or value == "":
        raise ValueError(f"{what} must be a non-empty name")
    return value


def on_queue(messages: DataFrame, broker: str, vhost: str, queue: str) -> DataFrame:
    """Rows consumed from one named queue; rows with a NULL queue never match."""
    require_name(queue, "queue")
    return messages.where(same("broker", broker) & same("vhost", vhost) & same("queue", queue))


def on_exchange(messages: DataFrame, broker: str, vhost: str, exchange: str,
                since=None) -> DataFrame:
    """Exchange-subscription copies of one exchange, from ``since`` on (no backlog)."""
    if exchange is None:
        raise ValueError("exchange must be given")
    cond = same("broker", broker) & same("vhost", vhost) & same("exchange", exchange) & F.col("queue").isNull()
    if since is not None:
        cond = cond & (F.col("ts") >= utc_instant(since))
    return messages.where(cond)


def deliveries(messages: DataFrame, *columns: str, queued: bool = True) -> DataFrame:
    """One row per distinct delivery_id (rows landed twice are identical copies).

    ``queued`` keeps only deliveries consumed from a named queue.
    """
    cols = ["delivery_id", *[c for c in columns if c != "delivery_id"]]
    rows = messages.where(F.col("queue").isNotNull()) if queued else messages
    # Copies of a delivery are identical rows, so a distinct over the selected
    # columns keeps one per delivery_id -- as a hash aggregate on grouping keys
    # only, with no per-group string buffers that would force a sort-based one.
    return rows.select(*cols).distinct()


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Hint adaptive execution to rebalance ``df`` by ``cols`` before a partitioned write.

    Small groups are coalesced into few files and a group holding a large share
    of the rows is split over several tasks instead of landing in one.
    """
    return df.hint("rebalance", *cols)


def body_bytes() -> Column:
    return F.octet_length("body").cast("bigint")
