"""Upkeep of a message table: merging landed files, archiving what is settled, putting dead letters back.

The tables live below one folder and change together
(:mod:`quayside.sources.versions`): ``messages``, ``archive`` and ``requeued``.
A job that stops midway leaves them as they were.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.time import utc_day, utc_instant
from quayside.operators.common import rebalanced
from quayside.schema import MESSAGE_COLUMNS, MESSAGES
from quayside.sources import versions

SIGN = -(1 << 63)  # a copy has the id of the delivery that it repeats, with the other sign bit
REQUEUED_HEADER = "x-requeued-delivery"
COPIED = 4_000_000  # ids of repeated deliveries that a merge sends to every task, at most
PACKED = {"compression": "zstd"}  # of tables that are kept for long
SCATTERED = 2  # files for each task that reads them, from which on what stays is written again, into one a task


def _one_of_each(rows: DataFrame, repeated: DataFrame, copied: int) -> DataFrame:
    """One row for each delivery; ``repeated`` has the ids, ``copied`` in number, of those with several rows.

    Unless too many are repeated, only rows with copies are shuffled. The others
    keep the order in which they landed, so that files cover narrow ranges of ids.
    """
    if not copied:
        return rows
    if copied > COPIED:
        return rows.dropDuplicates(["delivery_id"])
    copies = rows.join(F.broadcast(repeated), "delivery_id", "left_semi").dropDuplicates(["delivery_id"])
    return rows.join(F.broadcast(repeated), "delivery_id", "left_anti").unionByName(copies)


def merge_landed(spark: SparkSession, root: str, increment: DataFrame) -> None:
    """Add the deliveries of ``increment`` that neither the message table nor the archive has.

    Ids alone tell what to add. They are read once and kept on the executors'
    disks meanwhile; the rows of an increment that landed before are not read.
    """
    version, tables = versions.current(spark, root)
    rows = increment.select(*MESSAGE_COLUMNS)
    ids = rows.groupBy("delivery_id").agg((F.count("*") > 1).alias("copied")).persist(StorageLevel.DISK_ONLY)
    try:
        low, high, landed, copied = ids.agg(F.min("delivery_id"), F.max("delivery_id"), F.count("*"), F.count_if("copied")).head()
        if low is None:
            return
        rows = _one_of_each(rows, ids.where("copied").select("delivery_id"), copied)
        if tables:
            # Ids grow with time: the range keeps the scan to files that overlap the increment.
            known = read_with_archive(spark, root).where(F.col("delivery_id").between(low, high)).select("delivery_id")
            present = ids.join(known, "delivery_id", "left_semi").count()
            if present == landed:
                return
            if present:
                rows = rows.join(known, "delivery_id", "left_anti")
        folder = versions.new_folder(root, "merge")
        rows.write.options(**PACKED).parquet(folder)
    finally:
        ids.unpersist()
    versions.commit(spark, root, version, tables | {"messages": [*tables.get("messages", []), folder]})


def _final() -> Column:
    """An acknowledgement after which the broker forgets the delivery."""
    return (F.col("outcome") == "ack") | (F.col("outcome").isin("nack", "reject") & (F.col("requeue") == F.lit(False)))


def archive_settled(spark: SparkSession, root: str, acks: DataFrame, cutoff) -> None:
    """Move deliveries settled before ``cutoff`` to the archive, by day of arrival, and rewrite the rest in few files.

    A delivery is settled by its first final acknowledgement, a subscription copy
    on arrival. Rows are sorted out into a folder of their own first, by tasks that
    take many small files each. What stays can remain there, unless half as many files
    could hold it. Only rows that leave are shuffled, into days. Both parts change
    hands in one commit.
    """
    version, tables = versions.current(spark, root)
    limit = utc_instant(cutoff)
    # Acknowledgements grow with the table, so their ids are never sent to every task.
    settled = (acks.where(_final() & (F.col("acked_at") < limit)).select("delivery_id").distinct()
               .withColumn("settled", F.lit(True)).hint("merge"))
    # Merging and requeueing leave one row for each delivery.
    rows = versions.read(spark, root, "messages", MESSAGES)
    queued = rows.where("queue IS NOT NULL").join(settled, "delivery_id", "left").withColumn("gone", F.coalesce("settled", F.lit(False)))
    copies = rows.where("queue IS NULL").withColumn("gone", F.coalesce(F.col("ts") < limit, F.lit(False)))
    sorted_out, folder = versions.new_folder(root, "sorted"), versions.new_folder(root, "archive")
    (queued.drop("settled").unionByName(copies).select(*MESSAGE_COLUMNS, "gone")
     .write.options(**PACKED).partitionBy("gone").parquet(sorted_out))
    left, stayed = f"{sorted_out}/gone=true", f"{sorted_out}/gone=false"
    leaving, staying = versions.count_files(spark, left), versions.count_files(spark, stayed)
    if not leaving and len(tables.get("messages", [])) <= 1:
        return
    parts = {"archive": [], "messages": []}
    if leaving:
        parts["archive"] = [f"{folder}/archive"]
        rows = spark.read.schema(MESSAGES).parquet(left).withColumn("day", utc_day("ts"))
        rebalanced(rows, "day").write.options(**PACKED).partitionBy("day").parquet(*parts["archive"])
    if staying:
        parts["messages"] = [stayed]
        rows = spark.read.schema(MESSAGES).parquet(stayed)
        if staying >= SCATTERED * rows.rdd.getNumPartitions():
            parts["messages"] = [f"{folder}/messages"]
            rows.write.options(**PACKED).parquet(*parts["messages"])
    versions.commit(spark, root, version, tables | {"messages": parts["messages"], "archive": tables.get("archive", []) + parts["archive"]})


def read_with_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery, with ``archived`` telling where it lies."""
    def part(table: str, archived: bool) -> DataFrame:
        return versions.read(spark, root, table, MESSAGES).withColumn("archived", F.lit(archived))

    return part("messages", False).unionByName(part("archive", True)).select("delivery_id", "archived", *MESSAGE_COLUMNS[1:])


def dead_messages(messages: DataFrame, acks: DataFrame) -> DataFrame:
    """``delivery_id`` of the first delivery of each queued message that was rejected for good and never acknowledged.

    Deliveries with the same queue, message id and body are one message; without a
    message id each is its own.
    """
    refused = F.col("outcome").isin("nack", "reject") & ~F.coalesce("requeue", F.lit(True))
    fates = acks.groupBy("delivery_id").agg(F.bool_or(F.col("outcome") == "ack").alias("acked"), F.bool_or(refused).alias("refused"))
    own = F.when(F.col("message_id").isNull(), F.col("delivery_id")).alias("own")
    # Bodies are compared by digest: only the digest is shuffled. A delivery that stands twice changes no group.
    rows = (messages.where(F.col("queue").isNotNull())
            .select("delivery_id", "broker", "vhost", "queue", "message_id", own, F.unhex(F.sha2("body", 256)).alias("body")))
    return (rows.join(fates, "delivery_id", "left").groupBy("broker", "vhost", "queue", "message_id", "own", "body")
            .agg(F.min("delivery_id").alias("delivery_id"), F.bool_or("acked").alias("acked"), F.bool_or("refused").alias("refused"))
            .where("refused AND NOT coalesce(acked, false)").select("delivery_id"))


def requeue_dead_letters(spark: SparkSession, root: str, acks: DataFrame) -> None:
    """Publish every dead message once more, straight to its queue, and remember it.

    The copies and the list of what was republished are committed together, so a
    second run, also one after a failure, adds nothing. The list is written first:
    whole rows are read only if it names any, and only from files that may have them.
    """
    version, tables = versions.current(spark, root)
    landed = read_with_archive(spark, root).where(~_is_copy())
    done = versions.read(spark, root, "requeued", "delivery_id bigint")
    folder, ledger = versions.new_folder(root, "requeue"), versions.new_folder(root, "requeued")
    dead_messages(landed, acks).join(done, "delivery_id", "left_anti").write.parquet(ledger)
    dead = spark.read.schema("delivery_id bigint").parquet(ledger)
    low, high = dead.agg(F.min("delivery_id"), F.max("delivery_id")).head()
    if low is None:
        return
    header = F.array(F.struct(F.lit(REQUEUED_HEADER).alias("key"), F.col("delivery_id").cast("string").alias("value")))
    copies = landed.where(F.col("delivery_id").between(low, high)).join(dead, "delivery_id").dropDuplicates(["delivery_id"]).withColumns({
        "headers": header, "exchange": F.lit(""), "routing_key": F.col("queue"), "redelivered": F.lit(False),
        "delivery_id": F.col("delivery_id").bitwiseXOR(F.lit(SIGN))})
    copies.select(*MESSAGE_COLUMNS).write.parquet(folder)
    versions.commit(spark, root, version, tables | {"messages": [*tables["messages"], folder], "requeued": [*tables.get("requeued", []), ledger]})


def _is_copy() -> Column:
    return F.coalesce(F.exists("headers", lambda h: h["key"] == REQUEUED_HEADER), F.lit(False))


def read_requeued(spark: SparkSession, root: str) -> DataFrame:
    """The copies put back so far, with the delivery that each repeats."""
    return read_with_archive(spark, root).where(_is_copy()).select(
        F.col("delivery_id").bitwiseXOR(F.lit(SIGN)).alias("dead_delivery_id"), "broker", "vhost", "queue", "exchange",
        "routing_key", "message_id", "content_type", "body")
