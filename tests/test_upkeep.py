"""Merging, archiving and requeueing: no delivery lost or doubled, also when a job stops before its commit.

All messages and acknowledgements here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quayside.plans import upkeep
from quayside.schema import ACKS, MESSAGES
from quayside.session import fresh_work_dir
from quayside.sources import versions
from tests.builders import messages_df
from tests.test_plans import plan_of, tree_of

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 6, 2)


@pytest.fixture()
def root(spark) -> str:
    return fresh_work_dir(spark, "test_upkeep")


def stopped(monkeypatch, job) -> None:
    """Run ``job`` up to the point where it would commit."""
    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "commit", stop)
        job()


def test_merging_adds_each_delivery_once(spark, root, monkeypatch):
    rows = [{"delivery_id": i, "body": f"b{i}"} for i in (1, 2, 2, 5)]
    upkeep.merge_landed(spark, root, messages_df(spark, rows[:2]))
    later = messages_df(spark, [*rows, {"delivery_id": -9}])
    stopped(monkeypatch, lambda: upkeep.merge_landed(spark, root, later))
    assert versions.read(spark, root, "messages", MESSAGES).count() == 2
    for increment in (later, later, later.limit(0)):
        upkeep.merge_landed(spark, root, increment)
    assert sorted(r.delivery_id for r in versions.read(spark, root, "messages", MESSAGES).collect()) == [-9, 1, 2, 5]


def test_merging_keeps_rows_where_they_landed(spark, root):
    rows = messages_df(spark, [{"delivery_id": i, "body": f"b{i}"} for i in range(400)]).repartitionByRange(4, "delivery_id")
    upkeep.merge_landed(spark, root, rows)
    files = (versions.read(spark, root, "messages", MESSAGES).groupBy(F.input_file_name())
             .agg(F.min("delivery_id").alias("low"), F.max("delivery_id").alias("high"), F.count("*").alias("n")).collect())
    assert len(files) == 4 and all(f.high - f.low == f.n - 1 for f in files) and sum(f.n for f in files) == 400


def test_merging_reads_new_rows_twice_and_known_ones_once(spark, root):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    def reads_of_merging(first: int) -> float:
        rows = messages_df(spark, [{"delivery_id": i} for i in range(first, first + 50)])
        increment, before = spark.createDataFrame(rows.rdd.map(counted), MESSAGES), read.value
        upkeep.merge_landed(spark, root, increment)
        return (read.value - before) / 50

    assert [reads_of_merging(first) for first in (0, 50)] == [2, 2]
    version = versions.current(spark, root)
    assert reads_of_merging(25) == 1 and versions.current(spark, root) == version
    assert reads_of_merging(75) == 2 and versions.read(spark, root, "messages", MESSAGES).count() == 125


def test_merging_keeps_rows_without_an_id(spark, root):
    rows = messages_df(spark, [{"delivery_id": 1}, {"delivery_id": 2}, {"delivery_id": 2}])
    nameless = rows.limit(2).withColumn("delivery_id", F.lit(None).cast("bigint"))
    upkeep.merge_landed(spark, root, nameless)
    assert versions.current(spark, root) == (0, {})
    for _ in range(2):
        upkeep.merge_landed(spark, root, rows.unionByName(nameless))
    assert sorted(str(r.delivery_id) for r in versions.read(spark, root, "messages", MESSAGES).collect()) == ["1", "2", *["None"] * 4]


def test_merging_many_copies_also_adds_each_delivery_once(spark, root, monkeypatch):
    monkeypatch.setattr(upkeep, "COPIED", 1)
    upkeep.merge_landed(spark, root, messages_df(spark, [{"delivery_id": i} for i in (1, 1, 2, 2, 3, 3, 4)]))
    assert sorted(r.delivery_id for r in versions.read(spark, root, "messages", MESSAGES).collect()) == [1, 2, 3, 4]


def test_two_jobs_cannot_commit_the_same_version(spark, root):
    assert versions.commit(spark, root, 0, {"a": []}) == 1
    with pytest.raises(RuntimeError):
        versions.commit(spark, root, 0, {"a": ["x"]})
    assert versions.current(spark, root) == (1, {"a": []})


def test_settled_deliveries_move_to_the_archive(spark, root, monkeypatch):
    rows = [{"delivery_id": 1}, {"delivery_id": 2}, {"delivery_id": 3}, {"delivery_id": 4, "queue": None, "ts": START},
            {"delivery_id": 5, "queue": None, "ts": START + 3 * DAY}, {"delivery_id": 6}]
    acks = spark.createDataFrame([
        (1, "c", "ack", None, START + DAY), (1, "c", "nack", False, START + 9 * DAY), (2, "c", "reject", None, START),
        (3, "c", "reject", False, START + 2 * DAY), (6, "c", "nack", True, START), (77, "c", "ack", None, START)], ACKS)
    for part in (rows[:3], rows[3:]):
        upkeep.merge_landed(spark, root, messages_df(spark, part))

    def archived() -> dict[int, bool]:
        found = upkeep.read_with_archive(spark, root).collect()
        assert len(found) == len(rows)
        return {r.delivery_id: r.archived for r in found}

    stopped(monkeypatch, lambda: upkeep.archive_settled(spark, root, acks, START + DAY))
    assert not any(archived().values())
    want = {START + DAY: {4}, START + 2 * DAY: {1, 4}, START + 4 * DAY: {1, 3, 4, 5}}
    for cutoff, gone in want.items():
        upkeep.archive_settled(spark, root, acks, cutoff)
        assert {i for i, moved in archived().items() if moved} == gone
    before = versions.current(spark, root)
    upkeep.archive_settled(spark, root, acks, START + 4 * DAY)
    assert versions.current(spark, root) == before and len(before[1]["messages"]) == 1
    upkeep.merge_landed(spark, root, messages_df(spark, rows))
    assert {i for i, moved in archived().items() if moved} == want[START + 4 * DAY]


def test_what_stays_is_written_once_and_again_only_if_scattered(spark, root, monkeypatch):
    rows = messages_df(spark, [{"delivery_id": i} for i in range(400)])
    acks = spark.createDataFrame([(i, "c", "ack", None, START + i % 4 * DAY) for i in range(0, 400, 2)], ACKS)
    upkeep.merge_landed(spark, root, rows.repartition(40))
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: paths.append(path) or write(self, path))
    upkeep.archive_settled(spark, root, acks, START + DAY)
    folders = versions.current(spark, root)[1]
    assert len(paths) == 2 and folders["archive"] == paths[1:] and versions.count_files(spark, folders["messages"][0]) < 20

    scattering = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "80", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in scattering}
    try:
        for key, value in scattering.items():
            spark.conf.set(key, value)
        upkeep.archive_settled(spark, root, acks, START + 3 * DAY)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    folders = versions.current(spark, root)[1]
    assert len(paths) == 5 and folders["messages"] == paths[4:] and versions.count_files(spark, paths[4]) < 20
    found = upkeep.read_with_archive(spark, root).groupBy("archived").agg(F.count("*"), F.count_distinct("delivery_id")).collect()
    assert sorted(map(tuple, found)) == [(False, 200, 200), (True, 200, 200)]


def test_dead_letters_go_back_once(spark, root, monkeypatch):
    rows = [{"delivery_id": 1, "message_id": "a", "body": "x"}, {"delivery_id": 2, "message_id": "a", "body": "x"},
            {"delivery_id": 3, "message_id": "b", "body": "x"}, {"delivery_id": 4, "message_id": "b", "body": "x"},
            {"delivery_id": 5, "body": "x"}, {"delivery_id": 6, "body": "x"}, {"delivery_id": 7, "message_id": "a", "body": "y"},
            {"delivery_id": -8, "message_id": "c", "body": b"\xff"}]
    acks = spark.createDataFrame([(i, "c", outcome, requeue, START) for i, outcome, requeue in [
        (2, "nack", False), (3, "reject", False), (4, "ack", None), (5, "reject", False), (6, "reject", None), (7, "nack", True),
        (-8, "reject", False), (99, "reject", False)]], ACKS)
    upkeep.merge_landed(spark, root, messages_df(spark, rows))
    upkeep.archive_settled(spark, root, acks, START + DAY)
    stopped(monkeypatch, lambda: upkeep.requeue_dead_letters(spark, root, acks))
    assert upkeep.read_requeued(spark, root).count() == 0
    for _ in range(2):
        upkeep.requeue_dead_letters(spark, root, acks)
    got = upkeep.read_requeued(spark, root).collect()
    assert sorted((r.dead_delivery_id, r.exchange, r.routing_key, bytes(r.body)) for r in got) == [
        (-8, "", "testQ", b"\xff"), (1, "", "testQ", b"x"), (5, "", "testQ", b"x")]
    assert upkeep.read_with_archive(spark, root).select("delivery_id").distinct().count() == len(rows) + 3


def test_a_run_without_new_dead_letters_reads_no_whole_rows(spark, root, monkeypatch):
    acks = spark.createDataFrame([(1, "c", "reject", False, START)], ACKS)
    upkeep.merge_landed(spark, root, messages_df(spark, [{"delivery_id": 1}, {"delivery_id": 2}]))
    upkeep.requeue_dead_letters(spark, root, acks)
    version = versions.current(spark, root)
    made, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: made.append(self._df.columns) or write(self, path))
    upkeep.requeue_dead_letters(spark, root, acks)
    assert made == [["delivery_id"]] and versions.current(spark, root) == version


def test_rows_that_stand_twice_change_no_dead_message(spark):
    rows = messages_df(spark, [
        {"delivery_id": 1, "message_id": "a", "body": "x"}, {"delivery_id": 2, "message_id": "a", "body": "x"}, {"delivery_id": 3},
        {"delivery_id": 4}, {"delivery_id": 5, "queue": None}, {"delivery_id": 6, "message_id": "b", "vhost": None, "body": None}])
    acks = spark.createDataFrame([(i, "c", "reject", False, START) for i in (2, 3, 5, 6, 6)] + [(3, "c", "ack", None, START)], ACKS)
    dead = upkeep.dead_messages(rows.unionByName(rows), acks)
    assert sorted(r.delivery_id for r in dead.collect()) == [1, 6]
    # Rows and acknowledgements meet by delivery, then messages are grouped.
    assert sum("Exchange" in line for line in tree_of(plan_of(upkeep.dead_messages(rows, acks)))) == 3
