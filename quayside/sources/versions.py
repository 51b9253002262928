"""Tables that change as a whole: a manifest names the folders that hold each of them.

A job writes its rows into new folders first, then one small file that lists the
folders of all tables after the change. Readers use the newest list, so they see
every change completely or not at all, also when it concerns several tables.
Folders that no list names any more may be removed by whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

LISTS = "_versions"


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def current(spark: SparkSession, root: str) -> tuple[int, dict[str, list[str]]]:
    """The newest version's number and the folders of each table; ``(0, {})`` before the first commit."""
    files, place = _place(spark, f"{root}/{LISTS}")
    if not files.exists(place):
        return 0, {}
    names = [f.getPath().getName() for f in files.listStatus(place)]
    versions = [int(name) for name in names if name.isdigit()]
    if not versions:
        return 0, {}
    newest = max(versions)
    return newest, json.loads(spark.read.text(f"{root}/{LISTS}/{newest}", wholetext=True).head()[0])


def commit(spark: SparkSession, root: str, after: int, tables: dict[str, list[str]]) -> int:
    """Make ``tables`` the state that follows version ``after``; raises when another job has committed meanwhile."""
    files, place = _place(spark, f"{root}/{LISTS}/{after + 1}")
    _, draft = _place(spark, f"{root}/{LISTS}/.{uuid.uuid4().hex}")
    out = files.create(draft)
    out.write(json.dumps(tables).encode())
    out.close()
    if files.exists(place) or not files.rename(draft, place):
        raise RuntimeError(f"version {after + 1} of {root} exists: another job changed the tables; run this one again")
    return after + 1


def new_folder(root: str, job: str) -> str:
    """A path no other job writes to, for rows that a commit will add."""
    return f"{root}/data/{job}-{uuid.uuid4().hex}"


def count_files(spark: SparkSession, folder: str) -> int:
    """Files in ``folder``; 0 if it does not exist."""
    files, place = _place(spark, folder)
    return files.getContentSummary(place).getFileCount() if files.exists(place) else 0


def read(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """The rows of ``table`` in the newest version; empty if it has no folders yet."""
    folders = current(spark, root)[1].get(table)
    if not folders:
        return spark.createDataFrame([], schema).limit(0)  # the limit lets Spark drop unions and joins with it from the plan
    # Folders may be partitioned in different ways, so their names give no columns.
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
