"""Configured streams and device sessions: against plain Python, in any split, and after a restart.

All messages and definitions here are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

import pytest
from quayside.plans import streams
from quayside.session import fresh_work_dir
from quayside.sources.tables import table_path
from tests.builders import T0, messages_df

NAME = "spark.rabbitmq."


def land(spark, root: str, rows: list[dict]) -> None:
    messages_df(spark, rows).coalesce(1).write.mode("append").parquet(table_path(root, "messages"))


def sessions_of(rows: list[dict], gap: int) -> list[tuple]:
    times = collections.defaultdict(dict)
    for row in rows:
        times[json.loads(row["body"])["device"]][row["delivery_id"]] = row["ts"]
    out = []
    for device, seen in times.items():
        end = None
        for ts in sorted(seen.values()):
            if end is None or (ts - end).total_seconds() > gap:
                out.append([device, ts, ts, 0, None if end is None else (ts - end).total_seconds()])
            end = out[-1][2] = ts
            out[-1][3] += 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("runs", [1, 4])
def test_sessions_do_not_depend_on_order_or_batches(spark, runs):
    rng = random.Random(31)
    rows = [{"delivery_id": i, "queue": None, "exchange": "telemetry.device.reading", "ts": T0 + dt.timedelta(seconds=rng.randint(0, 40) * 900),
             "body": json.dumps({"device": rng.choice(["d1", "d1", "d2", "D2 "])})} for i in range(60)]
    want = sessions_of(rows, 1800)
    rows += rows[:9]
    rng.shuffle(rows)
    root, folder = fresh_work_dir(spark, "test_sessions"), fresh_work_dir(spark, "test_sessions")
    for run in range(runs):
        land(spark, root, rows[run::runs])
        got = streams.device_sessions(spark, root, folder=folder)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_streams_go_on_in_the_folder_of_the_caller(spark):
    root = fresh_work_dir(spark, "test_folder")
    target = ("localhost:5672", "/", "golden.exchange")
    one = {"delivery_id": 1, "queue": None, "message_id": "m", "body": "a b", "ts": dt.datetime(2025, 6, 5)}
    folders = {job: fresh_work_dir(spark, "test_folder") for job in ("subscribe", "clean", "count")}
    for row in (one, one | {"delivery_id": 2, "redelivered": True, "ts": dt.datetime(2025, 6, 3)}, one | {"delivery_id": 3, "message_id": "n"}):
        land(spark, root, [row])
        # A later run asks for an earlier start, which must not add rows.
        since = "2025-06-04" if row is one else "2025-06-01"
        got = streams.subscribe_exchange(spark, root, target, since, folder=folders["subscribe"])
        clean = streams.drop_redeliveries(spark, root, folder=folders["clean"])
        counts = streams.exchange_word_count_per_batch(spark, root, target, since, folder=folders["count"])
    assert sorted(r.delivery_id for r in got.collect()) == [1, 3]
    assert sorted(r.delivery_id for r in clean.collect()) == [1, 3]
    assert sorted((r.word, r.n) for r in counts.collect()) == [("a", 2), ("b", 2)]
