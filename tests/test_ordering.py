"""Order-dependent results and JSON profiles against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt
import json
import random

from pyspark.sql import functions as F

from quayside.operators import ordering
from quayside.plans import ordered, words
from quayside.session import fresh_work_dir
from quayside.sources.tables import table_path
from tests.builders import T0, messages_df


def test_one_producer_with_most_rows_is_numbered_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SEQS_PER_BLOCK", 16)
    rng = random.Random(41)
    rows = [{"delivery_id": i, "producer": "busy" if i % 10 else "p2", "seq": rng.randint(0, 300) * 3, "ts": T0 + dt.timedelta(seconds=rng.randint(0, 99))}
            for i in range(400)]
    first = {}
    for row in sorted(rows, key=lambda r: (r["ts"], r["delivery_id"])):
        first.setdefault((row["producer"], row["seq"]), row)
    want, latest, count = [], {}, collections.Counter()
    for (producer, seq), row in sorted(first.items()):
        count[producer] += 1
        latest[producer] = max(latest.get(producer, T0), row["ts"])
        want.append((producer, seq, count[producer], row["delivery_id"], latest[producer]))
    got = ordering.resequenced(messages_df(spark, rows)).select("producer", "seq", "position", "delivery_id", "ready_at").collect()
    assert sorted(map(tuple, got)) == want


def test_baselines_reach_over_block_borders(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 7)
    rng = random.Random(42)
    rows = [{"delivery_id": i, "queue": None, "exchange": "telemetry.device.reading", "ts": T0 + dt.timedelta(minutes=rng.randint(0, 900)),
             "body": json.dumps({"device": "d1" if i % 8 else "d2", "reading": rng.choice([1, 2.5, 40, "3"])})} for i in range(200)]
    rows += rows[:20] + [{"queue": None, "exchange": "telemetry.device.reading", "delivery_id": 999, "body": '{"device": "d1", "reading": 1e999}'}]
    root = fresh_work_dir(spark, "test_jumps")
    messages_df(spark, rows).write.parquet(table_path(root, "messages"))
    seen, want = collections.defaultdict(list), {}
    for row in sorted(rows[:200], key=lambda r: (r["ts"], r["delivery_id"])):
        body = json.loads(row["body"])
        if body["reading"] != "3":
            past = seen[body["device"]][-5:]
            want[row["delivery_id"]] = round(sum(past) / len(past), 6) if past else None
            seen[body["device"]].append(body["reading"])
    got = ordered.device_reading_jumps(spark, root, n=5).collect()
    assert {r.delivery_id: None if r.baseline is None else round(r.baseline, 6) for r in got} == want
    assert all(r.alert == (r.baseline is not None and abs(r.reading - r.baseline) > 10) for r in got)


def test_json_profile_counts_nested_and_repeated_names(spark):
    bodies = ['{"a": 1, "a": "x", "b/c": {"~": [{"n": 1}], "": null}}', ' {"a": true, "b/c": 2.5} ', '[1]', '{"a": 1} x', b'{"a": "\xff"}', '{"a": NaN}',
              '{"\\ud800": 1}', '{"n": ' + "9" * 5000 + "}"]
    rows = [{"delivery_id": i, "exchange": "x", "body": body} for i, body in enumerate(bodies)]
    root = fresh_work_dir(spark, "test_profile")
    messages_df(spark, [*rows, rows[0], {"delivery_id": 50, "exchange": "none", "body": "text"}]).write.parquet(table_path(root, "messages"))
    got = words.payload_schema_profile(spark, root).select("exchange", "field", "json_type", "bodies", F.round("share", 3)).collect()
    assert sorted(map(tuple, got)) == sorted(("x", *row, 0.25) for row in [
        ("/a", "string", 1), ("/a", "boolean", 1), ("/b~1c", "object", 1), ("/b~1c", "number", 1), ("/b~1c/~0", "array", 1), ("/b~1c/", "null", 1),
        ("/?", "number", 1), ("/n", "number", 1)])
