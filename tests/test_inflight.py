"""Peak in-flight deliveries per consumer against a brute-force sweep in Python."""

from __future__ import annotations

import collections

from quayside.operators.acks import inflight_peak_per_consumer
from quayside.sources.tables import read_table


def brute_force(messages, acks):
    ts = {r["delivery_id"]: r["ts"] for r in messages.select("delivery_id", "ts").collect()}
    first = {}
    for r in acks.collect():
        if r["delivery_id"] in ts:
            k = (r["delivery_id"], r["consumer_tag"])
            first[k] = min(first.get(k, r["acked_at"]), r["acked_at"])
    events = collections.defaultdict(list)
    for (d, c), released in first.items():
        start = ts[d]
        events[c].append((start, 1))
        events[c].append((max(start, released), -1))
    out = {}
    for c, ev in events.items():
        level, peak, at = 0, -1, None
        for t, delta in sorted(ev, key=lambda e: (e[0], e[1])):
            level += delta
            if level > peak:
                peak, at = level, t
        out[c] = (len(ev) // 2, peak, at)
    return out


def test_inflight_peak_matches_a_sweep(spark, sf001):
    messages, acks = read_table(spark, sf001, "messages"), read_table(spark, sf001, "acks")
    got = {r["consumer_tag"]: (r["deliveries"], r["peak_inflight"], r["peak_at"])
           for r in inflight_peak_per_consumer(messages, acks, block_micros=600_000_000).collect()}
    assert got == brute_force(messages, acks)
    assert max(p for _, p, _ in got.values()) >= 1


def test_decode_failure_loops_match_brute_force(spark, sf001):
    from quayside.operators.acks import decode_failure_loops
    messages, acks = read_table(spark, sf001, "messages"), read_table(spark, sf001, "acks")
    per = collections.defaultdict(lambda: [False, False])
    for r in acks.collect():
        if r["outcome"] in ("nack", "reject") and r["requeue"] is not False:
            per[r["delivery_id"]][0] = True
        if r["outcome"] == "ack":
            per[r["delivery_id"]][1] = True
    groups = collections.defaultdict(dict)
    for r in messages.where("queue IS NOT NULL AND message_id IS NOT NULL").collect():
        groups[(r["broker"], r["vhost"], r["queue"], r["message_id"])][r["delivery_id"]] = r["ts"]
    want = {}
    for key, ds in groups.items():
        states = [per.get(d, [False, False]) for d in ds]
        if len(ds) >= 2 and all(s[0] for s in states) and not any(s[1] for s in states):
            want[key] = (len(ds), min(ds.values()), max(ds.values()))
    got = {(r["broker"], r["vhost"], r["queue"], r["message_id"]): (r["deliveries"], r["first_ts"], r["last_ts"])
           for r in decode_failure_loops(messages, acks).collect()}
    assert got == want


def test_decode_failure_loops_on_built_rows(spark):
    import datetime as dt

    from quayside.operators.acks import decode_failure_loops
    from quayside.schema import ACKS
    from tests.builders import T0, messages_df
    # Made-up deliveries: m1 is rejected with requeue three times; m2 is finally acked;
    # m3 is rejected once without requeue.
    rows = [{"message_id": mid, "ts": T0 + dt.timedelta(seconds=i)} for i, mid in
            enumerate(["m1", "m1", "m1", "m2", "m2", "m3", "m3"])]
    messages = messages_df(spark, rows)
    acks = spark.createDataFrame([
        (1, "c1", "nack", True, T0), (2, "c1", "reject", None, T0), (3, "c2", "nack", True, T0),
        (4, "c1", "nack", True, T0), (5, "c1", "ack", None, T0),
        (6, "c1", "nack", True, T0), (7, "c1", "reject", False, T0)], ACKS)
    got = [(r["message_id"], r["deliveries"]) for r in decode_failure_loops(messages, acks).collect()]
    assert got == [("m1", 3)]
