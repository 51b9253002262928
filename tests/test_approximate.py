"""Jobs without exact SQL, checked against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import math
from quayside.operators.words import approx_distinct_words
from quayside.plans import reports, streams, words
from quayside.sources.tables import read_table
from tests.builders import messages_df

QUEUE = ("broker", "vhost", "queue")


def _rank_ok(values: list, answer, q: float, tolerance: float = 0.01) -> bool:
    """``answer`` has some rank within ``tolerance * n`` of the exact rank ceil(q * n)."""
    s = sorted(values)
    n = len(s)
    target = max(1, math.ceil(q * n))
    lo = sum(1 for v in s if v < answer) + 1
    hi = sum(1 for v in s if v <= answer)
    slack = tolerance * n
    return hi >= 1 and lo <= target + slack and hi >= target - slack


def test_body_size_quantiles_within_one_percent(spark, sf001):
    got = reports.approx_body_size_quantiles(spark, sf001).collect()
    sizes = collections.defaultdict(list)
    for r in read_table(spark, sf001, "messages").selectExpr("broker", "vhost", "exchange", "octet_length(body) AS s").collect():
        sizes[(r[0], r[1], r[2])].append(r[3])
    assert len(got) == len(sizes)
    for r in got:
        vals = sizes[(r["broker"], r["vhost"], r["exchange"])]
        assert r["messages"] == len(vals) and r["max_bytes"] == max(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert _rank_ok(vals, r[col], q), (r, col)


def test_ack_latency_quantiles_within_one_percent(spark, sf001):
    got = reports.ack_latency_quantiles(spark, sf001).collect()
    m = read_table(spark, sf001, "messages").where("queue IS NOT NULL").select("delivery_id", *QUEUE, "ts").distinct()
    first = {}
    for r in read_table(spark, sf001, "acks").where("outcome = 'ack'").collect():
        first[r["delivery_id"]] = min(first.get(r["delivery_id"], r["acked_at"]), r["acked_at"])
    lat = collections.defaultdict(list)
    for r in m.collect():
        if r["delivery_id"] in first:
            lat[(r["broker"], r["vhost"], r["queue"])].append(((first[r["delivery_id"]] - r["ts"]) // dt.timedelta(microseconds=1)) / 1000.0)
    assert {(r["broker"], r["vhost"], r["queue"]) for r in got} == set(lat)
    for r in got:
        vals = lat[(r["broker"], r["vhost"], r["queue"])]
        assert r["acked"] == len(vals)
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            assert _rank_ok(vals, r[col], q), (r, col)


def test_distinct_word_estimates_within_five_percent(spark, sf001):
    got = words.approx_distinct_words_per_queue(spark, sf001).collect()
    exact = {(r[0], r[1], r[2]): (r[3], r[4]) for r in words.top_words_per_queue(spark, sf001, k=10 ** 9)
             .groupBy(*QUEUE).agg({"n": "sum", "word": "count"}).select(*QUEUE, "sum(n)", "count(word)").collect()}
    assert len(got) == len(exact)
    for r in got:
        total, distinct = exact[(r["broker"], r["vhost"], r["queue"])]
        assert r["words"] == total
        assert abs(r["distinct_est"] - distinct) <= 0.05 * distinct, r


def test_queues_without_words_are_kept(spark):
    rows = messages_df(spark, [{"queue": "blank", "body": "   "}, {"queue": "said", "body": "a b a"}])
    got = {tuple(r) for r in approx_distinct_words(rows, ["queue"]).collect()}
    assert got == {("blank", 0, 0), ("said", 3, 2)}


def test_event_time_windows_count_every_row_of_emitted_windows(spark, sf001):
    got = streams.event_time_window_counts(spark, sf001).collect()
    exact = collections.Counter()
    for r in read_table(spark, sf001, "messages").where("published_at IS NOT NULL").collect():
        start = r["published_at"].replace(minute=0, second=0, microsecond=0)
        exact[(start, r["broker"], r["vhost"], r["exchange"])] += 1
    assert got, "some windows close within the run"
    for r in got:
        assert r["messages"] == exact[(r["window_start"], r["broker"], r["vhost"], r["exchange"])]


def test_watermark_dedup_in_one_trigger_equals_plain_dedup(spark, sf001):
    assert streams.dedup_within_watermark(spark, sf001).count() == streams.drop_redeliveries(spark, sf001).count()


def test_heavy_words_bounds_hold_when_the_sketch_purges(spark):
    import random

    from quayside.operators.words import heavy_words
    from tests.builders import messages_df
    rng = random.Random(11)
    # Made-up texts: a few frequent words among many rare ones.
    vocab_heavy = [f"h{i}" for i in range(30)]
    bodies = []
    for _ in range(600):
        ws = [rng.choice(vocab_heavy) if rng.random() < 0.2 else f"r{rng.randrange(20000)}" for _ in range(50)]
        bodies.append(" ".join(ws))
    exact = collections.Counter(w for b in bodies for w in b.split(" "))
    n_total = sum(exact.values())
    share, tracked = 0.004, 512
    got = {r["word"]: r["n_est"] for r in heavy_words(messages_df(spark, [{"body": b} for b in bodies]),
                                                      share=share, groups=4, max_tracked=tracked).collect()}
    slack = 3.5 * n_total / tracked
    assert {w for w, n in exact.items() if n >= share * n_total} <= set(got)
    for w, est in got.items():
        assert exact[w] <= est <= exact[w] + slack
        assert exact[w] >= share * n_total - slack
