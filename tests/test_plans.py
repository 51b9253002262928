"""Physical plan shapes that the jobs rely on at scale (pushdown, broadcast, group limits, one pass)."""

from __future__ import annotations

import contextlib
import io
from quayside.plans import reports, words
from quayside.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_queue_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(words.word_count(spark, sf001))
    assert "EqualTo(queue,tracker-order.q5)" in plan and "EqualTo(vhost,/)" in plan
    assert "ReadSchema: struct<broker:string,vhost:string,queue:string,body:binary>" in plan
    assert plan.count("HashAggregate") >= 2  # partial before the shuffle, final after


def tree_of(plan: str) -> list[str]:
    return plan.split("\n\n")[0].splitlines()[1:]


def first_child_subtree(tree: list[str], node: str) -> list[str]:
    """Lines of the first child subtree under the first line naming ``node``."""
    i = next(k for k, line in enumerate(tree) if node in line)
    child = tree[i + 1]
    indent = len(child) - len(child.lstrip(" :|"))
    out = [child]
    for line in tree[i + 2:]:
        if len(line) - len(line.lstrip(" :|")) <= indent:
            break
        out.append(line)
    return out


def test_routing_broadcasts_bindings_and_never_shuffles_messages(spark, sf001):
    tree = tree_of(plan_of(reports.route_while_bound(spark, sf001)))
    probe = first_child_subtree(tree, "BroadcastHashJoin")
    assert any("Scan parquet" in line for line in probe)
    assert not any("Exchange" in line for line in probe)


def test_top_words_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(words.top_words_per_queue(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_heavy_words_read_the_texts_once(spark, sf001):
    plan = plan_of(words.approx_heavy_words(spark, sf001))
    assert sum(1 for line in tree_of(plan) if "Scan parquet" in line) == 1
    assert "approx_top_k" in plan


def test_delivery_sets_use_hash_aggregation(spark, sf001):
    plan = plan_of(reports.queue_backlog(spark, sf001))
    assert "SortAggregate" not in plan


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if "Location:" in line and f"/{table}.parquet" in line)


def test_message_id_conflicts_scan_once_without_a_join(spark, sf001):
    plan = plan_of(reports.message_id_conflicts(spark, sf001))
    assert scans_of(plan, "messages") == 1
    assert "Join" not in plan


def test_idle_streams_scan_messages_once(spark, sf001):
    plan = plan_of(reports.idle_configured_streams(spark, sf001))
    assert scans_of(plan, "messages") == 1


def test_configured_streams_match_both_kinds_in_one_broadcast_join(spark, sf001):
    from quayside.operators.configs import streams_with_rows
    from quayside.sources.tables import read_table
    rows = streams_with_rows(read_table(spark, sf001, "stream_configs"), read_table(spark, sf001, "messages"),
                             "2024-01-01 00:00:00")
    plan = plan_of(rows)
    assert scans_of(plan, "messages") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_the_in_flight_sweep_reads_each_table_once(spark, sf001):
    plan = plan_of(reports.inflight_peak_per_consumer(spark, sf001))
    assert scans_of(plan, "messages") == scans_of(plan, "acks") == 1
