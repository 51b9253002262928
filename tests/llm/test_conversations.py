"""The conversation trie and the repair of conversations against brute force.

All chat turns here are made up for the tests.
"""

from __future__ import annotations

import collections
import heapq
import random

import pytest

from quayside.llm.conversation_repair import repaired
from quayside.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, place long"
DUE = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
FULL = {"u": "user", "a": "assistant"}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(11)
    out = []
    for conv in range(120):
        length = rng.choice([1, 2, 3, 4, 5, 8, 9, 21]) if conv else 40
        for turn in range(length):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
            role = rng.choice([role] * 9 + ["system", None, "", "tool"])
            text = rng.choice(["Yes.", "No!", "Why?", "and then", "", " \n", None, "é😀."])
            out.append((conv, turn + rng.choice([0, 0, 0, 1]), role, text, "x", 7))
    return out + out[-3:] + [(500, None, "user", "Hi.", "x", 7), (500, None, "assistant", "Hi.", "x", 7), (None, 0, "user", "Hi.", "x", 7)]


def sequences(rows) -> dict[int, list[tuple[str, str]]]:
    """Role and text of each conversation in order; turns with the same number by role and text."""
    groups = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            groups[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [turn[2:] for turn in sorted(turns)] for conv, turns in groups.items()}


@pytest.mark.parametrize("block", [1, 4])
def test_trie_equals_brute_force(spark, rows, block):
    # Turn numbers are made distinct: the trie orders equal ones by a hash.
    table = [(conv, i, role, text, "x", 7) for conv, turns in sequences(rows).items() for i, (role, text) in enumerate(turns)]
    ids = spark.createDataFrame([(900,), (3,)], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(table, SCHEMA), ids, block)
    seqs = sequences(rows) | {900: []}
    members = collections.defaultdict(list)
    for conv, turns in seqs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    want = sorted((len(p), min(m), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p]) for p, m in members.items())
    got = trie.nodes.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars").collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in got) == want
    ends = trie.ends.join(trie.nodes.select("node", "depth"), "node").select("conv_id", "depth").collect()
    assert dict(map(tuple, ends)) == {conv: len(turns) for conv, turns in seqs.items()}


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Search all repairs of one conversation by cost, then by letters."""
    heap, seen = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(heap)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(turns) and state in (0, 3):
            return cost, audit, list(out)
        due = "a" if state == 2 else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", at, DUE[state][due], (*out, (FULL[due], ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, state, out))
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                if role[:1] in DUE[state]:
                    heapq.heappush(heap, (cost, audit + "K", at + 1, DUE[state][role[:1]], (*out, (role, text))))
                heapq.heappush(heap, (cost + 3, audit + "R", at + 1, DUE[state][due], (*out, (FULL[due], text))))


@pytest.mark.parametrize("block", [3, 256])
def test_repairs_equal_brute_force(spark, rows, block):
    repair = repaired(spark.createDataFrame(rows, SCHEMA), block)
    left = collections.defaultdict(list)
    for r in sorted(repair.turns.collect(), key=lambda r: (r.conv_id, tuple(r["at"]))):
        left[r.conv_id].append((r.role, r.text))
    audits = {r.conv_id: r for r in repair.audits.collect()}
    wanted = sequences(rows)
    assert audits.keys() == wanted.keys()
    for conv, turns in wanted.items():
        seen, marked = set(), []
        for role, text in turns:
            end = text.rstrip(" \t\n\x0b\x0c\r")
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, out = cheapest(marked)
        r = audits[conv]
        assert (r.cost, r.audit, left[conv]) == (cost, audit, out), turns
        assert [r.blank, r.duplicate, r.truncated] == [sum(m[2] == f for m in marked) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert [t.count() for t in (*prefix_trie(none), *repaired(none))] == [0] * 4
