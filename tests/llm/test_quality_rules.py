"""Counts per text against brute force, and the robust estimate against NumPy. All texts are made up for the tests."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import quality_rules as rules

BLANK = r"\x20\x09-\x0D"


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(f"[^{BLANK}]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(f"[^{BLANK}]", line)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = collections.Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_brute_force(spark):
    rng = random.Random(13)
    parts = ["a", "b", "é", "😀", "#", "$x", " ", "  ", "\n", "\t", "\x0b", "a b c d e f g h i ", " "]
    texts = [None, "", " \n", "x " * 40_000] + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    got = {r.doc_id: tuple(r[c] for c in rules.COUNTS) for r in rules.counted(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(14)
    rows = []
    for i in range(900):
        junk = i % 6 == 0 and i < 600
        word = (lambda: "#$%|"[:rng.randint(1, 4)] * 3) if junk else (lambda: "".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 9))))
        rows.append((i, " ".join(word() for _ in range(rng.randint(40, 300))), ["en", None][i % 2], "big" if i < 850 else f"s{i}", 0.5, junk))
    rows += [(1000, None, "en", "big", 0.5, True), (1001, "few words", None, None, 0.5, True)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, distance double, junk boolean")


def test_outliers_are_rejected_even_when_there_are_many(spark, docs):
    rows = rules.judged(docs).join(docs.select("doc_id", "junk"), "doc_id").collect()
    assert len(rows) == docs.count()
    assert {r.doc_id for r in rows if r.kept} == {r.doc_id for r in rows if not r.junk}
    assert rules.judged(docs.where("doc_id < 0")).count() == 0


def test_distances_equal_numpy(spark, docs):
    names = list(rules.FLOORS)
    rng = np.random.default_rng(15)
    data = rng.normal(size=(500, 5)) @ rng.normal(size=(5, 5))
    rows = spark.createDataFrame([("g", *map(float, r)) for r in data], "group string, " + ", ".join(f"{n} double" for n in names))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    moments = rows.groupBy("group").agg(*(F.avg(n).alias(f"m_{n}") for n in names), *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs))
    got = sorted(r.distance for r in rules._distances(rows, rules._factored(moments)).collect())
    spread = np.cov(data.T, bias=True) + np.diag([f ** 2 for f in rules.FLOORS.values()])
    centred = data - data.mean(axis=0)
    assert np.allclose(got, sorted(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(spread), centred)))
