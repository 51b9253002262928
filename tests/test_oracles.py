"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables.

Runs on sf0.01 and on the odd copy of the tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import collections

import pytest

from quayside.plans import ordered, publish, reports, streams, words
from quayside.plans.oracles import ORACLES
from tests.conftest import duck, rows_of_duckdb, rows_of_spark

JOBS = {}
for module in (reports, words, streams, publish, ordered):
    for name in ORACLES:
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            JOBS.setdefault(name, fn)

CHECKED = sorted(JOBS)


def test_every_oracle_has_a_job():
    # Only the merge job lives outside the library (its increments are cut by the caller).
    assert set(ORACLES) - set(JOBS) <= {"merge_landed_deliveries"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    root = f"{data_dir}/{scale}"
    got = rows_of_spark(JOBS[name](spark, root))
    want = rows_of_duckdb(duck(root), ORACLES[name])
    if got != want:
        extra = collections.Counter(got) - collections.Counter(want)
        missing = collections.Counter(want) - collections.Counter(got)
        pytest.fail(f"{name}: {len(got)} rows vs {len(want)}; extra {list(extra)[:3]} missing {list(missing)[:3]}")
