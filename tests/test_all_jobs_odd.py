"""Every job runs to completion on the odd copy of the tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import inspect

import pytest

from quayside.plans import publish, reports, streams, words


def jobs() -> dict:
    found = {}
    for module in (reports, words, streams, publish):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if ([p.name for p in params[:2]] == ["spark", "root"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                found[name] = fn
    return found


JOBS = jobs()


def test_every_job_is_found():
    assert len(JOBS) >= 75


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs_on_odd_tables(spark, data_dir, name):
    df = JOBS[name](spark, f"{data_dir}/odd")
    df.write.format("noop").mode("overwrite").save()
    assert df.columns
