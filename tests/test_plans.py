"""Plan shape: shuffles per job, pushed-down scans and no Python evaluation."""

from __future__ import annotations

import importlib

import pytest

from foilwatch.plans import telemetry, tracks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "PythonMapInArrow")

PLAN_MODULES = ["telemetry", "race", "feed_quality", "tracks", "metrics", "dashboards", "replay"]


def _plan(df) -> str:
    """The physical plan; after execution only its final form."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _jobs():
    out = []
    for module in PLAN_MODULES:
        plan = importlib.import_module(f"foilwatch.plans.{module}")
        for name in dir(plan):
            fn = getattr(plan, name)
            if (callable(fn) and getattr(fn, "__module__", "") == plan.__name__
                    and not name.startswith("_")
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2):
                out.append((module, name))
    return out


@pytest.mark.parametrize("module,name", _jobs(), ids=[f"{m}.{n}" for m, n in _jobs()])
def test_no_python_evaluation(spark, sf001, module, name):
    fn = getattr(importlib.import_module(f"foilwatch.plans.{module}"), name)
    result = fn(spark, sf001)
    if hasattr(result, "_jdf"):
        plan = _plan(result)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_rollup_shuffles_twice_and_parses_once(spark, sf001):
    plan = _plan(telemetry.navigation_rollup_arrival(spark, sf001))
    # One shuffle to drop copies of records, one on (boat, window).
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.count("from_json") == 1
    assert "SortAggregate" not in plan


def test_decoder_reads_only_the_fields_a_job_needs(spark, sf001):
    plan = _plan(telemetry.navigation_rollup_arrival(spark, sf001))
    assert "race_number" not in plan and "gnss_position_latitude" not in plan


def test_track_scans_prune_columns(spark, sf001):
    plan = _plan(tracks.profile_row_counts(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "track_rows" in line]
    assert scan and all("VMC" not in line for line in scan)
    assert all("ReadSchema: struct<source_file:string,leg:string>" in line for line in scan)


def test_health_signals_read_the_samples_at_most_twice(spark, sf001):
    from foilwatch.plans import metrics

    signals = metrics.health_signals(spark, sf001)
    signals.collect()
    assert _plan(signals).count("FileScan") <= 2
    alerts = metrics.health_alerts(spark, sf001)
    alerts.collect()
    assert _plan(alerts).count("FileScan") == 1
