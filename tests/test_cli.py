"""The command-line runner."""

from __future__ import annotations

import os

from foilwatch.cli import jobs, main


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    for name in ("navigation_rollup_event_time", "profile_numeric_stats", "health_signals"):
        assert f"{name}:" in listed
    assert len(jobs()) >= 58


def test_run_writes_the_result(spark, sf001, scratch):
    out = os.path.join(scratch, "cli_out")
    assert main(["run", "race_summary", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
