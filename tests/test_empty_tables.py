"""Every job over tables without rows gives an empty result of its usual columns."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from foilwatch.plans import dashboards, feed_quality, metrics, race, telemetry, topics, tracks
from tests.compare import TABLES

JOBS = [
    (name, job) for module in (dashboards, feed_quality, metrics, race, telemetry, topics, tracks)
    for name, job in vars(module).items()
    if inspect.isfunction(job) and job.__module__ == module.__name__ and not name.startswith("_")
    and [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty] == ["spark", "tables_dir"]
    and name not in ("latest_arrival", "profile_column_types")  # a time, and the columns of a table
]


@pytest.fixture(scope="module")
def empty(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in [*TABLES, "track_lines"]:
        spark.read.parquet(f"{odd}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_rows(spark, empty, name, job):
    result = job(spark, empty)
    assert result.columns and result.collect() == []
