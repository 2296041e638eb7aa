"""Metric operators against hand-computed and brute-force results."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

import pytest

from foilwatch.operators import metrics as ops
from foilwatch.operators.broker import EXPORT_RULES, export_metrics
from foilwatch.sources.tables import read_table

T0 = datetime(2026, 1, 1, 12, 0, 0)


def _samples(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels string, ts timestamp, value double")


def _brute_rate(samples, t, range_s=60.0):
    """Reference rate at ``t`` following the rules stated in counter_rate."""
    pts = sorted({(ts, v) for ts, v in samples})
    inside = [(ts, v) for ts, v in pts if t - timedelta(seconds=range_s) < ts <= t]
    if len(inside) < 2:
        return None
    inc = 0.0
    for (_, a), (_, b) in zip(inside, inside[1:]):
        inc += b - a if b >= a else b
    s, e = inside[0][0], inside[-1][0]
    sampled = (e - s).total_seconds()
    gap = sampled / (len(inside) - 1)
    to_start = (s - (t - timedelta(seconds=range_s))).total_seconds()
    to_end = (t - e).total_seconds()
    ext_s = to_start if to_start < 1.1 * gap else gap / 2
    ext_e = to_end if to_end < 1.1 * gap else gap / 2
    v0 = inside[0][1]
    if v0 > 0 and inc > 0:
        ext_s = min(ext_s, sampled * v0 / inc)
    return inc * (sampled + ext_s + ext_e) / sampled / range_s


def test_counter_rate_handles_resets_and_edges(spark):
    # A counter scraped every 15 s that restarts once, stored twice at one time.
    values = [100, 160, 220, 10, 70, 130, 190, 250, 0, 60]
    series = [(T0 + timedelta(seconds=15 * i + (3 if i % 3 == 0 else 0)), float(v))
              for i, v in enumerate(values)]
    rows = [("internal_write_metrics_written", "host=a", ts, v) for ts, v in series]
    rows.append(rows[4])
    df = _samples(spark, rows)
    grid = ops.Grid(T0, T0 + timedelta(seconds=150), timedelta(seconds=10))
    got = {r.t: r.rate for r in ops.counter_rate(df, grid).collect()}
    for k in range(grid.points):
        t = T0 + k * grid.step
        expected = _brute_rate(series, t)
        if expected is None:
            assert t not in got
        else:
            assert got[t] == pytest.approx(expected), t


def test_counter_resets_counts_falls(spark):
    rows = [("internal_write_write_time_ns", "x=1", T0 + timedelta(seconds=i), float(v))
            for i, v in enumerate([5, 7, 2, 3, 3, 1])]
    r = ops.counter_resets(_samples(spark, rows)).first()
    assert (r.samples, r.resets) == (6, 2)


def test_align_takes_newest_sample_within_lookback(spark):
    rows = [("m", "a=1", T0, 1.0), ("m", "a=1", T0 + timedelta(seconds=40), 2.0),
            ("m", "a=1", T0 + timedelta(minutes=10), 3.0)]
    grid = ops.Grid(T0, T0 + timedelta(minutes=10), timedelta(seconds=30))
    got = {r.t: r.value for r in ops.align(_samples(spark, rows), grid).collect()}
    assert got[T0] == 1.0 and got[T0 + timedelta(seconds=30)] == 1.0
    assert got[T0 + timedelta(seconds=60)] == 2.0
    assert got[T0 + timedelta(seconds=330)] == 2.0
    assert T0 + timedelta(seconds=360) not in got
    assert got[T0 + timedelta(minutes=10)] == 3.0


def _brute_export(bean: str, instance: str):
    for pattern, name, labels in EXPORT_RULES:
        m = re.fullmatch(pattern, bean)
        if m:
            def fill(template):
                return re.sub(r"\$(\d)", lambda g: m.group(int(g.group(1))), template)
            metric = re.sub(r"[^a-zA-Z0-9:_]", "_", fill(name))
            pairs = {k: fill(v) for k, v in labels.items()}
            pairs["instance"] = instance
            return metric, ",".join(f"{k}={pairs[k]}" for k in sorted(pairs))
    return None


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_export_follows_ordered_rules(spark, request, tables):
    beans = read_table(spark, request.getfixturevalue(tables), "broker_beans")
    got = sorted((r.metric, r.labels, r.ts, r.value) for r in export_metrics(beans).collect())
    expected = set()
    for r in beans.collect():
        named = _brute_export(r.bean, r.instance)
        if named:
            expected.add((*named, r.ts, r.value))
    assert got == sorted(expected)
