"""Sketch-based jobs against exact brute force over the same tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from foilwatch.plans import feed_quality
from foilwatch.plans.telemetry import decoded_feed


def _rank_ok(values: list[float], picked: float, q: float) -> bool:
    """Some rank of ``picked`` among the sorted values lies within 0.01*n of q*n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == picked]
    return bool(ranks) and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_speed_quantiles_are_actual_values_near_the_rank(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = feed_quality.speed_quantiles_approx(spark, d).collect()
    rows = decoded_feed(spark, d).filter(F.col("speed_over_ground_value").isNotNull()) \
        .select("boat", "speed_over_ground_value").collect()
    by_boat: dict = {}
    for r in rows:
        by_boat.setdefault(r.boat, []).append(r.speed_over_ground_value)
    assert {r.boat for r in got} == set(by_boat)
    for r in got:
        values = by_boat[r.boat]
        assert r.samples == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _rank_ok(values, v, q), (r.boat, q, v)


def test_active_boats_close_to_exact(spark, sf01):
    got = {r.minute: r for r in feed_quality.active_boats_approx(spark, sf01).collect()}
    exact = (decoded_feed(spark, sf01).filter("boat IS NOT NULL AND boat <> ''")
             .groupBy(F.window("arrival_time", "1 minute").start.alias("minute"))
             .agg(F.countDistinct("boat").alias("boats"), F.count("*").alias("rows")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.minute].rows == r.rows
        assert got[r.minute].approx_boats == r.boats


def test_vmg_polar_against_brute_force(spark, sf01):
    from foilwatch.operators.filters import valid_sensors
    from foilwatch.plans import race

    got = {(r.boat, r.tws_band, r.twa_band): r for r in race.vmg_polar(spark, sf01).collect()}
    rows = valid_sensors(decoded_feed(spark, sf01)).select(
        "boat", "true_wind_speed_value", "TWA", "TWAvalue", "VMG").collect()
    cells: dict = {}
    for r in rows:
        angle = r.TWAvalue if r.TWAvalue is not None else r.TWA
        if r.true_wind_speed_value is None or angle is None or r.VMG is None:
            continue
        key = (r.boat, math.floor(r.true_wind_speed_value / 2) * 2.0, math.floor(abs(angle) / 10) * 10.0)
        cells.setdefault(key, []).append(r.VMG)
    assert set(got) == set(cells)
    for key, values in cells.items():
        r = got[key]
        assert r.samples == len(values) and r.best_vmg == max(values, key=abs)
        assert r.mean_vmg == pytest.approx(sum(values) / len(values))
        assert _rank_ok(values, r.median_vmg, 0.5)
