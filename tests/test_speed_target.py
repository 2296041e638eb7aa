"""The speed target model: what it learns from, and that it explains speed."""

from __future__ import annotations

import numpy as np
import pytest

from foilwatch.operators.speed_target import speed_against_fleet
from foilwatch.plans.race import speed_target_model

ROWS = "boat string, leg string, speed_over_ground_value double, true_wind_speed_value double, TWA double"


def _rows(boat: str, factor: float, seed: int, count: int = 300) -> list[tuple]:
    draw = np.random.default_rng(seed)
    wind, angle = draw.uniform(5, 25, count), draw.uniform(-170, 170, count)
    speed = factor * wind * (1.2 - np.cos(np.radians(angle))) / 2
    return [(boat, None, float(s), float(w), float(a)) for s, w, a in zip(speed, wind, angle, strict=True)]


def test_expected_speed_comes_from_other_boats(spark):
    rows = _rows("A", 1.0, 1) + _rows("B", 1.0, 2) + _rows("C", 1.5, 3)
    found = {r.boat: r for r in speed_against_fleet(spark.createDataFrame(rows, ROWS)).collect()}
    assert found["C"].speed_ratio == pytest.approx(1.5, rel=0.02) and found["C"].samples == 300
    # The boat's own speeds change what is expected of others, not of itself.
    faster = _rows("A", 1.0, 1) + _rows("B", 1.0, 2) + _rows("C", 3.0, 3)
    again = {r.boat: r for r in speed_against_fleet(spark.createDataFrame(faster, ROWS)).collect()}
    assert again["C"].expected_speed == pytest.approx(found["C"].expected_speed)
    assert again["A"].expected_speed > found["A"].expected_speed


def test_a_boat_alone_has_no_target(spark):
    rows = spark.createDataFrame(_rows("A", 1.0, 1), ROWS)
    assert [r.expected_speed for r in speed_against_fleet(rows).collect()] == [None]
    assert speed_against_fleet(rows.limit(0)).collect() == []


def test_expected_speed_beats_the_mean(spark, sf01):
    rows = speed_target_model(spark, sf01).toPandas()
    mean = np.average(rows["avg_speed"], weights=rows["samples"])
    errors = [(rows["samples"] * (rows["avg_speed"] - x) ** 2).sum() for x in (rows["expected_speed"], mean)]
    assert rows["samples"].sum() >= 1000 and errors[0] < errors[1]
