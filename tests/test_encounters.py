"""Close encounters against all pairs of boats, also where a flat grid has edges."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from foilwatch.operators.encounters import close_encounters, close_pairs

POSITIONS = "boat string, second long, latitude double, longitude double"
ROWS = ("boat string, time timestamp, arrival_time timestamp, kafka_partition int, kafka_offset long, "
        "gnss_position_latitude double, gnss_position_longitude double")


def _metres(a: tuple, b: tuple) -> float:
    (la, oa), (lb, ob) = (map(math.radians, x) for x in (a, b))
    half = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def test_pairs_equal_all_pairs_everywhere(spark):
    draw = random.Random(4)
    rows = []
    for second, (latitude, longitude) in enumerate([(41, 9), (0, 180), (-17, -180), (90, 0), (-89.9999, 120), (60, 0)]):
        for boat in range(40):  # within about 150 m of the place
            north, east = draw.uniform(-0.0014, 0.0014), draw.uniform(-0.0014, 0.0014)
            at = longitude + east / max(math.cos(math.radians(latitude)), 1e-5)
            rows.append((f"B{boat:02}", second, max(-90.0, min(90.0, latitude + north)), (at + 180) % 360 - 180))
    expected = {(a[0], b[0], a[1]) for a in rows for b in rows
                if a[1] == b[1] and a[0] < b[0] and _metres(a[2:], b[2:]) <= 50}
    found = close_pairs(spark.createDataFrame(rows, POSITIONS), 50.0).collect()
    assert len(found) == len(expected) > 300
    assert {(r.boat_a, r.boat_b, r.second) for r in found} == expected


def test_a_second_apart_ends_a_run(spark):
    start = datetime(2026, 5, 1, 12)
    rows = []
    for second in range(6):
        at = start + timedelta(seconds=second)
        far = 0.01 if second == 3 else 0.0001
        rows += [("one", at, at, 0, second, 40.0, 5.0), (" ONE ", at, at, 0, 100 + second, 40.0, 5.0),
                 ("two", at, at, 0, 200 + second, 40.0 + far, 5.0), ("three", at, at, 0, 300, None, 5.0)]
    found = close_encounters(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.boat_a, r.boat_b, r.seconds) for r in found) == [("ONE", "TWO", 2), ("ONE", "TWO", 3)]
    assert all(abs(r.min_distance_m - 11.1) < 0.1 for r in found)
