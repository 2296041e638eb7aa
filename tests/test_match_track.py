"""The race map's window, on points made up for two matches hours apart."""

from __future__ import annotations

from datetime import datetime, timedelta

from foilwatch.operators.race import vmg_polar
from foilwatch.operators.timeseries import match_track
from foilwatch.schema import POINT_COLUMNS


def test_each_match_shows_its_own_last_minutes(spark):
    def track(boat: str, opponent: str, race: str, end: datetime, seconds: int) -> list[tuple]:
        return [("BoatvsBoat", boat, race, opponent, "latitude", end - timedelta(seconds=s), float(s)) for s in range(seconds)]

    early, late = datetime(2026, 5, 1, 9), datetime(2026, 5, 1, 15)
    rows = track("A", "B", "R1", early, 300) + track("B", "A", "R1", early - timedelta(seconds=170), 100)
    rows += track("A", "B", "R2", late, 20)
    found = match_track(spark.createDataFrame(rows, ", ".join(
        f"{c} {'timestamp' if c == 'time' else 'double' if c == 'value' else 'string'}" for c in POINT_COLUMNS))).toPandas()
    assert found.groupby(["race_number", "boat"]).size().to_dict() == {("R1", "A"): 180, ("R1", "B"): 10, ("R2", "A"): 20}
    assert found["longitude"].isna().all() and found["time"].max() == late + timedelta(seconds=1)


def test_best_vmg_downwind_is_the_fastest(spark):
    rows = [("A", 150.0, 12.0, v) for v in (-8.0, -14.0, -2.0)] + [("A", 40.0, 12.0, v) for v in (3.0, 9.0)]
    table = spark.createDataFrame(rows, "boat string, TWA double, true_wind_speed_value double, VMG double")
    polar = vmg_polar(table.selectExpr("*", "CAST(NULL AS DOUBLE) AS TWAvalue")).collect()
    assert {r.twa_band: r.best_vmg for r in polar} == {150.0: -14.0, 40.0: 9.0}
