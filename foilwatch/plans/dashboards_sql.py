"""Reference SQL (DuckDB dialect) stating what the dashboard jobs return."""

from __future__ import annotations

from foilwatch.plans.race_sql import LEG_LABEL_SQL
from foilwatch.plans.telemetry_sql import NAVIGATION_ROLLUP_ARRIVAL_SQL, RACE_ROLLUP_SQL

NAVIGATION_FIELDS = ["avg_speed", "avg_vmg", "avg_heading", "avg_true_wind_direction",
                     "avg_true_wind_speed", "is_foiling", "leg"]
RACE_FIELDS = ["avg_speed", "avg_vmg", "avg_vmc", "avg_heading", "avg_true_wind_direction",
               "avg_true_wind_speed", "avg_twa", "avg_cwa", "latitude", "longitude",
               "avg_latitude", "avg_longitude", "is_foiling", "leg_number",
               "distance_to_start", "distance_covered"]

_NOW = "(SELECT max(record_time) AT TIME ZONE 'UTC' FROM boat_feed)"


def _points(source: str, measurement: str, fields: list[str], tags: str) -> str:
    casts = ", ".join(f'CAST("{f}" AS DOUBLE) AS "{f}"' for f in fields)
    names = ", ".join(f'"{f}"' for f in fields)
    return (f"SELECT '{measurement}' AS measurement, boat, race_number, opponent, field, "
            "coalesce(\"timestamp\", window_end) AS time, window_start, value FROM ("
            f"SELECT {tags}, \"timestamp\", window_start, window_end, {casts} FROM ({source})) "
            f"UNPIVOT (value FOR field IN ({names}))")


# Stored points of both rollups, the latest window winning per series and time.
ROLLUP_POINTS_STORE_SQL = (
    "SELECT measurement, boat, race_number, opponent, field, time, "
    "arg_max(value, window_start) AS value FROM ("
    + _points(NAVIGATION_ROLLUP_ARRIVAL_SQL, "navigazione", NAVIGATION_FIELDS,
              "boat, CAST(NULL AS VARCHAR) AS race_number, CAST(NULL AS VARCHAR) AS opponent")
    + " UNION ALL "
    + _points(RACE_ROLLUP_SQL, "BoatvsBoat", RACE_FIELDS, "boat, race_number, opponent")
    + ") GROUP BY measurement, boat, race_number, opponent, field, time")

# Last value per series and one-second bucket, stamped with the bucket end.
POINTS_DOWNSAMPLE_LAST_SQL = (
    "SELECT measurement, boat, race_number, opponent, field, "
    "date_trunc('second', time) + INTERVAL 1 SECOND AS time, arg_max(value, time) AS value "
    f"FROM ({ROLLUP_POINTS_STORE_SQL}) "
    "GROUP BY measurement, boat, race_number, opponent, field, date_trunc('second', time)")

# Race points pivoted to one column per panel field.
RACE_POINTS_PIVOT_SQL = (
    "SELECT boat, race_number, opponent, time, "
    + ", ".join(f"max(value) FILTER (WHERE field = '{f}') AS {f}"
                for f in ["latitude", "longitude", "avg_speed", "avg_vmg", "is_foiling", "leg_number"])
    + f" FROM ({ROLLUP_POINTS_STORE_SQL}) WHERE measurement = 'BoatvsBoat' AND field IN "
    "('latitude', 'longitude', 'avg_speed', 'avg_vmg', 'is_foiling', 'leg_number') "
    "GROUP BY boat, race_number, opponent, time")

# Newest point of every series.
LATEST_POINT_VALUES_SQL = (
    "SELECT measurement, boat, race_number, opponent, field, max(time) AS time, "
    f"arg_max(value, time) AS value FROM ({ROLLUP_POINTS_STORE_SQL}) "
    "GROUP BY measurement, boat, race_number, opponent, field")

# Boats with a flag for navigation points in the last three hours.
BOAT_SELECTOR_VALUES_SQL = (
    "SELECT boat, bool_or(measurement = 'navigazione' AND time >= "
    f"{_NOW} - INTERVAL 3 HOUR AND time < {_NOW}) AS recent "
    f"FROM ({ROLLUP_POINTS_STORE_SQL}) WHERE boat IS NOT NULL GROUP BY boat ORDER BY boat")

_FOILING_LABEL = ("CASE is_foiling WHEN 0 THEN 'Displacement' WHEN 1 THEN 'Foiling' "
                  "ELSE CAST(is_foiling AS VARCHAR) END")

# Navigation rollup rows with display labels.
ROLLUP_LABELS_SQL = (
    f"SELECT boat, window_start, leg, {LEG_LABEL_SQL.replace('leg_number', 'leg')} AS leg_label, "
    f"is_foiling, {_FOILING_LABEL} AS foiling_label FROM ({NAVIGATION_ROLLUP_ARRIVAL_SQL})")


def _band(col: str, orange: float, red: float) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} >= {red} THEN 'red' "
            f"WHEN {col} >= {orange} THEN 'orange' ELSE 'green' END")


def _latest(col: str, cond: str = "TRUE") -> str:
    return f"arg_max({col}, (pt, window_start)) FILTER (WHERE {col} IS NOT NULL AND {cond})"


# Per boat, the latest readings of the last hour with labels and bands.
NAVIGATION_SNAPSHOT_SQL = (
    "SELECT boat, avg_true_wind_direction, avg_heading, avg_speed, avg_true_wind_speed, avg_vmg, "
    f"leg, is_foiling, {LEG_LABEL_SQL.replace('leg_number', 'leg')} AS leg_label, "
    f"{_FOILING_LABEL} AS foiling_label, {_band('avg_speed', 20, 50)} AS speed_band, "
    f"{_band('avg_vmg', 20, 30)} AS vmg_band, {_band('avg_true_wind_speed', 16.8, 20.4)} AS wind_band "
    "FROM (SELECT boat, "
    + ", ".join(f"{_latest(c)} AS {c}" for c in ["avg_true_wind_direction", "avg_heading", "avg_speed",
                                                  "avg_true_wind_speed", "avg_vmg", "leg", "is_foiling"])
    + " FROM (SELECT *, coalesce(\"timestamp\", window_end) AS pt "
    f"FROM ({NAVIGATION_ROLLUP_ARRIVAL_SQL})) WHERE boat IS NOT NULL "
    f"AND pt >= {_NOW} - INTERVAL 1 HOUR AND pt < {_NOW} GROUP BY boat)")


def _within(minutes: int) -> str:
    return f"pt >= {_NOW} - INTERVAL {minutes} MINUTE AND pt < {_NOW}"


# Per match side, each value over its own lookback.
MATCH_SNAPSHOT_SQL = (
    "SELECT boat, race_number, opponent, wind_speed, speed, vmg, is_foiling, leg_number, "
    f"{_FOILING_LABEL} AS foiling_label, {LEG_LABEL_SQL} AS leg_label, "
    f"{_band('speed', 20, 50)} AS speed_band, {_band('vmg', 20, 50)} AS vmg_band FROM ("
    "SELECT boat, race_number, opponent, "
    f"{_latest('avg_true_wind_speed', _within(5))} AS wind_speed, "
    f"{_latest('avg_speed', _within(10))} AS speed, {_latest('avg_vmg', _within(10))} AS vmg, "
    f"{_latest('is_foiling', _within(60))} AS is_foiling, "
    f"{_latest('leg_number', _within(60))} AS leg_number "
    f"FROM (SELECT *, coalesce(\"timestamp\", window_end) AS pt FROM ({RACE_ROLLUP_SQL})) "
    f"WHERE {_within(60)} GROUP BY boat, race_number, opponent)")

# Race positions per second over the last three minutes.
MATCH_TRACK_SQL = (
    f"WITH track AS (SELECT *, max(time) OVER (PARTITION BY race_number, least(boat, opponent), "
    f"greatest(boat, opponent)) AS latest FROM ({ROLLUP_POINTS_STORE_SQL}) "
    "WHERE measurement = 'BoatvsBoat' AND field IN ('latitude', 'longitude')) "
    "SELECT boat, race_number, opponent, date_trunc('second', time) + INTERVAL 1 SECOND AS time, "
    "arg_max(value, time) FILTER (WHERE field = 'latitude') AS latitude, "
    "arg_max(value, time) FILTER (WHERE field = 'longitude') AS longitude FROM track "
    "WHERE time >= latest + INTERVAL 1 MILLISECOND - INTERVAL 3 MINUTE "
    "GROUP BY boat, race_number, opponent, date_trunc('second', time)")

# Average-speed points of the last hour.
SPEED_HISTORY_SQL = (
    "SELECT measurement, boat, race_number, opponent, time, value "
    f"FROM ({ROLLUP_POINTS_STORE_SQL}) WHERE field = 'avg_speed' "
    f"AND time >= {_NOW} - INTERVAL 1 HOUR AND time < {_NOW}")
