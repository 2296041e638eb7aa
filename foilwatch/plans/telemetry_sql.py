"""Reference SQL (DuckDB dialect) stating what the telemetry jobs return.

The tables are expected as views named after them (``boat_feed``).  Times are
returned as UTC timestamps without zone.  Tests run these statements and
compare them with the Spark jobs.
"""

from __future__ import annotations

from foilwatch.schema import STRING_COLUMNS, TELEMETRY_COLUMNS, TELEMETRY_FIELDS

_DECIMAL = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"
_EVENT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{3})?|T\d{2}:\d{2}:\d{2}(\.\d{3})?Z)$"


def _instant(text: str) -> str:
    return (f"date_trunc('millisecond', (TRY_CAST(replace(regexp_replace({text}, 'Z$', ''), ' ', 'T')"
            f" || 'Z' AS TIMESTAMPTZ)) AT TIME ZONE 'UTC')")


def iso_time_text_sql(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '{_ISO}') THEN {_instant(text)} END"


def _field(name: str, kind: str) -> str:
    raw = f"json_extract_string(j, '$.\"{name}\"')"
    if kind == "double":
        return (f"CASE WHEN regexp_matches({raw}, '{_DECIMAL}') "
                f"THEN TRY_CAST(trim({raw}) AS DOUBLE) END AS \"{name}\"")
    if kind == "timestamp":
        return f"{iso_time_text_sql(raw)} AS \"{name}\""
    return f"{raw} AS \"{name}\""


# Decoded telemetry: distinct records whose payload is a JSON object.
DECODED_FEED_SQL = (
    "SELECT kafka_partition, kafka_offset, (record_time AT TIME ZONE 'UTC') AS arrival_time, "
    + ", ".join(_field(n, k) for n, k in TELEMETRY_FIELDS)
    + " FROM (SELECT *, CAST(payload AS JSON) AS j FROM "
      "(SELECT DISTINCT kafka_partition, kafka_offset, record_time, payload FROM boat_feed) "
      "WHERE json_valid(payload) AND json_type(CAST(payload AS JSON)) = 'OBJECT')")

EVENT_TIME_SQL = f"CASE WHEN regexp_matches(\"timestamp\", '{_EVENT}') THEN {_instant('\"timestamp\"')} END"

LEG_ORDINAL_SQL = ("CASE leg WHEN 'prestart' THEN 0 WHEN 'up1' THEN 1 WHEN 'down1' THEN 2 "
                   "WHEN 'up2' THEN 3 WHEN 'down2' THEN 4 WHEN 'up3' THEN 5 WHEN 'down3' THEN 6 "
                   "WHEN 'up4' THEN 7 WHEN 'down4' THEN 8 WHEN 'up5' THEN 9 WHEN 'postrace' THEN 10 "
                   "ELSE -1 END")
FOILING_FLAG_SQL = "CASE WHEN lower(foiling) = 'foiling' THEN 1 ELSE 0 END"

VALID_POSITION_SQL = ("gnss_position_latitude BETWEEN -90 AND 90 "
                      "AND gnss_position_longitude BETWEEN -180 AND 180")
RACE_FILTER_SQL = ("boat IS NOT NULL AND race_number IS NOT NULL AND opponent IS NOT NULL AND "
                   + VALID_POSITION_SQL)

DECODE_FEED_SQL = DECODED_FEED_SQL


def navigation_rollup_sql(source: str, clock: str, speed: str, latest: str | None) -> str:
    ts = f"max({latest}) AS \"timestamp\", " if latest else ""
    return (f"SELECT boat, {ts}date_trunc('second', {clock}) AS window_start, "
            f"date_trunc('second', {clock}) + INTERVAL 1 SECOND AS window_end, "
            f"avg({speed}) AS avg_speed, avg(VMG) AS avg_vmg, avg(heading_value) AS avg_heading, "
            "avg(true_wind_direction_value) AS avg_true_wind_direction, "
            "avg(true_wind_speed_value) AS avg_true_wind_speed, "
            f"CAST(max({FOILING_FLAG_SQL}) AS BIGINT) AS is_foiling, "
            f"CAST(max({LEG_ORDINAL_SQL}) AS BIGINT) AS leg "
            f"FROM ({source}) GROUP BY boat, date_trunc('second', {clock})")


# Per boat and arrival second.
NAVIGATION_ROLLUP_ARRIVAL_SQL = navigation_rollup_sql(DECODED_FEED_SQL, "arrival_time", "VMC", "\"time\"")

# Per boat and event-time second, rows without event time dropped, every row counted.
NAVIGATION_ROLLUP_EVENT_TIME_SQL = navigation_rollup_sql(
    f"SELECT * FROM (SELECT *, {EVENT_TIME_SQL} AS event_time FROM ({DECODED_FEED_SQL})) "
    "WHERE event_time IS NOT NULL", "event_time", "VMC", "event_time")

# Per boat and sample-time second over rows passing the sensor checks.
NAVIGATION_ROLLUP_VALIDATED_SQL = navigation_rollup_sql(
    f"SELECT * FROM ({DECODED_FEED_SQL}) WHERE boat IS NOT NULL AND boat <> '' "
    "AND speed_over_ground_value BETWEEN 0 AND 60 AND true_wind_speed_value BETWEEN 0 AND 60 "
    "AND heading_value BETWEEN 0 AND 360 AND true_wind_direction_value BETWEEN 0 AND 360 "
    "AND \"time\" IS NOT NULL", "\"time\"", "speed_over_ground_value", None)


def _last(src: str, order: str) -> str:
    return f"arg_max({src}, {order}) FILTER (WHERE {src} IS NOT NULL)"


def race_rollup_sql(source: str, clock: str, order_of) -> str:
    return (
        "SELECT boat, race_number, opponent, max(\"time\") AS \"timestamp\", "
        f"date_trunc('second', {clock}) AS window_start, "
        f"date_trunc('second', {clock}) + INTERVAL 1 SECOND AS window_end, "
        "avg(speed_over_ground_value) AS avg_speed, avg(VMG) AS avg_vmg, avg(VMC) AS avg_vmc, "
        "avg(heading_value) AS avg_heading, avg(true_wind_direction_value) AS avg_true_wind_direction, "
        "avg(true_wind_speed_value) AS avg_true_wind_speed, "
        "avg(coalesce(TWAvalue, TWA)) AS avg_twa, avg(coalesce(CWAvalue, CWA)) AS avg_cwa, "
        f"{_last('gnss_position_latitude', order_of('gnss_position_latitude'))} AS latitude, "
        f"{_last('gnss_position_longitude', order_of('gnss_position_longitude'))} AS longitude, "
        "avg(gnss_position_latitude) AS avg_latitude, avg(gnss_position_longitude) AS avg_longitude, "
        f"CAST(max({FOILING_FLAG_SQL}) AS BIGINT) AS is_foiling, "
        f"CAST(max({LEG_ORDINAL_SQL}) AS BIGINT) AS leg_number, "
        f"{_last('leg', order_of('leg'))} AS leg_name, "
        f"{_last('distance_to_start', order_of('distance_to_start'))} AS distance_to_start, "
        "sum(coalesce(distance_to_prev, 0.0)) AS distance_covered, "
        f"{_last('direction', order_of('direction'))} AS direction, "
        f"{_last('bord', order_of('bord'))} AS bord, "
        f"{_last('maneuver', order_of('maneuver'))} AS maneuver "
        f"FROM ({source}) GROUP BY boat, race_number, opponent, date_trunc('second', {clock})")


def _arrival(_src: str) -> str:
    return "(arrival_time, kafka_partition, kafka_offset)"


# Race rows of the feed: active match and valid position.
RACE_ROWS_SQL = f"SELECT * FROM ({DECODED_FEED_SQL}) WHERE {RACE_FILTER_SQL}"

# Per boat, race, opponent and arrival second.
RACE_ROLLUP_SQL = race_rollup_sql(RACE_ROWS_SQL, "arrival_time", _arrival)

# Per boat, race, opponent and sample-time second.
RACE_ROLLUP_EVENT_TIME_SQL = race_rollup_sql(f"SELECT * FROM ({RACE_ROWS_SQL}) WHERE \"time\" IS NOT NULL",
                                   "\"time\"", _arrival)

# Identification and the two copied fields of each decodable message.
FEED_PASSTHROUGH_SQL = f"SELECT kafka_partition, kafka_offset, asset_id, \"timestamp\" FROM ({DECODED_FEED_SQL})"

# Landed rows with their UTC arrival date.
DECODED_FEED_LANDING_SQL = f"SELECT *, CAST(arrival_time AS DATE) AS event_date FROM ({DECODED_FEED_SQL})"

# Distinct landed records whose payload is not a JSON object.
FEED_REJECTS_SQL = (
    "SELECT kafka_partition, kafka_offset, (record_time AT TIME ZONE 'UTC') AS record_time, payload "
    "FROM (SELECT DISTINCT kafka_partition, kafka_offset, record_time, payload FROM boat_feed) "
    "WHERE NOT coalesce(json_valid(payload) AND json_type(CAST(CASE WHEN json_valid(payload) "
    "THEN payload ELSE 'null' END AS JSON)) = 'OBJECT', false)")

_CASES = {"boat": "upper", "race_number": "upper", "opponent": "upper", "foiling": "lower", "leg": "lower",
          "maneuver": "lower"}
_PLAUSIBLE = {"speed_over_ground_value": "0 AND 60", "true_wind_speed_value": "0 AND 60",
              "heading_value": "0 AND 360", "true_wind_direction_value": "0 AND 360",
              "gnss_position_latitude": "-90 AND 90", "gnss_position_longitude": "-180 AND 180"}
# Decoded rows with one spelling per name, and NULL for blank text and impossible readings.
UNIFIED_ROWS_SQL = "SELECT * REPLACE (" + ", ".join(
    [f"nullif({_CASES.get(c, '')}(trim(\"{c}\", ' ')), '') AS \"{c}\"" for c in STRING_COLUMNS]
    + [f"CASE WHEN {c} BETWEEN {r} THEN {c} END AS {c}" for c, r in _PLAUSIBLE.items()]) + f") FROM ({DECODED_FEED_SQL})"

# Per boat and sample time, the first value of each field to arrive.
CLEAN_TELEMETRY_SQL = (
    "SELECT boat, \"time\", min(arrival_time) AS arrival_time, count(*) AS messages, "
    + ", ".join(f"arg_min(\"{c}\", ROW(arrival_time, kafka_partition, kafka_offset)) AS \"{c}\""
                for c in TELEMETRY_COLUMNS if c not in ("boat", "time"))
    + f" FROM ({UNIFIED_ROWS_SQL}) WHERE boat IS NOT NULL AND \"time\" IS NOT NULL GROUP BY boat, \"time\"")
