"""Reference SQL (DuckDB dialect) stating what the rollup topic jobs return."""

from __future__ import annotations

from foilwatch.plans.telemetry_sql import iso_time_text_sql

_TEXT = "json_extract_string(payload, '$.{}')"
_RACE = "topic = 'boat_race_data'"

# One row per number in a message, the last write of each series and time.
ROLLUP_TOPIC_POINTS_SQL = (
    "WITH messages AS (SELECT DISTINCT * FROM rollup_feed WHERE topic IN ('boat_data_navigation', 'boat_race_data') "
    "AND json_valid(payload) AND json_type(CAST(CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS JSON)) "
    "= 'OBJECT'), "
    f"timed AS (SELECT *, coalesce({iso_time_text_sql(_TEXT.format('timestamp'))}, "
    f"{iso_time_text_sql(_TEXT.format('window_end'))}) AS instant FROM messages), "
    f"points AS (SELECT CASE WHEN {_RACE} THEN 'BoatvsBoat' ELSE 'navigazione' END AS measurement, "
    f"{_TEXT.format('boat')} AS boat, CASE WHEN {_RACE} THEN {_TEXT.format('race_number')} END AS race_number, "
    f"CASE WHEN {_RACE} THEN {_TEXT.format('opponent')} END AS opponent, e.key AS field, instant AS time, "
    "CAST(e.value AS DOUBLE) AS value, record_time, kafka_partition, kafka_offset "
    "FROM timed, json_each(CAST(payload AS JSON)) AS e WHERE instant IS NOT NULL "
    "AND e.type IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE') AND e.key NOT IN ('timestamp', 'boat') "
    f"AND NOT ({_RACE} AND e.key IN ('race_number', 'opponent'))) "
    "SELECT measurement, boat, race_number, opponent, field, time, "
    "arg_max(value, ROW(record_time, kafka_partition, kafka_offset)) AS value FROM points GROUP BY ALL")

# The points summed up by series and minute.
POINTS_ARCHIVE_SQL = (
    "SELECT measurement, boat, race_number, opponent, field, date_trunc('minute', time) AS minute, count(*) AS points, "
    "min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, time) AS last_value "
    f"FROM ({ROLLUP_TOPIC_POINTS_SQL}) GROUP BY ALL")
