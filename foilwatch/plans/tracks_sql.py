"""Reference SQL (DuckDB dialect) stating what the track-file jobs return."""

from __future__ import annotations

from foilwatch.plans.telemetry_sql import (RACE_FILTER_SQL, VALID_POSITION_SQL, navigation_rollup_sql,
                                          race_rollup_sql)
from foilwatch.schema import DOUBLE_COLUMNS, STRING_COLUMNS

TRACK_STRING_COLUMNS = [c for c in STRING_COLUMNS if c not in ("tack", "gybe")]
TRACK_BOOLEAN_COLUMNS = ["tack", "gybe"]

# Track rows with the sample time as a UTC timestamp without zone.
TRACK_ROWS_SQL = "SELECT * REPLACE ((\"time\" AT TIME ZONE 'UTC') AS \"time\") FROM track_rows"
CSV_FILES_SQL = "SELECT path, length FROM track_files WHERE suffix(path, '.csv')"
FILE_ROWS_SQL = f"SELECT * FROM ({TRACK_ROWS_SQL}) WHERE source_file IN (SELECT path FROM ({CSV_FILES_SQL}))"
KEPT_SQL = "leg IS NOT NULL AND leg NOT IN ('prestart', 'postrace')"
KEPT_ROWS_SQL = f"SELECT * FROM ({FILE_ROWS_SQL}) WHERE {KEPT_SQL}"


def _quoted(columns: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in columns)


def _long_with_nulls(columns: list[str], value_type: str) -> str:
    """(source_file, column, value) of kept rows, NULL values kept."""
    casts = ", ".join(f'CAST("{c}" AS {value_type}) AS "{c}"' for c in columns)
    return (f"SELECT * FROM (SELECT source_file, {casts} FROM ({KEPT_ROWS_SQL})) "
            f"UNPIVOT INCLUDE NULLS (value FOR \"column\" IN ({_quoted(columns)}))")


# Row counts per listed track file, header-only files included.
PROFILE_ROW_COUNTS_SQL = (
    "SELECT f.path AS source_file, coalesce(c.o, 0) AS original_rows, coalesce(c.k, 0) AS kept_rows, "
    "coalesce(c.o, 0) - coalesce(c.k, 0) AS excluded_rows, "
    "CASE WHEN coalesce(c.o, 0) = 0 THEN NULL ELSE 100.0 * (c.o - c.k) / c.o END AS excluded_pct, "
    "CAST(47 AS INTEGER) AS column_count, f.length / 1048576.0 AS size_mib "
    f"FROM ({CSV_FILES_SQL}) f LEFT JOIN (SELECT source_file, count(*) AS o, "
    f"count(*) FILTER (WHERE {KEPT_SQL}) AS k FROM track_rows GROUP BY source_file) c "
    "ON c.source_file = f.path")

# Kept rows per file and leg, ranked.
LEG_DISTRIBUTION_SQL = (
    "SELECT source_file, leg, count, CAST(row_number() OVER (PARTITION BY source_file "
    "ORDER BY count DESC, leg ASC) AS INTEGER) AS rank FROM ("
    f"SELECT source_file, leg, count(*) AS count FROM ({KEPT_ROWS_SQL}) GROUP BY source_file, leg)")

# Track columns with their Spark type and profiling class.
PROFILE_COLUMN_TYPES_SQL = (
    "SELECT column_name AS \"column\", CASE data_type WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'timestamp' END AS type, "
    "CASE data_type WHEN 'DOUBLE' THEN 'numeric' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'BOOLEAN' THEN 'boolean' ELSE 'datetime' END AS class, "
    "CAST(ordinal_position - 1 AS INTEGER) AS position FROM information_schema.columns "
    "WHERE table_name = 'track_rows' AND column_name <> 'source_file'")

# Numeric column statistics per file over kept rows.
PROFILE_NUMERIC_STATS_SQL = (
    "SELECT source_file, \"column\", min(value) AS min, max(value) AS max, avg(value) AS mean, "
    "quantile_cont(value, 0.5) AS median, stddev_samp(value) AS stddev, "
    "count(value) AS non_null, count(*) - count(value) AS nulls "
    f"FROM ({_long_with_nulls(DOUBLE_COLUMNS, 'DOUBLE')}) GROUP BY source_file, \"column\"")

# Interpolated quartiles per file and numeric column over kept rows.
PROFILE_QUARTILES_SQL = (
    "SELECT source_file, \"column\", quantile_cont(value, 0.25) AS q25, "
    "quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75 "
    f"FROM ({_long_with_nulls(DOUBLE_COLUMNS, 'DOUBLE')}) GROUP BY source_file, \"column\"")

_STRING_COUNTS = (f"SELECT source_file, \"column\", value, count(*) AS count FROM "
                  f"({_long_with_nulls(TRACK_STRING_COLUMNS, 'VARCHAR')}) "
                  "GROUP BY source_file, \"column\", value")

# Distinct values (NULL as one) and NULL count per file and text column.
PROFILE_STRING_STATS_SQL = (
    "SELECT source_file, \"column\", count(*) AS distinct_values, "
    "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS nulls "
    f"FROM ({_STRING_COUNTS}) GROUP BY source_file, \"column\"")

# The five commonest values per file and text column.
TOP_STRING_VALUES_SQL = (
    "SELECT source_file, \"column\", rank, value, count FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY source_file, \"column\" "
    "ORDER BY count DESC, value ASC NULLS LAST) AS INTEGER) AS rank "
    f"FROM ({_STRING_COUNTS})) WHERE rank <= 5")

# Value counts per file and boolean column.
PROFILE_BOOLEAN_COUNTS_SQL = (
    "SELECT source_file, \"column\", value, count(*) AS count "
    f"FROM ({_long_with_nulls(TRACK_BOOLEAN_COLUMNS, 'BOOLEAN')}) "
    "GROUP BY source_file, \"column\", value")

# One row per listed track file with whether it has rows to profile.
TRACK_DATASET_PROFILE_SQL = (
    "SELECT source_file, original_rows, kept_rows, kept_rows > 0 AS profiled "
    f"FROM ({PROFILE_ROW_COUNTS_SQL})")

# Rows whose tstamp or timestamp text disagree with the typed time.
TRACK_CLOCK_CHECK_SQL = (
    "SELECT source_file, count(*) AS rows, "
    "count(*) FILTER (WHERE \"time\" IS NOT NULL AND (ns IS NULL "
    "OR abs(ns - epoch_us(\"time\") * 1000) >= 1000000)) AS ns_mismatch, "
    "count(*) FILTER (WHERE \"time\" IS NOT NULL AND (txt IS NULL OR txt <> \"time\")) "
    "AS text_mismatch, count(*) FILTER (WHERE \"time\" IS NULL) AS null_time FROM ("
    "SELECT source_file, \"time\", "
    "CASE WHEN regexp_matches(tstamp, '^-?\\d{1,19}$') THEN TRY_CAST(tstamp AS HUGEINT) END AS ns, "
    "CASE WHEN regexp_matches(\"timestamp\", '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}\\.\\d{3}$') "
    "THEN TRY_CAST(\"timestamp\" AS TIMESTAMP) END AS txt "
    f"FROM ({TRACK_ROWS_SQL})) GROUP BY source_file")

# Navigation rollup from track rows on sample-time seconds.
TRACK_NAVIGATION_BACKFILL_SQL = navigation_rollup_sql(
    f"SELECT * FROM ({TRACK_ROWS_SQL}) WHERE \"time\" IS NOT NULL", "\"time\"", "VMC", "\"time\"")

# Race rollup from track rows; last values by sample time, ties to the greatest value.
TRACK_RACE_BACKFILL_SQL = race_rollup_sql(
    f"SELECT * FROM ({TRACK_ROWS_SQL}) WHERE \"time\" IS NOT NULL AND {RACE_FILTER_SQL}",
    "\"time\"", lambda c: f"(\"time\", \"{c}\")")

# Tracks at whole seconds: a sample's own values, or those between two neighbours.
TRACK_RESAMPLE_SQL = (
    "WITH samples AS (SELECT source_file, epoch_us(\"time\") AS us, avg(gnss_position_latitude) AS lat, "
    "avg(gnss_position_longitude) AS lon, avg(speed_over_ground_value) AS speed "
    f"FROM ({TRACK_ROWS_SQL}) WHERE \"time\" IS NOT NULL AND {VALID_POSITION_SQL} GROUP BY 1, 2), "
    "steps AS (SELECT *, lead(us) OVER w AS us2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2, "
    "lead(speed) OVER w AS speed2 FROM samples WINDOW w AS (PARTITION BY source_file ORDER BY us)), "
    "seconds AS (SELECT *, unnest(generate_series(us // 1000000 + 1, (us2 - 1) // 1000000)) * 1000000 AS s "
    "FROM steps WHERE us2 - us <= 5000000) "
    "SELECT source_file, make_timestamp(us) AS \"time\", lat AS latitude, lon AS longitude, speed FROM samples "
    "WHERE us % 1000000 = 0 UNION ALL "
    "SELECT source_file, make_timestamp(s), lat + (lat2 - lat) * (s - us) / (us2 - us), "
    "lon + (lon2 - lon) * (s - us) / (us2 - us), speed + (speed2 - speed) * (s - us) / (us2 - us) FROM seconds")


def _turned(angle: str) -> str:
    return f"round({angle}, 6) - floor((round({angle}, 6) + 180) / 360) * 360"


# Each sample beside the one before it in its file.
TRACK_DERIVED_FIELDS_SQL = (
    "WITH samples AS (SELECT source_file, \"time\", max(heading_value) AS hdg, max(gnss_position_latitude) AS lat, "
    "max(gnss_position_longitude) AS lon, max(speed_over_ground_value) AS sog, max(true_wind_direction_value) AS twd, "
    f"max(race_course_course_axis) AS axis FROM ({TRACK_ROWS_SQL}) WHERE \"time\" IS NOT NULL AND {VALID_POSITION_SQL} "
    "GROUP BY ALL), "
    f"angles AS (SELECT *, {_turned('twd - hdg')} AS TWA, {_turned('hdg - axis')} AS CWA FROM samples), "
    "sides AS (SELECT *, CASE WHEN TWA > 0 THEN 'starboard' WHEN TWA < 0 THEN 'port' END AS bord, "
    "epoch_us(\"time\" - lag(\"time\") OVER w) / 1e6 AS secs, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0 FROM angles "
    "WINDOW w AS (PARTITION BY source_file ORDER BY \"time\")), "
    "moved AS (SELECT *, 2 * 6371000 * asin(sqrt(sin(radians(lat - lat0) / 2) ** 2 + cos(radians(lat0)) * "
    "cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2)) AS metres, last_value(bord IGNORE NULLS) OVER "
    "(PARTITION BY source_file ORDER BY \"time\" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bord0 FROM sides) "
    "SELECT source_file, \"time\", TWA, CWA, round(sog * cos(radians(TWA)), 6) AS VMG, "
    "round(sog * cos(radians(CWA)), 6) AS VMC, secs AS time_to_prev, metres AS distance_to_prev, "
    "metres / 1852 / (secs / 3600) AS speed_over_ground_calculated, bord, "
    "CASE WHEN bord <> bord0 THEN CASE WHEN TWA BETWEEN -90 AND 90 THEN 'tack' ELSE 'gybe' END END AS maneuver FROM moved")
