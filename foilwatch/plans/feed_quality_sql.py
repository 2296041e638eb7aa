"""Reference SQL (DuckDB dialect) stating what the feed health jobs return."""

from __future__ import annotations

from foilwatch.plans.telemetry_sql import DECODED_FEED_SQL, EVENT_TIME_SQL

_NOW = "(SELECT max(record_time) AT TIME ZONE 'UTC' FROM boat_feed)"


def _bad(column: str, lo: int, hi: int) -> str:
    return f"count(*) FILTER (WHERE NOT coalesce({column} BETWEEN {lo} AND {hi}, false))"


# Validation failures per boat.
SENSOR_VALIDITY_COUNTS_SQL = (
    "SELECT boat, count(*) AS rows, "
    f"{_bad('speed_over_ground_value', 0, 60)} AS bad_speed, "
    f"{_bad('true_wind_speed_value', 0, 60)} AS bad_wind_speed, "
    f"{_bad('heading_value', 0, 360)} AS bad_heading, "
    f"{_bad('true_wind_direction_value', 0, 360)} AS bad_wind_direction, "
    "count(*) FILTER (WHERE NOT coalesce(gnss_position_latitude BETWEEN -90 AND 90 "
    "AND gnss_position_longitude BETWEEN -180 AND 180, false)) AS bad_position, "
    "count(*) FILTER (WHERE \"time\" IS NULL) AS no_time, "
    f"count(*) FILTER (WHERE ({EVENT_TIME_SQL}) IS NULL) AS no_event_time "
    f"FROM ({DECODED_FEED_SQL}) GROUP BY boat")

# Last arrival per named boat and whether it is older than 60 s at the latest arrival.
SILENT_BOATS_SQL = (
    "SELECT boat, max(arrival_time) AS last_arrival, max(\"time\") AS last_time, "
    f"{_NOW} - max(arrival_time) > INTERVAL 60 SECOND AS silent "
    f"FROM ({DECODED_FEED_SQL}) WHERE boat IS NOT NULL AND boat <> '' "
    f"AND arrival_time <= {_NOW} GROUP BY boat")

# Sessions split at silences over 30 s.
BOAT_SESSIONS_SQL = (
    "SELECT boat, min(\"time\") AS session_start, max(\"time\") AS session_end, "
    "count(*) AS samples FROM ("
    "SELECT *, sum(s) OVER (PARTITION BY boat ORDER BY \"time\" ROWS UNBOUNDED PRECEDING) AS sid "
    "FROM (SELECT boat, \"time\", CASE WHEN lag(\"time\") OVER w IS NULL "
    "OR \"time\" - lag(\"time\") OVER w > INTERVAL 30 SECOND THEN 1 ELSE 0 END AS s "
    f"FROM ({DECODED_FEED_SQL}) WHERE \"time\" IS NOT NULL "
    "WINDOW w AS (PARTITION BY boat ORDER BY \"time\"))) GROUP BY boat, sid")

# Distinct boats and rows per arrival minute (exact counts).
ACTIVE_BOATS_APPROX_SQL = (
    "SELECT date_trunc('minute', arrival_time) AS minute, count(DISTINCT boat) AS approx_boats, "
    f"count(*) AS rows FROM ({DECODED_FEED_SQL}) WHERE boat IS NOT NULL AND boat <> '' "
    "GROUP BY date_trunc('minute', arrival_time)")

# Arrival delay distribution per boat.
ARRIVAL_DELAY_PROFILE_SQL = (
    "SELECT boat, count(*) AS rows, quantile_cont(d, 0.5) AS p50_ms, "
    "quantile_cont(d, 0.95) AS p95_ms, quantile_cont(d, 0.99) AS p99_ms, max(d) AS max_ms, "
    "count(*) FILTER (WHERE d > 1000) AS over_1s FROM ("
    "SELECT boat, date_diff('millisecond', \"time\", arrival_time) AS d "
    f"FROM ({DECODED_FEED_SQL}) WHERE \"time\" IS NOT NULL) GROUP BY boat")

# Rows a one-second watermark would drop, per boat and event-time second.
LATE_ROW_AUDIT_SQL = (
    "SELECT boat, ws AS window_start, count(*) FILTER (WHERE late) AS late_rows, "
    "count(*) AS total_rows, max(CASE WHEN late THEN epoch_ms(rm) - epoch_ms(et) END) "
    "AS max_lateness_ms FROM ("
    "SELECT *, date_trunc('second', et) AS ws, coalesce(date_trunc('second', et) "
    "+ INTERVAL 1 SECOND <= rm - INTERVAL 1 SECOND, false) AS late FROM ("
    "SELECT *, max(et) OVER (ORDER BY arrival_time, kafka_partition, kafka_offset "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rm FROM ("
    f"SELECT boat, arrival_time, kafka_partition, kafka_offset, {EVENT_TIME_SQL} AS et "
    f"FROM ({DECODED_FEED_SQL})) WHERE et IS NOT NULL)) "
    "GROUP BY boat, ws HAVING count(*) FILTER (WHERE late) > 0")

# Copies, undecodable records and re-sent payloads per partition.
FEED_REDELIVERY_AUDIT_SQL = (
    "SELECT l.kafka_partition, l.landed_rows, count(*) AS records, "
    "l.landed_rows - count(*) AS relanded, count(*) FILTER (WHERE NOT obj) AS undecodable, "
    "count(*) FILTER (WHERE rn > 1) AS resent "
    "FROM (SELECT kafka_partition, count(*) AS landed_rows FROM boat_feed GROUP BY 1) l "
    "JOIN (SELECT *, row_number() OVER (PARTITION BY payload "
    "ORDER BY record_time, kafka_partition, kafka_offset) AS rn, "
    "coalesce(json_valid(payload) AND json_type(CAST(CASE WHEN json_valid(payload) THEN payload "
    "ELSE 'null' END AS JSON)) = 'OBJECT', false) AS obj "
    "FROM (SELECT DISTINCT kafka_partition, kafka_offset, record_time, payload FROM boat_feed)) r "
    "ON l.kafka_partition = r.kafka_partition GROUP BY l.kafka_partition, l.landed_rows")
