"""Reference SQL (DuckDB dialect) stating what the match analytics return."""

from __future__ import annotations

from foilwatch.plans.telemetry_sql import (DECODED_FEED_SQL, FOILING_FLAG_SQL, LEG_ORDINAL_SQL,
                                           RACE_ROLLUP_SQL, RACE_ROWS_SQL, VALID_POSITION_SQL)

LEG_LABEL_SQL = ("CASE leg_number WHEN -1 THEN 'Unknown' WHEN 0 THEN 'prestart' "
                 "WHEN 1 THEN 'Upwind 1' WHEN 2 THEN 'Downwind 1' WHEN 3 THEN 'Upwind 2' "
                 "WHEN 4 THEN 'Downwind 2' WHEN 5 THEN 'Upwind 3' WHEN 6 THEN 'Downwind 3' "
                 "WHEN 7 THEN 'Upwind 4' WHEN 8 THEN 'Downwind 4' WHEN 9 THEN 'Upwind 5' "
                 "WHEN 10 THEN 'Post race' ELSE CAST(leg_number AS VARCHAR) END")

# Whole-race summary per boat and match.
RACE_SUMMARY_SQL = (
    "SELECT boat, race_number, opponent, min(\"time\") AS first_time, max(\"time\") AS last_time, "
    "count(*) AS samples, sum(coalesce(distance_to_prev, 0.0)) AS distance_covered, "
    f"CAST(max({LEG_ORDINAL_SQL}) AS BIGINT) AS max_leg, avg({FOILING_FLAG_SQL}) AS foiling_share, "
    f"avg(speed_over_ground_value) AS avg_speed FROM ({RACE_ROWS_SQL}) "
    "GROUP BY boat, race_number, opponent")

# Foiling windows per boat, match and leg.
FOILING_TIME_BY_LEG_SQL = (
    "SELECT boat, race_number, opponent, leg_number, count(*) AS windows, "
    "count(*) FILTER (WHERE is_foiling = 1) AS foiling_windows, "
    "count(*) FILTER (WHERE is_foiling = 1) / count(*) AS foiling_share "
    f"FROM ({RACE_ROLLUP_SQL}) GROUP BY boat, race_number, opponent, leg_number")

# First window of each leg per boat and match.
LEG_TRANSITIONS_SQL = (
    f"SELECT boat, race_number, opponent, leg_number, min(window_start) AS reached_at, "
    f"{LEG_LABEL_SQL} AS leg_label FROM ({RACE_ROLLUP_SQL}) WHERE leg_number >= 0 "
    "GROUP BY boat, race_number, opponent, leg_number")

# Maneuver flags per boat and match.
MANEUVER_COUNTS_SQL = (
    "SELECT boat, race_number, opponent, count(*) FILTER (WHERE maneuver = 'tack') AS tacks, "
    "count(*) FILTER (WHERE maneuver = 'gybe') AS gybes, "
    "count(*) FILTER (WHERE maneuver IS NOT NULL AND maneuver <> '' "
    "AND maneuver NOT IN ('tack', 'gybe')) AS other_maneuvers "
    f"FROM ({RACE_ROWS_SQL}) GROUP BY boat, race_number, opponent")

# Wind per match minute, with the circular mean direction.
WIND_BY_MINUTE_SQL = (
    "SELECT race_number, minute, samples, avg_tws, avg_twd, "
    "CASE WHEN s IS NULL OR (s = 0 AND c = 0) THEN NULL "
    "WHEN ((degrees(atan2(s, c)) % 360) + 360) % 360 >= 360 THEN 0.0 "
    "ELSE ((degrees(atan2(s, c)) % 360) + 360) % 360 END AS circ_twd FROM ("
    "SELECT race_number, date_trunc('minute', \"time\") AS minute, count(*) AS samples, "
    "avg(true_wind_speed_value) AS avg_tws, avg(true_wind_direction_value) AS avg_twd, "
    "sum(sin(radians(true_wind_direction_value))) AS s, "
    "sum(cos(radians(true_wind_direction_value))) AS c "
    f"FROM ({RACE_ROWS_SQL}) WHERE \"time\" IS NOT NULL "
    "GROUP BY race_number, date_trunc('minute', \"time\"))")

# Both sides of each match second.
HEAD_TO_HEAD_SQL = (
    "SELECT race_number, boat_a, boat_b, window_start, speed_a, speed_b, vmg_a, vmg_b, "
    "latitude_a, longitude_a, latitude_b, longitude_b, speed_a - speed_b AS speed_gap FROM ("
    "SELECT race_number, least(boat, opponent) AS boat_a, greatest(boat, opponent) AS boat_b, "
    "window_start, "
    "max(avg_speed) FILTER (WHERE boat = least(boat, opponent)) AS speed_a, "
    "max(avg_speed) FILTER (WHERE boat = greatest(boat, opponent)) AS speed_b, "
    "max(avg_vmg) FILTER (WHERE boat = least(boat, opponent)) AS vmg_a, "
    "max(avg_vmg) FILTER (WHERE boat = greatest(boat, opponent)) AS vmg_b, "
    "max(latitude) FILTER (WHERE boat = least(boat, opponent)) AS latitude_a, "
    "max(longitude) FILTER (WHERE boat = least(boat, opponent)) AS longitude_a, "
    "max(latitude) FILTER (WHERE boat = greatest(boat, opponent)) AS latitude_b, "
    "max(longitude) FILTER (WHERE boat = greatest(boat, opponent)) AS longitude_b "
    f"FROM ({RACE_ROLLUP_SQL}) GROUP BY race_number, least(boat, opponent), "
    "greatest(boat, opponent), window_start)")

# Leg reach times of both sides of each match and the gap between them.
LEG_SPLIT_GAPS_SQL = (
    "SELECT race_number, boat_a, boat_b, leg_number, leg_label, reached_a, reached_b, "
    "(epoch_us(reached_b) - epoch_us(reached_a)) / 1e6 AS gap_seconds FROM ("
    "SELECT race_number, least(boat, opponent) AS boat_a, greatest(boat, opponent) AS boat_b, "
    "leg_number, max(leg_label) AS leg_label, "
    "min(reached_at) FILTER (WHERE boat = least(boat, opponent)) AS reached_a, "
    "min(reached_at) FILTER (WHERE boat = greatest(boat, opponent)) AS reached_b "
    f"FROM ({LEG_TRANSITIONS_SQL}) GROUP BY race_number, least(boat, opponent), "
    "greatest(boat, opponent), leg_number)")

# Speed and VMG lost per tack or gybe over ten seconds on either side.
MANEUVER_LOSS_SQL = (
    f"WITH d AS (SELECT * FROM ({DECODED_FEED_SQL}) WHERE \"time\" IS NOT NULL AND boat IS NOT NULL), "
    "m AS (SELECT DISTINCT boat, \"time\", maneuver FROM d WHERE maneuver IN ('tack', 'gybe')), "
    "w AS (SELECT m.boat, m.\"time\", m.maneuver, "
    "avg(speed_over_ground_value) FILTER (WHERE d.\"time\" < m.\"time\") AS speed_before, "
    "avg(speed_over_ground_value) FILTER (WHERE d.\"time\" > m.\"time\") AS speed_after, "
    "avg(abs(VMG)) FILTER (WHERE d.\"time\" < m.\"time\") AS vmg_before, "
    "avg(abs(VMG)) FILTER (WHERE d.\"time\" > m.\"time\") AS vmg_after "
    "FROM m JOIN d ON d.boat = m.boat AND d.\"time\" BETWEEN m.\"time\" - INTERVAL 10 SECOND "
    "AND m.\"time\" + INTERVAL 10 SECOND GROUP BY ALL), "
    "l AS (SELECT *, round(speed_before - speed_after, 9) AS speed_loss, "
    "round(vmg_before - vmg_after, 9) AS vmg_loss FROM w) "
    "SELECT boat, \"time\", maneuver, speed_before, speed_after, speed_loss, vmg_before, vmg_after, vmg_loss, "
    "CASE WHEN vmg_loss IS NOT NULL THEN rank() OVER (PARTITION BY boat, maneuver "
    "ORDER BY vmg_loss DESC NULLS LAST) END AS cost_rank FROM l")

# Wins, losses and margins per boat over all matches.
MATCH_STANDINGS_SQL = (
    "WITH d AS (SELECT upper(trim(boat, ' ')) AS boat, upper(trim(race_number, ' ')) AS race, "
    "upper(trim(opponent, ' ')) AS opponent, \"time\", leg "
    f"FROM ({DECODED_FEED_SQL}) WHERE \"time\" IS NOT NULL), "
    "s AS (SELECT race, boat, opponent, \"time\", leg = 'postrace' AS done FROM d "
    "WHERE boat <> '' AND race <> '' AND opponent <> '' AND boat <> opponent "
    "UNION ALL SELECT race, opponent, boat, NULL, false FROM d "
    "WHERE boat <> '' AND race <> '' AND opponent <> '' AND boat <> opponent), "
    "f AS (SELECT race, boat, opponent, min(\"time\") FILTER (WHERE done) AS at FROM s GROUP BY ALL), "
    "p AS (SELECT x.boat, x.at AS own, y.at AS other FROM f x JOIN f y "
    "ON x.race = y.race AND x.boat = y.opponent AND x.opponent = y.boat), "
    "b AS (SELECT boat, count(*) AS matches, "
    "count(*) FILTER (WHERE own < other OR (own IS NOT NULL AND other IS NULL)) AS wins, "
    "count(*) FILTER (WHERE own > other OR (own IS NULL AND other IS NOT NULL)) AS losses, "
    "count(*) FILTER (WHERE own = other) AS draws, "
    "count(*) FILTER (WHERE own IS NULL AND other IS NULL) AS undecided, "
    "avg(epoch(other - own)) FILTER (WHERE own < other) AS mean_margin_s FROM p GROUP BY boat) "
    "SELECT boat, rank() OVER (ORDER BY wins DESC) AS place, matches, wins, losses, draws, undecided, "
    "mean_margin_s FROM b")

# Every pair of boats compared in each second, close seconds joined to runs.
CLOSE_ENCOUNTERS_SQL = (
    "WITH positions AS (SELECT upper(trim(boat)) AS boat, date_trunc('second', \"time\") AS second, "
    "arg_max(ROW(gnss_position_latitude, gnss_position_longitude), "
    "ROW(\"time\", arrival_time, kafka_partition, kafka_offset)) AS p "
    f"FROM ({DECODED_FEED_SQL}) WHERE \"time\" IS NOT NULL AND trim(boat) <> '' AND {VALID_POSITION_SQL} GROUP BY 1, 2), "
    "places AS (SELECT boat, second, radians(p[1]) AS lat, radians(p[2]) AS lon FROM positions), "
    "pairs AS (SELECT a.boat AS boat_a, b.boat AS boat_b, a.second, 2 * 6371000 * asin(least(1, sqrt("
    "power(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * power(sin((b.lon - a.lon) / 2), 2)))) AS metres "
    "FROM places a JOIN places b ON a.second = b.second AND a.boat < b.boat), "
    "runs AS (SELECT *, epoch(second) - row_number() OVER (PARTITION BY boat_a, boat_b ORDER BY second) AS run "
    "FROM pairs WHERE metres <= 50) "
    "SELECT boat_a, boat_b, min(second) AS started_at, max(second) AS ended_at, count(*) AS seconds, "
    "min(metres) AS min_distance_m FROM runs GROUP BY boat_a, boat_b, run")

# Rows of matches by side, names unified, the boats in order of their names.
MATCH_ROWS_SQL = (
    "SELECT * EXCLUDE (b, r, o), b AS boat, r AS race_number, least(b, o) AS boat_a, greatest(b, o) AS boat_b "
    "FROM (SELECT * EXCLUDE (boat, race_number, opponent), upper(trim(boat, ' ')) AS b, "
    f"upper(trim(race_number, ' ')) AS r, upper(trim(opponent, ' ')) AS o FROM ({DECODED_FEED_SQL}) "
    "WHERE \"time\" IS NOT NULL) WHERE b <> '' AND r <> '' AND o <> '' AND b <> o")

# Positions at whole seconds, each with the last leg and axis reported until then.
MATCH_LEAD_SQL = (
    f"WITH d AS MATERIALIZED (SELECT *, epoch_us(\"time\") AS us, nullif({LEG_ORDINAL_SQL}, -1) AS ordinal "
    f"FROM ({MATCH_ROWS_SQL})), "
    "samples AS (SELECT race_number, boat_a, boat_b, boat, us, avg(gnss_position_latitude) AS lat, "
    f"avg(gnss_position_longitude) AS lon FROM d WHERE {VALID_POSITION_SQL} GROUP BY ALL), "
    "steps AS (SELECT *, lead(us) OVER w AS us2, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2 FROM samples "
    "WINDOW w AS (PARTITION BY race_number, boat_a, boat_b, boat ORDER BY us)), "
    "bridged AS (SELECT *, unnest(generate_series(us // 1000000 + 1, (us2 - 1) // 1000000)) * 1000000 AS s "
    "FROM steps WHERE us2 - us <= 5000000), "
    "seconds AS (SELECT race_number, boat_a, boat_b, boat, us AS s, lat, lon FROM samples WHERE us % 1000000 = 0 "
    "UNION ALL SELECT race_number, boat_a, boat_b, boat, s, lat + (lat2 - lat) * (s - us) / (us2 - us), "
    "lon + (lon2 - lon) * (s - us) / (us2 - us) FROM bridged), "
    "line AS (SELECT race_number, boat_a, boat_b, boat, s, lat, lon, 1 AS is_second, NULL::TIMESTAMP AS arrival_time, "
    "0 AS kafka_partition, 0 AS kafka_offset, NULL::INT AS ordinal, NULL::DOUBLE AS axis FROM seconds UNION ALL "
    "SELECT race_number, boat_a, boat_b, boat, us, NULL, NULL, 0, arrival_time, kafka_partition, kafka_offset, "
    "ordinal, race_course_course_axis FROM d), "
    "known AS (SELECT race_number, boat_a, boat_b, boat, s, lat, lon, is_second, "
    "last_value(ordinal IGNORE NULLS) OVER w AS leg, last_value(axis IGNORE NULLS) OVER w AS axis FROM line "
    "WINDOW w AS (PARTITION BY race_number, boat_a, boat_b, boat "
    "ORDER BY s, is_second, arrival_time, kafka_partition, kafka_offset)), "
    "sailing AS (SELECT * FROM known WHERE is_second = 1 AND leg BETWEEN 1 AND 9), "
    "pairs AS (SELECT a.race_number, a.boat_a, a.boat_b, a.s, a.leg AS leg_a, b.leg AS leg_b, radians(a.axis) AS axis, "
    "radians(a.lat - b.lat) * 6371000 AS north, "
    "radians(a.lon - b.lon) * cos(radians((a.lat + b.lat) / 2)) * 6371000 AS east "
    "FROM sailing a JOIN sailing b USING (race_number, boat_a, boat_b, s) WHERE a.boat = a.boat_a AND b.boat = b.boat_b), "
    "led AS (SELECT *, CASE WHEN leg_a = leg_b THEN (north * cos(axis) + east * sin(axis)) "
    "* CASE WHEN leg_a % 2 = 0 THEN -1 ELSE 1 END END AS lead_m FROM pairs), "
    "named AS (SELECT *, CASE WHEN leg_a > leg_b OR lead_m > 0 THEN boat_a WHEN leg_a < leg_b OR lead_m < 0 THEN boat_b "
    "END AS leader FROM led) "
    "SELECT race_number, boat_a, boat_b, make_timestamp(s) AS \"time\", leader, lead_m, "
    "coalesce(leader <> last_value(leader IGNORE NULLS) OVER (PARTITION BY race_number, boat_a, boat_b ORDER BY s "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS lead_changed FROM named")
