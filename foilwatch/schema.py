"""Fixed schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 47 telemetry fields in message and file order, with their decoded types.
# tack and gybe are text in the stream (producers send "false" or false) and
# boolean in the recorded track files.
TELEMETRY_FIELDS: list[tuple[str, str]] = [
    ("asset_id", "string"), ("timestamp", "string"), ("source", "string"),
    ("heading_value", "double"), ("gnss_position_altitude", "double"),
    ("gnss_position_latitude", "double"), ("gnss_position_longitude", "double"),
    ("speed_over_ground_value", "double"), ("course_over_ground_value", "double"),
    ("true_wind_direction_value", "double"), ("true_wind_speed_value", "double"),
    ("time", "timestamp"), ("tstamp", "string"), ("boat", "string"),
    ("TWA", "double"), ("TWAvalue", "double"), ("race_course_course_axis", "double"),
    ("CWA", "double"), ("CWAvalue", "double"), ("VMG", "double"), ("VMC", "double"),
    ("X", "double"), ("Y", "double"), ("Yrolling", "string"), ("duration", "double"),
    ("time_to_prev", "double"), ("distance_to_prev", "double"),
    ("speed_over_ground_calculated", "double"),
    ("status", "string"), ("foiling", "string"), ("direction", "string"),
    ("bord", "string"), ("class", "string"), ("turn", "string"),
    ("tack", "string"), ("gybe", "string"), ("maneuver", "string"),
    ("distance_to_start", "double"), ("distance_derivative", "double"),
    ("time_to_tack", "double"), ("time_to_gybe", "double"), ("time_to_turn", "double"),
    ("cumulative_VMG", "double"), ("leg", "string"), ("Ydist", "double"),
    ("race_number", "string"), ("opponent", "string"),
]

TELEMETRY_COLUMNS = [name for name, _ in TELEMETRY_FIELDS]
DOUBLE_COLUMNS = [name for name, kind in TELEMETRY_FIELDS if kind == "double"]
STRING_COLUMNS = [name for name, kind in TELEMETRY_FIELDS if kind == "string"]

# Columns of a landed topic record, as a broker connector delivers them.
FEED_COLUMNS = ["kafka_partition", "kafka_offset", "record_time", "payload"]
FEED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# Broker position plus arrival time, carried ahead of the telemetry fields.
POSITION_COLUMNS = ["kafka_partition", "kafka_offset", "arrival_time"]

NAVIGATION_COLUMNS = [
    "boat", "timestamp", "window_start", "window_end", "avg_speed", "avg_vmg",
    "avg_heading", "avg_true_wind_direction", "avg_true_wind_speed", "is_foiling", "leg",
]

RACE_COLUMNS = [
    "boat", "race_number", "opponent", "timestamp", "window_start", "window_end",
    "avg_speed", "avg_vmg", "avg_vmc", "avg_heading", "avg_true_wind_direction",
    "avg_true_wind_speed", "avg_twa", "avg_cwa", "latitude", "longitude",
    "avg_latitude", "avg_longitude", "is_foiling", "leg_number", "leg_name",
    "distance_to_start", "distance_covered", "direction", "bord", "maneuver",
]

POINT_COLUMNS = ["measurement", "boat", "race_number", "opponent", "field", "time", "value"]
SERIES_TAGS = ["measurement", "boat", "race_number", "opponent", "field"]


def raw_telemetry_schema() -> T.StructType:
    """Every field as text, so quoted and typed numbers both survive parsing."""
    return T.StructType([T.StructField(name, T.StringType()) for name in TELEMETRY_COLUMNS])
