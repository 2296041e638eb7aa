"""Jobs over the telemetry topic: decoding, landing and the per-second rollups.

Each job takes the folder of landed tables and returns its result as a
DataFrame; the streaming module runs the same transformations continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import parse_event_time, utc_date
from foilwatch.operators.cleaning import merged_messages, quarantine_reason, unified
from foilwatch.operators.filters import race_rows, valid_sensors
from foilwatch.operators.rollups import (arrival_ordering, navigation_rollup,
                                         race_rollup as race_rollup_op)
from foilwatch.session import new_folder
from foilwatch.sources.feed import decode_feed as decode_landed_feed
from foilwatch.sources.feed import distinct_records, rejected_records
from foilwatch.sources.sinks import write_table
from foilwatch.sources.tables import read_table


# Telemetry fields the navigation and race summaries read.
NAVIGATION_INPUT = ["timestamp", "heading_value", "speed_over_ground_value",
                    "true_wind_direction_value", "true_wind_speed_value", "time", "boat",
                    "VMG", "VMC", "foiling", "leg"]
RACE_INPUT = ["heading_value", "gnss_position_latitude", "gnss_position_longitude",
              "speed_over_ground_value", "true_wind_direction_value", "true_wind_speed_value",
              "time", "boat", "TWA", "TWAvalue", "CWA", "CWAvalue", "VMG", "VMC",
              "distance_to_prev", "foiling", "direction", "bord", "maneuver",
              "distance_to_start", "leg", "race_number", "opponent"]


def decoded_feed(spark: SparkSession, tables_dir: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Landed ``boat_feed`` records decoded into typed telemetry rows, one
    per record; ``columns`` limits the decoded fields to what a job reads."""
    return decode_landed_feed(read_table(spark, tables_dir, "boat_feed"), columns)


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed record decoded into the 47-field typed schema, one row per
    broker position, with arrival time."""
    return decoded_feed(spark, tables_dir)


def with_event_time(rows: DataFrame) -> DataFrame:
    """Adds ``event_time`` parsed from the timestamp text and drops rows where
    it does not parse."""
    return rows.withColumn("event_time", parse_event_time("timestamp")).filter(
        F.col("event_time").isNotNull())


def navigation_rollup_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat and one-second arrival window: mean VMC as speed, VMG,
    heading, wind, foiling flag and furthest leg."""
    return navigation_rollup(decoded_feed(spark, tables_dir, NAVIGATION_INPUT), clock="arrival_time")


def navigation_rollup_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Navigation summary on one-second windows of the parsed event time.

    In batch every row counts, late ones included; the streaming form drops
    rows behind its one-second watermark.
    """
    rows = with_event_time(decoded_feed(spark, tables_dir, NAVIGATION_INPUT))
    return navigation_rollup(rows, clock="event_time", latest_col="event_time")


def navigation_rollup_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Navigation summary on one-second windows of the sample time, over rows
    passing the sensor range checks, with speed over ground as speed."""
    rows = valid_sensors(decoded_feed(spark, tables_dir, NAVIGATION_INPUT)) \
        .filter(F.col("time").isNotNull())
    return navigation_rollup(rows, clock="time", speed_col="speed_over_ground_value",
                             latest_col=None)


def race_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, race, opponent and one-second arrival window: the race summary."""
    rows = race_rows(decoded_feed(spark, tables_dir, RACE_INPUT))
    return race_rollup_op(rows, clock="arrival_time", order=arrival_ordering)


def race_rollup_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race summary on one-second windows of the sample time, so replays
    give the same windows."""
    rows = race_rows(decoded_feed(spark, tables_dir, RACE_INPUT)).filter(F.col("time").isNotNull())
    return race_rollup_op(rows, clock="time", order=arrival_ordering)


def feed_passthrough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """asset_id and timestamp of every decodable message, unchanged, with the
    broker position that identifies it."""
    return decoded_feed(spark, tables_dir, ["asset_id", "timestamp"]).select(
        "kafka_partition", "kafka_offset", "asset_id", "timestamp")


def decoded_feed_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded rows as landed: one row per broker position plus the UTC
    arrival date used to partition the table."""
    return decoded_feed(spark, tables_dir).withColumn("event_date", utc_date("arrival_time"))


def rejected_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of the landing job: distinct records that do not decode."""
    return rejected_records(distinct_records(read_table(spark, tables_dir, "boat_feed")))


def write_landing(spark: SparkSession, tables_dir: str, table_path: str, rejected_path: str) -> None:
    """Batch landing: decoded rows as a table partitioned by UTC arrival date
    and undecodable records as a side table (the streaming form is
    :func:`foilwatch.streaming.jobs.start_feed_landing`)."""
    write_table(decoded_feed_landing(spark, tables_dir), table_path, ["event_date"])
    write_table(rejected_feed(spark, tables_dir), rejected_path)


def clean_telemetry(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per boat and sample time, with spellings unified, repeated
    messages merged and impossible readings blanked.

    Writes ``telemetry`` and ``quarantined`` (rows without boat or time, with the
    ``reason``) under ``output_dir``, by default a new folder beside the
    session's checkpoints, and returns the first.
    """
    output_dir = (output_dir or new_folder(spark, "clean-telemetry")).rstrip("/")
    rows = unified(decoded_feed(spark, tables_dir)).withColumn("reason", quarantine_reason())
    write_table(rows.filter("reason IS NOT NULL"), f"{output_dir}/quarantined")
    write_table(merged_messages(rows.filter("reason IS NULL")), f"{output_dir}/telemetry")
    return spark.read.parquet(f"{output_dir}/telemetry")
