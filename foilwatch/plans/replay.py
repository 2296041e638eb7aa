"""Replay jobs: recorded tracks published back to the telemetry topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilwatch.operators.replay import fleet_messages, match_messages
from foilwatch.sources.tables import read_table


def fleet_track_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded track row of every boat file as an all-strings message
    stamped with the send time."""
    return fleet_messages(read_table(spark, tables_dir, "track_rows"),
                          read_table(spark, tables_dir, "track_files"))


def match_track_replay(spark: SparkSession, tables_dir: str, boat1: str = "NOR",
                       boat2: str = "AA1", race: str = "R00-M1") -> DataFrame:
    """Both boats' rows of one recorded match as typed messages with the send
    time as sample time."""
    return match_messages(read_table(spark, tables_dir, "track_rows"), boat1, boat2, race)
