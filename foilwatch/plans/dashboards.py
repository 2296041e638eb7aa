"""Dashboard jobs: the rollup points store and the views served from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from foilwatch.operators import timeseries as ops
from foilwatch.plans.feed_quality import latest_arrival
from foilwatch.plans.telemetry import navigation_rollup_arrival, race_rollup

# Race fields shown on the race map and side-by-side panels.
RACE_PANEL_FIELDS = ["latitude", "longitude", "avg_speed", "avg_vmg", "is_foiling", "leg_number"]


def race_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The race rollup as stored time-series points."""
    return ops.store_points(ops.to_points(race_rollup(spark, tables_dir), ops.RACE_MEASUREMENT))


def rollup_points_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Navigation and race rollups as stored time-series points, the write
    of the latest window winning for a repeated series and time."""
    navigation = ops.to_points(navigation_rollup_arrival(spark, tables_dir), ops.NAVIGATION_MEASUREMENT)
    return ops.store_points(navigation).unionByName(race_points(spark, tables_dir))


def points_downsample_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored series downsampled to one-second buckets of its last value."""
    return ops.downsample_last(rollup_points_store(spark, tables_dir))


def race_points_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race points back to one row per series and time, a column per field."""
    return ops.pivot_fields(race_points(spark, tables_dir), RACE_PANEL_FIELDS)


def latest_point_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest value of every stored series."""
    return ops.latest_values(rollup_points_store(spark, tables_dir))


def boat_selector_values(spark: SparkSession, tables_dir: str,
                         now: datetime | None = None) -> DataFrame:
    """Alphabetical boat list with a flag for navigation data in the last 3 h."""
    now = now or latest_arrival(spark, tables_dir)
    return ops.tag_values(rollup_points_store(spark, tables_dir), now)


def rollup_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Navigation rollup rows with leg and foiling display labels."""
    return ops.rollup_labels(navigation_rollup_arrival(spark, tables_dir))


def navigation_snapshot(spark: SparkSession, tables_dir: str,
                        now: datetime | None = None) -> DataFrame:
    """Per boat, the navigation dashboard's readings of the last hour."""
    now = now or latest_arrival(spark, tables_dir)
    return ops.navigation_snapshot(navigation_rollup_arrival(spark, tables_dir), now)


def match_snapshot(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Per match side, the boat-versus-boat dashboard's current readings."""
    now = now or latest_arrival(spark, tables_dir)
    return ops.match_snapshot(race_rollup(spark, tables_dir), now)


def match_track(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Both boats' positions second by second over the last three minutes, of
    each match if ``now`` is not given."""
    return ops.match_track(race_points(spark, tables_dir), now)


def speed_history(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """The last hour of per-second average speed for every series."""
    now = now or latest_arrival(spark, tables_dir)
    return ops.speed_history(rollup_points_store(spark, tables_dir), now)

