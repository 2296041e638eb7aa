"""Feed health jobs: validity, silences, sessions, delays, late rows and
redelivery."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.operators import feed_quality as ops
from foilwatch.plans.telemetry import decoded_feed
from foilwatch.sources.tables import read_table


# Fields the validity counts read.
VALIDITY_INPUT = ["timestamp", "heading_value", "gnss_position_latitude", "gnss_position_longitude",
                  "speed_over_ground_value", "true_wind_direction_value", "true_wind_speed_value",
                  "time", "boat"]


def latest_arrival(spark: SparkSession, tables_dir: str) -> datetime:
    """Greatest record time of the landed feed, the default 'now' of the
    monitoring views (a single aggregate value); the epoch for an empty feed."""
    latest = read_table(spark, tables_dir, "boat_feed").agg(F.max("record_time")).first()[0]
    return latest or datetime.fromtimestamp(0, timezone.utc)


def sensor_validity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, samples failing each sensor validation rule."""
    return ops.sensor_validity_counts(decoded_feed(spark, tables_dir, VALIDITY_INPUT))


def silent_boats(spark: SparkSession, tables_dir: str, now: datetime | None = None,
                 gap: timedelta = timedelta(seconds=60)) -> DataFrame:
    """Boats whose last arrival is older than ``gap`` at ``now`` (default:
    the latest arrival in the feed)."""
    now = now or latest_arrival(spark, tables_dir)
    return ops.silent_boats(decoded_feed(spark, tables_dir, ["boat", "time"]), now, gap)


def boat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, sessions of samples separated by silences over 30 seconds."""
    return ops.boat_sessions(decoded_feed(spark, tables_dir, ["boat", "time"]), 30)


def active_boats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival minute, approximate number of distinct boats reporting."""
    return ops.active_boats(decoded_feed(spark, tables_dir, ["boat"]))


def speed_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, approximate median, 90th and 99th percentile of speed."""
    return ops.speed_quantiles(decoded_feed(spark, tables_dir, ["boat", "speed_over_ground_value"]))


def arrival_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, exact percentiles of the delay between sample and arrival."""
    return ops.arrival_delay_profile(decoded_feed(spark, tables_dir, ["boat", "time"]))


def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat and event-time second, rows a one-second watermark would drop."""
    return ops.late_row_audit(decoded_feed(spark, tables_dir, ["boat", "timestamp"]), 1)


def feed_redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, copies landed twice and payloads sent again."""
    return ops.feed_redelivery_audit(read_table(spark, tables_dir, "boat_feed"))
