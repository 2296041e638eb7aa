"""Row filters used by the stream jobs, the profiler and the dashboards.

Range checks are inclusive at both ends and a NULL operand fails them.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plausible sensor ranges: speeds in knots, directions in degrees.
SPEED_RANGE = (0.0, 60.0)
DIRECTION_RANGE = (0.0, 360.0)
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

# Leg values outside the racing part of a track.
NON_RACING_LEGS = ["prestart", "postrace"]


def in_range(c: str | Column, bounds: tuple[float, float]) -> Column:
    """Inclusive range check; NULL gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.between(bounds[0], bounds[1]), F.lit(False))


def has_boat() -> Column:
    return F.col("boat").isNotNull() & (F.col("boat") != "")


def valid_sensors_condition() -> Column:
    """A named boat with speed and wind speed in 0..60 and heading and wind
    direction in 0..360."""
    return (has_boat()
            & in_range("speed_over_ground_value", SPEED_RANGE)
            & in_range("true_wind_speed_value", SPEED_RANGE)
            & in_range("heading_value", DIRECTION_RANGE)
            & in_range("true_wind_direction_value", DIRECTION_RANGE))


def valid_sensors(df: DataFrame) -> DataFrame:
    return df.filter(valid_sensors_condition())


def valid_position_condition() -> Column:
    return (in_range("gnss_position_latitude", LATITUDE_RANGE)
            & in_range("gnss_position_longitude", LONGITUDE_RANGE))


def race_row_condition() -> Column:
    """Rows of an active match ('' passes) with a plausible position."""
    return (F.col("boat").isNotNull() & F.col("race_number").isNotNull()
            & F.col("opponent").isNotNull() & valid_position_condition())


def race_rows(df: DataFrame) -> DataFrame:
    return df.filter(race_row_condition())


def racing_leg_condition(leg: str = "leg") -> Column:
    """Rows the profiler keeps: a leg that is set and not before or after the
    race (case-sensitive)."""
    return F.col(leg).isNotNull() & ~F.col(leg).isin(*NON_RACING_LEGS)


def lookback_condition(time_col: str | Column, now: datetime, duration: timedelta) -> Column:
    """Time in ``[now - duration, now)``."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return (c >= F.lit(now - duration)) & (c < F.lit(now))
