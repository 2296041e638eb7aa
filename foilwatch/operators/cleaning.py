"""One trusted row per boat and sample time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.operators.filters import DIRECTION_RANGE, LATITUDE_RANGE, LONGITUDE_RANGE, SPEED_RANGE
from foilwatch.operators.rollups import arrival_ordering
from foilwatch.schema import STRING_COLUMNS, TELEMETRY_COLUMNS

UPPER_CASE = ["boat", "race_number", "opponent"]
LOWER_CASE = ["foiling", "leg", "maneuver"]
PLAUSIBLE = {
    "speed_over_ground_value": SPEED_RANGE, "true_wind_speed_value": SPEED_RANGE,
    "heading_value": DIRECTION_RANGE, "true_wind_direction_value": DIRECTION_RANGE,
    "gnss_position_latitude": LATITUDE_RANGE, "gnss_position_longitude": LONGITUDE_RANGE,
}


def unified(rows: DataFrame) -> DataFrame:
    """Decoded rows with one spelling for each name, NULL for blank text and for
    readings that no sensor can give (the ends of a range are valid)."""
    def text(name: str) -> Column:
        value = F.nullif(F.trim(name), F.lit(""))
        return F.upper(value) if name in UPPER_CASE else F.lower(value) if name in LOWER_CASE else value

    readings = {name: F.when(F.col(name).between(*bounds), F.col(name)) for name, bounds in PLAUSIBLE.items()}
    return rows.withColumns({name: text(name) for name in STRING_COLUMNS} | readings)


def quarantine_reason() -> Column:
    """Why a unified row can't be placed; NULL for one that can."""
    return F.when(F.col("boat").isNull(), "no boat").when(F.col("time").isNull(), "no time")


def merged_messages(rows: DataFrame) -> DataFrame:
    """Unified rows brought to one per boat and time.  Each field is the first
    value that arrived, so a message that is sent again changes only ``messages``."""
    first = {name: F.min_by(name, F.when(F.col(name).isNotNull(), arrival_ordering(name)))
             for name in TELEMETRY_COLUMNS if name not in ("boat", "time")}
    return rows.groupBy("boat", "time").agg(
        F.min("arrival_time").alias("arrival_time"), F.count(F.lit(1)).alias("messages"),
        *[value.alias(name) for name, value in first.items()])
