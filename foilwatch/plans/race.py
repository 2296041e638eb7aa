"""Match analytics jobs: whole-race summaries, legs, maneuvers, wind and the
head-to-head view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foilwatch.operators import race as ops
from foilwatch.operators.encounters import close_encounters as encounters
from foilwatch.operators.filters import race_rows, valid_sensors
from foilwatch.operators.foiling import with_foiling
from foilwatch.operators.match_lead import match_lead as lead_by_second
from foilwatch.operators.speed_target import speed_against_fleet
from foilwatch.plans.telemetry import RACE_INPUT, decoded_feed
from foilwatch.plans.telemetry import race_rollup as race_rollup_rows

# Fields the polar reads (sensor checks included).
POLAR_INPUT = ["boat", "speed_over_ground_value", "heading_value", "true_wind_speed_value",
               "true_wind_direction_value", "TWA", "TWAvalue", "VMG"]


def race_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat and match: time span, samples, distance sailed, furthest leg,
    foiling share and mean speed."""
    return ops.race_summary(race_rows(decoded_feed(spark, tables_dir, RACE_INPUT)))


def foiling_time_by_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, match and leg: one-second windows spent foiling out of all."""
    return ops.foiling_time_by_leg(race_rollup_rows(spark, tables_dir))


def leg_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat and match, the first second at which each leg was reached."""
    return ops.leg_transitions(race_rollup_rows(spark, tables_dir))


def maneuver_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat and match: samples flagged as tack, gybe or another maneuver."""
    return ops.maneuver_counts(race_rows(decoded_feed(spark, tables_dir, RACE_INPUT)))


def wind_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and minute: mean wind speed and the arithmetic and circular
    mean wind direction."""
    return ops.wind_by_minute(race_rows(decoded_feed(spark, tables_dir, RACE_INPUT)))


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and second, both boats side by side."""
    return ops.head_to_head(race_rollup_rows(spark, tables_dir))


def leg_split_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and leg, when each boat reached it and the gap between them."""
    return ops.leg_split_gaps(ops.leg_transitions(race_rollup_rows(spark, tables_dir)))


def vmg_polar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat, wind-speed band and wind-angle band: the fleet's VMG polar
    over rows passing the sensor checks."""
    rows = valid_sensors(decoded_feed(spark, tables_dir, POLAR_INPUT))
    return ops.vmg_polar(rows)


def maneuver_loss(spark: SparkSession, tables_dir: str, seconds: int = 10) -> DataFrame:
    """Per tack or gybe, the speed and VMG lost between the seconds before
    and after it, ranked by cost."""
    fields = ["boat", "time", "maneuver", "speed_over_ground_value", "VMG"]
    return ops.maneuver_loss(decoded_feed(spark, tables_dir, fields), seconds)


def match_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fleet's standings over all matches: wins, losses and margins."""
    return ops.match_standings(decoded_feed(spark, tables_dir, ["boat", "time", "race_number", "opponent", "leg"]))


def close_encounters(spark: SparkSession, tables_dir: str, distance_m: float = 50.0) -> DataFrame:
    """Every stretch in which two boats sailed within ``distance_m`` of each
    other, opponents or not, with their least distance."""
    rows = decoded_feed(spark, tables_dir, ["time", "boat", "gnss_position_latitude", "gnss_position_longitude"])
    return encounters(rows, distance_m)


def speed_target_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boat and leg, the speed reached against the speed that the other
    boats would reach in the same wind."""
    rows = valid_sensors(decoded_feed(spark, tables_dir, [*POLAR_INPUT, "leg"])).filter("TWA IS NOT NULL")
    return speed_against_fleet(rows)


def match_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per match and second, which boat leads, by how many metres along the
    course, and whether the lead has just changed."""
    fields = ["boat", "time", "race_number", "opponent", "leg", "race_course_course_axis",
              "gnss_position_latitude", "gnss_position_longitude", "speed_over_ground_value"]
    return lead_by_second(decoded_feed(spark, tables_dir, fields))


def foiling_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded message with its foiling state, missing ones filled in from
    what other boats do at that speed and wind."""
    return with_foiling(decoded_feed(spark, tables_dir, [
        "boat", "foiling", "speed_over_ground_value", "true_wind_speed_value"]))
