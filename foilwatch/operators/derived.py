"""Wind angles, VMG, distances and maneuvers from a track's raw readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.operators.encounters import great_circle_m
from foilwatch.operators.filters import valid_position_condition
from foilwatch.operators.ordered import with_last_earlier

READINGS = ["heading_value", "gnss_position_latitude", "gnss_position_longitude", "speed_over_ground_value",
            "true_wind_direction_value", "race_course_course_axis"]
METRES_PER_NAUTICAL_MILE = 1852.0


def angle_between(direction: str, reference: str) -> Column:
    """Degrees from ``reference`` to ``direction`` in [-180, 180), computed to six decimals."""
    angle = F.round(F.col(direction) - F.col(reference), 6)
    return angle - F.floor((angle + 180) / 360) * 360


def derived_fields(rows: DataFrame) -> DataFrame:
    """What a track's own instruments would derive, one row per file and sample time.

    Rows of a file that share a time are one sample with the greatest value of
    each reading.  Rows without time or a valid position are left out, and what
    lacks an input is NULL.  A boat changes its side (``bord``) in a tack when it
    then sails upwind, else in a gybe.
    """
    samples = (rows.filter(F.col("time").isNotNull() & valid_position_condition())
               .groupBy("source_file", F.unix_micros("time").alias("at")).agg(*[F.max(r).alias(r) for r in READINGS])
               .withColumns({"TWA": angle_between("true_wind_direction_value", "heading_value"),
                             "CWA": angle_between("heading_value", "race_course_course_axis")})
               .withColumn("bord", F.when(F.col("TWA") > 0, "starboard").when(F.col("TWA") < 0, "port")))
    latitude, longitude = "gnss_position_latitude", "gnss_position_longitude"
    linked = with_last_earlier(samples, ["source_file"], "at", {
        "prev": F.struct("at", latitude, longitude), "prev_bord": F.col("bord")})
    seconds = (F.col("at") - F.col("prev.at")) / 1_000_000
    metres = great_circle_m(F.col(f"prev.{latitude}"), F.col(f"prev.{longitude}"), F.col(latitude), F.col(longitude))
    made_good = {name: F.round(F.col("speed_over_ground_value") * F.cos(F.radians(angle)), 6)
                 for name, angle in (("VMG", "TWA"), ("VMC", "CWA"))}
    turned = F.when(F.col("bord") != F.col("prev_bord"), F.when(F.col("TWA").between(-90, 90), "tack").otherwise("gybe"))
    return linked.withColumns({**made_good, "time_to_prev": seconds, "distance_to_prev": metres}).select(
        "source_file", F.timestamp_micros("at").alias("time"), "TWA", "CWA", "VMG", "VMC", "time_to_prev",
        "distance_to_prev",
        (F.col("distance_to_prev") / METRES_PER_NAUTICAL_MILE * 3600 / F.col("time_to_prev"))
        .alias("speed_over_ground_calculated"),
        "bord", turned.alias("maneuver"))
