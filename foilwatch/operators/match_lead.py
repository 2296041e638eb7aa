"""Which boat of a match leads, second by second."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import last_non_null, leg_ordinal
from foilwatch.operators.encounters import EARTH_RADIUS_M
from foilwatch.operators.ordered import with_last_earlier
from foilwatch.operators.race import match_rows
from foilwatch.operators.resample import resample_tracks
from foilwatch.operators.rollups import arrival_ordering

MATCH = ["race_number", "boat_a", "boat_b"]
SIDE = [*MATCH, "boat"]
_SECOND = 1_000_000


def boats_by_second(rows: DataFrame) -> DataFrame:
    """Each boat of a match at whole seconds (``at``, in microseconds): its position, and
    the last leg and course axis that it had reported by then."""
    sailed = match_rows(rows)
    positions = resample_tracks(sailed, track=SIDE).select(
        *SIDE, F.unix_micros("time").alias("at"), "latitude", "longitude")
    ordinal, latest = leg_ordinal("leg"), F.struct("time", arrival_ordering("time"))
    # A report counts from the first whole second that does not lie before it.
    reports = sailed.groupBy(*SIDE, (F.ceil(F.unix_micros("time") / _SECOND) * _SECOND).alias("at")).agg(
        last_non_null(F.when(ordinal >= 0, ordinal), latest).alias("leg"),
        last_non_null("race_course_course_axis", latest).alias("axis"))
    values = ["latitude", "longitude", "leg", "axis"]
    seconds = (positions.unionByName(reports, allowMissingColumns=True)
               .groupBy(*SIDE, "at").agg(*[F.max(v).alias(v) for v in values]))
    known = with_last_earlier(seconds, SIDE, "at", {"_leg": F.col("leg"), "_axis": F.col("axis")})
    return (known.withColumns({"leg": F.coalesce("leg", "_leg"), "axis": F.coalesce("axis", "_axis")})
            .drop("_leg", "_axis").filter(F.col("latitude").isNotNull()))


def metres_ahead() -> Column:
    """How far boat a lies from boat b in the direction that a's leg is sailed in."""
    eastward = F.col("longitude_a") - F.col("longitude_b")
    eastward = eastward - F.floor((eastward + 180) / 360) * 360
    north = F.radians(F.col("latitude_a") - F.col("latitude_b")) * EARTH_RADIUS_M
    east = F.radians(eastward) * F.cos(F.radians((F.col("latitude_a") + F.col("latitude_b")) / 2)) * EARTH_RADIUS_M
    axis = F.radians("axis_a")
    upwind = north * F.cos(axis) + east * F.sin(axis)
    return F.when(F.col("leg_a") % 2 == 0, -upwind).otherwise(upwind)


def match_lead(rows: DataFrame) -> DataFrame:
    """One row per match and second at which both boats have a position and sail
    one of the nine legs: who leads, by how many metres along the course when both
    are on the same leg, and whether the lead has changed hands."""
    boats = boats_by_second(rows).filter(F.col("leg").between(1, 9))
    sides = [F.max(F.when(F.col("boat") == F.col(f"boat_{side}"), F.col(v))).alias(f"{v}_{side}")
             for side in "ab" for v in ("latitude", "longitude", "leg", "axis")]
    both = boats.groupBy(*MATCH, "at").agg(*sides).filter("leg_a IS NOT NULL AND leg_b IS NOT NULL")
    lead = F.when(F.col("leg_a") == F.col("leg_b"), metres_ahead())
    ahead = F.when(F.col("leg_a") != F.col("leg_b"), F.col("leg_a") - F.col("leg_b")).otherwise(F.col("lead_m"))
    led = (both.withColumn("lead_m", lead)
           .withColumn("leader", F.when(ahead > 0, F.col("boat_a")).when(ahead < 0, F.col("boat_b")))
           .select(*MATCH, "at", "leader", "lead_m"))
    changed = F.coalesce(F.col("leader") != F.col("_before"), F.lit(False))
    return with_last_earlier(led, MATCH, "at", {"_before": F.col("leader")}).select(
        *MATCH, F.timestamp_micros("at").alias("time"), "leader", "lead_m", changed.alias("lead_changed"))
