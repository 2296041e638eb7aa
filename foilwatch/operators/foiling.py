"""Whether a boat is foiling, learned from speed and wind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.operators.filters import SPEED_RANGE

# Knots in a band of boat speed and of wind speed.
SPEED_BAND, WIND_BAND = 2.0, 4.0


def known_state() -> Column:
    """1 for foiling, 0 for displacement, NULL for anything else; case doesn't matter."""
    state = F.lower("foiling")
    return F.when(state == "foiling", 1).when(state == "displacement", 0).cast("bigint")


def _band(reading: str, width: float) -> Column:
    """Number of a reading's band; missing and impossible readings share band -1."""
    return F.when(F.col(reading).between(*SPEED_RANGE), F.floor(F.col(reading) / width)).otherwise(-1).cast("int")


def with_foiling(rows: DataFrame, weight: float = 20.0) -> DataFrame:
    """Decoded rows with their known state, the probability of foiling and the state to show.

    The probability is the share of foiling samples among the *other* boats in
    the same band of boat speed and wind.  Where they have few samples there, it leans
    on their share in the band of boat speed alone, and that on their overall share;
    ``weight`` is how many samples the wider share counts for.  Counts add up, so those of the
    other boats are all counts less the boat's own.
    """
    levels = [["speed_band", "wind_band"], ["speed_band"], []]
    banded = rows.select("kafka_partition", "kafka_offset", "boat", known_state().alias("known_state"),
                         F.coalesce(F.upper(F.trim("boat")), F.lit("")).alias("sailor"),
                         _band("speed_over_ground_value", SPEED_BAND).alias("speed_band"),
                         _band("true_wind_speed_value", WIND_BAND).alias("wind_band"))
    counts = banded.groupBy("sailor", *levels[0]).agg(
        F.count("known_state").alias("known"), F.coalesce(F.sum("known_state"), F.lit(0)).alias("foiling"))
    shares = counts.select("sailor", *levels[0])
    for number, level in enumerate(levels):
        own = counts.groupBy("sailor", *level).agg(F.sum("known").alias("own_n"), F.sum("foiling").alias("own_k"))
        fleet = own.groupBy(*level).agg(F.sum("own_n").alias("all_n"), F.sum("own_k").alias("all_k"))
        # Without a band the fleet is a single row.
        beside = own.join(fleet, level) if level else own.crossJoin(F.broadcast(fleet))
        shares = shares.join(beside.select(
            "sailor", *level, (F.col("all_n") - F.col("own_n")).alias(f"n{number}"),
            (F.col("all_k") - F.col("own_k")).alias(f"k{number}")), ["sailor", *level])
    share = F.try_divide(F.col("k2"), F.col("n2"))
    for number in (1, 0):
        share = (F.col(f"k{number}") + share * weight) / (F.col(f"n{number}") + weight)
    learned = shares.select("sailor", *levels[0], share.alias("probability"))
    guess = F.when(F.col("probability") >= 0.5, 1).when(F.col("probability") < 0.5, 0).cast("bigint")
    return banded.join(learned, ["sailor", *levels[0]]).select(
        "kafka_partition", "kafka_offset", "boat", "known_state", "probability",
        F.coalesce("known_state", guess).alias("is_foiling"))
