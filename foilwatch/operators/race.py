"""Match analytics over decoded race rows and race rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foilwatch.functions.labels import leg_label
from foilwatch.functions.telemetry import foiling_flag, leg_ordinal

MATCH_KEYS = ["boat", "race_number", "opponent"]


def race_summary(race_rows: DataFrame) -> DataFrame:
    """Whole-race summary per boat and match."""
    return race_rows.groupBy(*MATCH_KEYS).agg(
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("samples"),
        F.sum(F.coalesce(F.col("distance_to_prev"), F.lit(0.0))).alias("distance_covered"),
        F.max(leg_ordinal("leg")).alias("max_leg"),
        F.avg(foiling_flag("foiling").cast("double")).alias("foiling_share"),
        F.avg("speed_over_ground_value").alias("avg_speed"),
    )


def foiling_time_by_leg(rollup: DataFrame) -> DataFrame:
    """Foiling windows out of all windows, per boat, match and leg."""
    return (rollup.groupBy(*MATCH_KEYS, "leg_number")
            .agg(F.count(F.lit(1)).alias("windows"),
                 F.count_if(F.col("is_foiling") == 1).alias("foiling_windows"))
            .withColumn("foiling_share", F.col("foiling_windows") / F.col("windows")))


def leg_transitions(rollup: DataFrame) -> DataFrame:
    """First window at which each boat reached each leg of a match."""
    return (rollup.filter(F.col("leg_number") >= 0)
            .groupBy(*MATCH_KEYS, "leg_number")
            .agg(F.min("window_start").alias("reached_at"))
            .withColumn("leg_label", leg_label("leg_number")))


def maneuver_counts(race_rows: DataFrame) -> DataFrame:
    """Tacks, gybes and other flagged maneuvers per boat and match."""
    m = F.col("maneuver")
    return race_rows.groupBy(*MATCH_KEYS).agg(
        F.count_if(m == "tack").alias("tacks"),
        F.count_if(m == "gybe").alias("gybes"),
        F.count_if(m.isNotNull() & (m != "") & ~m.isin("tack", "gybe")).alias("other_maneuvers"),
    )


def wind_by_minute(race_rows: DataFrame) -> DataFrame:
    """Wind measured in each match minute: mean speed, arithmetic and circular
    mean direction (the direction of the summed unit vectors)."""
    twd = F.radians("true_wind_direction_value")
    grouped = (race_rows.filter(F.col("time").isNotNull())
               .groupBy("race_number", F.window("time", "1 minute"))
               .agg(F.count(F.lit(1)).alias("samples"),
                    F.avg("true_wind_speed_value").alias("avg_tws"),
                    F.avg("true_wind_direction_value").alias("avg_twd"),
                    F.sum(F.sin(twd)).alias("_s"), F.sum(F.cos(twd)).alias("_c")))
    direction = F.pmod(F.degrees(F.atan2("_s", "_c")), F.lit(360.0))
    # Opposite unit vectors leave a rounding error in place of nothing.
    cancelled = F.hypot("_s", "_c") < 1e-9 * F.col("samples")
    circ = F.when(F.col("_s").isNull() | cancelled, F.lit(None).cast("double")).otherwise(
        F.when(direction >= 360.0, F.lit(0.0)).otherwise(direction))
    return grouped.select("race_number", F.col("window.start").alias("minute"), "samples",
                          "avg_tws", "avg_twd", circ.alias("circ_twd"))


def head_to_head(rollup: DataFrame) -> DataFrame:
    """A boat and its opponent side by side for each race second.

    Rather than a self join, both sides' rows are grouped under the unordered
    pair (smaller name first) and picked apart with conditional aggregates:
    one shuffle, no join, and seconds where only one side reported survive.
    """
    a = F.least("boat", "opponent")
    b = F.greatest("boat", "opponent")
    keyed = rollup.select("race_number", a.alias("boat_a"), b.alias("boat_b"), "window_start",
                          "boat", "avg_speed", "avg_vmg", "latitude", "longitude")

    def side(name: str, column: str):
        return F.max(F.when(F.col("boat") == F.col(f"boat_{name}"), F.col(column)))

    out = keyed.groupBy("race_number", "boat_a", "boat_b", "window_start").agg(
        side("a", "avg_speed").alias("speed_a"), side("b", "avg_speed").alias("speed_b"),
        side("a", "avg_vmg").alias("vmg_a"), side("b", "avg_vmg").alias("vmg_b"),
        side("a", "latitude").alias("latitude_a"), side("a", "longitude").alias("longitude_a"),
        side("b", "latitude").alias("latitude_b"), side("b", "longitude").alias("longitude_b"))
    return out.withColumn("speed_gap", F.col("speed_a") - F.col("speed_b"))


def leg_split_gaps(transitions: DataFrame) -> DataFrame:
    """Per match, unordered pair of boats and leg: when each side first
    reached the leg and the gap in seconds, negative where ``boat_b`` came first.

    Pairs are formed by grouping on the unordered pair, as in
    :func:`head_to_head`; a leg reached by only one side keeps that side.
    """
    a = F.least("boat", "opponent")
    b = F.greatest("boat", "opponent")
    keyed = transitions.select("race_number", a.alias("boat_a"), b.alias("boat_b"), "leg_number",
                               "leg_label", "boat", "reached_at")
    out = keyed.groupBy("race_number", "boat_a", "boat_b", "leg_number").agg(
        F.max("leg_label").alias("leg_label"),
        F.min(F.when(F.col("boat") == F.col("boat_a"), F.col("reached_at"))).alias("reached_a"),
        F.min(F.when(F.col("boat") == F.col("boat_b"), F.col("reached_at"))).alias("reached_b"))
    gap = (F.unix_micros("reached_b") - F.unix_micros("reached_a")) / F.lit(1e6)
    return out.withColumn("gap_seconds", gap)


# Band widths of the performance polar: knots of true wind speed, degrees of
# true wind angle magnitude.
POLAR_WIND_STEP = 2.0
POLAR_ANGLE_STEP = 10.0


def vmg_polar(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per boat, true-wind-speed band and true-wind-angle band: samples, best
    and mean VMG, and the sketch median of VMG, over rows with both wind
    values and VMG set.  VMG is negative downwind; the best is the fastest
    either way."""
    angle = F.abs(F.coalesce(F.col("TWAvalue"), F.col("TWA")))
    banded = (rows.filter(F.col("true_wind_speed_value").isNotNull() & angle.isNotNull()
                          & F.col("VMG").isNotNull())
              .select("boat", "VMG",
                      (F.floor(F.col("true_wind_speed_value") / POLAR_WIND_STEP) * POLAR_WIND_STEP)
                      .alias("tws_band"),
                      (F.floor(angle / POLAR_ANGLE_STEP) * POLAR_ANGLE_STEP).alias("twa_band")))
    return banded.groupBy("boat", "tws_band", "twa_band").agg(
        F.count(F.lit(1)).alias("samples"), F.max_by("VMG", F.abs("VMG")).alias("best_vmg"),
        F.avg("VMG").alias("mean_vmg"),
        F.percentile_approx("VMG", 0.5, accuracy).alias("median_vmg"))


def maneuver_loss(rows: DataFrame, seconds: int = 10) -> DataFrame:
    """Per tack or gybe, mean speed and VMG in the ``seconds`` before and
    after it, the losses, and its rank by VMG lost among the boat's maneuvers
    of that kind.

    Samples meet maneuvers in slices of ``seconds``: a maneuver looks at its
    own slice and the two beside it, so a boat's samples spread over tasks.
    """
    span = seconds * 1_000_000
    timed = rows.filter(F.col("time").isNotNull() & F.col("boat").isNotNull())
    piece = F.floor(F.unix_micros("time") / span)
    maneuvers = (timed.filter(F.col("maneuver").isin("tack", "gybe")).select("boat", "time", "maneuver").distinct()
                 .withColumn("_slice", F.explode(F.sequence(piece - 1, piece + 1))))
    samples = timed.select("boat", piece.alias("_slice"), F.unix_micros("time").alias("_at"),
                           F.col("speed_over_ground_value").alias("_speed"), F.abs("VMG").alias("_vmg"))
    ahead = F.col("_at") - F.unix_micros("time")
    before, after = (ahead >= -span) & (ahead < 0), (ahead > 0) & (ahead <= span)
    means = maneuvers.join(samples, ["boat", "_slice"]).groupBy("boat", "time", "maneuver").agg(
        *[F.avg(F.when(when, F.col(f"_{name}"))).alias(f"{name}_{side}")
          for name in ("speed", "vmg") for side, when in (("before", before), ("after", after))])
    lost = means.withColumns({f"{name}_loss": F.round(F.col(f"{name}_before") - F.col(f"{name}_after"), 9)
                              for name in ("speed", "vmg")})
    costliest = Window.partitionBy("boat", "maneuver").orderBy(F.desc_nulls_last("vmg_loss"))
    rank = F.when(F.col("vmg_loss").isNotNull(), F.rank().over(costliest)).cast("bigint")
    return lost.select("boat", "time", "maneuver", "speed_before", "speed_after", "speed_loss",
                       "vmg_before", "vmg_after", "vmg_loss", rank.alias("cost_rank"))


def match_rows(rows: DataFrame) -> DataFrame:
    """Timed rows of boats in a match, with its boats as ``boat_a`` and ``boat_b``
    in the order of their names.  Names count in upper case without outer spaces."""
    names = {name: F.upper(F.trim(name)) for name in ("boat", "race_number", "opponent")}
    return rows.withColumns(names).filter(
        "time IS NOT NULL AND boat != '' AND race_number != '' AND opponent != '' AND boat != opponent").withColumns(
        {"boat_a": F.least("boat", "opponent"), "boat_b": F.greatest("boat", "opponent")})


def match_standings(rows: DataFrame) -> DataFrame:
    """Per boat, its place by wins, and its matches won, lost, drawn and
    undecided, with the mean lead in seconds where both boats finished.

    A boat finishes at its first sample after the race; the earlier or only
    finisher wins.
    """
    finish = F.when(F.col("leg") == "postrace", F.unix_micros("time"))
    matches = match_rows(rows).groupBy("race_number", "boat_a", "boat_b").agg(
        F.min(F.when(F.col("boat") == F.col("boat_a"), finish)).alias("finish_a"),
        F.min(F.when(F.col("boat") == F.col("boat_b"), finish)).alias("finish_b"))
    sides = matches.selectExpr("stack(2, boat_a, finish_a, finish_b, boat_b, finish_b, finish_a) AS (boat, own, other)")
    boats = sides.groupBy("boat").agg(
        F.count("*").alias("matches"),
        F.expr("count_if(own < other OR (own IS NOT NULL AND other IS NULL))").alias("wins"),
        F.expr("count_if(own > other OR (own IS NULL AND other IS NOT NULL))").alias("losses"),
        F.expr("count_if(own = other)").alias("draws"),
        F.expr("count_if(own IS NULL AND other IS NULL)").alias("undecided"),
        F.expr("avg(CASE WHEN own < other THEN (other - own) / 1000000 END)").alias("mean_margin_s"))
    # One row per boat of the fleet passes through this window.
    place = F.rank().over(Window.orderBy(F.desc("wins"))).cast("bigint")
    return boats.select("boat", place.alias("place"), "matches", "wins", "losses", "draws", "undecided", "mean_margin_s")
