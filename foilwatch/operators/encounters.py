"""Boats that sailed close to one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilwatch.operators.filters import valid_position_condition
from foilwatch.operators.rollups import arrival_ordering

EARTH_RADIUS_M = 6_371_000.0
# Edge of a grid cell in units of the distance looked for.  Larger cells hold more boats to compare,
# smaller ones more copies of each.
CELL_EDGE = 4


def great_circle_m(latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column) -> Column:
    """Metres between two positions along the surface of a sphere; NULL if a part of them is."""
    north = F.sin(F.radians(latitude_b - latitude_a) / 2)
    east = F.sin(F.radians(longitude_b - longitude_a) / 2)
    half = north * north + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * east * east
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def positions_by_second(rows: DataFrame) -> DataFrame:
    """Each boat's last valid position in each second of sample time; names
    count in upper case without outer spaces."""
    boat = F.upper(F.trim("boat"))
    latest = F.struct(F.col("time"), arrival_ordering("boat"))
    return (rows.filter(F.col("time").isNotNull() & (F.trim("boat") != "") & valid_position_condition())
            .groupBy(boat.alias("boat"), F.date_trunc("second", "time").alias("second"))
            .agg(F.max_by(F.struct(F.col("gnss_position_latitude").alias("latitude"),
                                   F.col("gnss_position_longitude").alias("longitude")), latest).alias("at"))
            .select("boat", "second", "at.latitude", "at.longitude"))


def close_pairs(positions: DataFrame, distance_m: float) -> DataFrame:
    """Pairs of boats at most ``distance_m`` apart in a second, once each.

    Boats meet in cells of a cubic grid around the globe, which has no edge at
    the date line and no narrow cells near the poles.  A boat is copied to the
    cells within half the distance, mostly just its own, so a close pair
    shares the cell of its midpoint and counts only there.
    """
    edge, reach = distance_m * CELL_EDGE, distance_m / 2 * (1 + 1e-6) + 1e-6
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(latitude) * F.cos(longitude), "y": F.cos(latitude) * F.sin(longitude), "z": F.sin(latitude)}
    placed = positions.withColumns({a: c * F.lit(EARTH_RADIUS_M) for a, c in axes.items()})
    for axis in axes:
        low, high = (F.floor((F.col(axis) + side) / edge) for side in (-reach, reach))
        placed = placed.withColumn(f"cell_{axis}", F.explode(F.sequence(low, high)))
    cells = ["second", *(f"cell_{a}" for a in axes)]
    a, b = placed.alias("a"), placed.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in cells]
    midpoint = [F.floor((F.col(f"a.{x}") + F.col(f"b.{x}")) / 2 / edge) == F.col(f"a.cell_{x}") for x in axes]
    met = a.join(b, [*same, F.col("a.boat") < F.col("b.boat")])
    for here in midpoint:
        met = met.filter(here)
    apart = great_circle_m(*(F.col(f"{s}.{c}") for s in "ab" for c in ("latitude", "longitude")))
    return (met.select(F.col("a.boat").alias("boat_a"), F.col("b.boat").alias("boat_b"),
                       F.col("a.second").alias("second"), apart.alias("distance_m"))
            .filter(F.col("distance_m") <= distance_m))


def close_encounters(rows: DataFrame, distance_m: float = 50.0) -> DataFrame:
    """One row per pair of boats and unbroken run of seconds in which both
    have a position and these lie at most ``distance_m`` apart."""
    pairs = close_pairs(positions_by_second(rows), distance_m)
    order = Window.partitionBy("boat_a", "boat_b").orderBy("second")
    run = F.unix_seconds("second") - F.row_number().over(order)
    return (pairs.withColumn("run", run).groupBy("boat_a", "boat_b", "run")
            .agg(F.min("second").alias("started_at"), F.max("second").alias("ended_at"),
                 F.count(F.lit(1)).alias("seconds"), F.min("distance_m").alias("min_distance_m"))
            .drop("run"))
