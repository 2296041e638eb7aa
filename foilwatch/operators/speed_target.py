"""The speed that the fleet reaches in given wind, and how each boat compares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPEED = "speed_over_ground_value"


def wind_terms() -> list[Column]:
    """What the expected speed is a weighted sum of: products of powers of the
    wind speed and of multiples of the wind angle's cosine."""
    wind, angle = F.col("true_wind_speed_value") / 20, F.radians(F.abs("TWA"))
    return [power * turn for power in (F.lit(1.0), wind, wind * wind)
            for turn in (F.lit(1.0), F.cos(angle), F.cos(angle * 2), F.cos(angle * 3))]


def solved(system: Column, size: int) -> Column:
    """Solution of linear equations, an array of rows with the right side last,
    by elimination.  The matrix is positive definite, so no row needs to move."""
    def eliminate(rows: Column, k: Column) -> Column:
        pivot = F.get(rows, k)
        return F.transform(rows, lambda row, i: F.when(
            i == k, F.transform(row, lambda x: x / F.get(pivot, k))).otherwise(
            F.zip_with(row, pivot, lambda x, y: x - y * F.get(row, k) / F.get(pivot, k))))

    steps = F.sequence(F.lit(0), F.lit(size - 1))
    return F.aggregate(steps, system, eliminate, lambda rows: F.transform(rows, lambda row: F.get(row, F.lit(size))))


def speed_against_fleet(rows: DataFrame, ridge: float = 1.0) -> DataFrame:
    """Per boat and leg, the mean speed and the one expected from the wind by
    a least-squares model of all other boats.

    The model needs only sums of products, which add up: those of the other
    boats are all sums less the boat's own.  As the model is linear, the mean
    of the expected speeds is the expected speed of the mean terms.  So one
    pass over the rows gives a row of sums per boat and leg, and all else works
    on these.  ``ridge`` steadies terms that few rows tell apart.
    """
    terms = wind_terms()
    size = len(terms)
    named = rows.select("boat", "leg", F.col(SPEED).alias("y"), *[t.alias(f"t{k}") for k, t in enumerate(terms)])
    products = [F.sum(F.col(f"t{i}") * F.col(f"t{j}")) for i in range(size) for j in range(i, size)]
    sums = named.groupBy("boat", "leg").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("y").alias("speed"),
        F.array(*[F.sum(f"t{k}") for k in range(size)]).alias("terms"),
        F.array(*products).alias("products"),
        F.array(*[F.sum(F.col(f"t{k}") * F.col("y")) for k in range(size)]).alias("targets"))
    width = size * (size + 1) // 2 + size + 1
    all_sums = F.concat("products", "targets", F.array(F.col("samples").cast("double")))

    def added(table: DataFrame, *keys: str) -> DataFrame:
        total = F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")
        return table.groupBy(*keys).agg(total)

    boats = added(sums.select("boat", all_sums.alias("sums")), "boat")
    fleet = added(boats).select(F.col("sums").alias("fleet"))

    # The fleet's sums are a single row.
    others = boats.crossJoin(F.broadcast(fleet)).select(
        F.col("boat").alias("_boat"), F.zip_with("fleet", "sums", lambda every, own: every - own).alias("others"))
    place = {(i, j): k for k, (i, j) in enumerate((i, j) for i in range(size) for j in range(i, size))}
    system = F.array(*[
        F.array(*[F.col("others")[place[min(i, j), max(i, j)]] + (ridge if i == j else 0.0) for j in range(size)],
                F.col("others")[len(place) + i])
        for i in range(size)])
    has_others = F.col("others")[width - 1] > 0.5
    models = others.select("_boat", F.when(has_others, solved(system, size)).alias("weights"))
    weighted = F.aggregate(F.zip_with("terms", "weights", lambda t, w: t * w), F.lit(0.0), lambda a, x: a + x)
    return (sums.join(models, F.col("boat").eqNullSafe(F.col("_boat")))
            .select("boat", "leg", "samples", (F.col("speed") / F.col("samples")).alias("avg_speed"),
                    (weighted / F.col("samples")).alias("expected_speed"))
            .withColumn("speed_ratio", F.try_divide("avg_speed", "expected_speed")))
