"""Foiling states filled in from other boats."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from foilwatch.operators.foiling import with_foiling
from foilwatch.plans.race import foiling_fill

ROWS = ("kafka_partition int, kafka_offset long, arrival_time timestamp, boat string, foiling string, "
        "speed_over_ground_value double, true_wind_speed_value double")


def _filled(spark, *rows):
    at = datetime(2026, 5, 1)
    df = spark.createDataFrame([(0, k, at, *r) for k, r in enumerate(rows)], ROWS)
    return {r.kafka_offset: r for r in with_foiling(df).collect()}


def test_a_boat_does_not_learn_from_itself(spark):
    # A and its other spellings always foil, B never does: each gets what the other one did.
    filled = _filled(spark, ("A", "Foiling", 30.0, 15.0), (" a ", "foiling", 30.0, 15.0), ("a", None, 30.0, 15.0),
                     ("B", "displacement", 30.0, 15.0), ("B", " foiling", None, 99.0))
    assert [filled[k].known_state for k in range(5)] == [1, 1, None, 0, None]
    assert [filled[k].probability for k in range(5)] == [0.0, 0.0, 0.0, 1.0, 1.0]
    assert [filled[k].is_foiling for k in range(5)] == [1, 1, 0, 0, 1]


def test_without_other_boats_nothing_is_learned(spark):
    filled = _filled(spark, (None, "foiling", 30.0, 15.0), ("  ", None, 30.0, 15.0))
    assert [(r.probability, r.is_foiling) for _, r in sorted(filled.items())] == [(None, 1), (None, None)]


def test_better_than_the_overall_share(spark, sf01):
    filled = foiling_fill(spark, sf01).cache()
    known = filled.filter("known_state IS NOT NULL")
    share = known.agg(F.avg("known_state")).first()[0]
    error, plain = known.agg(F.avg((F.col("probability") - F.col("known_state")) ** 2),
                             F.avg((F.col("known_state") - share) ** 2)).first()
    print(f"mean squared error {error:.4f}, of the share {plain:.4f}")
    assert error < plain
    assert filled.filter("probability IS NULL OR is_foiling IS NULL").count() == 0
