"""Recorded tracks on a common clock of whole seconds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilwatch.operators.filters import valid_position_condition

# Seconds of a track that one window orders.
PIECE_SECONDS = 600
_SECOND = 1_000_000
_VALUES = ["latitude", "longitude", "speed"]


def track_samples(rows: DataFrame, track: Sequence[str]) -> DataFrame:
    """One sample per track and time, the mean of the rows that share it
    (NULLs aside); ``at`` is its time in microseconds."""
    return (rows.filter(F.col("time").isNotNull() & valid_position_condition())
            .groupBy(*track, F.unix_micros("time").alias("at"))
            .agg(F.avg("gnss_position_latitude").alias("latitude"),
                 F.avg("gnss_position_longitude").alias("longitude"),
                 F.avg("speed_over_ground_value").alias("speed")))


def with_next_sample(samples: DataFrame, track: Sequence[str]) -> DataFrame:
    """Adds ``next``, the following sample of the same track (NULL for its last).

    Samples are ordered within ten minutes at a time.  The last one of such a
    piece gets the first of the next piece that has any, so a long track is
    spread over many tasks.
    """
    sample = F.struct("at", *_VALUES)
    pieces = samples.withColumn("piece", F.floor(F.col("at") / (PIECE_SECONDS * _SECOND)))
    keys = [*track, "piece"]
    firsts = (pieces.groupBy(*keys).agg(F.min_by(sample, "at").alias("first"))
              .select(*[F.col(k).alias(f"_{k}") for k in keys],
                      F.lead("first").over(Window.partitionBy(*track).orderBy("piece")).alias("_after")))
    within = Window.partitionBy(*keys).orderBy("at")
    return (pieces.withColumn("_next", F.lead(sample).over(within))
            .join(firsts, [F.col(k) == F.col(f"_{k}") for k in keys])
            .withColumn("next", F.coalesce("_next", "_after"))
            .drop("_next", "_after", "piece", *[f"_{k}" for k in keys]))


def resample_tracks(rows: DataFrame, max_gap_seconds: float = 5.0, track: Sequence[str] = ("source_file",)) -> DataFrame:
    """Position and speed of every track (rows alike in the columns ``track``) at each whole second that is a
    sample's time or lies between two neighbouring samples at most
    ``max_gap_seconds`` apart, interpolated linearly in time.  Longer gaps
    stay empty, and a speed is NULL where one that it needs is."""
    own = F.when(F.col("at") % _SECOND == 0, F.array("at")).otherwise(F.array().cast("array<bigint>"))
    first = (F.floor(F.col("at") / _SECOND) + 1) * _SECOND
    last = (F.ceil(F.col("next.at") / _SECOND) - 1) * _SECOND
    bridged = (F.col("next.at") - F.col("at") <= int(max_gap_seconds * _SECOND)) & (first <= last)
    between = F.when(bridged, F.sequence(first, last, F.lit(_SECOND).cast("bigint"))).otherwise(
        F.array().cast("array<bigint>"))
    share = (F.col("second") - F.col("at")) / (F.col("next.at") - F.col("at"))

    def value(name: str) -> Column:
        moved = F.col(name) + (F.col(f"next.{name}") - F.col(name)) * share
        return F.when(F.col("second") == F.col("at"), F.col(name)).otherwise(moved).alias(name)

    return (with_next_sample(track_samples(rows, track), track)
            .withColumn("second", F.explode(F.concat(own, between)))
            .select(*track, F.timestamp_micros("second").alias("time"), *map(value, _VALUES)))
