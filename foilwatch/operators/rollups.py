"""Per-second navigation and race rollups.

The same functions serve batch tables and streaming DataFrames: they group by
key columns and a tumbling window, and every aggregate is decomposable, so
Spark combines partial results on the map side before the one shuffle on
(key, window).  Because the window is part of the key, a hot boat spreads over
as many groups as it has seconds of data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import foiling_flag, leg_ordinal, last_non_null

ONE_SECOND = "1 second"

# Columns averaged into a navigation rollup, besides the speed column.
_NAV_MEANS = [
    ("avg_vmg", "VMG"), ("avg_heading", "heading_value"),
    ("avg_true_wind_direction", "true_wind_direction_value"),
    ("avg_true_wind_speed", "true_wind_speed_value"),
]


def bucket_end(clock: str, size_seconds: int = 1) -> Column:
    """End of the aligned ``size_seconds`` tumbling window holding ``clock``."""
    us = size_seconds * 1_000_000
    return F.timestamp_micros((F.floor(F.unix_micros(clock) / F.lit(us)) + 1) * F.lit(us))


def _window_key(clock: str, size: str, end_col: str | None) -> Column:
    return F.col(end_col) if end_col else F.window(clock, size)


def _window_bounds(size: str = ONE_SECOND, end_col: str | None = None) -> list[Column]:
    if end_col:
        end = F.col(end_col)
        return [(end - F.expr(f"INTERVAL {size}")).alias("window_start"), end.alias("window_end")]
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def navigation_rollup(rows: DataFrame, clock: str, speed_col: str = "VMC",
                      latest_col: str | None = "time", size: str = ONE_SECOND,
                      end_col: str | None = None) -> DataFrame:
    """Navigation summary per boat and tumbling window of ``clock``.

    ``latest_col`` is the column whose greatest value becomes ``timestamp``
    (omitted when None).  Means skip NULLs and are arithmetic, also for
    angles.  ``boat`` is grouped as is, NULL included.  ``end_col`` names a
    precomputed window-end column to group by instead (streams watermark it).
    """
    aggs = []
    if latest_col is not None:
        aggs.append(F.max(latest_col).alias("timestamp"))
    aggs.append(F.avg(speed_col).alias("avg_speed"))
    aggs += [F.avg(src).alias(out) for out, src in _NAV_MEANS]
    aggs += [F.max(foiling_flag("foiling")).alias("is_foiling"),
             F.max(leg_ordinal("leg")).alias("leg")]
    grouped = rows.groupBy(F.col("boat"), _window_key(clock, size, end_col)).agg(*aggs)
    out = ["boat"] + (["timestamp"] if latest_col is not None else [])
    return grouped.select(*out, *_window_bounds(size, end_col), "avg_speed", "avg_vmg", "avg_heading",
                          "avg_true_wind_direction", "avg_true_wind_speed",
                          "is_foiling", "leg")


# Columns carried as the last non-NULL value of a race window.
_RACE_LAST = [
    ("latitude", "gnss_position_latitude"), ("longitude", "gnss_position_longitude"),
    ("leg_name", "leg"), ("distance_to_start", "distance_to_start"),
    ("direction", "direction"), ("bord", "bord"), ("maneuver", "maneuver"),
]


def race_rollup(rows: DataFrame, clock: str, order: Callable[[str], Column],
                size: str = ONE_SECOND, end_col: str | None = None) -> DataFrame:
    """Race summary per boat, race, opponent and tumbling window of ``clock``.

    ``order(column)`` gives the ordering under which a column's last non-NULL
    value is chosen (arrival order for the stream, sample time for files).
    Rows should already pass the race filter.
    """
    last = {out: last_non_null(src, order(src)).alias(out) for out, src in _RACE_LAST}
    grouped = rows.groupBy("boat", "race_number", "opponent",
                           _window_key(clock, size, end_col)).agg(
        F.max("time").alias("timestamp"),
        F.avg("speed_over_ground_value").alias("avg_speed"),
        F.avg("VMG").alias("avg_vmg"),
        F.avg("VMC").alias("avg_vmc"),
        F.avg("heading_value").alias("avg_heading"),
        F.avg("true_wind_direction_value").alias("avg_true_wind_direction"),
        F.avg("true_wind_speed_value").alias("avg_true_wind_speed"),
        F.avg(F.coalesce("TWAvalue", "TWA")).alias("avg_twa"),
        F.avg(F.coalesce("CWAvalue", "CWA")).alias("avg_cwa"),
        last["latitude"], last["longitude"],
        F.avg("gnss_position_latitude").alias("avg_latitude"),
        F.avg("gnss_position_longitude").alias("avg_longitude"),
        F.max(foiling_flag("foiling")).alias("is_foiling"),
        F.max(leg_ordinal("leg")).alias("leg_number"),
        last["leg_name"], last["distance_to_start"],
        F.sum(F.coalesce(F.col("distance_to_prev"), F.lit(0.0))).alias("distance_covered"),
        last["direction"], last["bord"], last["maneuver"],
    )
    return grouped.select(
        "boat", "race_number", "opponent", "timestamp", *_window_bounds(size, end_col),
        "avg_speed", "avg_vmg", "avg_vmc", "avg_heading", "avg_true_wind_direction",
        "avg_true_wind_speed", "avg_twa", "avg_cwa", "latitude", "longitude",
        "avg_latitude", "avg_longitude", "is_foiling", "leg_number", "leg_name",
        "distance_to_start", "distance_covered", "direction", "bord", "maneuver")


def arrival_ordering(_column: str) -> Column:
    """Last value by arrival: arrival time, then broker position."""
    return F.struct(F.col("arrival_time"), F.col("kafka_partition"), F.col("kafka_offset"))


def sample_time_ordering(column: str) -> Column:
    """Last value by sample time, ties going to the greatest value."""
    return F.struct(F.col("time"), F.col(column))
