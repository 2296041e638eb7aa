"""Time-series points built from the rollups, and the dashboard reductions
over them.

A point is ``(measurement, boat, race_number, opponent, field, time, value)``;
a series is everything but time and value, NULL tags comparing as equal.  The
wide rollups stay the primary tables; points are their long form, one per
numeric field.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.functions.labels import (SPEED_BANDS, VMG_BANDS, WIND_BANDS, band, foiling_label,
                                        leg_label)
from foilwatch.operators.filters import lookback_condition
from foilwatch.schema import POINT_COLUMNS, SERIES_TAGS

NAVIGATION_MEASUREMENT = "navigazione"
RACE_MEASUREMENT = "BoatvsBoat"
TAGS = ["boat", "race_number", "opponent"]
NUMERIC_TYPES = ("double", "bigint", "int", "float", "smallint", "tinyint")


def point_time() -> Column:
    """Point time of a rollup row: its timestamp, or its window end."""
    return F.coalesce(F.col("timestamp"), F.col("window_end"))


def numeric_fields(rollup: DataFrame) -> list[str]:
    """Numeric columns of a rollup other than tags and window bounds."""
    skip = {*TAGS, "window_start", "window_end"}
    return [f.name for f in rollup.schema.fields
            if f.name not in skip and f.dataType.simpleString() in NUMERIC_TYPES]


def to_points(rollup: DataFrame, measurement: str) -> DataFrame:
    """One point per rollup row and non-NULL numeric field, keeping the
    row's window start to resolve repeated writes."""
    fields = numeric_fields(rollup)
    tags = [F.col(t) if t in rollup.columns else F.lit(None).cast("string").alias(t) for t in TAGS]
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in fields)
    long = rollup.select(F.lit(measurement).alias("measurement"), *tags,
                         point_time().alias("time"), "window_start",
                         F.expr(f"stack({len(fields)}, {pairs}) AS (field, value)"))
    return long.filter(F.col("value").isNotNull())


def store_points(points: DataFrame) -> DataFrame:
    """Resolve repeated (series, time) so the write of the latest window wins."""
    keys = [*SERIES_TAGS, "time"]
    return (points.groupBy(*keys).agg(F.max_by("value", "window_start").alias("value"))
            .select(*POINT_COLUMNS))


def read_points(spark, path: str, measurement: str | None = None, start: datetime | None = None,
                end: datetime | None = None) -> DataFrame:
    """Stored points as written by the points stream, a repeated series and
    time resolved so the write of the latest window wins.

    Only the partitions of ``measurement`` and of the dates from ``start`` to
    ``end`` (both included) are read, when given.
    """
    points = spark.read.parquet(path)
    if measurement is not None:
        points = points.filter(F.col("measurement") == measurement)
    if start is not None:
        points = points.filter((F.col("date") >= _utc_day(start)) & (F.col("time") >= F.lit(start)))
    if end is not None:
        points = points.filter((F.col("date") <= _utc_day(end)) & (F.col("time") <= F.lit(end)))
    return store_points(points)


def _utc_day(moment: datetime) -> Column:
    return F.lit(moment.astimezone(timezone.utc).date())


def select_series(points: DataFrame, measurement: str, fields: list[str] | None = None,
                  **tags: str) -> DataFrame:
    """Points of one measurement, optionally some fields, with equal tags."""
    cond = F.col("measurement") == measurement
    if fields:
        cond = cond & F.col("field").isin(*fields)
    for tag, value in tags.items():
        cond = cond & (F.col(tag) == value)
    return points.filter(cond)


def relabel_series(points: DataFrame, template: str = "{field} {boat}") -> DataFrame:
    """Replace the field name by a display label built from the series tags,
    e.g. ``"{field} {boat}"``."""
    pieces = []
    for part in re.split(r"(\{\w+\})", template):
        if re.fullmatch(r"\{\w+\}", part):
            pieces.append(F.coalesce(F.col(part[1:-1]).cast("string"), F.lit("")))
        elif part:
            pieces.append(F.lit(part))
    return points.withColumn("field", F.concat(*pieces))


def downsample_last(points: DataFrame, every: str = "1 second") -> DataFrame:
    """Last value per series and aligned bucket, stamped with the bucket end;
    empty buckets give no row."""
    return (points.groupBy(*SERIES_TAGS, F.window("time", every))
            .agg(F.max_by("value", "time").alias("value"))
            .select(*SERIES_TAGS, F.col("window.end").alias("time"), "value"))


def pivot_fields(points: DataFrame, fields: list[str]) -> DataFrame:
    """One row per tags and time, one column per field."""
    return (points.filter(F.col("field").isin(*fields))
            .groupBy(*TAGS, "time").pivot("field", fields).agg(F.max("value"))
            .select(*TAGS, "time", *fields))


def latest_values(points: DataFrame) -> DataFrame:
    """Newest point of every series."""
    return (points.groupBy(*SERIES_TAGS)
            .agg(F.max("time").alias("time"), F.max_by("value", "time").alias("value"))
            .select(*POINT_COLUMNS))


def tag_values(points: DataFrame, now: datetime, recent: timedelta = timedelta(hours=3)
               ) -> DataFrame:
    """Distinct non-NULL boats, flagged when they have a navigation point in
    the recent period; ordered by name."""
    is_recent = ((F.col("measurement") == NAVIGATION_MEASUREMENT)
                 & lookback_condition("time", now, recent))
    return (points.filter(F.col("boat").isNotNull())
            .groupBy("boat").agg(F.max(is_recent).alias("recent"))
            .orderBy("boat"))


def rollup_labels(navigation: DataFrame) -> DataFrame:
    """Leg and foiling codes of navigation rollup rows with display text."""
    return navigation.select("boat", "window_start", "leg", leg_label("leg").alias("leg_label"),
                             "is_foiling", foiling_label("is_foiling").alias("foiling_label"))


def _latest(column: str, condition: Column | None = None) -> Column:
    """Value of ``column`` on the row with the greatest (point time, window
    start) among rows where it is set (and ``condition`` holds)."""
    keep = F.col(column).isNotNull()
    if condition is not None:
        keep = keep & condition
    return F.max_by(F.col(column), F.when(keep, F.struct(F.col("_pt"), F.col("window_start"))))


NAVIGATION_SNAPSHOT_FIELDS = ["avg_true_wind_direction", "avg_heading", "avg_speed",
                              "avg_true_wind_speed", "avg_vmg", "leg", "is_foiling"]


def navigation_snapshot(navigation: DataFrame, now: datetime,
                        lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per boat, the navigation dashboard's current readings with labels and
    colour bands."""
    recent = (navigation.withColumn("_pt", point_time())
              .filter(F.col("boat").isNotNull() & lookback_condition("_pt", now, lookback)))
    latest = recent.groupBy("boat").agg(*[_latest(c).alias(c) for c in NAVIGATION_SNAPSHOT_FIELDS])
    return latest.select(
        "boat", *NAVIGATION_SNAPSHOT_FIELDS,
        leg_label("leg").alias("leg_label"), foiling_label("is_foiling").alias("foiling_label"),
        band("avg_speed", SPEED_BANDS).alias("speed_band"),
        band("avg_vmg", VMG_BANDS).alias("vmg_band"),
        band("avg_true_wind_speed", WIND_BANDS).alias("wind_band"))


def match_snapshot(race: DataFrame, now: datetime) -> DataFrame:
    """For each side of each match, the boat-versus-boat dashboard's current
    values, each over its own lookback: wind 5 min, speed and VMG 10 min,
    foiling and leg 1 h."""
    hour = timedelta(hours=1)
    recent = race.withColumn("_pt", point_time()).filter(lookback_condition("_pt", now, hour))

    def within(minutes: int) -> Column:
        return lookback_condition("_pt", now, timedelta(minutes=minutes))

    latest = recent.groupBy(*TAGS).agg(
        _latest("avg_true_wind_speed", within(5)).alias("wind_speed"),
        _latest("avg_speed", within(10)).alias("speed"),
        _latest("avg_vmg", within(10)).alias("vmg"),
        _latest("is_foiling", within(60)).alias("is_foiling"),
        _latest("leg_number", within(60)).alias("leg_number"))
    return latest.select(
        *TAGS, "wind_speed", "speed", "vmg", "is_foiling", "leg_number",
        foiling_label("is_foiling").alias("foiling_label"),
        leg_label("leg_number").alias("leg_label"),
        band("speed", SPEED_BANDS).alias("speed_band"),
        band("vmg", SPEED_BANDS).alias("vmg_band"))


def match_track(points: DataFrame, now: datetime | None = None,
                lookback: timedelta = timedelta(minutes=3)) -> DataFrame:
    """Both boats' positions per one-second bucket over the recent minutes,
    stamped with the bucket end.  Without ``now`` each match shows its own last
    minutes, up to its latest point."""
    track = points.filter((F.col("measurement") == RACE_MEASUREMENT)
                          & F.col("field").isin("latitude", "longitude"))
    if now is not None:
        track = track.filter(lookback_condition("time", now, lookback))
    else:
        match = [F.col("race_number").alias("_race"), F.least("boat", "opponent").alias("_side_a"),
                 F.greatest("boat", "opponent").alias("_side_b")]
        ends = track.groupBy(*match).agg(F.max("time").alias("_end"))
        same = (F.col("race_number").eqNullSafe(F.col("_race"))
                & F.least("boat", "opponent").eqNullSafe(F.col("_side_a"))
                & F.greatest("boat", "opponent").eqNullSafe(F.col("_side_b")))
        after = F.col("_end") + F.expr("INTERVAL 1 MILLISECOND") - F.lit(lookback)
        track = track.join(ends, same).filter(F.col("time") >= after)

    def last_of(field: str) -> Column:
        return F.max_by(F.col("value"), F.when(F.col("field") == field, F.col("time")))

    return (track.groupBy(*TAGS, F.window("time", "1 second"))
            .agg(last_of("latitude").alias("latitude"), last_of("longitude").alias("longitude"))
            .select(*TAGS, F.col("window.end").alias("time"), "latitude", "longitude"))


def speed_history(points: DataFrame, now: datetime,
                  lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Stored average-speed points of the last hour, for every series."""
    return (points.filter((F.col("field") == "avg_speed") & lookback_condition("time", now, lookback))
            .select("measurement", *TAGS, "time", "value"))
