"""The rollup topics: rollups as messages, and messages as time-series points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import iso_time_sql
from foilwatch.operators.timeseries import NAVIGATION_MEASUREMENT, RACE_MEASUREMENT, TAGS
from foilwatch.schema import POINT_COLUMNS, SERIES_TAGS
from foilwatch.sources.feed import is_json_object, parse_payloads

NAVIGATION_TOPIC = "boat_data_navigation"
RACE_TOPIC = "boat_race_data"
# Measurement and tags of each topic's points.
TOPIC_POINTS = {NAVIGATION_TOPIC: (NAVIGATION_MEASUREMENT, ["boat"]), RACE_TOPIC: (RACE_MEASUREMENT, TAGS)}
# What orders repeated writes of a point: arrival, then broker position.
WRITE_ORDER = ["record_time", "kafka_partition", "kafka_offset"]
# The stored table of points.
STORED_POINTS = ("measurement string, boat string, race_number string, opponent string, field string, time timestamp, "
                 "value double, record_time timestamp, kafka_partition bigint, kafka_offset bigint, date date")


def rollup_messages(rollup: DataFrame, topic: str) -> DataFrame:
    """Rollup rows as messages of a topic: one JSON object with all columns
    under their names, NULLs included and times as ISO-8601 UTC text."""
    options = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    tags = [F.col(t) if t in rollup.columns else F.lit(None).cast("string").alias(t) for t in TAGS]
    return rollup.select(F.lit(topic).alias("topic"), *tags, "window_start",
                         F.to_json(F.struct(*rollup.columns), options).alias("value"))


def message_points(records: DataFrame) -> DataFrame:
    """A point for every JSON number at the top of a rollup message, whatever
    its key, with the broker position of the record.

    Keys are not known in advance: the message is read as a variant, and
    the type of each value decides.  Its ``timestamp``, else its ``window_end``,
    is the point's time.  Other topics, messages without a readable time and
    payloads that are not one JSON object give nothing.
    """
    parsed = (parse_payloads(records, columns=["timestamp", *TAGS])
              .filter(is_json_object() & F.col("topic").isin(*TOPIC_POINTS))
              .withColumn("message", F.try_parse_json("payload")))
    window_end = "try_variant_get(message, '$.window_end', 'string')"
    time = F.expr(f"coalesce({iso_time_sql('msg.timestamp')}, {iso_time_sql(window_end)})")
    measurement, reserved = F.lit(None).cast("string"), F.array().cast("array<string>")
    tags = {t: F.lit(None).cast("string") for t in TAGS}
    for topic, (name, names) in TOPIC_POINTS.items():
        here = F.col("topic") == topic
        measurement = F.when(here, name).otherwise(measurement)
        reserved = F.when(here, F.array(*map(F.lit, ["timestamp", *names]))).otherwise(reserved)
        tags |= {t: F.when(here, F.col(f"msg.{t}")).otherwise(tags[t]) for t in names}
    is_number = F.expr("schema_of_variant(item) RLIKE '^(BIGINT|DECIMAL|DOUBLE)'")
    return (parsed.select(measurement.alias("measurement"), *[c.alias(t) for t, c in tags.items()],
                          time.alias("time"), reserved.alias("reserved"), *WRITE_ORDER,
                          F.expr("explode(try_variant_get(message, '$', 'map<string,variant>')) AS (field, item)"))
            .filter(F.col("time").isNotNull() & ~F.array_contains("reserved", F.col("field")) & is_number)
            .withColumn("value", F.expr("CAST(item AS DOUBLE)"))
            .select(*POINT_COLUMNS, *WRITE_ORDER))


def last_written(points: DataFrame) -> DataFrame:
    """Each series and time once, with the value that was written last."""
    return (points.groupBy(*SERIES_TAGS, "time")
            .agg(F.max_by("value", F.struct(*WRITE_ORDER)).alias("value")).select(*POINT_COLUMNS))


def minute(time: str) -> Column:
    """Start of the minute that an instant lies in."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / 60_000_000) * 60_000_000)


def minute_summaries(points: DataFrame) -> DataFrame:
    """What each series held in each minute; ``points`` has a series and time once."""
    return points.groupBy(*SERIES_TAGS, minute("time").alias("minute")).agg(
        F.count(F.lit(1)).alias("points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.max_by("value", "time").alias("last_value"))


def touched_minutes(writes: DataFrame, portion: int) -> DataFrame:
    """All writes, old and new, to the series and minutes that a portion wrote to."""
    keys = [*SERIES_TAGS, "date", "minute"]
    timed = writes.withColumn("minute", minute("time"))
    new = timed.filter(F.col("portion") == portion).select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return timed.join(new, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_semi").drop("minute")
