"""Data-quality and delivery analytics over the telemetry feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import parse_event_time
from foilwatch.operators.filters import (DIRECTION_RANGE, SPEED_RANGE, has_boat, in_range,
                                         valid_position_condition)
from foilwatch.operators.ordered import percentiles_of_counts, running_max_before
from foilwatch.schema import FEED_COLUMNS
from foilwatch.sources.feed import is_json_object, parse_payloads


def sensor_validity_counts(rows: DataFrame) -> DataFrame:
    """Per boat, how many samples fail each validation rule of the stream jobs."""
    return rows.groupBy("boat").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~in_range("speed_over_ground_value", SPEED_RANGE)).alias("bad_speed"),
        F.count_if(~in_range("true_wind_speed_value", SPEED_RANGE)).alias("bad_wind_speed"),
        F.count_if(~in_range("heading_value", DIRECTION_RANGE)).alias("bad_heading"),
        F.count_if(~in_range("true_wind_direction_value", DIRECTION_RANGE)).alias("bad_wind_direction"),
        F.count_if(~valid_position_condition()).alias("bad_position"),
        F.count_if(F.col("time").isNull()).alias("no_time"),
        F.count_if(parse_event_time("timestamp").isNull()).alias("no_event_time"),
    )


def silent_boats(rows: DataFrame, now: datetime, gap: timedelta) -> DataFrame:
    """Each named boat's last arrival at or before ``now`` and whether it has
    been silent for longer than ``gap``."""
    seen = rows.filter(has_boat() & (F.col("arrival_time") <= F.lit(now)))
    return (seen.groupBy("boat")
            .agg(F.max("arrival_time").alias("last_arrival"), F.max("time").alias("last_time"))
            .withColumn("silent", F.lit(now) - F.col("last_arrival") > F.lit(gap)))


def boat_sessions(rows: DataFrame, gap_seconds: int = 30) -> DataFrame:
    """Split each boat's samples into sessions separated by silences longer
    than ``gap_seconds``.

    Rows are first reduced to buckets of ``gap_seconds`` per boat (min time,
    max time, count).  No silence longer than the gap fits inside a bucket, so
    session breaks can only fall between buckets; sessionising the buckets
    gives the same sessions while the ordered scan per boat sees at most one
    row per bucket, however many samples a boat sends.
    """
    gap_us = gap_seconds * 1_000_000
    micros = F.unix_micros("time")
    buckets = (rows.filter(F.col("time").isNotNull())
               .groupBy("boat", F.floor(micros / F.lit(gap_us)).alias("_bucket"))
               .agg(F.min("time").alias("_first"), F.max("time").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    by_boat = Window.partitionBy("boat").orderBy("_bucket")
    prev_last = F.lag("_last").over(by_boat)
    starts = F.when(prev_last.isNull() | (F.unix_micros("_first") - F.unix_micros(prev_last)
                                          > F.lit(gap_us)), 1).otherwise(0)
    numbered = buckets.withColumn("_start", starts).withColumn(
        "_session", F.sum("_start").over(by_boat.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("boat", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"),
                 F.sum("_n").alias("samples"))
            .drop("_session"))


def active_boats(rows: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per arrival minute, approximate distinct boats (a HyperLogLog sketch,
    which keeps small sets exactly) and exact row count."""
    return (rows.filter(has_boat())
            .groupBy(F.window("arrival_time", "1 minute"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("boat", log_buckets)).alias("approx_boats"),
                 F.count(F.lit(1)).alias("rows"))
            .select(F.col("window.start").alias("minute"), "approx_boats", "rows"))


def speed_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per boat, approximate median, 90th and 99th percentile of speed over
    ground from mergeable quantile sketches."""
    q = F.percentile_approx("speed_over_ground_value", [0.5, 0.9, 0.99], accuracy)
    return (rows.filter(F.col("speed_over_ground_value").isNotNull())
            .groupBy("boat")
            .agg(F.count(F.lit(1)).alias("samples"), q.alias("_q"))
            .select("boat", "samples", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def arrival_delay_profile(rows: DataFrame) -> DataFrame:
    """Per boat, the exact distribution of arrival delay in whole milliseconds
    (arrival truncated to the millisecond minus the sample time).

    Delays are counted per (boat, delay) once; the row counts, the maximum,
    the count over one second and the exact percentiles all come from that
    one table.
    """
    delay = (F.unix_millis("arrival_time") - F.unix_millis("time")).cast("double")
    counted = (rows.filter(F.col("time").isNotNull())
               .groupBy("boat", delay.alias("delay_ms")).agg(F.count(F.lit(1)).alias("_c")))
    counts = counted.groupBy("boat").agg(
        F.sum("_c").alias("rows"), F.max("delay_ms").cast("bigint").alias("max_ms"),
        F.coalesce(F.sum(F.when(F.col("delay_ms") > 1000, F.col("_c"))), F.lit(0)).alias("over_1s"))
    pct = percentiles_of_counts(counted, ["boat"], "delay_ms",
                                {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99})
    joined = counts.alias("c").join(pct.alias("p"), F.col("c.boat").eqNullSafe(F.col("p.boat")))
    return joined.select("c.boat", "c.rows", "p.p50_ms", "p.p95_ms", "p.p99_ms", "c.max_ms",
                         "c.over_1s")


def late_rows(rows: DataFrame, delay_seconds: int = 1) -> DataFrame:
    """Marks rows a watermark of ``delay_seconds`` on the parsed event time
    would treat as late.

    Adds ``event_time``, ``window_start``, ``running_max`` (greatest event
    time among rows earlier in arrival order) and ``late``.  Rows without
    event time are dropped.
    """
    timed = (rows.withColumn("event_time", parse_event_time("timestamp"))
             .filter(F.col("event_time").isNotNull())
             .withColumn("window_start", F.date_trunc("second", "event_time")))
    marked = running_max_before(timed, ["arrival_time", "kafka_partition", "kafka_offset"],
                                "event_time", "running_max")
    window_end = F.col("window_start") + F.expr("INTERVAL 1 SECOND")
    threshold = F.col("running_max") - F.expr(f"make_dt_interval(0, 0, 0, {delay_seconds})")
    return marked.withColumn("late", F.coalesce(window_end <= threshold, F.lit(False)))


def drop_late(rows: DataFrame, delay_seconds: int = 1) -> DataFrame:
    """The rows a watermark of ``delay_seconds`` would keep, with their
    parsed ``event_time``; the batch counterpart of a streaming watermark."""
    return late_rows(rows, delay_seconds).filter(~F.col("late")).drop("running_max", "late")


def late_row_audit(rows: DataFrame, delay_seconds: int = 1) -> DataFrame:
    """Per boat and event-time second holding late rows: how many were late,
    how many rows the window had, and the worst lateness in milliseconds."""
    marked = late_rows(rows, delay_seconds)
    lateness = F.unix_millis("running_max") - F.unix_millis("event_time")
    return (marked.groupBy("boat", "window_start")
            .agg(F.count_if("late").alias("late_rows"), F.count(F.lit(1)).alias("total_rows"),
                 F.max(F.when(F.col("late"), lateness)).alias("max_lateness_ms"))
            .filter(F.col("late_rows") > 0))


def feed_redelivery_audit(feed: DataFrame) -> DataFrame:
    """Per topic partition: landed rows, distinct records, copies landed
    again, undecodable records and records re-sending an earlier payload.

    A record re-sends when an earlier record (in arrival order) carries the
    same payload bytes.  Within each payload only the first record is not a
    re-send, so per partition ``resent = records - first records``; that
    needs two aggregations and no join back to the records.  Payloads are
    reduced to a SHA-256 digest and a decodable flag before any shuffle, and
    copies are counted in the aggregate that removes them.
    """
    digests = (parse_payloads(feed.select(*FEED_COLUMNS), columns=[])
               .select("kafka_partition", "kafka_offset", "record_time",
                       F.sha2("payload", 256).alias("_digest"),
                       is_json_object().alias("_decodable"))
               .groupBy("kafka_partition", "kafka_offset", "record_time", "_digest", "_decodable")
               .agg(F.count(F.lit(1)).alias("_copies")))
    per_partition = digests.groupBy("kafka_partition").agg(
        F.sum("_copies").alias("landed_rows"), F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("_decodable")).alias("undecodable"))
    first_of_payload = (digests.groupBy("_digest")
                        .agg(F.min(F.struct("record_time", "kafka_partition", "kafka_offset"))
                             .alias("_first"))
                        .groupBy(F.col("_first.kafka_partition").alias("kafka_partition"))
                        .agg(F.count(F.lit(1)).alias("_firsts")))
    return (per_partition.join(first_of_payload, "kafka_partition", "left")
            .select("kafka_partition", "landed_rows", "records",
                    (F.col("landed_rows") - F.col("records")).alias("relanded"),
                    "undecodable",
                    (F.col("records") - F.coalesce("_firsts", F.lit(0))).alias("resent")))
