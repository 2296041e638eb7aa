"""Continuous jobs over the telemetry topic.

Each job takes a stream of landed records (``kafka_partition``,
``kafka_offset``, ``record_time``, ``payload``) from :mod:`foilwatch.sources.feed`
(the broker, or a folder of landed files) and runs the same transformations
as the batch jobs.  Aggregations are windowed and watermarked so they run in
append mode: each window is written once, when the watermark passes its end,
and its state is dropped.  Every query has its own checkpoint, so a restart
resumes from the last committed offsets; the file sinks commit exactly once.

In the rollups, copies of a record (same partition and offset, landed twice)
are removed with watermark-bounded deduplication on the broker position.
Landing and passthrough keep no state and drop nothing, however far a topic
partition lags.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foilwatch.functions.telemetry import parse_event_time, utc_date
from foilwatch.operators.filters import race_rows, valid_sensors
from foilwatch.operators.rollups import arrival_ordering, bucket_end, navigation_rollup, race_rollup
from foilwatch.operators.timeseries import NAVIGATION_MEASUREMENT, RACE_MEASUREMENT, to_points
from foilwatch.operators.topics import NAVIGATION_TOPIC, RACE_TOPIC, message_points, rollup_messages
from foilwatch.sources.feed import decode_records, rejected_records

POSITION = ["kafka_partition", "kafka_offset"]
WINDOW_END = "_window_end"


@dataclass(frozen=True)
class StreamSettings:
    """How a continuous job runs.

    ``arrival_delay_seconds`` bounds how far apart the arrival clocks of different
    topic partitions may drift, and how long a copied record may trail the
    original.  ``trigger`` is a ``DataStreamWriter.trigger`` keyword dict:
    ``{"processingTime": "5 seconds"}`` for a service, ``{"availableNow":
    True}`` to catch up and stop.
    """
    checkpoint: str
    arrival_delay_seconds: float = 10.0
    trigger: dict | None = None


def _watermarked(rows: DataFrame, clock: str, delay_seconds: float) -> DataFrame:
    """Rows keyed by the end of their one-second window, watermarked on it
    and deduplicated by broker position.

    The watermark sits on the window end rather than on each row's own time,
    with the window length added to the delay: a row is then dropped only
    when its whole window is behind the greatest time seen minus the delay,
    never while its window is still open.  The deduplication state expires
    with the same watermark.
    """
    delay_ms = int(round((delay_seconds + 1) * 1000))
    return (rows.withColumn(WINDOW_END, bucket_end(clock))
            .withWatermark(WINDOW_END, f"{delay_ms} milliseconds")
            .dropDuplicatesWithinWatermark(POSITION))


def _start(df: DataFrame, path: str, settings: StreamSettings, partition_by: list[str] | None = None,
           query_name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", settings.checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if settings.trigger:
        writer = writer.trigger(**settings.trigger)
    return writer.start()


def navigation_rollup_arrival_stream(records: DataFrame, settings: StreamSettings) -> DataFrame:
    """Per boat and one-second arrival window (arrival is the broker time)."""
    rows = _watermarked(decode_records(records), "arrival_time", settings.arrival_delay_seconds)
    return navigation_rollup(rows, clock="arrival_time", end_col=WINDOW_END)


def navigation_rollup_event_time_stream(records: DataFrame, settings: StreamSettings,
                                        delay_seconds: float = 1.0) -> DataFrame:
    """Per boat and one-second window of the parsed event time; rows whose
    window lies behind the watermark are dropped."""
    timed = (decode_records(records).withColumn("event_time", parse_event_time("timestamp"))
             .filter(F.col("event_time").isNotNull()))
    rows = _watermarked(timed, "event_time", delay_seconds)
    return navigation_rollup(rows, clock="event_time", latest_col="event_time", end_col=WINDOW_END)


def navigation_rollup_validated_stream(records: DataFrame, settings: StreamSettings,
                                       delay_seconds: float = 0.001) -> DataFrame:
    """Per boat and one-second window of the sample time over rows passing
    the sensor checks."""
    valid = valid_sensors(decode_records(records)).filter(F.col("time").isNotNull())
    rows = _watermarked(valid, "time", delay_seconds)
    return navigation_rollup(rows, clock="time", speed_col="speed_over_ground_value",
                             latest_col=None, end_col=WINDOW_END)


def race_rollup_stream(records: DataFrame, settings: StreamSettings) -> DataFrame:
    """Per boat, race, opponent and one-second arrival window."""
    rows = _watermarked(race_rows(decode_records(records)), "arrival_time",
                        settings.arrival_delay_seconds)
    return race_rollup(rows, clock="arrival_time", order=arrival_ordering, end_col=WINDOW_END)


def race_rollup_event_time_stream(records: DataFrame, settings: StreamSettings,
                                  delay_seconds: float = 1.0) -> DataFrame:
    """Per boat, race, opponent and one-second window of the sample time."""
    timed = race_rows(decode_records(records)).filter(F.col("time").isNotNull())
    rows = _watermarked(timed, "time", delay_seconds)
    return race_rollup(rows, clock="time", order=arrival_ordering, end_col=WINDOW_END)


def start_rollup(rollup: DataFrame, path: str, settings: StreamSettings,
                 query_name: str | None = None) -> StreamingQuery:
    """Write a rollup stream as a table partitioned by the window's UTC date."""
    out = rollup.withColumn("event_date", utc_date("window_start"))
    return _start(out, path, settings, ["event_date"], query_name)


def start_feed_landing(records: DataFrame, table_path: str, rejected_path: str,
                       settings: StreamSettings, rejected_checkpoint: str) -> tuple[StreamingQuery,
                                                                                    StreamingQuery]:
    """Land decoded telemetry partitioned by UTC arrival date, and keep
    undecodable records in a side table.

    Two queries with their own checkpoints, so each sink commits exactly once
    and a restart adds no duplicates.  The broker gives each record once; a
    folder of landed files can hold copies, which land as equal rows that
    :func:`read_landing` counts once.
    """
    decoded = decode_records(records).withColumn("event_date", utc_date("arrival_time"))
    rejected = rejected_records(records)
    landed = _start(decoded, table_path, settings, ["event_date"], None)
    side = StreamSettings(rejected_checkpoint, settings.arrival_delay_seconds, settings.trigger)
    return landed, _start(rejected, rejected_path, side, None, None)


def read_landing(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table with each record once; copies are equal rows."""
    return spark.read.parquet(table_path).distinct()


def passthrough_stream(records: DataFrame) -> DataFrame:
    """asset_id and timestamp of every decodable message, unchanged: a
    stateless selection, a row for each record read."""
    return decode_records(records, ["asset_id", "timestamp"]).select(
        "kafka_partition", "kafka_offset", "asset_id", "timestamp")


def start_passthrough(records: DataFrame, path: str, settings: StreamSettings) -> StreamingQuery:
    """Land the passthrough stream as a table (the topic form is
    :func:`start_topic_sink` with topic ``test``)."""
    return _start(passthrough_stream(records), path, settings)


def start_topic_sink(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                     key_col: str | None = "boat") -> StreamingQuery:
    """Publish each row as one JSON message (NULL fields kept), keyed by boat
    so one boat's messages stay ordered within a partition.  Needs the Spark
    Kafka connector; delivery is at least once."""
    value = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    cols = [value.alias("value")]
    if key_col and key_col in df.columns:
        cols.insert(0, F.col(key_col).alias("key"))
    return (df.select(*cols).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def points_stream(navigation: DataFrame, race: DataFrame) -> DataFrame:
    """Time-series points of both rollup streams; repeated series and times
    are resolved when reading (:func:`foilwatch.operators.timeseries.store_points`)."""
    nav_points = to_points(navigation, NAVIGATION_MEASUREMENT)
    race_points = to_points(race, RACE_MEASUREMENT)
    return nav_points.unionByName(race_points).withColumn("date", utc_date("time"))


def start_points_store(points: DataFrame, path: str, settings: StreamSettings) -> StreamingQuery:
    """Append points partitioned by measurement and date."""
    return _start(points, path, settings, ["measurement", "date"], None)


def start_topic_points(records: DataFrame, path: str, settings: StreamSettings,
                       portion: int | None = None) -> StreamingQuery:
    """Store the numbers of both rollup topics' messages as points partitioned
    by measurement and date.  ``records`` is a stream of landed records with
    their ``topic``.  Each write is kept with its broker position, so reading
    (:func:`foilwatch.plans.topics.read_topic_points`) can tell the last one.
    With a ``portion``, points are partitioned by it too, which tells new ones from old."""
    positions = {c: F.col(c).cast("bigint") for c in POSITION}
    points = message_points(records).withColumns(positions).withColumn("date", utc_date("time"))
    if portion is None:
        return _start(points, path, settings, ["measurement", "date"], None)
    return _start(points.withColumn("portion", F.lit(portion)), path, settings, ["portion", "date"], None)


def rollup_message_stream(navigation: DataFrame, race: DataFrame) -> DataFrame:
    """Both rollup streams as messages of their topics, keyed by boat."""
    messages = rollup_messages(navigation, NAVIGATION_TOPIC).unionByName(rollup_messages(race, RACE_TOPIC))
    return messages.select("topic", F.col("boat").alias("key"), "value")


def start_rollup_topics(messages: DataFrame, bootstrap_servers: str, settings: StreamSettings) -> StreamingQuery:
    """Publish :func:`rollup_message_stream` to the broker, each message to its
    own topic.  Needs the Spark Kafka connector.  Delivery is at least once;
    consumers keep the last write of a window, so repeats change nothing."""
    writer = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", settings.checkpoint))
    return (writer.trigger(**settings.trigger) if settings.trigger else writer).start()
