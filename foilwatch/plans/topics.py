"""Jobs that write and read the rollup topics."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.operators import topics as ops
from foilwatch.plans.telemetry import navigation_rollup_arrival, race_rollup
from foilwatch.schema import SERIES_TAGS
from foilwatch.session import new_folder
from foilwatch.sources.feed import read_table_stream
from foilwatch.sources.sinks import write_table
from foilwatch.sources.tables import read_table
from foilwatch.streaming.jobs import StreamSettings, start_topic_points


def rollup_topic_messages(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish both rollups as JSON messages in the form that the dashboards'
    store reads.

    The messages land in a table partitioned by topic, ``output_dir`` or else a
    new folder beside the session's checkpoints.  With a broker,
    :func:`foilwatch.streaming.jobs.start_rollup_topics` sends the same ones.
    """
    output_dir = output_dir or new_folder(spark, "rollup-topics")
    messages = ops.rollup_messages(navigation_rollup_arrival(spark, tables_dir), ops.NAVIGATION_TOPIC).unionByName(
        ops.rollup_messages(race_rollup(spark, tables_dir), ops.RACE_TOPIC))
    write_table(messages, output_dir, ["topic"])
    return spark.read.schema(messages.schema).parquet(output_dir).select(*messages.columns)


def _topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed records of the rollup topics as a stream from the oldest on."""
    schema = read_table(spark, tables_dir, "rollup_feed").schema
    # As a pattern the name also stands for a table of a single file, which a stream takes for no folder.
    return read_table_stream(spark, f"{tables_dir.rstrip('/')}/rollup_feed.parque[t]", schema)


def rollup_topic_points(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store every number of the rollup messages as time-series points.

    Streams the landed records of both topics, from the oldest on, into a
    table of points and returns it with repeated writes resolved.  ``store_dir``
    holds the table and the stream's checkpoint: a run that is given the
    same one reads only what is new.  By default it is a new folder beside the
    session's checkpoints.
    """
    store_dir = store_dir or new_folder(spark, "rollup-points")
    records = _topic_records(spark, tables_dir)
    settings = StreamSettings(f"{store_dir}/checkpoint", trigger={"availableNow": True})
    start_topic_points(records, f"{store_dir}/points", settings).awaitTermination()
    return read_topic_points(spark, f"{store_dir}/points")


def read_topic_points(spark: SparkSession, path: str) -> DataFrame:
    """The points that the topic stream has stored, the last write of each winning."""
    return ops.last_written(spark.read.schema(ops.STORED_POINTS).parquet(path))


SUMMARIES = ("measurement string, boat string, race_number string, opponent string, field string, minute timestamp, "
             "points bigint, min_value double, max_value double, mean_value double, last_value double")


def _archived_portions(spark: SparkSession, store_dir: str) -> list[tuple[int, str]]:
    """Number and folder of each portion that is in the archive, a row per run that found something new."""
    try:
        return [tuple(r) for r in spark.read.schema("portion int, folder string").parquet(f"{store_dir}/archived").collect()]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def points_archive(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep one summary per series and minute of the rollup topics' points.

    A run streams the records that are new since the last one with the same
    ``store_dir`` into a table of points, under the number of the next portion.  It then
    computes the minutes that these touch afresh from all their points, so late
    and repeated writes count as if they had always been there.  The new summaries
    become part of the archive when their folder is entered in ``archived``.  A run that
    stops before that leaves its portion open, and the next one completes it.  Without new
    records nothing is written.  One run at a time may use a store.
    """
    store_dir = store_dir or new_folder(spark, "points-archive")
    portion = 1 + max((number for number, _ in _archived_portions(spark, store_dir)), default=0)
    settings = StreamSettings(f"{store_dir}/checkpoint", trigger={"availableNow": True})
    start_topic_points(_topic_records(spark, tables_dir), f"{store_dir}/points", settings, portion).awaitTermination()
    writes = spark.read.schema(f"{ops.STORED_POINTS}, portion int").parquet(f"{store_dir}/points")
    if not writes.filter(F.col("portion") == portion).isEmpty():
        folder = f"{store_dir}/summaries/{portion}-{uuid.uuid4().hex}"
        summaries = ops.minute_summaries(ops.last_written(ops.touched_minutes(writes, portion)))
        write_table(summaries.withColumn("portion", F.lit(portion)), folder)
        entry = spark.range(1).select(F.lit(portion).alias("portion"), F.lit(folder).alias("folder"))
        write_table(entry.coalesce(1), f"{store_dir}/archived", mode="append")
    return read_points_archive(spark, store_dir)


def read_points_archive(spark: SparkSession, store_dir: str) -> DataFrame:
    """The archive as it stands: of each series and minute, the summary of the latest portion."""
    folders = [folder for _, folder in _archived_portions(spark, store_dir)]
    schema = f"{SUMMARIES}, portion int"
    archive = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    keys = [*SERIES_TAGS, "minute"]
    values = [c for c in archive.columns if c not in (*keys, "portion")]
    return (archive.groupBy(*keys).agg(F.max_by(F.struct(*values), "portion").alias("latest"))
            .select(*keys, "latest.*"))
