"""The rollup topics: messages read back to their rows, and a store that goes on where it stopped."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from foilwatch.operators.topics import NAVIGATION_TOPIC, RACE_TOPIC
from foilwatch.plans import telemetry, topics
from foilwatch.plans.dashboards import rollup_points_store

RECORDS = "topic string, kafka_partition long, kafka_offset long, record_time timestamp, payload string"


def _set(df):
    return set(map(tuple, df.collect()))


def test_messages_give_the_rollup_rows_back(spark, odd):
    messages = topics.rollup_topic_messages(spark, odd)
    for topic, rollup in ((NAVIGATION_TOPIC, telemetry.navigation_rollup_arrival(spark, odd)),
                          (RACE_TOPIC, telemetry.race_rollup(spark, odd))):
        schema = ", ".join(f"`{c}` {t}" for c, t in rollup.dtypes)
        back = messages.filter(F.col("topic") == topic).select(F.from_json("value", schema).alias("row")).select("row.*")
        assert _set(back) == _set(rollup) and back.columns == rollup.columns


def test_messages_become_the_points_of_the_rollups(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    order = F.row_number().over(Window.orderBy("window_start"))
    (topics.rollup_topic_messages(spark, odd)
     .select("topic", F.lit(0).cast("long").alias("kafka_partition"), order.cast("long").alias("kafka_offset"),
             F.col("window_start").alias("record_time"), F.col("value").alias("payload"))
     .write.parquet(f"{folder}/rollup_feed.parquet"))
    assert _set(topics.rollup_topic_points(spark, folder)) == _set(rollup_points_store(spark, odd))


def _write(spark, folder, offset, *payloads):
    at = datetime(2026, 5, 1, 12, 0, offset)
    rows = [(NAVIGATION_TOPIC, 0, offset + k, at, p) for k, p in enumerate(payloads)]
    spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{folder}/rollup_feed.parquet")


def test_a_stopped_store_goes_on(spark):
    # Messages made up for the test, some of them broken on purpose.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(folder, "store")
    at = '"timestamp":"2026-05-01T12:00:00.000Z"'
    _write(spark, folder, 0, f'{{"boat":"A",{at},"speed":1,"new.key":2.5,"text":"3","flag":true,"deep":{{"x":1}}}}', "", "[1]",
           f'{{"boat":"A",{at},"speed":9}}],"end":1,"x":[{{}}', '{"boat":"A","speed":7}')
    first = _set(topics.rollup_topic_points(spark, folder, store).select("boat", "field", "value"))
    assert first == {("A", "speed", 1.0), ("A", "new.key", 2.5)}
    _write(spark, folder, 30, f'{{"boat":"A",{at},"speed":4e0}}',
           '{"boat":null,"timestamp":null,"window_end":"2026-05-01T12:00:05Z","speed":5}')
    second = _set(topics.rollup_topic_points(spark, folder, store).select("boat", "field", "value"))
    assert second == {("A", "speed", 4.0), ("A", "new.key", 2.5), (None, "speed", 5.0)}
    rows = spark.read.parquet(f"{store}/points").count()
    topics.rollup_topic_points(spark, folder, store)
    assert spark.read.parquet(f"{store}/points").count() == rows == 4


def test_the_archive_is_the_same_in_portions(spark):
    # Messages made up for the test: the second portion overwrites a point, adds one to the same minute and one to another.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    store = os.path.join(folder, "store")

    def message(at, speed):
        return f'{{"boat":"A","timestamp":"2026-05-01T12:{at}.000Z","speed":{speed}}}'

    _write(spark, folder, 0, message("00:10", 1), message("00:20", 9), message("05:00", 4))
    first = _set(topics.points_archive(spark, folder, store).select("minute", "points", "max_value", "last_value"))
    assert first == {(datetime(2026, 5, 1, 12, 0), 2, 9.0, 9.0), (datetime(2026, 5, 1, 12, 5), 1, 4.0, 4.0)}
    _write(spark, folder, 30, message("00:20", 3), message("00:15", 2), message("07:00", 5))
    second = _set(topics.points_archive(spark, folder, store))
    assert second == _set(topics.points_archive(spark, folder))
    assert {r[5:] for r in second} == {
        (datetime(2026, 5, 1, 12, 0), 3, 1.0, 3.0, 2.0, 3.0), (datetime(2026, 5, 1, 12, 5), 1, 4.0, 4.0, 4.0, 4.0),
        (datetime(2026, 5, 1, 12, 7), 1, 5.0, 5.0, 5.0, 5.0)}
    stored = sorted(os.listdir(f"{store}/summaries"))
    assert _set(topics.points_archive(spark, folder, store)) == second
    assert sorted(os.listdir(f"{store}/summaries")) == stored and len(stored) == 2
    # Only the two touched minutes were written again.
    assert spark.read.parquet(f"{store}/summaries/{stored[1]}").count() == 2
