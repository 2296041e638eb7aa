"""Streaming jobs against the batch jobs, and restarts from a checkpoint."""

from __future__ import annotations

import os
import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from foilwatch.operators.feed_quality import late_rows
from foilwatch.plans import telemetry
from foilwatch.plans.telemetry import decoded_feed
from foilwatch.schema import FEED_SCHEMA
from foilwatch.streaming import jobs

CHUNKS = 4


@pytest.fixture(scope="module")
def chunks(spark, sf01, scratch):
    """The landed feed cut into arrival-ordered files, one per trigger."""
    feed = spark.read.parquet(f"{sf01}/boat_feed.parquet")
    cuts = feed.select(F.percentile_approx(F.unix_micros("record_time"),
                                           [i / CHUNKS for i in range(1, CHUNKS)])).first()[0]
    bounds = [None, *cuts, None]
    out = []
    for i in range(CHUNKS):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.unix_micros("record_time") > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.unix_micros("record_time") <= bounds[i + 1])
        path = os.path.join(scratch, "chunks", f"part{i}")
        feed.filter(cond).coalesce(1).write.mode("overwrite").parquet(path)
        out.append(path)
    return out


def _rounded(df):
    """Doubles rounded so sums taken in another order compare equal."""
    return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c)
                       for c, t in df.dtypes])


def _match(df, keys_df, keys, how):
    """Semi or anti join on ``keys``, NULL keys matching each other."""
    cond = [df[k].eqNullSafe(keys_df[k]) for k in keys]
    return df.join(keys_df, cond, how)


def _stream(spark, folder):
    return (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
            .parquet(os.path.join(folder, "*")))


def _run(spark, rollup_fn, source, sink, checkpoint):
    settings = jobs.StreamSettings(checkpoint, trigger={"availableNow": True})
    query = jobs.start_rollup(rollup_fn(_stream(spark, source), settings), sink, settings)
    query.awaitTermination()
    return spark.read.parquet(sink).drop("event_date")


def _copy(chunks, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        target = os.path.join(folder, f"part{i}")
        if not os.path.exists(target):
            shutil.copytree(chunks[i], target)


def test_event_time_stream_equals_batch_on_windows_without_late_rows(spark, sf01, chunks, scratch):
    source = os.path.join(scratch, "event_src")
    _copy(chunks, source, CHUNKS)
    streamed = _run(spark, jobs.navigation_rollup_event_time_stream, source,
                    os.path.join(scratch, "event_out"), os.path.join(scratch, "event_ck"))
    batch = telemetry.navigation_rollup_event_time(spark, sf01)
    late_windows = (late_rows(decoded_feed(spark, sf01)).filter("late")
                    .select("boat", "window_start").distinct())
    keys = ["boat", "window_start"]
    s = _match(streamed, late_windows, keys, "left_anti")
    b = _match(_match(batch, late_windows, keys, "left_anti"), s.select(keys), keys, "left_semi")
    assert s.count() > 0
    assert _rounded(s).exceptAll(_rounded(b.select(s.columns))).count() == 0
    # Every streamed window exists in batch, and each was written once.
    assert _match(streamed, batch.select(keys), keys, "left_anti").count() == 0
    assert streamed.groupBy(keys).count().filter("count > 1").count() == 0


def test_restart_from_checkpoint_adds_no_duplicates(spark, chunks, scratch):
    source = os.path.join(scratch, "restart_src")
    sink = os.path.join(scratch, "restart_out")
    checkpoint = os.path.join(scratch, "restart_ck")
    _copy(chunks, source, 2)
    first = _run(spark, jobs.navigation_rollup_arrival_stream, source, sink, checkpoint).count()
    _copy(chunks, source, CHUNKS)
    resumed = _run(spark, jobs.navigation_rollup_arrival_stream, source, sink, checkpoint)
    once_source = os.path.join(scratch, "once_src")
    _copy(chunks, once_source, CHUNKS)
    once = _run(spark, jobs.navigation_rollup_arrival_stream, once_source,
                os.path.join(scratch, "once_out"), os.path.join(scratch, "once_ck"))
    assert 0 < first < resumed.count()
    assert resumed.groupBy("boat", "window_start").count().filter("count > 1").count() == 0
    assert _rounded(resumed).exceptAll(_rounded(once)).count() == 0
    assert _rounded(once).exceptAll(_rounded(resumed)).count() == 0


def test_landing_keeps_each_record_once_and_rejects_aside(spark, sf01, chunks, scratch):
    source = os.path.join(scratch, "land_src")
    _copy(chunks, source, CHUNKS)
    settings = jobs.StreamSettings(os.path.join(scratch, "land_ck"), trigger={"availableNow": True})
    landed_q, rejected_q = jobs.start_feed_landing(
        _stream(spark, source), os.path.join(scratch, "landed"), os.path.join(scratch, "rejected"),
        settings, os.path.join(scratch, "rejected_ck"))
    landed_q.awaitTermination()
    rejected_q.awaitTermination()
    landed = jobs.read_landing(spark, os.path.join(scratch, "landed"))
    expected = telemetry.decoded_feed_landing(spark, sf01)
    assert landed.select(expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(landed.select(expected.columns)).count() == 0
    rejected = spark.read.parquet(os.path.join(scratch, "rejected")).distinct()
    assert rejected.count() == telemetry.rejected_feed(spark, sf01).count()


def test_passthrough_stream_keeps_each_record_once(spark, sf01, chunks, scratch):
    source = os.path.join(scratch, "pass_src")
    _copy(chunks, source, CHUNKS)
    settings = jobs.StreamSettings(os.path.join(scratch, "pass_ck"), trigger={"availableNow": True})
    jobs.start_passthrough(_stream(spark, source), os.path.join(scratch, "pass_out"),
                           settings).awaitTermination()
    streamed = spark.read.parquet(os.path.join(scratch, "pass_out")).distinct()
    batch = telemetry.feed_passthrough(spark, sf01)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_points_stream_matches_batch_points(spark, sf01, chunks, scratch):
    from foilwatch.operators.timeseries import read_points
    from foilwatch.plans import dashboards
    from foilwatch.sources.feed import read_table_stream

    source = os.path.join(scratch, "pts_src")
    _copy(chunks, source, CHUNKS)
    sinks = {}
    for name, fn in [("nav", jobs.navigation_rollup_arrival_stream), ("race", jobs.race_rollup_stream)]:
        sinks[name] = os.path.join(scratch, f"pts_{name}")
        _run(spark, fn, source, sinks[name], os.path.join(scratch, f"pts_{name}_ck"))
    rollups = {name: read_table_stream(spark, path, spark.read.parquet(path).schema).drop("event_date")
               for name, path in sinks.items()}
    store = os.path.join(scratch, "pts_store")
    settings = jobs.StreamSettings(os.path.join(scratch, "pts_store_ck"), trigger={"availableNow": True})
    jobs.start_points_store(jobs.points_stream(rollups["nav"], rollups["race"]), store,
                            settings).awaitTermination()
    streamed = read_points(spark, store)
    batch = dashboards.rollup_points_store(spark, sf01)
    keys = ["measurement", "boat", "race_number", "opponent", "field", "time"]
    assert streamed.count() > 0
    matched = _match(batch, streamed.select(keys), keys, "left_semi")
    assert _rounded(streamed).exceptAll(_rounded(matched)).count() == 0


def test_records_of_a_lagging_partition_land_once(spark, scratch):
    # Made-up messages: partition 1 is minutes behind when its records arrive in the second batch.
    source = os.path.join(scratch, "lag_src")

    def land(name, partition, minute):
        rows = [(partition, k, datetime(2026, 1, 1, 12, minute, k), '{"asset_id":"a"}') for k in range(2)]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(source, name))

    def run():
        settings = jobs.StreamSettings(os.path.join(scratch, "lag_ck"), trigger={"availableNow": True})
        queries = jobs.start_feed_landing(_stream(spark, source), os.path.join(scratch, "lag_out"),
                                          os.path.join(scratch, "lag_rejected"), settings,
                                          os.path.join(scratch, "lag_rejected_ck"))
        copy = jobs.StreamSettings(os.path.join(scratch, "lag_pass_ck"), trigger={"availableNow": True})
        passed = jobs.start_passthrough(_stream(spark, source), os.path.join(scratch, "lag_pass"), copy)
        for query in (*queries, passed):
            query.awaitTermination()

    land("a", 0, 30)
    run()
    land("b", 1, 20)
    run()
    for sink in ("lag_out", "lag_pass"):
        found = spark.read.parquet(os.path.join(scratch, sink)).select("kafka_partition", "kafka_offset")
        assert sorted(map(tuple, found.collect())) == [(0, 0), (0, 1), (1, 0), (1, 1)]
