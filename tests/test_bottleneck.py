"""The bottleneck detector flags intervals where pressure rises while
throughput does not."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from foilwatch.operators.bottleneck import detect_bottlenecks
from foilwatch.operators.metrics import Grid

T0 = datetime(2026, 1, 1, 12, 0, 0)
BEANS = "bean string, instance string, ts timestamp, value double"
SAMPLES = "metric string, labels string, ts timestamp, value double"


def _samples(spark, hot_minutes: range):
    # Made-up scrapes every 30 s for one hour: steady load with small ripples,
    # and one stretch where queues, latency and CPU climb at flat throughput.
    rows = []
    for i in range(120):
        ts = T0 + timedelta(seconds=30 * i)
        minute = i // 2
        hot = minute in hot_minutes
        ripple = math.sin(i / 3.0)
        rows += [
            ("kafka_messages_in_per_sec", "instance=b:1,job=kafka,topic=boat_data", ts, 1000 + 10 * ripple),
            ("kafka_request_queue_time_ms", "instance=b:1,job=kafka,request_type=Produce", ts,
             (400.0 if hot else 20.0) + ripple),
            ("kafka_produce_request_latency_ms", "instance=b:1,job=kafka", ts,
             (300.0 if hot else 15.0) + ripple),
            ("flink_taskmanager_Status_JVM_CPU_Load", "host=h,instance=h:1,job=flink", ts,
             (0.98 if hot else 0.4) + 0.01 * ripple),
            ("kafka_network_processor_avg_idle_percent", "instance=b:1,job=kafka", ts, 0.6 + 0.01 * ripple),
        ]
    return spark.createDataFrame(rows, SAMPLES)


def test_flags_only_the_pressure_interval(spark):
    hot = range(40, 44)
    samples = _samples(spark, hot)
    beans = spark.createDataFrame([], BEANS)
    grid = Grid(T0, T0 + timedelta(minutes=59), timedelta(minutes=1))
    result = {r.t: r for r in detect_bottlenecks(samples, beans, grid).collect()}
    flagged = {t for t, r in result.items() if r.bottleneck}
    assert flagged, "the injected interval is flagged"
    for t in flagged:
        minute = int((t - T0).total_seconds() // 60)
        # The lookback of five minutes lets an aligned value trail the stretch.
        assert 40 <= minute <= 48, t
    assert all(result[T0 + timedelta(minutes=m)].pressure_signals == 0 for m in range(0, 35))


def test_no_flag_when_throughput_rises_with_load(spark):
    rows = []
    for i in range(120):
        ts = T0 + timedelta(seconds=30 * i)
        busy = 40 <= i // 2 < 44
        rows += [
            ("kafka_messages_in_per_sec", "instance=b:1,job=kafka,topic=boat_data", ts,
             5000.0 if busy else 1000.0 + math.sin(i)),
            ("kafka_request_queue_time_ms", "instance=b:1,job=kafka,request_type=Produce", ts,
             400.0 if busy else 20.0 + math.sin(i)),
            ("flink_taskmanager_Status_JVM_CPU_Load", "host=h,instance=h:1,job=flink", ts,
             0.98 if busy else 0.4 + 0.01 * math.sin(i)),
        ]
    samples = spark.createDataFrame(rows, SAMPLES)
    grid = Grid(T0, T0 + timedelta(minutes=59), timedelta(minutes=1))
    result = detect_bottlenecks(samples, spark.createDataFrame([], BEANS), grid)
    assert result.filter("bottleneck").count() == 0


@pytest.mark.parametrize("minutes", [4, 15, 25])
def test_long_stretches_are_flagged_for_most_of_their_length(spark, minutes):
    samples = _samples(spark, range(30, 30 + minutes))
    grid = Grid(T0, T0 + timedelta(minutes=59), timedelta(minutes=1))
    result = detect_bottlenecks(samples, spark.createDataFrame([], BEANS), grid)
    flagged = {int((r.t - T0).total_seconds() // 60) for r in result.filter("bottleneck").collect()}
    assert len(flagged & set(range(30, 30 + minutes))) >= 0.75 * minutes
    assert flagged <= set(range(30, 31 + minutes))


def test_steady_load_is_never_flagged(spark):
    grid = Grid(T0, T0 + timedelta(minutes=59), timedelta(minutes=1))
    result = detect_bottlenecks(_samples(spark, range(0)), spark.createDataFrame([], BEANS), grid)
    assert result.count() == 60 and result.filter("bottleneck").count() == 0
