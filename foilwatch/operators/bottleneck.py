"""Bottleneck detection over pipeline health metrics.

Normal load is learned from the monitored period itself: for each health
feature its median, and a spread taken from the quiet side of the median.
Trouble moves neither as long as it fills less than half of the period, so a
long bottleneck does not come to look normal.  A grid point is a bottleneck
when work queues up (queue time, produce latency or consumer lag) and
processors are busy (worker CPU or broker idleness), both far beyond normal,
while message throughput is not: work piles up although no more arrives.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.operators.broker import export_metrics
from foilwatch.operators.metrics import Grid, align

# Feature name -> (metric, how series combine at a grid point).
FEATURES = {
    "throughput": ("kafka_messages_in_per_sec", "sum"),
    "queue_ms": ("kafka_request_queue_time_ms", "sum"),
    "produce_latency_ms": ("kafka_produce_request_latency_ms", "avg"),
    "worker_cpu": ("flink_taskmanager_Status_JVM_CPU_Load", "max"),
    "broker_idle": ("kafka_network_processor_avg_idle_percent", "min"),
    "consumer_lag": ("kafka_consumer_lag", "sum"),
}

# Pressure features and the direction in which they mean trouble.
QUEUES = {"queue_ms": 1, "produce_latency_ms": 1, "consumer_lag": 1}
PROCESSORS = {"worker_cpu": 1, "broker_idle": -1}
# Spreads from normal that count as abnormal, and the least spread as a share
# of the median, so that a very steady feature does not raise alarms.
Z_THRESHOLD = 3.0
LEAST_SPREAD = 0.05
# Distance of a normal distribution's 10th percentile from its median, in
# standard deviations.
TENTH = 1.2816


def _combine(fn: str, c: Column) -> Column:
    return {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min}[fn](c)


def health_features(samples: DataFrame, beans: DataFrame, grid: Grid) -> DataFrame:
    """One row per grid point with each feature's value (NULL when no series
    of it has an aligned value there).  Broker beans stand in for metrics that
    were not scraped; where both exist they describe the same brokers, so only
    the scraped samples count."""
    scraped = samples.select("metric").distinct()
    exported = export_metrics(beans).join(scraped, "metric", "left_anti")
    wanted = [metric for metric, _ in FEATURES.values()]
    combined = (samples.select("metric", "labels", "ts", "value")
                .unionByName(exported.select("metric", "labels", "ts", "value"))
                .filter(F.col("metric").isin(*wanted)))
    aligned = align(combined, grid)
    aggs = [_combine(fn, F.when(F.col("metric") == metric, F.col("value"))).alias(name)
            for name, (metric, fn) in FEATURES.items()]
    return aligned.groupBy("t").agg(*aggs)


def detect_bottlenecks(samples: DataFrame, beans: DataFrame, grid: Grid) -> DataFrame:
    """Per grid point: the features, their distance from normal in spreads,
    how many pressure features are abnormal, and the verdict."""
    features = health_features(samples, beans, grid)
    # Normal is one row: the 10th, 50th and 90th percentile of each feature.
    normal = features.agg(*[F.percentile(name, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9))).alias(name)
                            for name in FEATURES]).first()

    def z(name: str) -> Column:
        if normal[name] is None:
            return F.lit(None).cast("double")
        low, median, high = normal[name]
        quiet = high - median if PROCESSORS.get(name) == -1 else median - low
        spread = max(quiet / TENTH, LEAST_SPREAD * abs(median)) or 1.0
        return (F.col(name) - F.lit(median)) / F.lit(spread)

    def abnormal(signs: dict[str, int]) -> Column:
        flags = [F.coalesce(F.col(f"{name}_z") * sign >= Z_THRESHOLD, F.lit(False)).cast("int")
                 for name, sign in signs.items()]
        return reduce(add, flags)

    scored = features.select("t", *FEATURES, *[z(name).alias(f"{name}_z") for name in FEATURES])
    no_more_work = F.coalesce(F.col("throughput_z") < Z_THRESHOLD, F.lit(True))
    return (scored.withColumn("pressure_signals", abnormal({**QUEUES, **PROCESSORS}))
            .withColumn("bottleneck", (abnormal(QUEUES) > 0) & (abnormal(PROCESSORS) > 0) & no_more_work))
