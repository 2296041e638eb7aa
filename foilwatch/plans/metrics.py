"""Pipeline health jobs over scraped metric samples and raw broker readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from foilwatch.operators import broker as broker_ops
from foilwatch.operators import metrics as ops
from foilwatch.operators.bottleneck import detect_bottlenecks
from foilwatch.sources.tables import read_table

STEP = timedelta(seconds=30)


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def metric_align(spark: SparkSession, tables_dir: str, step: timedelta = STEP,
                 start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Every series on a step grid: the newest sample within five minutes."""
    samples = _samples(spark, tables_dir)
    grid = ops.default_grid(samples, step)
    grid = ops.Grid(start or grid.start, end or grid.end, step)
    return ops.align(samples, grid)


def metric_series_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per metric and grid point: series count, sum and mean of aligned values."""
    return ops.aggregate_series(metric_align(spark, tables_dir))


def metric_series_aggregate_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`metric_series_aggregate`, also grouped by the ``job`` label."""
    return ops.aggregate_series(metric_align(spark, tables_dir), by_label="job")


def counter_rate(spark: SparkSession, tables_dir: str, step: timedelta = STEP) -> DataFrame:
    """Per-second one-minute rate of every counter series at each grid point."""
    samples = _samples(spark, tables_dir)
    return ops.counter_rate(samples, ops.default_grid(samples, step))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter series, how often the counter fell back."""
    return ops.counter_resets(_samples(spark, tables_dir))


def health_signals(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """The thirteen health signals at ``now`` (default: the latest sample)."""
    samples = _samples(spark, tables_dir)
    now = now or ops.default_grid(samples).end
    at_now = ops.Grid(now, now, STEP)
    signals = ops.health_signals(ops.align(samples, at_now), ops.counter_rate(samples, at_now))
    return signals.select("signal", "labels", "value", "band")


def health_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid point at which a banded health signal was yellow or red."""
    return ops.health_alerts(metric_align(spark, tables_dir))


def broker_metric_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw broker readings renamed into metric samples by the exporter rules."""
    return broker_ops.export_metrics(read_table(spark, tables_dir, "broker_beans"))


def consumer_lag_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and minute, the fetcher lag reported by the brokers."""
    return broker_ops.consumer_lag_by_topic(read_table(spark, tables_dir, "broker_beans"))


def topic_message_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and minute, broker-wide message and byte ingest rates."""
    return broker_ops.topic_message_rates(read_table(spark, tables_dir, "broker_beans"))


def bottleneck_detector(spark: SparkSession, tables_dir: str, step: timedelta = timedelta(minutes=1)
                        ) -> DataFrame:
    """Intervals where throughput, queues, lag and CPU jointly depart from
    their learned normal levels."""
    samples = _samples(spark, tables_dir)
    beans = read_table(spark, tables_dir, "broker_beans")
    return detect_bottlenecks(samples, beans, ops.default_grid(samples, step))


def load_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute, the load on the broker beside worker CPU, idle share, queue
    time and latency, to see at which load the pipeline slows down."""
    return ops.load_response(read_table(spark, tables_dir, "boat_feed"), read_table(spark, tables_dir, "metric_samples"))
