"""Pipeline metric analytics: step alignment, counter rates and resets,
cross-series aggregates and health signals.

A metric sample is ``(metric, labels, ts, value)``; a series is one metric
with one label text.  Grid evaluation avoids an ordered scan per series: each
sample is copied to the few grid points whose lookback range contains it (at
most ``lookback / step`` of them) and the newest sample per (series, point)
wins in a hash aggregate.  Work is spread by (series, point), so a busy series
does not end up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SERIES = ["metric", "labels"]

# Cumulative counters among the scraped metrics.
COUNTER_METRICS = [
    "flink_taskmanager_job_task_operator_numRecordsIn",
    "internal_write_metrics_written",
    "internal_write_write_time_ns",
]


@dataclass(frozen=True)
class Grid:
    """Evaluation instants ``start + k * step`` up to ``end``.

    Times without a zone are local ones.  They are kept in UTC, where a day
    of clock change has no gap and no repeated hour.
    """
    start: datetime
    end: datetime
    step: timedelta

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            value = getattr(self, name)
            if value is not None:
                object.__setattr__(self, name, value.astimezone(timezone.utc))

    @property
    def points(self) -> int:
        return int((self.end - self.start) // self.step) + 1


def _micros(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def default_grid(samples: DataFrame, step: timedelta = timedelta(seconds=30)) -> Grid:
    """Grid from the earliest to the latest sample time (one aggregate).
    Without samples it has one instant, which none of them can reach."""
    lo, hi = samples.agg(F.min("ts"), F.max("ts")).first()
    epoch = datetime.fromtimestamp(0, timezone.utc)
    return Grid(lo or epoch, hi or epoch, step)


def explode_to_grid(samples: DataFrame, grid: Grid, range_: timedelta) -> DataFrame:
    """Copies each sample to every grid point t with ts in (t - range, t],
    adding column ``t``."""
    step = _micros(grid.step)
    width = _micros(range_)
    start = F.unix_micros(F.lit(grid.start).cast("timestamp"))
    offset = F.unix_micros("ts") - start
    # Smallest k with t_k >= ts, largest k with t_k < ts + range.
    first = F.greatest(F.lit(0), F.ceil(offset / F.lit(step)))
    last = F.least(F.lit(grid.points - 1), F.floor((offset + F.lit(width - 1)) / F.lit(step)))
    ks = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
    return (samples.withColumn("_k", F.explode(ks))
            .withColumn("t", F.timestamp_micros(start + F.col("_k") * F.lit(step)))
            .drop("_k"))


def within_grid(samples: DataFrame, grid: Grid, range_: timedelta) -> DataFrame:
    """Only the samples some grid point can see: ts in (start - range, end].

    The time filter reaches the Parquet scan, so evaluating a short span or a
    single instant reads only the matching row groups.
    """
    return samples.filter((F.col("ts") > F.lit(grid.start - range_)) & (F.col("ts") <= F.lit(grid.end)))


def align(samples: DataFrame, grid: Grid, lookback: timedelta = timedelta(minutes=5)) -> DataFrame:
    """Each series evaluated on the grid: the newest sample with ts in
    (t - lookback, t].  Points without one give no row; repeated samples
    count once."""
    samples = within_grid(samples, grid, lookback)
    expanded = explode_to_grid(samples.select(*SERIES, "ts", "value"), grid, lookback)
    return (expanded.groupBy(*SERIES, "t")
            .agg(F.max_by("value", "ts").alias("value"))
            .select(*SERIES, "t", "value"))


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Samples stored twice count once (a copy repeats series, ts and value)."""
    return samples.select(*SERIES, "ts", "value").distinct()


def with_previous(samples: DataFrame) -> DataFrame:
    """Adds the previous sample's time and value within each series.

    A series holds one sample per scrape interval, so its length is bounded
    by the time span rather than by data volume; the ordered scan per series
    stays small even for the busiest series.
    """
    w = Window.partitionBy(*SERIES).orderBy("ts")
    return (distinct_samples(samples)
            .withColumn("prev_ts", F.lag("ts").over(w))
            .withColumn("prev_value", F.lag("value").over(w)))


def counter_resets(samples: DataFrame, counters: list[str] = COUNTER_METRICS) -> DataFrame:
    """Per counter series: samples, how often the value fell back, and the
    time span."""
    s = with_previous(samples.filter(F.col("metric").isin(*counters)))
    return s.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") < F.col("prev_value")).alias("resets"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def counter_rate(samples: DataFrame, grid: Grid, range_: timedelta = timedelta(minutes=1),
                 counters: list[str] = COUNTER_METRICS) -> DataFrame:
    """Per-second rate of each counter series over ``range_`` at each grid
    point, allowing for resets and extrapolating to the range edges.

    Uses the samples in (t - range, t], at least two.  The increase sums
    successive differences, a drop counting the new value whole.  The sampled
    span is extended towards each edge of the range by the distance to it,
    or by half the mean sample gap when that distance is 1.1 gaps or more,
    and towards the start never past the point where the counter would have
    been zero.
    """
    # Dropping samples no range can see leaves every used predecessor in
    # place: a delta counts only when the previous sample is inside the range.
    s = with_previous(within_grid(samples.filter(F.col("metric").isin(*counters)), grid, range_))
    delta = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")) \
        .otherwise(F.col("value"))
    s = s.withColumn("_delta", F.when(F.col("prev_ts").isNotNull(), delta))
    expanded = explode_to_grid(s, grid, range_)
    range_s = _micros(range_) / 1e6
    range_start = F.col("t") - F.lit(range_)
    per_point = expanded.groupBy(*SERIES, "t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ts").alias("_s"), F.max("ts").alias("_e"),
        F.min_by("value", "ts").alias("_v0"),
        F.sum(F.when(F.col("prev_ts") > range_start, F.col("_delta")).otherwise(F.lit(0.0)))
        .alias("_inc"))
    sampled = _seconds("_e") - _seconds("_s")
    gap = sampled / (F.col("_n") - 1)
    to_start = _seconds("_s") - (_seconds("t") - F.lit(range_s))
    to_end = _seconds("t") - _seconds("_e")
    ext_start = F.when(to_start < gap * 1.1, to_start).otherwise(gap / 2)
    ext_end = F.when(to_end < gap * 1.1, to_end).otherwise(gap / 2)
    to_zero = sampled * F.col("_v0") / F.col("_inc")
    ext_start = F.when((F.col("_v0") > 0) & (F.col("_inc") > 0) & (to_zero < ext_start),
                       to_zero).otherwise(ext_start)
    rate = F.col("_inc") * (sampled + ext_start + ext_end) / sampled / F.lit(range_s)
    return (per_point.filter(F.col("_n") >= 2)
            .select(*SERIES, "t", rate.alias("rate")))


def _seconds(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c) / F.lit(1e6)


def label(name: str) -> Column:
    """Value of one label of the series, NULL when absent."""
    return F.try_element_at(F.str_to_map(F.col("labels"), F.lit(","), F.lit("=")), F.lit(name))


def select_metric(samples: DataFrame, name: str, **labels: str) -> DataFrame:
    """Samples of one metric whose labels equal the given values."""
    cond = F.col("metric") == name
    for key, value in labels.items():
        cond = cond & (label(key) == value)
    return samples.filter(cond)


def aggregate_series(aligned: DataFrame, by_label: str | None = None) -> DataFrame:
    """Sum and mean across all series with an aligned value, per metric and
    grid point (and per value of ``by_label`` when given)."""
    keys = ["metric"] + ([by_label] if by_label else []) + ["t"]
    df = aligned.withColumn(by_label, label(by_label)) if by_label else aligned
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("series"), F.sum("value").alias("total"),
        F.avg("value").alias("mean"))


# Health signals: (name, source, condition, value, labels, combine).  Source is
# the aligned value or the counter rate at a grid point; combine is "one" for
# a per-series signal, "sum" or "avg" for signals combined across series under
# the given labels.  Conditions and values are SQL over (metric, labels, value).
def _label_sql(name: str) -> str:
    return f"try_element_at(str_to_map(labels, ',', '='), '{name}')"


HEALTH_SIGNALS = [
    ("idle", "aligned", "metric = 'kafka_network_processor_avg_idle_percent'", "100 * value",
     "labels", "one"),
    ("messages_in", "aligned", "metric = 'kafka_messages_in_per_sec'", "value", "labels", "one"),
    ("worker_cpu", "aligned", "metric = 'flink_taskmanager_Status_JVM_CPU_Load'", "value",
     "labels", "one"),
    ("records_in", "aligned", "metric = 'flink_taskmanager_job_task_operator_numRecordsIn'",
     "value", "labels", "one"),
    ("store_write_rate", "rate",
     f"metric = 'internal_write_metrics_written' AND {_label_sql('output')} = 'influxdb_v2'",
     "value", "labels", "one"),
    ("store_write_seconds", "rate",
     f"metric = 'internal_write_write_time_ns' AND {_label_sql('output')} = 'influxdb_v2'",
     "value / 1e9", "labels", "one"),
    ("store_cpu", "aligned", "metric = 'cpu_usage_idle'", "100 - value", "labels", "one"),
    ("head_series", "aligned", "metric = 'prometheus_tsdb_head_series'", "value", "labels", "one"),
    ("messages_in_total", "aligned", "metric = 'kafka_messages_in_per_sec'", "value", "''", "sum"),
    ("queue_time", "aligned", "metric = 'kafka_request_queue_time_ms'", "value",
     f"coalesce(concat('job=', {_label_sql('job')}), '')", "sum"),
    ("produce_latency", "aligned", "metric = 'kafka_produce_request_latency_ms'", "value", "''",
     "avg"),
    ("host_worker_cpu", "aligned", "metric = 'flink_taskmanager_Status_JVM_CPU_Load'", "value",
     "labels", "one"),
    ("system_cpu", "aligned",
     f"metric = 'cpu_usage_system' AND {_label_sql('cpu')} = 'cpu-total'", "value", "labels",
     "one"),
]

# Colour bands of the banded signals, lowest step first: (name, lower bound).
SIGNAL_BANDS = {
    "idle": [("red", None), ("yellow", 10.0), ("green", 20.0)],
    "worker_cpu": [("green", None), ("yellow", 0.7), ("red", 0.9)],
    "store_cpu": [("green", None), ("yellow", 80.0), ("red", 90.0)],
    "host_worker_cpu": [("green", None), ("red", 0.8)],
    "system_cpu": [("green", None), ("red", 80.0)],
}


def _band_sql() -> str:
    cases = []
    for name, steps in SIGNAL_BANDS.items():
        branch = " ".join(f"WHEN value >= {bound} THEN '{step}'"
                          for step, bound in reversed(steps) if bound is not None)
        lowest = steps[0][0]
        cases.append(f"WHEN signal = '{name}' THEN CASE {branch} ELSE '{lowest}' END")
    return f"CASE WHEN value IS NULL THEN NULL {' '.join(cases)} END"


def signal_values(aligned: DataFrame, rates: DataFrame | None, names: list[str] | None = None
                  ) -> DataFrame:
    """The health signals at each grid point of the inputs: signal, labels,
    t, value and band (NULL for unbanded signals).

    One pass: aligned values and counter rates are stacked, each row is
    expanded into the signals it feeds, and one aggregate combines the
    signals summed or averaged across series.
    """
    chosen = [d for d in HEALTH_SIGNALS if names is None or d[0] in names]
    inputs = aligned.select("metric", "labels", "t", "value", F.lit("aligned").alias("source"))
    if rates is not None and any(d[1] == "rate" for d in chosen):
        inputs = inputs.unionByName(rates.select("metric", "labels", "t", F.col("rate").alias("value"),
                                                 F.lit("rate").alias("source")))
    entries = ", ".join(
        f"CASE WHEN source = '{src}' AND {cond} THEN named_struct('signal', '{name}', "
        f"'labels', {labels}, 'value', CAST({value} AS DOUBLE), 'combine', '{combine}') END"
        for name, src, cond, value, labels, combine in chosen)
    expanded = inputs.selectExpr("t", f"inline(filter(array({entries}), e -> e IS NOT NULL))")
    combined = expanded.groupBy("signal", "labels", "t").agg(
        F.sum("value").alias("_sum"), F.avg("value").alias("_avg"), F.max("combine").alias("_how"))
    value = F.when(F.col("_how") == "avg", F.col("_avg")).otherwise(F.col("_sum"))
    return (combined.select("signal", "labels", "t", value.alias("value"))
            .withColumn("band", F.expr(_band_sql())))


def health_signals(aligned: DataFrame, rates: DataFrame) -> DataFrame:
    """The thirteen health signals at each grid point of the inputs, with
    their value and colour band (NULL for unbanded signals)."""
    return signal_values(aligned, rates)


def health_alerts(aligned: DataFrame) -> DataFrame:
    """Every grid point at which a banded signal was not green."""
    return (signal_values(aligned, None, list(SIGNAL_BANDS))
            .filter(F.col("band") != "green").select("signal", "labels", "t", "value", "band"))


# Gauges shown beside the load, by output column.
LOAD_GAUGES = {
    "worker_cpu": "flink_taskmanager_Status_JVM_CPU_Load",
    "network_idle": "kafka_network_processor_avg_idle_percent",
    "queue_time_ms": "kafka_request_queue_time_ms",
    "produce_latency_ms": "kafka_produce_request_latency_ms",
}


def load_response(feed: DataFrame, samples: DataFrame) -> DataFrame:
    """Per UTC minute, the records and payload bytes that arrived and the mean of
    each load gauge.  Copies count once.

    Both inputs are cut down to partial sums per minute and stacked, so no
    join multiplies rows and a minute that only one of them has still shows.
    """
    def minute(column: str) -> Column:
        return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 60) * 60).alias("minute")

    arrived = (feed.select("kafka_partition", "kafka_offset", "record_time", F.octet_length("payload").alias("size"))
               .distinct().groupBy(minute("record_time"))
               .agg(F.count(F.lit(1)).alias("messages"), F.sum("size").alias("payload_bytes")))
    gauges = samples.filter(F.col("metric").isin(*LOAD_GAUGES.values())).select("metric", "labels", "ts", "value")
    means = gauges.distinct().groupBy(minute("ts")).agg(
        *[F.avg(F.when(F.col("metric") == metric, F.col("value"))).alias(name) for name, metric in LOAD_GAUGES.items()])
    stacked = arrived.unionByName(means, allowMissingColumns=True)
    return stacked.groupBy("minute").agg(
        F.coalesce(F.sum("messages"), F.lit(0)).alias("messages"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).cast("bigint").alias("payload_bytes"),
        *[F.max(name).alias(name) for name in LOAD_GAUGES])
