"""Reference SQL (DuckDB dialect) stating what the pipeline health jobs return."""

from __future__ import annotations

_COUNTERS = ("'flink_taskmanager_job_task_operator_numRecordsIn', "
             "'internal_write_metrics_written', 'internal_write_write_time_ns'")

# Distinct samples with UTC times.
SAMPLES_SQL = ("SELECT DISTINCT metric, labels, ts AT TIME ZONE 'UTC' AS ts, value "
               "FROM metric_samples")

# Grid points every 30 s from the earliest to the latest sample.
GRID_SQL = ("SELECT unnest(range(lo, hi + INTERVAL 1 MICROSECOND, INTERVAL 30 SECOND)) AS t "
            "FROM (SELECT min(ts) AS lo, max(ts) AS hi FROM (" + SAMPLES_SQL + "))")

# Newest sample within five minutes at each grid point, per series.
METRIC_ALIGN_SQL = (
    "SELECT metric, labels, t, arg_max(value, ts) AS value "
    f"FROM ({SAMPLES_SQL}) s JOIN ({GRID_SQL}) g "
    "ON s.ts <= g.t AND s.ts > g.t - INTERVAL 5 MINUTE GROUP BY metric, labels, t")

# Series count, sum and mean of aligned values per metric and grid point.
METRIC_SERIES_AGGREGATE_SQL = (
    "SELECT metric, t, count(*) AS series, sum(value) AS total, avg(value) AS mean "
    f"FROM ({METRIC_ALIGN_SQL}) GROUP BY metric, t")


def _label(name: str) -> str:
    return (f"CASE WHEN regexp_matches(labels, '(^|,){name}=') "
            f"THEN regexp_extract(labels, '(^|,){name}=([^,]*)', 2) END")


_PREV = (f"SELECT *, lag(ts) OVER w AS pts, lag(value) OVER w AS pv FROM ({SAMPLES_SQL}) "
         f"WHERE metric IN ({_COUNTERS}) WINDOW w AS (PARTITION BY metric, labels ORDER BY ts)")


def counter_rate_sql(grid_sql: str) -> str:
    """Extrapolated one-minute counter rates at the points of ``grid_sql``."""
    per_point = (
        "SELECT metric, labels, t, count(*) AS n, epoch_us(min(ts)) / 1e6 AS s, "
        "epoch_us(max(ts)) / 1e6 AS e, epoch_us(t) / 1e6 AS te, arg_min(value, ts) AS v0, "
        "sum(CASE WHEN pts > t - INTERVAL 60 SECOND THEN CASE WHEN value >= pv THEN value - pv "
        "ELSE value END ELSE 0 END) AS inc "
        f"FROM ({_PREV}) p JOIN ({grid_sql}) g ON p.ts <= g.t AND p.ts > g.t - INTERVAL 60 SECOND "
        "GROUP BY metric, labels, t HAVING count(*) >= 2")
    ext = (
        "SELECT *, CASE WHEN v0 > 0 AND inc > 0 AND (e - s) * v0 / inc < es0 "
        "THEN (e - s) * v0 / inc ELSE es0 END AS es FROM ("
        "SELECT *, CASE WHEN s - (te - 60) < 1.1 * (e - s) / (n - 1) THEN s - (te - 60) "
        "ELSE (e - s) / (n - 1) / 2 END AS es0, "
        "CASE WHEN te - e < 1.1 * (e - s) / (n - 1) THEN te - e ELSE (e - s) / (n - 1) / 2 END AS ee "
        f"FROM ({per_point}))")
    return f"SELECT metric, labels, t, inc * (e - s + es + ee) / (e - s) / 60 AS rate FROM ({ext})"


# Counter rates on the default grid.
COUNTER_RATE_SQL = counter_rate_sql(GRID_SQL)

# Samples and falls per counter series.
COUNTER_RESETS_SQL = (
    "SELECT metric, labels, count(*) AS samples, count(*) FILTER (WHERE value < pv) AS resets, "
    f"min(ts) AS first_ts, max(ts) AS last_ts FROM ({_PREV}) GROUP BY metric, labels")


def _banded(aligned: str) -> str:
    m = "metric"
    return " UNION ALL ".join([
        "SELECT 'idle' AS signal, labels, t, 100 * value AS value, CASE WHEN 100 * value < 10 "
        "THEN 'red' WHEN 100 * value < 20 THEN 'yellow' ELSE 'green' END AS band "
        f"FROM ({aligned}) WHERE {m} = 'kafka_network_processor_avg_idle_percent'",
        "SELECT 'worker_cpu', labels, t, value, CASE WHEN value >= 0.9 THEN 'red' "
        "WHEN value >= 0.7 THEN 'yellow' ELSE 'green' END "
        f"FROM ({aligned}) WHERE {m} = 'flink_taskmanager_Status_JVM_CPU_Load'",
        "SELECT 'store_cpu', labels, t, 100 - value, CASE WHEN 100 - value >= 90 THEN 'red' "
        "WHEN 100 - value >= 80 THEN 'yellow' ELSE 'green' END "
        f"FROM ({aligned}) WHERE {m} = 'cpu_usage_idle'",
        "SELECT 'host_worker_cpu', labels, t, value, CASE WHEN value >= 0.8 THEN 'red' "
        f"ELSE 'green' END FROM ({aligned}) WHERE {m} = 'flink_taskmanager_Status_JVM_CPU_Load'",
        "SELECT 'system_cpu', labels, t, value, CASE WHEN value >= 80 THEN 'red' ELSE 'green' END "
        f"FROM ({aligned}) WHERE {m} = 'cpu_usage_system' AND {_label('cpu')} = 'cpu-total'",
    ])


# Banded signals that were yellow or red at a grid point.
HEALTH_ALERTS_SQL = (f"SELECT signal, labels, t, value, band FROM ({_banded(METRIC_ALIGN_SQL)}) "
                     "WHERE band <> 'green'")

_NOW_GRID = f"SELECT max(ts) AS t FROM ({SAMPLES_SQL})"
_ALIGNED_NOW = (
    "SELECT metric, labels, t, arg_max(value, ts) AS value "
    f"FROM ({SAMPLES_SQL}) s JOIN ({_NOW_GRID}) g "
    "ON s.ts <= g.t AND s.ts > g.t - INTERVAL 5 MINUTE GROUP BY metric, labels, t")
_RATES_NOW = counter_rate_sql(_NOW_GRID)

# The thirteen health signals at the latest sample time.
HEALTH_SIGNALS_SQL = "SELECT signal, labels, value, band FROM (" + " UNION ALL ".join([
    _banded(_ALIGNED_NOW),
    "SELECT 'messages_in', labels, t, value, NULL FROM "
    f"({_ALIGNED_NOW}) WHERE metric = 'kafka_messages_in_per_sec'",
    "SELECT 'records_in', labels, t, value, NULL FROM "
    f"({_ALIGNED_NOW}) WHERE metric = 'flink_taskmanager_job_task_operator_numRecordsIn'",
    "SELECT 'store_write_rate', labels, t, rate, NULL FROM "
    f"({_RATES_NOW}) WHERE metric = 'internal_write_metrics_written' "
    f"AND {_label('output')} = 'influxdb_v2'",
    "SELECT 'store_write_seconds', labels, t, rate / 1e9, NULL FROM "
    f"({_RATES_NOW}) WHERE metric = 'internal_write_write_time_ns' "
    f"AND {_label('output')} = 'influxdb_v2'",
    "SELECT 'head_series', labels, t, value, NULL FROM "
    f"({_ALIGNED_NOW}) WHERE metric = 'prometheus_tsdb_head_series'",
    "SELECT 'messages_in_total', '', t, sum(value), NULL FROM "
    f"({_ALIGNED_NOW}) WHERE metric = 'kafka_messages_in_per_sec' GROUP BY t",
    f"SELECT 'queue_time', CASE WHEN j IS NULL THEN '' ELSE 'job=' || j END, t, sum(value), NULL "
    f"FROM (SELECT *, {_label('job')} AS j FROM ({_ALIGNED_NOW}) "
    "WHERE metric = 'kafka_request_queue_time_ms') GROUP BY j, t",
    "SELECT 'produce_latency', '', t, avg(value), NULL FROM "
    f"({_ALIGNED_NOW}) WHERE metric = 'kafka_produce_request_latency_ms' GROUP BY t",
]) + ")"

_BEANS = "SELECT DISTINCT bean, instance, ts AT TIME ZONE 'UTC' AS ts, value FROM broker_beans"
_LAG = (r"^kafka\.server<type=FetcherLagMetrics, name=ConsumerLag, clientId=(.+), "
        r"topic=(.+), partition=(.+)><>Value$")
_RATE = (r"^kafka\.server<type=BrokerTopicMetrics, name=(MessagesInPerSec|BytesInPerSec), "
         r"topic=(.+)><>OneMinuteRate$")

# Fetcher lag per topic and minute.
CONSUMER_LAG_BY_TOPIC_SQL = (
    "SELECT topic, minute, max(mx) AS max_lag, sum(last) AS total_lag, sum(n) AS readings FROM ("
    "SELECT topic, minute, instance, c, p, max(value) AS mx, arg_max(value, ts) AS last, "
    "count(*) AS n FROM ("
    f"SELECT regexp_extract(bean, '{_LAG}', 2) AS topic, regexp_extract(bean, '{_LAG}', 1) AS c, "
    f"regexp_extract(bean, '{_LAG}', 3) AS p, instance, date_trunc('minute', ts) AS minute, ts, "
    f"value FROM ({_BEANS}) WHERE regexp_matches(bean, '{_LAG}')) "
    "GROUP BY topic, minute, instance, c, p) GROUP BY topic, minute")

# Message and byte ingest rates per topic and minute.
TOPIC_MESSAGE_RATES_SQL = (
    "SELECT topic, minute, sum(last) FILTER (WHERE name = 'MessagesInPerSec') AS messages_in, "
    "sum(last) FILTER (WHERE name = 'BytesInPerSec') AS bytes_in FROM ("
    "SELECT topic, minute, instance, name, arg_max(value, ts) AS last FROM ("
    f"SELECT regexp_extract(bean, '{_RATE}', 1) AS name, regexp_extract(bean, '{_RATE}', 2) AS topic, "
    f"instance, date_trunc('minute', ts) AS minute, ts, value FROM ({_BEANS}) "
    f"WHERE regexp_matches(bean, '{_RATE}')) GROUP BY topic, minute, instance, name) "
    "GROUP BY topic, minute")

# Series count, sum and mean per metric, job label and grid point.
METRIC_SERIES_AGGREGATE_BY_JOB_SQL = (
    f"SELECT metric, {_label('job')} AS job, t, count(*) AS series, sum(value) AS total, "
    f"avg(value) AS mean FROM ({METRIC_ALIGN_SQL}) GROUP BY metric, {_label('job')}, t")

# Broker load per minute beside the pipeline's gauges.
LOAD_RESPONSE_SQL = (
    "WITH load AS (SELECT date_trunc('minute', record_time AT TIME ZONE 'UTC') AS minute, count(*) AS messages, "
    "CAST(sum(strlen(payload)) AS BIGINT) AS payload_bytes FROM (SELECT DISTINCT kafka_partition, kafka_offset, "
    "record_time, payload FROM boat_feed) GROUP BY 1), "
    "gauges AS (SELECT date_trunc('minute', ts AT TIME ZONE 'UTC') AS minute, "
    "avg(value) FILTER (WHERE metric = 'flink_taskmanager_Status_JVM_CPU_Load') AS worker_cpu, "
    "avg(value) FILTER (WHERE metric = 'kafka_network_processor_avg_idle_percent') AS network_idle, "
    "avg(value) FILTER (WHERE metric = 'kafka_request_queue_time_ms') AS queue_time_ms, "
    "avg(value) FILTER (WHERE metric = 'kafka_produce_request_latency_ms') AS produce_latency_ms "
    "FROM (SELECT DISTINCT * FROM metric_samples) WHERE metric IN ('flink_taskmanager_Status_JVM_CPU_Load', "
    "'kafka_network_processor_avg_idle_percent', 'kafka_request_queue_time_ms', 'kafka_produce_request_latency_ms') "
    "GROUP BY 1) "
    "SELECT minute, coalesce(messages, 0) AS messages, coalesce(payload_bytes, 0) AS payload_bytes, worker_cpu, "
    "network_idle, queue_time_ms, produce_latency_ms FROM load FULL JOIN gauges USING (minute)")
