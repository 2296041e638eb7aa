"""Broker management readings: naming rules and per-topic views.

A raw reading is ``(bean, instance, ts, value)`` where ``bean`` is the bean
name and attribute, e.g.
``kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=boat_data><>OneMinuteRate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exporter rules in order: (pattern, metric name, labels).  A pattern must
# match the whole bean; $n refers to its n-th group; the first match wins and
# readings matching no rule are not exported.
EXPORT_RULES: list[tuple[str, str, dict[str, str]]] = [
    (r"kafka.server<type=BrokerTopicMetrics, name=MessagesInPerSec, topic=(.+)><>OneMinuteRate",
     "kafka_messages_in_per_sec", {"topic": "$1"}),
    (r"kafka.server<type=BrokerTopicMetrics, name=BytesInPerSec, topic=(.+)><>OneMinuteRate",
     "kafka_bytes_in_per_sec", {"topic": "$1"}),
    (r"kafka.server<type=BrokerTopicMetrics, name=BytesOutPerSec, topic=(.+)><>OneMinuteRate",
     "kafka_bytes_out_per_sec", {"topic": "$1"}),
    (r"kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Produce><>Mean",
     "kafka_produce_request_latency_ms", {}),
    (r"kafka.network<type=RequestMetrics, name=TotalTimeMs, request=Fetch><>Mean",
     "kafka_fetch_request_latency_ms", {}),
    (r"kafka.network<type=RequestMetrics, name=RequestQueueTimeMs, request=(.+)><>Mean",
     "kafka_request_queue_time_ms", {"request_type": "$1"}),
    (r"kafka.network<type=RequestChannel, name=RequestQueueSize><>Value",
     "kafka_request_queue_size", {}),
    (r"kafka.network<type=RequestChannel, name=ResponseQueueSize><>Value",
     "kafka_response_queue_size", {}),
    (r"kafka.server<type=DelayedOperationPurgatory, name=PurgatorySize, delayedOperation=(.+)><>Value",
     "kafka_purgatory_size", {"operation": "$1"}),
    (r"kafka.server<type=ReplicaManager, name=UnderReplicatedPartitions><>Value",
     "kafka_under_replicated_partitions", {}),
    (r"kafka.controller<type=ControllerStats, name=LeaderElectionRateAndTimeMs><>OneMinuteRate",
     "kafka_leader_election_rate", {}),
    (r"kafka.server<type=FetcherLagMetrics, name=ConsumerLag, clientId=(.+), topic=(.+), partition=(.+)><>Value",
     "kafka_consumer_lag", {"client_id": "$1", "topic": "$2", "partition": "$3"}),
    (r"kafka.log<type=LogSize, name=Size, topic=(.+), partition=(.+)><>Value",
     "kafka_log_size", {"topic": "$1", "partition": "$2"}),
    (r"kafka.network<type=SocketServer, name=NetworkProcessorAvgIdlePercent><>Value",
     "kafka_network_processor_avg_idle_percent", {}),
    (r"kafka.server<type=KafkaRequestHandlerPool, name=RequestHandlerAvgIdlePercent><>Value",
     "kafka_request_handler_avg_idle_percent", {}),
    (r"kafka.log<type=LogFlushStats, name=LogFlushRateAndTimeMs><>OneMinuteRate",
     "kafka_log_flush_rate", {}),
    (r"kafka.log<type=LogFlushStats, name=LogFlushRateAndTimeMs><>Mean",
     "kafka_log_flush_time_ms", {}),
    (r"kafka.server<type=BrokerTopicMetrics, name=FailedProduceRequestsPerSec, topic=(.+)><>OneMinuteRate",
     "kafka_failed_produce_requests_per_sec", {"topic": "$1"}),
    (r"kafka.server<type=BrokerTopicMetrics, name=FailedFetchRequestsPerSec, topic=(.+)><>OneMinuteRate",
     "kafka_failed_fetch_requests_per_sec", {"topic": "$1"}),
    (r"kafka.server<type=BrokerTopicMetrics, name=(.+), topic=boat_data_navigation><>OneMinuteRate",
     "kafka_boat_navigation_$1_rate", {}),
    (r"kafka.server<type=BrokerTopicMetrics, name=(.+), topic=boat_race_data><>OneMinuteRate",
     "kafka_boat_race_$1_rate", {}),
    (r"kafka.server<type=(.+), name=(.+)><>Value", "kafka_server_$1_$2", {}),
    (r"kafka.network<type=(.+), name=(.+)><>Value", "kafka_network_$1_$2", {}),
    (r"kafka.controller<type=(.+), name=(.+)><>Value", "kafka_controller_$1_$2", {}),
    (r"kafka.log<type=(.+), name=(.+)><>Value", "kafka_log_$1_$2", {}),
    (r"kafka.server<type=(.+), name=(.+), topic=(.+), partition=(.+)><>Value",
     "kafka_server_$1_$2", {"topic": "$3", "partition": "$4"}),
    (r"kafka.server<type=(.+), name=(.+), clientId=(.+)><>Value",
     "kafka_server_$1_$2", {"client_id": "$3"}),
]

# Characters a metric name may hold; others become '_'.
_INVALID_NAME_CHARS = r"[^a-zA-Z0-9:_]"


def distinct_readings(beans: DataFrame) -> DataFrame:
    """A reading stored twice counts once (copies repeat bean, instance, ts)."""
    return beans.select("bean", "instance", "ts", "value").distinct()


def _anchored(pattern: str) -> str:
    return f"^{pattern}$"


def _rule_labels(bean: Column, pattern: str, labels: dict[str, str]) -> Column:
    """The rule's labels plus ``instance`` as sorted ``name=value`` text."""
    names = sorted({*labels, "instance"})
    parts = []
    for name in names:
        if name == "instance":
            value = F.col("instance")
        else:
            value = F.regexp_replace(bean, _anchored(pattern), labels[name])
        parts.append(F.concat(F.lit(f"{name}="), value))
    return F.concat_ws(",", *parts)


def export_metrics(beans: DataFrame) -> DataFrame:
    """Named metric samples ``(metric, labels, ts, value)`` from raw readings
    by the ordered rules; unmatched readings are dropped.  Labels are sorted
    by name and include the scraped ``instance``."""
    bean = F.col("bean")
    name_expr = None
    labels_expr = None
    for pattern, name, labels in EXPORT_RULES:
        cond = bean.rlike(_anchored(pattern))
        name_value = F.regexp_replace(F.regexp_replace(bean, _anchored(pattern), name),
                                      _INVALID_NAME_CHARS, "_")
        label_value = _rule_labels(bean, pattern, labels)
        if name_expr is None:
            name_expr, labels_expr = F.when(cond, name_value), F.when(cond, label_value)
        else:
            name_expr, labels_expr = name_expr.when(cond, name_value), labels_expr.when(cond, label_value)
    exported = distinct_readings(beans).select(name_expr.alias("metric"), labels_expr.alias("labels"),
                                               "ts", "value")
    return exported.filter(F.col("metric").isNotNull())


CONSUMER_LAG_PATTERN = (r"^kafka\.server<type=FetcherLagMetrics, name=ConsumerLag, clientId=(.+), "
                        r"topic=(.+), partition=(.+)><>Value$")
TOPIC_RATE_PATTERN = (r"^kafka\.server<type=BrokerTopicMetrics, name=(MessagesInPerSec|BytesInPerSec), "
                      r"topic=(.+)><>OneMinuteRate$")


def consumer_lag_by_topic(beans: DataFrame) -> DataFrame:
    """Per topic and minute: greatest fetcher lag, the total of each
    (instance, client, partition)'s last reading, and the reading count."""
    b = F.col("bean")
    lag = (distinct_readings(beans).filter(b.rlike(CONSUMER_LAG_PATTERN))
           .select(F.regexp_extract(b, CONSUMER_LAG_PATTERN, 2).alias("topic"),
                   F.regexp_extract(b, CONSUMER_LAG_PATTERN, 1).alias("client_id"),
                   F.regexp_extract(b, CONSUMER_LAG_PATTERN, 3).alias("partition"),
                   "instance", F.date_trunc("minute", "ts").alias("minute"), "ts", "value"))
    per_source = lag.groupBy("topic", "minute", "instance", "client_id", "partition").agg(
        F.max("value").alias("_max"), F.max_by("value", "ts").alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    return per_source.groupBy("topic", "minute").agg(
        F.max("_max").alias("max_lag"), F.sum("_last").alias("total_lag"),
        F.sum("_n").alias("readings"))


def topic_message_rates(beans: DataFrame) -> DataFrame:
    """Per topic and minute: broker-wide message and byte ingest rates, the
    sum over instances of each one's last reading in the minute."""
    b = F.col("bean")
    rates = (distinct_readings(beans).filter(b.rlike(TOPIC_RATE_PATTERN))
             .select(F.regexp_extract(b, TOPIC_RATE_PATTERN, 1).alias("name"),
                     F.regexp_extract(b, TOPIC_RATE_PATTERN, 2).alias("topic"),
                     "instance", F.date_trunc("minute", "ts").alias("minute"), "ts", "value"))
    last = rates.groupBy("topic", "minute", "instance", "name").agg(
        F.max_by("value", "ts").alias("_last"))
    return last.groupBy("topic", "minute").agg(
        F.sum(F.when(F.col("name") == "MessagesInPerSec", F.col("_last"))).alias("messages_in"),
        F.sum(F.when(F.col("name") == "BytesInPerSec", F.col("_last"))).alias("bytes_in"))
