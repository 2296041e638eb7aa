"""The telemetry topic: landed records, the live stream and the decoder.

A landed record is ``(kafka_partition, kafka_offset, record_time, payload)``.
The payload is one JSON object with the 47 telemetry fields, written by two
kinds of producer: one quotes every value (blank as ``""``), the other sends
typed numbers and ``null``.  Both decode to the same typed row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import decimal_sql, iso_time_sql
from foilwatch.schema import FEED_COLUMNS, FEED_SCHEMA, TELEMETRY_COLUMNS, TELEMETRY_FIELDS

TELEMETRY_TOPIC = "boat_data"
_MARK = "_payload_hash"


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per broker position.

    A record landed twice is a full copy of the same row, so a plain
    ``distinct`` removes it; it plans as a hash aggregate with a map-side
    partial step, so copies are dropped before the shuffle.
    """
    return feed.select(*FEED_COLUMNS).distinct()


def _parse_sql(payload: str, columns: Sequence[str]) -> str:
    """Parses the payload as the first of two elements of an array, the second
    being a mark that holds the payload's hash.

    The parser stops after a first complete value.  What follows the object,
    be it text, brackets or a second object, moves or hides the mark.  A payload
    cannot forge it, since it would have to hold its own hash.
    """
    fields = ", ".join(f"`{n}`: STRING" for n in [*columns, _MARK])
    framed = f"""concat('[', {payload}, ',{{"{_MARK}":"', xxhash64({payload}), '"}}]')"""
    return (f"inline(array(struct(from_json({framed}, 'ARRAY<STRUCT<{fields}>>', "
            "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')) AS _framed)))")


def parse_payloads(records: DataFrame, payload: str = "payload",
                   columns: Sequence[str] = TELEMETRY_COLUMNS) -> DataFrame:
    """Attach the parsed message, restricted to ``columns``, as struct ``msg``;
    it is NULL unless the payload is exactly one JSON object.

    The parse sits inside a generator so the optimizer cannot copy it into
    the filters that follow; each payload is parsed exactly once.  Fields
    outside ``columns`` are skipped by the parser, though the whole message
    is still checked to be well-formed.
    """
    whole = f"size(_framed) = 2 AND _framed[1].{_MARK} = CAST(xxhash64({payload}) AS STRING)"
    return (records.selectExpr("*", _parse_sql(payload, columns))
            .selectExpr("* except (_framed)", f"if({whole}, _framed[0], NULL) AS msg"))


def is_json_object() -> Column:
    """The payload parsed as exactly one JSON object."""
    return F.col("msg").isNotNull()


def _typed_field_sql(name: str, kind: str) -> str:
    raw = f"msg.`{name}`"
    if kind == "double":
        return f"{decimal_sql(raw)} AS `{name}`"
    if kind == "timestamp":
        return f"{iso_time_sql(raw)} AS `{name}`"
    return f"{raw} AS `{name}`"


_KINDS = dict(TELEMETRY_FIELDS)


def _field_order(columns: Sequence[str] | None) -> list[str]:
    if columns is None:
        return list(TELEMETRY_COLUMNS)
    wanted = set(columns)
    unknown = wanted - set(TELEMETRY_COLUMNS)
    if unknown:
        raise ValueError(f"not telemetry fields: {sorted(unknown)}")
    return [c for c in TELEMETRY_COLUMNS if c in wanted]


def decode_records(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Decode landed records into broker position, arrival time and the
    typed telemetry fields (all 47, or those named in ``columns``).

    Keys match exactly (case matters); unknown keys are ignored and missing
    ones give NULL.  Doubles accept JSON numbers or decimal text, other text
    is NULL.  Text fields keep strings unchanged and take numbers and booleans
    as their JSON text.  Payloads that are not a JSON object give no row.
    """
    fields = _field_order(columns)
    projection = (["kafka_partition", "kafka_offset", "record_time AS arrival_time"]
                  + [_typed_field_sql(n, _KINDS[n]) for n in fields])
    return (parse_payloads(records, columns=fields).filter(is_json_object())
            .selectExpr(*projection))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records whose payload is not a JSON object, unchanged."""
    return (parse_payloads(records, columns=[]).filter(~is_json_object())
            .select(*FEED_COLUMNS))


def decode_feed(feed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Landed feed, possibly holding copies, to one decoded row per record.

    Decoding happens before deduplication: a record landed twice is a full
    copy, so its decoded rows are equal too, and ``distinct`` over the
    position and the decoded fields removes it.  Only the requested fields
    travel through that shuffle, never the raw payload, and the hash
    aggregate drops copies map-side first.
    """
    return decode_records(feed.select(*FEED_COLUMNS), columns).distinct()


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str,
                      topic: str = TELEMETRY_TOPIC, **options: str) -> DataFrame:
    """The telemetry topic as a stream of landed records, from the earliest
    offset.  Needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("record_time"),
        F.col("value").cast("string").alias("payload"))


def read_landed_stream(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed records as a stream from a folder of Parquet files, for
    replaying a landed topic through the streaming jobs."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Bag union of feeds with the same meaning, missing columns as NULL."""
    merged = feeds[0]
    for other in feeds[1:]:
        merged = merged.unionByName(other, allowMissingColumns=True)
    return merged


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A table folder (for example a rollup sink) read as a stream from its
    oldest file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
