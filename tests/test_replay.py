"""Replay messages decode back to the recorded rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from foilwatch.operators.replay import select_match
from foilwatch.plans import replay
from foilwatch.plans.tracks import track_rows
from foilwatch.schema import TELEMETRY_FIELDS
from foilwatch.sources.feed import decode_records
from foilwatch.sources.tables import read_table

def _as_records(messages, payload_col="payload"):
    return messages.select(F.lit(0).alias("kafka_partition"),
                           F.monotonically_increasing_id().alias("kafka_offset"),
                           F.col("send_time").alias("record_time"), F.col(payload_col).alias("payload"))


def _normalised(df, kinds, blank_strings):
    out = []
    for name, kind in TELEMETRY_FIELDS:
        if name in ("time", "timestamp"):
            continue
        c = F.col(name)
        if name in ("tack", "gybe"):
            c = F.when(c.isNull(), F.lit("") if blank_strings else F.lit(None)) \
                .otherwise(c.cast("string"))
        elif kind == "string" and blank_strings:
            c = F.coalesce(c, F.lit(""))
        out.append(c.alias(name))
    return df.select(*out)


def test_fleet_replay_round_trips(spark, sf01):
    messages = replay.fleet_track_replay(spark, sf01)
    rows = track_rows(spark, sf01)
    assert messages.count() == rows.count()
    decoded = decode_records(_as_records(messages))
    kinds = dict(TELEMETRY_FIELDS)
    left = _normalised(decoded, kinds, blank_strings=True)
    right = _normalised(rows, kinds, blank_strings=True)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    sample = decoded.first()
    assert sample.timestamp.endswith("Z") and "T" in sample.timestamp


def test_match_replay_round_trips_except_time(spark, sf01):
    messages = replay.match_track_replay(spark, sf01)
    rows = select_match(read_table(spark, sf01, "track_rows"), "NOR", "AA1", "R00-M1")
    assert messages.count() == rows.count() > 0
    decoded = decode_records(_as_records(messages))
    kinds = dict(TELEMETRY_FIELDS)
    left = _normalised(decoded, kinds, blank_strings=False).withColumn("ts", F.lit(1))
    right = _normalised(rows, kinds, blank_strings=False).withColumn("ts", F.lit(1))
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0
    assert decoded.select("timestamp").exceptAll(rows.select("timestamp")).count() == 0


def test_match_replay_rejects_equal_boats(spark, sf01):
    with pytest.raises(ValueError):
        replay.match_track_replay(spark, sf01, "NOR", "NOR")
