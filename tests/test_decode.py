"""Decoding of both producer wire forms and of broken messages."""

from __future__ import annotations

from datetime import datetime

import pytest

from foilwatch.schema import FEED_SCHEMA, TELEMETRY_COLUMNS
from foilwatch.sources.feed import decode_feed, rejected_records, distinct_records

# Messages made up for the test, one per wire-form case.
CASES = [
    (0, '{"boat":"FRA","time":"2024-01-01T00:00:00.100Z","VMC":20.5,"VMG":null}'),
    (1, '{"boat":"FRA","time":"2024-01-01T00:00:00.100Z","VMC":"20.5","VMG":""}'),
    (2, '{"boat":"FRA","VMC":"abc"}'),
    (3, '{"boat":"FRA","opponent":""}'),
    (4, '{"tack":true,"gybe":false,"turn":1.5}'),
    (5, '{"boat":"FRA","vmc":1,"Boat":"x","extra":3}'),
    (6, '{oops'),
    (7, ''),
    (8, 'null'),
    (9, '[]'),
    (10, '{"time":"2024-01-01 00:00:00.250","timestamp":"not-a-time"}'),
    (11, '{"time":"2024/01/01","heading_value":"1d","X":" 12.5 ","Y":"1e3"}'),
    (12, '{"boat":"FRA"} trailing'),
    (13, '{"boat":"FRA"}\n'),
    (14, '\t{"boat":"FRA"}\t\r\n'),
    (15, '{"boat":"FRA"} {"boat":"ITA"}'),
    (16, '{"boat":"FRA"} junk}'),
    (17, "{'boat':'FRA'}"),
    (18, '{"VMC":NaN}'),
    (19, '{}'),
    (20, '{"boat":"FRA"}] ['),
    (21, '{"boat":"FRA"}] [{"boat":"ITA"}'),
    (22, '{"boat":"FRA"},{"boat":"ITA"}'),
    (23, '"FRA"'),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(0, offset, datetime(2024, 1, 1, 0, 0, 1), payload) for offset, payload in CASES]
    # Offset 0 landed twice: a full copy of the same record.
    rows.append(rows[0])
    feed = spark.createDataFrame(
        rows, "kafka_partition int, kafka_offset bigint, record_time timestamp, payload string")
    return {r.kafka_offset: r for r in decode_feed(feed).collect()}, feed


def test_schema_has_position_arrival_and_47_fields(spark, decoded):
    rows, feed = decoded
    cols = decode_feed(feed).columns
    assert cols == ["kafka_partition", "kafka_offset", "arrival_time", *TELEMETRY_COLUMNS]


def test_both_wire_forms_decode_to_the_same_values(decoded):
    rows, _ = decoded
    for offset in (0, 1):
        r = rows[offset]
        assert r.boat == "FRA" and r.VMC == 20.5 and r.VMG is None
        assert r.time == datetime(2024, 1, 1, 0, 0, 0, 100000)


def test_bad_number_blank_text_and_booleans(decoded):
    rows, _ = decoded
    assert rows[2].VMC is None and rows[2].boat == "FRA"
    assert rows[3].opponent == ""
    assert (rows[4].tack, rows[4].gybe, rows[4].turn) == ("true", "false", "1.5")


def test_keys_are_case_sensitive_and_unknown_keys_ignored(decoded):
    rows, _ = decoded
    assert rows[5].boat == "FRA" and rows[5].VMC is None


def test_only_json_objects_give_rows_and_copies_count_once(decoded):
    rows, _ = decoded
    assert sorted(rows) == [0, 1, 2, 3, 4, 5, 10, 11, 13, 14, 19]


def test_time_forms(decoded):
    rows, _ = decoded
    assert rows[10].time == datetime(2024, 1, 1, 0, 0, 0, 250000)
    assert rows[11].time is None


def test_decimal_text_rules(decoded):
    rows, _ = decoded
    assert rows[11].heading_value is None
    assert rows[11].X == 12.5 and rows[11].Y == 1000.0


def test_rejected_side_output(decoded):
    _, feed = decoded
    rejected = {r.kafka_offset for r in rejected_records(distinct_records(feed)).collect()}
    assert rejected == {6, 7, 8, 9, 12, 15, 16, 17, 18, 20, 21, 22, 23}


def test_a_payload_cannot_close_the_frame(spark):
    # Broken on purpose: each would complete the text that a decoder might wrap it in.
    broken = ['{"boat":"B"}],"end":1,"x":[{}', '{"boat":"B"},"end":1,"x":{}', '{"boat":"B"}]', '{"boat":"B"},{"boat":"C"}']
    whole = ['{"boat":"B]"}', '{"boat":"B","legs":[1,{"a":[2]}]}']
    rows = [(0, k, datetime(2026, 5, 1), p) for k, p in enumerate([*broken, *whole])]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    assert {r.boat for r in decode_feed(feed, ["boat"]).collect()} == {"B]", "B"}
    assert rejected_records(feed).count() == len(broken)
