"""Small column and table helpers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from foilwatch.functions.labels import SPEED_BANDS, band, leg_label
from foilwatch.functions.telemetry import (file_stem, foiling_flag, format_iso_millis,
                                           from_epoch_nanos, leg_ordinal, parse_event_time)
from foilwatch.operators.metrics import select_metric
from foilwatch.operators.timeseries import relabel_series
from foilwatch.sources.feed import merge_feeds


def test_codes_labels_and_bands(spark):
    df = spark.createDataFrame(
        [("up1", "FOILING", 19.9, 9), ("down5", " foiling", 20.0, -1), (None, None, 55.0, 12)],
        "leg string, foiling string, speed double, code int")
    rows = df.select(leg_ordinal("leg").alias("o"), foiling_flag("foiling").alias("f"),
                     band("speed", SPEED_BANDS).alias("b"), leg_label("code").alias("l")).collect()
    assert [(r.o, r.f, r.b, r.l) for r in rows] == [
        (1, 1, "green", "Upwind 5"), (-1, 0, "orange", "Unknown"), (-1, 0, "red", "12")]


def test_time_helpers(spark):
    df = spark.createDataFrame([("1778932802133000000", "2026-05-16T12:00:02.133Z",
                                 "/landing/tracks/set000/NOR.csv")], "ns string, t string, p string")
    r = df.select(from_epoch_nanos("ns").alias("a"), parse_event_time("t").alias("b"),
                  file_stem("p").alias("c")).first()
    assert r.a == r.b == datetime(2026, 5, 16, 12, 0, 2, 133000)
    assert r.c == "NOR"
    assert df.select(format_iso_millis(parse_event_time("t"))).first()[0] == "2026-05-16T12:00:02.133Z"


def test_selection_relabel_and_merge(spark):
    samples = spark.createDataFrame(
        [("m", "host=a,job=x", datetime(2026, 1, 1), 1.0), ("m", "host=b,job=x", datetime(2026, 1, 1), 2.0)],
        "metric string, labels string, ts timestamp, value double")
    assert select_metric(samples, "m", host="b").count() == 1
    points = spark.createDataFrame([("avg_speed", "NOR")], "field string, boat string")
    assert relabel_series(points, "{field} {boat}").first().field == "avg_speed NOR"
    merged = merge_feeds(points, points.select("boat").withColumn("extra", F.lit(1)))
    assert merged.count() == 2 and "extra" in merged.columns
