"""Turning recorded track rows back into telemetry messages.

Two producer forms exist: the fleet replay sends every value as text (NULL
as ''), the match replay sends typed JSON (numbers, booleans, null).  Both
stamp the message with the send time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import file_stem, format_iso_millis
from foilwatch.operators.profile import FILE, file_rows
from foilwatch.schema import TELEMETRY_COLUMNS

MATCH_KEYS = ["boat", "opponent", "race_number"]


def _as_text(c: str, kind: str) -> Column:
    col = F.col(c)
    if kind == "boolean":
        text = F.when(col, F.lit("true")).when(~col, F.lit("false"))
    elif kind == "string":
        text = col
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def text_messages(rows: DataFrame, send_time: Column) -> DataFrame:
    """All-strings JSON message per row, ``time`` and ``timestamp`` set to
    the send time; numbers keep a text form that reads back to the same
    double."""
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    stamped = format_iso_millis(F.col("send_time"))
    fields = [(stamped if c in ("time", "timestamp") else _as_text(c, kinds[c])).alias(c)
              for c in TELEMETRY_COLUMNS]
    with_time = rows.withColumn("send_time", send_time)
    return with_time.select(file_stem(FILE).alias("boat_file"),
                            F.to_json(F.struct(*fields)).alias("payload"), "send_time")


def fleet_messages(rows: DataFrame, files: DataFrame,
                   send_time: Column | None = None) -> DataFrame:
    """Every row of every listed '.csv' track file as an all-strings message,
    one boat per file."""
    return text_messages(file_rows(rows, files), send_time if send_time is not None
                         else F.current_timestamp())


def select_match(rows: DataFrame, boat1: str, boat2: str, race: str) -> DataFrame:
    """Both sides of one match: each boat's rows where the other is the
    opponent.  Rejects equal boats and missing columns."""
    missing = [c for c in MATCH_KEYS if c not in rows.columns]
    if missing:
        raise ValueError(f"track rows lack required columns: {missing}")
    if boat1 == boat2:
        raise ValueError("a match needs two different boats")
    side1 = (F.col("boat") == boat1) & (F.col("opponent") == boat2)
    side2 = (F.col("boat") == boat2) & (F.col("opponent") == boat1)
    return rows.filter((F.col("race_number") == race) & (side1 | side2))


def typed_messages(rows: DataFrame, send_time: Column) -> DataFrame:
    """Typed JSON message per row (NULL written as null), ``time`` set to the
    send time, ``timestamp`` kept."""
    with_time = rows.withColumn("send_time", send_time)
    fields = [(format_iso_millis(F.col("send_time")) if c == "time" else F.col(c)).alias(c)
              for c in TELEMETRY_COLUMNS]
    return with_time.select("boat", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
                            .alias("payload"), "send_time")


def match_messages(rows: DataFrame, boat1: str, boat2: str, race: str,
                   send_time: Column | None = None) -> DataFrame:
    return typed_messages(select_match(rows, boat1, boat2, race),
                          send_time if send_time is not None else F.current_timestamp())
