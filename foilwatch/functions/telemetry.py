"""Column expressions for telemetry values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction or
# a bare fraction, optional exponent.  Anything else ("abc", "NaN", "1d") is
# not a reading.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# ISO-8601 UTC instant with T or a space between date and time and an optional
# trailing Z; accepted for the typed sample time.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

# The two wire forms of the event-time text: "yyyy-MM-dd HH:mm:ss[.SSS]" and
# "yyyy-MM-ddTHH:mm:ss[.SSS]Z".
EVENT_TIME_PATTERN = (r"^\d{4}-\d{2}-\d{2}"
                      r"( \d{2}:\d{2}:\d{2}(\.\d{3})?|T\d{2}:\d{2}:\d{2}(\.\d{3})?Z)$")

# Leg names and their ordinals along the course; any other text is -1.
LEG_ORDINALS = {
    "prestart": 0, "up1": 1, "down1": 2, "up2": 3, "down2": 4, "up3": 5,
    "down3": 6, "up4": 7, "down4": 8, "up5": 9, "postrace": 10,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_text(pattern: str) -> str:
    """A regular expression as the body of a SQL string literal."""
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def decimal_sql(expr: str) -> str:
    """SQL: text holding a decimal number as a double, other text NULL."""
    return (f"CASE WHEN {expr} RLIKE '{sql_text(DECIMAL_PATTERN)}' "
            f"THEN try_cast(trim({expr}) AS DOUBLE) END")


def _instant_sql(expr: str) -> str:
    # Normalised to an explicit UTC form, so the session time zone plays no part.
    return (f"date_trunc('millisecond', try_cast(concat(regexp_replace(regexp_replace("
            f"{expr}, 'Z$', ''), ' ', 'T'), 'Z') AS TIMESTAMP))")


def iso_time_sql(expr: str) -> str:
    """SQL: ISO-8601 UTC text (T or space, optional Z) as a millisecond timestamp."""
    return f"CASE WHEN {expr} RLIKE '{sql_text(ISO_INSTANT_PATTERN)}' THEN {_instant_sql(expr)} END"


def event_time_sql(expr: str) -> str:
    """SQL: the timestamp text of a message as event time, NULL unless it is
    one of the two wire forms."""
    return f"CASE WHEN {expr} RLIKE '{sql_text(EVENT_TIME_PATTERN)}' THEN {_instant_sql(expr)} END"


def parse_decimal(column: str) -> Column:
    return F.expr(decimal_sql(f"`{column}`"))


def parse_iso_time(column: str) -> Column:
    return F.expr(iso_time_sql(f"`{column}`"))


def parse_event_time(column: str) -> Column:
    return F.expr(event_time_sql(f"`{column}`"))


def foiling_flag(c: Column | str) -> Column:
    """1 when the lower-cased value equals 'foiling' (no trimming), else 0."""
    return F.when(F.lower(_col(c)) == "foiling", F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def leg_ordinal(c: Column | str) -> Column:
    """Course position of a leg name, case-sensitive; -1 for anything else."""
    legs = F.create_map(*[x for name, code in LEG_ORDINALS.items()
                          for x in (F.lit(name), F.lit(code))])
    return F.coalesce(F.try_element_at(legs, _col(c)), F.lit(-1)).cast("bigint")


def format_iso_millis(c: Column | str) -> Column:
    """UTC text yyyy-MM-ddTHH:mm:ss.SSSZ of a timestamp."""
    c = _col(c)
    shifted = F.to_utc_timestamp(c, F.current_timezone())
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def from_epoch_nanos(c: Column | str) -> Column:
    """Epoch nanoseconds (number or integer text) as a timestamp, truncated
    to microseconds."""
    nanos = _col(c).cast("string").try_cast("decimal(38,0)")
    return F.timestamp_micros(F.floor(nanos / F.lit(1000)).cast("bigint"))


def file_stem(c: Column | str) -> Column:
    """File name without directory and without the '.csv' suffix."""
    return F.regexp_extract(_col(c), r"([^/]*?)(\.csv)?$", 1)


def last_non_null(value: Column | str, order: Column) -> Column:
    """The value on the greatest ordering among rows where it is not NULL."""
    value = _col(value)
    return F.max_by(value, F.when(value.isNotNull(), order))
