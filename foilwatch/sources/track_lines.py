"""Raw lines of track files to typed rows, by the names in each file's header.

Files may order their columns as they like, leave fields out, add others and
use another separator.  A value may stand in double quotes, in which quotes
are doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilwatch.functions.telemetry import decimal_sql, iso_time_sql, sql_text
from foilwatch.schema import TELEMETRY_COLUMNS, TELEMETRY_FIELDS

# Separators by preference: the first that a header holds is its file's; the last is the default.
SEPARATORS = ("|", ",")


def _cells_sql(line: str, separators: Sequence[str]) -> str:
    """SQL: the values of a line, each with its leading separator and quotes;
    NULL for a line with an unclosed quote or text beside a quoted value."""
    branches = []
    for separator in separators:
        one = f"\\x{ord(separator):02x}"
        pattern = sql_text(one + r'(?:"(?:[^"]++|"")*+"|(?!")[^' + one + "]*+)")
        branches.append(f"WHEN '{sql_text(separator)}' THEN regexp_extract_all(concat(_separator, {line}), '{pattern}', 0)")
    cells = f"CASE _separator {' '.join(branches)} END"
    # The generator keeps the optimizer from matching the pattern once for each use.
    return f"inline(array(struct({cells} AS _cells)))"


def _whole(line: str) -> str:
    return f"if(array_join(_cells, '') = concat(_separator, {line}), _cells, NULL)"


def _value_sql(cell: str) -> str:
    """SQL: a value without separator and quotes, NULL if empty and unquoted."""
    return (f"""CASE WHEN substr({cell}, 2, 1) = '"' THEN replace(substr({cell}, 3, length({cell}) - 3), '""', '"') """
            f"ELSE nullif(substr({cell}, 2), '') END")


def with_cells(lines: DataFrame, headers: DataFrame, separators: Sequence[str] = SEPARATORS) -> DataFrame:
    """Each of ``lines`` (``source_file``, ``line`` and more) cut into
    ``_cells``, with the ``_places`` of the telemetry fields in its file.
    ``headers`` holds (``source_file``, ``header``), a row for each file.
    ``_cells`` is NULL for a line that does not fit its header; ``header`` stays."""
    holds = " ".join(f"WHEN contains(header, '{sql_text(s)}') THEN '{sql_text(s)}'" for s in separators)
    fields = ", ".join(f"'{name}'" for name in TELEMETRY_COLUMNS)
    layouts = (headers.selectExpr("source_file", "header", f"CASE {holds} ELSE '{sql_text(separators[-1])}' END AS _separator")
               .selectExpr("*", _cells_sql("header", separators))
               .selectExpr("source_file", "header", "_separator", f"{_whole('header')} AS _names")
               .selectExpr("source_file", "header", "_separator", "size(_names) AS _width",
                           f"transform(_names, c -> {_value_sql('c')}) AS _names")
               .selectExpr("source_file", "header", "_separator", "_width",
                           f"transform(array({fields}), f -> cast(array_position(_names, f) AS INT) - 1) AS _places"))
    cut = lines.join(layouts, "source_file").selectExpr("*", _cells_sql("line", separators))
    return (cut.withColumn("_cells", F.expr(_whole("line")))
            .withColumn("_cells", F.expr("if(size(_cells) = _width, _cells, NULL)")).drop("_separator", "_width"))


def text_fields(cells: DataFrame, *keys: str) -> DataFrame:
    """The telemetry fields of lines that fit their header, as text."""
    values = [f"get(_cells, get(_places, {k})) AS `{name}`" for k, name in enumerate(TELEMETRY_COLUMNS)]
    picked = cells.filter("_cells IS NOT NULL").selectExpr(*keys, *values)
    return picked.selectExpr(*keys, *[f"{_value_sql(f'`{name}`')} AS `{name}`" for name in TELEMETRY_COLUMNS])


def typed_fields(text: DataFrame, *keys: str) -> DataFrame:
    """Text fields as numbers, times and flags; unreadable text gives NULL."""
    typed = []
    for name, kind in TELEMETRY_FIELDS:
        raw = f"`{name}`"
        if name in ("tack", "gybe"):
            raw = f"CASE {raw} WHEN 'true' THEN true WHEN 'false' THEN false END"
        elif kind == "double":
            raw = decimal_sql(raw)
        elif kind == "timestamp":
            raw = iso_time_sql(raw)
        typed.append(f"{raw} AS `{name}`")
    return text.selectExpr(*keys, *typed)


def numbered_cells(lines: DataFrame) -> DataFrame:
    """:func:`with_cells` of a table of numbered lines, in which the least
    number of a file is its header.  Copies of a line count once."""
    lines = lines.select("source_file", "line_number", "line").distinct()
    headers = lines.groupBy("source_file").agg(
        F.min_by("line", "line_number").alias("header"), F.min("line_number").alias("_first"))
    further = lines.join(headers.select("source_file", "_first"), "source_file").filter("line_number > _first")
    return with_cells(further.drop("_first"), headers)
