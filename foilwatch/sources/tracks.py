"""Recorded track folders: one header CSV file per boat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.sources.track_lines import SEPARATORS, text_fields, typed_fields, with_cells

def list_track_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder listing: path, length and modification time of every file
    (file contents are not read)."""
    return (spark.read.format("binaryFile").load(folder)
            .select("path", "length", F.col("modificationTime").alias("modification_time")))


def read_tracks(spark: SparkSession, folder: str, as_text: bool = False,
                separators: Sequence[str] = SEPARATORS) -> DataFrame:
    """Rows of every '.csv' file of ``folder`` with ``source_file`` (full
    path) first and the telemetry fields by header name.

    Fields that a file lacks are NULL and columns of other names are ignored.
    The separator is the first of ``separators`` that a file's header holds.
    Typed reading turns unreadable values into NULL; text reading keeps every
    value as a string with '' for empty cells, as the fleet replay publishes
    them.  Lines that do not fit their header and damaged files give no row.
    """
    lines = (spark.read.option("pathGlobFilter", "*.csv").option("ignoreCorruptFiles", "true").text(folder)
             .select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("_start"), F.col("value").alias("line")))
    headers = (lines.filter("_start = 0").withColumn("_order", F.monotonically_increasing_id())
               .groupBy("source_file").agg(F.min_by("line", "_order").alias("header")))
    cells = with_cells(lines.drop("_start"), headers, separators)
    rows = text_fields(cells.filter("line != header"), "source_file")
    if as_text:
        return rows.fillna("")
    flags = {name: F.lower(name) for name in ("tack", "gybe")}  # some writers capitalise them
    return typed_fields(rows.withColumns(flags), "source_file")
