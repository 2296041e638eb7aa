"""Jobs over recorded track files: the profiler, clock checks and backfills
of the per-second rollups for days the stream never saw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foilwatch.operators import profile as ops
from foilwatch.operators.derived import derived_fields
from foilwatch.operators.filters import race_rows
from foilwatch.operators.resample import resample_tracks
from foilwatch.operators.rollups import navigation_rollup, race_rollup, sample_time_ordering
from foilwatch.session import new_folder
from foilwatch.sources.sinks import write_table
from foilwatch.sources.tables import read_table
from foilwatch.sources.track_lines import numbered_cells, text_fields, typed_fields
from foilwatch.sources.tracks import list_track_files, read_tracks

# Text form of the sample time in the track files.
TRACK_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"
# Epoch nanoseconds as integer text.
NANOS_PATTERN = r"^-?\d{1,19}$"


def track_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every listed '.csv' track file."""
    return ops.file_rows(read_table(spark, tables_dir, "track_rows"),
                         read_table(spark, tables_dir, "track_files"))


def profile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file: original, kept and excluded rows, excluded share,
    column count and size in MiB."""
    return ops.row_counts(read_table(spark, tables_dir, "track_rows"),
                          read_table(spark, tables_dir, "track_files"))


def leg_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file, kept rows per leg, largest first."""
    return ops.leg_distribution(track_rows(spark, tables_dir))


def profile_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each track column with its type and profiling class."""
    return ops.column_types(spark, read_table(spark, tables_dir, "track_rows"))


def profile_numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and numeric column: min, max, mean, exact median,
    standard deviation and counts over kept rows."""
    return ops.numeric_stats(track_rows(spark, tables_dir))


def profile_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and numeric column: interpolated quartiles over kept rows."""
    return ops.quartiles(track_rows(spark, tables_dir))


def profile_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and numeric column: sketch-based quartiles over kept rows."""
    return ops.quartiles_approx(track_rows(spark, tables_dir))


def profile_string_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and text column: distinct values (NULL as one) and NULLs."""
    return ops.string_stats(track_rows(spark, tables_dir))


def profile_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and text column: approximate distinct non-NULL values."""
    return ops.distinct_approx(track_rows(spark, tables_dir))


def top_string_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and text column: the five commonest values."""
    return ops.top_values(track_rows(spark, tables_dir), 5)


def profile_boolean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file and boolean column: true, false and NULL counts."""
    return ops.boolean_counts(track_rows(spark, tables_dir))


def profile_outputs(spark: SparkSession, raw: DataFrame, files: DataFrame) -> dict[str, DataFrame]:
    """The eight profile tables of a track folder."""
    rows = ops.file_rows(raw, files)
    return {
        "row_counts": ops.row_counts(raw, files),
        "leg_distribution": ops.leg_distribution(rows),
        "column_types": ops.column_types(spark, raw),
        "numeric_stats": ops.numeric_stats(rows),
        "quartiles": ops.quartiles(rows),
        "string_stats": ops.string_stats(rows),
        "top_values": ops.top_values(rows, 5),
        "boolean_counts": ops.boolean_counts(rows),
    }


def _profiled(spark: SparkSession, raw: DataFrame, files: DataFrame, output_dir: str) -> DataFrame:
    for name, table in profile_outputs(spark, raw, files).items():
        write_table(table, f"{output_dir.rstrip('/')}/{name}")
    counts = spark.read.parquet(f"{output_dir.rstrip('/')}/row_counts")
    return counts.select("source_file", "original_rows", "kept_rows", (F.col("kept_rows") > 0).alias("profiled"))


def track_file_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Raw track lines as one typed table, fields taken by header name.

    Writes ``tracks`` and ``rejected`` (lines that do not fit their file's
    header) under ``output_dir`` and returns the first.  Without it they go to
    a new folder ``track-ingest-<id>`` beside the session's checkpoints, whose
    path is logged.
    """
    output_dir = (output_dir or new_folder(spark, "track-ingest")).rstrip("/")
    cells = numbered_cells(read_table(spark, tables_dir, "track_lines"))
    keys = ["source_file", "line_number"]
    write_table(typed_fields(text_fields(cells, *keys), *keys), f"{output_dir}/tracks")
    write_table(cells.filter("_cells IS NULL").select(*keys, "line"), f"{output_dir}/rejected")
    return spark.read.parquet(f"{output_dir}/tracks")


def track_resample(spark: SparkSession, tables_dir: str, max_gap_seconds: float = 5.0) -> DataFrame:
    """Every recorded track at whole seconds, position and speed interpolated
    over gaps of at most ``max_gap_seconds``."""
    return resample_tracks(read_table(spark, tables_dir, "track_rows"), max_gap_seconds)


def track_derived_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind angles, VMG, distances and maneuvers worked out from each track's raw
    readings, for tracks recorded without them."""
    return derived_fields(read_table(spark, tables_dir, "track_rows"))


def track_dataset_profile(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Profile the whole track folder; one row per file with its row counts
    and whether it was profiled (it has kept rows).

    The eight profile tables are written to ``output_dir``, one Parquet table
    each.  Without it they go to a new folder ``track-profile-<id>`` beside
    the session's checkpoints (``spark.checkpoint.dir``), whose path is logged.
    """
    output_dir = output_dir or new_folder(spark, "track-profile")
    return _profiled(spark, read_table(spark, tables_dir, "track_rows"),
                     read_table(spark, tables_dir, "track_files"), output_dir)


def profile_track_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Profile a folder of track CSV files directly: the eight profile tables
    are written under ``output_dir`` and one row per listed '.csv' file
    reports its row counts and whether it was profiled.  Unreadable values
    become NULL, and a file that cannot be read counts as one without rows."""
    return _profiled(spark, read_tracks(spark, folder), list_track_files(spark, folder), output_dir)


def track_clock_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per track file: rows whose nanosecond tstamp or timestamp text
    disagree with the typed time, and rows without time."""
    rows = read_table(spark, tables_dir, "track_rows")
    has_time = F.col("time").isNotNull()
    nanos = F.when(F.col("tstamp").rlike(NANOS_PATTERN), F.col("tstamp").try_cast("bigint"))
    time_nanos = F.unix_micros("time").cast("decimal(38,0)") * F.lit(1000)
    ns_off = nanos.isNull() | (F.abs(nanos.cast("decimal(38,0)") - time_nanos) >= F.lit(1_000_000))
    text = F.col("timestamp")
    parsed = F.when(text.rlike(TRACK_TIMESTAMP_PATTERN),
                    F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")).try_cast("timestamp"))
    text_off = parsed.isNull() | (parsed != F.col("time"))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_time & ns_off).alias("ns_mismatch"),
        F.count_if(has_time & text_off).alias("text_mismatch"),
        F.count_if(~has_time).alias("null_time"))


def track_navigation_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second navigation rollup rebuilt from track files, keyed on
    sample time."""
    rows = read_table(spark, tables_dir, "track_rows").filter(F.col("time").isNotNull())
    return navigation_rollup(rows, clock="time")


def track_race_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-second race rollup rebuilt from track files, keyed on sample
    time; last values follow sample time, ties to the greatest value."""
    rows = race_rows(read_table(spark, tables_dir, "track_rows")).filter(F.col("time").isNotNull())
    return race_rollup(rows, clock="time", order=sample_time_ordering)
