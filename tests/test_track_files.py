"""Reading a folder of track CSV files."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from foilwatch.schema import TELEMETRY_COLUMNS
from foilwatch.sources.tables import read_table
from foilwatch.sources.tracks import list_track_files, read_tracks


@pytest.fixture(scope="module")
def folder(spark, sf001, scratch):
    """The smallest track table written back as one CSV file per boat, plus a
    header-only file and a note that is not a track."""
    rows = read_table(spark, sf001, "track_rows").toPandas()
    out = os.path.join(scratch, "tracks")
    os.makedirs(out, exist_ok=True)
    for source, part in rows.groupby("source_file"):
        part = part[TELEMETRY_COLUMNS].copy()
        part["time"] = part["time"].map(lambda t: "" if t is None or str(t) == "NaT"
                                        else t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z")
        # Quoting text keeps '' apart from a missing value.
        part.to_csv(os.path.join(out, os.path.basename(source)), index=False,
                    quoting=csv.QUOTE_NONNUMERIC)
    rows.iloc[:0][TELEMETRY_COLUMNS].to_csv(os.path.join(out, "spare.csv"), index=False)
    with open(os.path.join(out, "notes.txt"), "w") as fh:
        fh.write("not a track file\n")
    return out


def _blank_as_null(df):
    """A CSV cell cannot tell '' from a missing value; compare them as one."""
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def test_typed_read_returns_the_rows(spark, sf001, folder):
    expected = read_table(spark, sf001, "track_rows")
    got = read_tracks(spark, folder)
    name = F.regexp_extract("source_file", r"([^/]+)$", 1)
    left = _blank_as_null(got.withColumn("source_file", name))
    right = _blank_as_null(expected.withColumn("source_file", name))
    assert left.columns == right.columns
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_text_read_keeps_every_value_as_text(spark, folder):
    got = read_tracks(spark, folder, as_text=True)
    assert all(t == "string" for _, t in got.dtypes)
    assert got.filter(F.col("Yrolling").isNull()).count() == 0


def test_listing_has_every_file(spark, folder):
    names = {os.path.basename(r.path) for r in list_track_files(spark, folder).collect()}
    assert "notes.txt" in names and "spare.csv" in names


def test_folder_profile_writes_the_tables(spark, folder, scratch):
    from foilwatch.plans.tracks import profile_track_folder

    out = os.path.join(scratch, "folder_profile")
    files = {os.path.basename(r.source_file): r for r in profile_track_folder(spark, folder, out).collect()}
    assert "notes.txt" not in files and files["spare.csv"].original_rows == 0
    assert not files["spare.csv"].profiled
    assert any(r.profiled for r in files.values())
    for name in ("row_counts", "leg_distribution", "column_types", "numeric_stats", "quartiles",
                 "string_stats", "top_values", "boolean_counts"):
        assert spark.read.parquet(os.path.join(out, name)).count() > 0


def test_batch_landing_writes_partitioned_tables(spark, sf001, scratch):
    from foilwatch.plans import telemetry

    table, rejected = os.path.join(scratch, "landed_batch"), os.path.join(scratch, "rejected_batch")
    telemetry.write_landing(spark, sf001, table, rejected)
    assert any(name.startswith("event_date=") for name in os.listdir(table))
    assert spark.read.parquet(table).count() == telemetry.decode_feed(spark, sf001).count()


def test_dataset_profile_writes_its_tables_beside_the_checkpoints(spark, sf001):
    from foilwatch.plans.tracks import track_dataset_profile
    from foilwatch.session import checkpoint_dir

    base = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    tally = track_dataset_profile(spark, sf001).count()
    (made,) = [d for d in os.listdir(base) if d.startswith("track-profile-") and d not in before]
    assert len([d for d in os.listdir(os.path.join(base, made)) if not d.startswith(".")]) == 8
    assert spark.read.parquet(os.path.join(base, made, "row_counts")).count() == tally


HEADERS_AND_LINES = {
    # Made-up lines: reordered columns, a missing and an unknown one, quotes, and lines that do not fit.
    "a.csv": ["VMC,boat,VMG,firmware,tack", '1.5,"A ""one"", x",-2,v9,true', "3,,4,v9,yes", "5,B", '6,"open,7,v9,false'],
    "b.csv": ["boat|VMG|VMC|boat", "C|1|2|no", '"D|d"|x|""|no', '"E"e|1|2|no'],
}


def _expected(name):
    return {"a.csv": [('A "one", x', -2.0, 1.5, True), (None, 4.0, 3.0, None)],
            "b.csv": [("C", 1.0, 2.0, None), ("D|d", None, None, None)]}[name]


def test_fields_are_taken_by_header_name(spark, scratch):
    folder = os.path.join(scratch, "mixed_layouts")
    os.makedirs(folder)
    for name, lines in HEADERS_AND_LINES.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    rows = read_tracks(spark, folder).collect()
    for name in HEADERS_AND_LINES:
        got = [(r.boat, r.VMG, r.VMC, r.tack) for r in rows if r.source_file.endswith(name)]
        assert sorted(got, key=str) == sorted(_expected(name), key=str)


def test_ingest_keeps_lines_that_do_not_fit_aside(spark, scratch):
    from foilwatch.plans.tracks import track_file_ingest

    tables, out = os.path.join(scratch, "lines_tables"), os.path.join(scratch, "ingested")
    lines = [(name, k + 1, line) for name, lines in HEADERS_AND_LINES.items() for k, line in enumerate(lines)]
    lines.append(lines[1])  # a copy
    spark.createDataFrame(lines, "source_file string, line_number long, line string").write.parquet(
        os.path.join(tables, "track_lines.parquet"))
    rows = track_file_ingest(spark, tables, out).orderBy("source_file", "line_number").collect()
    assert [(r.boat, r.VMG, r.VMC, r.tack) for r in rows] == _expected("a.csv") + _expected("b.csv")
    aside = spark.read.parquet(os.path.join(out, "rejected")).collect()
    assert {(r.source_file, r.line_number) for r in aside} == {("a.csv", 4), ("a.csv", 5), ("b.csv", 4)}


def test_a_damaged_file_does_not_stop_the_others(spark, scratch):
    folder = os.path.join(scratch, "damaged")
    os.makedirs(folder)
    with open(os.path.join(folder, "good.csv"), "w") as fh:
        fh.write("boat,VMG\nA,1\n")
    with open(os.path.join(folder, "bad.csv"), "wb") as fh:
        fh.write(bytes(range(256)) * 4)
    assert [r.boat for r in read_tracks(spark, folder).filter("VMG = 1").collect()] == ["A"]
