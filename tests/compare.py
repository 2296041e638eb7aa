"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["boat_feed", "track_rows", "track_files", "metric_samples", "broker_beans", "rollup_feed"]


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    rows = [tuple(_norm_value(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(
        (x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in r))


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel_tol: float = 1e-9) -> int:
    """Spark result equals the DuckDB result as a multiset of rows."""
    expected = duckdb_views(tables_dir).execute(sql).df()
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a, e = _rows(actual, cols), _rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(cols, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (col, ra, re_)
            else:
                assert x == y, (col, ra, re_)
    return len(a)
