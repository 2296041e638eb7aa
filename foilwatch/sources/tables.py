"""Access to the landed Parquet tables of one operation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, ``<tables_dir>/<name>.parquet``, with the files that
    it holds now."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
