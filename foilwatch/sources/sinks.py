"""Table sinks for batch results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "error") -> None:
    """Write ``df`` as a Parquet table, optionally partitioned.  A table that
    exists is left alone unless ``mode`` says otherwise."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str,
                key_col: str | None = "boat", value_col: str | None = None) -> None:
    """Publish a batch as JSON messages (or an existing text column
    ``value_col``) to a broker topic, keyed by ``key_col``.  Needs the Spark
    Kafka connector."""
    if value_col:
        value = F.col(value_col)
    else:
        value = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    cols = [value.alias("value")]
    if key_col and key_col in df.columns:
        cols.insert(0, F.col(key_col).alias("key"))
    (df.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
