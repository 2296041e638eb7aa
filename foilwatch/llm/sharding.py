"""A reproducible shuffle of a table into shards of equal row counts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed

#: Row numbers are counted out within so many parts of the table.
PARTS = 8192
#: Rounds of the permutation.
ROUNDS = 6


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Where a fixed permutation of 0 .. rows - 1 sends a number of that range.

    A Feistel network swaps and mixes the quotient and the remainder of the number by about the
    square root of `rows`. Its range is larger than `rows` by less than that root; a number that
    lands beyond `rows` walks on along its cycle until it is back inside.
    """
    side = math.isqrt(max(rows - 1, 0)) + 1
    other = -(-rows // side) or 1
    keys = F.array(*[F.lit(seed * ROUNDS + k).cast("long") for k in range(ROUNDS)])

    def mixed(pair: Column, key: Column) -> Column:
        left = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], key), F.lit(side)), F.lit(side))
        return F.struct(left.alias("left"), pair["right"].alias("right"))

    def turned(pair: Column, key: Column) -> Column:
        right = F.pmod(pair["right"] + F.pmod(F.xxhash64(key, pair["left"]), F.lit(other)), F.lit(other))
        return F.struct(pair["left"].alias("left"), right.alias("right"))

    def network(value: Column) -> Column:
        start = F.struct(F.pmod(value, F.lit(side)).alias("left"), F.floor(value / side).alias("right"))
        return F.aggregate(keys, start, lambda pair, key: turned(mixed(pair, key), key), lambda p: p["left"] + p["right"] * side)

    # A cycle leaves the range for at most as many steps as there are numbers beyond it, and for a
    # step with a chance of 1 in the root of `rows`: 24 steps at 1,000 rows or more have one below 1e-35.
    steps = min(side * other - rows, 24)
    walked = network(number.cast("long"))
    if steps:
        walked = F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)), walked, lambda value, _: F.when(value < rows, value).otherwise(network(value))
        )
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the walk did not come back into range")))


def numbered(rows: DataFrame, columns: list[str]) -> DataFrame:
    """`rows` with a global `row_number` from 0 without gaps. It depends on the values of `columns`
    alone, not on files or partitions; rows that agree in them are interchangeable."""
    counted = checkpointed(
        rows.groupBy(*columns).count().withColumn("_part", F.pmod(F.xxhash64(*columns), F.lit(PARTS)))
    )
    parts = counted.groupBy("_part").agg(F.sum("count").alias("_size"))
    before = parts.selectExpr("_part", "sum(_size) over (order by _part) - _size as _before")
    order = ", ".join(f"`{c}`" for c in columns)
    running = f"sum(count) over (partition by _part order by {order} rows unbounded preceding) - count"
    return (
        counted.selectExpr("*", f"{running} as _within")
        .join(F.broadcast(before), "_part")  # a row for each part: at most PARTS
        .withColumn("_start", F.col("_before") + F.col("_within"))
        .withColumn("row_number", F.explode(F.expr("sequence(_start, _start + count - 1)")))
        .select(*columns, "row_number")
    )


def shards(
    documents: DataFrame, count: int, id_column: str = "doc_id", text_column: str = "text", seed: int = 0
) -> DataFrame:
    """Deals documents into `count` shards at random but reproducibly, row counts at most one apart.

    Returns (id, size, text_crc32, shard, slot), a row for each document: UTF-8 bytes of the text
    and 8 more, its checksum, and the place (`slot`, from 0 without gaps) in the shard. Shard and slot
    follow from the row's global number by arithmetic alone. A null text has no bytes. Ids may be null
    or repeat. Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    dealt = numbered(rows, ["id", "size", "text_crc32"])
    place = permuted(F.col("row_number"), documents.count(), seed)
    return dealt.withColumn("place", place).select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        F.pmod("place", F.lit(count)).cast("int").alias("shard"),
        F.floor(F.col("place") / count).alias("slot"),
    )
