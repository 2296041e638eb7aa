"""Pieces that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.session import checkpoint_dir

_kept: dict[Hashable, object] = {}


def kept(key: Hashable, make: Callable[[], object]) -> object:
    """What `make` gives, held for later tasks of a Python worker until they ask for something else. So a
    worker that lives through many jobs has one large table in memory, not those of all."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` written once to the shared folder and read from there, so that lost executors cost no
    recomputation."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(table: DataFrame, values: Column | int = 1, most: int = 1_000_000) -> DataFrame:
    """The table, computed once, for a join: marked for broadcast if its rows hold no more than
    `most` values in all, else as it is, so that Spark shuffles both sides."""
    table = checkpointed(table)
    held = table.agg(F.sum(values if isinstance(values, Column) else F.lit(values))).first()[0] or 0
    return F.broadcast(table) if held <= most else table


def text_key(text: Column) -> Column:
    """128-bit digest by which equal texts meet, without moving the texts themselves."""
    return F.unhex(F.md5(text))


def word_hashes(text: str) -> np.ndarray:
    """64-bit hashes of the lower-cased words of a text, which white space separates."""
    words = text.lower().split()
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of `size` words, in order. A text of fewer words has one: all it has."""
    if not len(words):
        return words
    size = min(size, len(words))
    mixed = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ words[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The batches of a partition sorted by `keys`, cut anew so that each key's rows stay together.
    A table holds whole keys only; memory is bounded by a batch and the largest key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch])
            last = int(starts(rows, keys)[-1])
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def starts(rows: pa.Table, keys: list[str]) -> np.ndarray:
    """Positions at which a new key begins; the key columns hold integers without nulls."""
    new = np.zeros(rows.num_rows, bool)
    new[:1] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def in_blocks(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Deals each group's rows into blocks of about `size` and each block to every pair of blocks
    (`low`, `high`) that it belongs to. All pairs of a group then meet in tasks of bounded size:
    those within a block where low = high, the others where the blocks differ. Adds `block`."""
    large = (
        rows.groupBy(group)
        .agg(F.count("*").alias("_members"))
        .where(F.col("_members") > size)
        .select(F.col(group).alias("_large"), F.ceil(F.col("_members") / size).cast("int").alias("_blocks"))
    )
    blocks = F.coalesce(F.col("_blocks"), F.lit(1))
    return (
        rows.join(large, F.col(group) == F.col("_large"), "left")
        .withColumn("block", F.pmod(F.xxhash64(member, F.lit("block")), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "_other"))
        .withColumn("high", F.greatest("block", "_other"))
        .drop("_large", "_blocks", "_other")
    )


def linked(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a symmetric matrix of links: each row's number of links, and the first row of all that
    can be reached from it."""
    np.fill_diagonal(near, False)
    counts = near.sum(1)
    label = np.arange(len(near))
    some = np.flatnonzero(counts)
    near = near[np.ix_(some, some)]
    labels = some.copy()
    while len(some):
        least = np.minimum(labels, np.where(near, labels[None, :], len(label)).min(1))
        if (least == labels).all():
            break
        labels = least
    label[some] = labels
    return counts, label
