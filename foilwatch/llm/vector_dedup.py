"""Near-duplicate embeddings: sign hashing in several tables, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed, in_blocks, linked, runs, starts
from foilwatch.llm.components import connected_components

#: Vectors that are compared with one another in one step.
BLOCK = 256


def tables_for(cosine: float, bits: int, recall: float) -> int:
    """Hash tables of `bits` hyperplanes each that let vectors at this cosine meet in at least one
    of them with probability `recall`."""
    alike = 1 - math.acos(cosine) / math.pi
    return math.ceil(math.log(1 - recall) / math.log(1 - alike**bits))


def _sides(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """For each vector and table, on which sides of the table's hyperplanes it lies, as an integer."""
    planes = np.random.default_rng(7).standard_normal((vectors.shape[1], tables * bits))
    above = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return above @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cosine: float = 0.9,
    bits: int = 16,
    recall: float = 0.98,
) -> DataFrame:
    """Links vectors whose cosine, in double precision, is `cosine` or more.

    Returns the rows of `vectors` as (id, n_links, component_id, kept): how many other ids are linked
    directly, the smallest id that links reach, and whether that is the row's own. Each hash table
    deals the vectors into buckets; all pairs in a bucket are compared, large buckets block by block,
    and a pair that shares several buckets counts in its first. `recall` is the share of pairs at the
    threshold that meet; closer pairs meet more often.

    Vectors that are null, empty, zero or hold a null or non-finite component link with nothing, and
    vectors of different lengths never link. A repeated row counts once and gets the same answer as
    its first. Two vectors of one id share its links and don't count as a link. Rows without an id
    link with nothing, have no component and are kept. Other columns are ignored.
    """
    tables = tables_for(cosine, bits, recall)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<float>").alias("vector"))
    usable = (
        rows.where("id is not null and size(vector) > 0")
        .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        .where(F.exists("vector", lambda x: x != 0))
        .dropDuplicates()
    )

    @F.pandas_udf("array<long>")
    def buckets(batch: pd.Series) -> pd.Series:
        keys = pd.Series([None] * len(batch), dtype=object)
        for size, same in batch.groupby(batch.map(len)):
            sides = _sides(_matrix(pa.chunked_array([pa.array(list(same))])), bits, tables)
            for at, row in zip(same.index, sides + (np.arange(tables) << bits) + (size << 40), strict=True):
                keys[at] = row
        return keys

    dealt = in_blocks(
        usable.withColumn("bucket", F.explode(buckets("vector"))), group="bucket", member="id", size=BLOCK
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["bucket", "low", "high"]
        for run in runs(batches, keys):
            lengths = run["bucket"].to_numpy() >> 40
            found = []
            for size in np.unique(lengths):
                first, end = np.searchsorted(lengths, [size, size + 1])
                same = run.slice(first, end - first)
                unit, ids, block = _matrix(same["vector"]), same["id"].to_numpy(), same["block"].to_numpy()
                table = (same["bucket"].to_numpy() >> bits) & ((1 << (40 - bits)) - 1)
                across = same["low"].to_numpy() != same["high"].to_numpy()
                edges = [*starts(same, keys), len(ids)]
                for a, b in zip(edges, edges[1:], strict=False):
                    near = unit[a:b] @ unit[a:b].T >= cosine
                    near &= ids[a:b, None] != ids[None, a:b]
                    if across[a]:
                        near &= block[a:b, None] != block[None, a:b]
                    if not near.any():
                        continue
                    at = np.flatnonzero(near.any(1))
                    near = near[np.ix_(at, at)]
                    at += a
                    for earlier in _sides(unit[at], bits, tables)[:, : table[a]].T:
                        near &= earlier[:, None] != earlier[None, :]
                    counts, label = linked(near)
                    found.append((ids[at], counts, ids[at[label]]))
            if found:
                columns = [pa.array(np.concatenate(x)) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "other"])

    pairs = checkpointed(
        dealt.select("bucket", "low", "high", "block", "id", "vector")
        .repartition("bucket", "low", "high")
        .sortWithinPartitions("bucket", "low", "high")
        .mapInArrow(compare, "id long, links long, other long")
        .where("links > 0")
    )
    counts = pairs.groupBy("id").agg(F.sum("links").alias("n_links"))
    components = connected_components(pairs.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (
        rows.select("id")
        .join(counts, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            (F.col("component").isNull() | (F.col("component") == F.col("id"))).alias("kept"),
        )
    )
