"""Near-duplicate texts: a similarity join on the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import broadcast_if_small, checkpointed, in_blocks, linked, runs, shingle_hashes, starts, text_key, word_hashes
from foilwatch.llm.components import connected_components

#: Texts that are compared with one another in one step.
BLOCK = 128


def bands_for(similarity: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """(bands, rows) of MinHash values: the most rows in a band, and so the fewest chance meetings,
    at which texts of this similarity share a band with probability `recall`."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding reaches the recall with so few hashes")


def _grams(text: str, size: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), size))


def _band_hashes(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """MinHash of a set of n-grams, each band's values folded into one number."""
    draw = np.random.default_rng(11)
    factor = draw.integers(1, 2**32, bands * rows, dtype=np.uint32)[:, None] | np.uint32(1)
    shift = draw.integers(0, 2**32, bands * rows, dtype=np.uint32)[:, None]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(bands * rows, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        least = np.minimum(least, (short[None, at : at + 512] * factor + shift).min(1))
    folded = np.arange(bands, dtype=np.uint64)
    for value in least.reshape(bands, rows).T.astype(np.uint64):
        folded = (folded ^ value) * np.uint64(0x9E3779B97F4A7C15)
        folded ^= folded >> np.uint64(31)
    return folded.view(np.int64)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, gram, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(gram, kind="stable")
    order = order[counts[gram[order]] > 1]
    owner, gram = owner[order], np.unique(gram[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], gram[a:b] - first] = 1
        shared += has @ has.T
    return shared


def near_texts(
    documents: DataFrame,
    text_column: str = "text",
    similarity: float = 0.8,
    words: int = 5,
    recall: float = 0.995,
) -> DataFrame:
    """Links texts whose sets of word n-grams have a Jaccard similarity of `similarity` or more.

    Returns (text_key, n_links, component) for each different text that has links: how many other
    texts are linked directly, and the smallest key that links reach. Equal texts are one text here.
    MinHash bands pick candidates; `recall` is the share of pairs at the threshold that share a band,
    closer pairs do so more often. Texts that bands connect are compared in full, on all their
    n-grams, block by block.

    Words are lower-cased and parted by white space. A text of fewer than `words` words has a single
    n-gram of all its words. Texts that are null or without words link with nothing.
    """
    bands, rows = bands_for(similarity, recall)
    keyed = documents.select(text_key(F.col(text_column)).alias("text_key"), F.col(text_column).alias("text")).where(
        r"text rlike '\\S'"
    )

    @F.pandas_udf("array<long>")
    def band_hashes(texts: pd.Series) -> pd.Series:
        grams = (_grams(text, words) for text in texts)
        return pd.Series([_band_hashes(x, bands, rows) if len(x) else None for x in grams], dtype=object)

    hashed = (
        keyed.select("text_key", band_hashes("text").alias("bands"))
        .groupBy("text_key")
        .agg(F.first("bands").alias("bands"))
    )
    hashed = checkpointed(hashed).select("text_key", F.explode("bands").alias("band"))
    shared = hashed.groupBy("band").agg(F.min("text_key").alias("hub"), F.max("text_key").alias("last")).where("hub != last")
    # A text has a hub for each band at most. Linking it and its hubs to the least of them connects the
    # same texts, and links among hubs are the same for all texts of a group.
    hubs = hashed.join(shared, "band").groupBy("text_key").agg(F.collect_set("hub").alias("hubs"))
    candidates = connected_components(
        hubs.select(F.explode(F.array_append("hubs", F.col("text_key"))).alias("a"), F.array_min("hubs").alias("b"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["group", "low", "high"]
        for run in runs(batches, keys):
            text, key, found = run["text"], run["text_key"].to_numpy(), []
            block, low, high = (run[x].to_numpy() for x in ("block", "low", "high"))
            edges = [*starts(run, keys), run.num_rows]
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a < 2:
                    continue
                sets = [_grams(text[i].as_py(), words) for i in range(a, b)]
                sizes, shared = np.array([len(x) for x in sets]), _overlaps(sets)
                near = shared >= similarity * (sizes[:, None] + sizes[None, :] - shared) - 1e-6
                if low[a] != high[a]:
                    near &= block[a:b, None] != block[None, a:b]
                counts, label = linked(near)
                some = np.flatnonzero(counts)
                found.append((key[a + some], counts[some], key[a + label[some]]))
            if found:
                key, counts, other = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, pa.binary()), pa.array(counts), pa.array(other, pa.binary())],
                    ["text_key", "links", "other"],
                )

    few = broadcast_if_small(candidates.withColumnRenamed("node", "text_key"), 4)  # most texts meet no other
    texts = (
        keyed.join(few, "text_key")
        .groupBy("text_key", "component")
        .agg(F.first("text").alias("text"))
        .withColumn("group", F.xxhash64("component"))
    )
    pairs = checkpointed(
        in_blocks(texts, group="group", member="text_key", size=BLOCK)
        .select("group", "low", "high", "block", "text_key", "text")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high")
        .mapInArrow(compare, "text_key binary, links long, other binary")
    )
    counts = pairs.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    components = connected_components(pairs.select(F.col("text_key").alias("a"), F.col("other").alias("b")))
    return counts.join(components.withColumnRenamed("node", "text_key"), "text_key")


def duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: (id, class_id, n_links, group_id, kept).

    Documents of equal text form a class, named by its smallest id. `n_links` counts the other classes
    that are similar to it; `group_id` is the smallest id of all documents that copies and links reach.
    The document whose id is its group's is kept. Ids may repeat or be null: a null id joins its
    class, names it only if there is no other id, and is kept only then. Texts without words are each
    alone, and kept.
    """
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.when(F.col(text_column).rlike(r"\S"), text_key(F.col(text_column))).alias("text_key"),
    )
    classes = (
        rows.where("text_key is not null")
        .groupBy("text_key")
        .agg(F.min("id").alias("class_id"))
        .join(near_texts(documents, text_column), "text_key", "left")
        .withColumn("component", F.coalesce("component", "text_key"))
    )
    groups = classes.groupBy("component").agg(F.min("class_id").alias("group_id"))
    return (
        rows.join(classes.join(groups, "component"), "text_key", "left")
        .withColumn("group_id", F.when(F.col("text_key").isNull(), F.col("id")).otherwise(F.col("group_id")))
        .select(
            F.col("id").alias(id_column),
            F.when(F.col("text_key").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            "group_id",
            F.col("id").eqNullSafe(F.col("group_id")).alias("kept"),
        )
    )


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with one of each group of copies and near copies: that of the smallest id, a
    null id counting as the largest. All columns are kept as they are. Of rows that agree in id and
    text one stays. Documents that are null or without words all stay."""
    key, ident = "_text_key", "_row_key"
    id_text = F.concat(F.coalesce(F.col(id_column).cast("string"), F.lit("-")), F.lit(" "), F.hex(key))
    keyed = documents.withColumn(key, text_key(F.col(text_column))).withColumn(ident, id_text)
    has_words = F.coalesce(F.col(text_column).rlike(r"\S"), F.lit(False))
    first = F.min(F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"), F.col(ident).alias("row")))
    winners = (
        keyed.where(has_words)
        .groupBy(key)
        .agg(first.alias("best"))
        .join(near_texts(documents, text_column).withColumnRenamed("text_key", key), key, "left")
        .groupBy(F.coalesce("component", key))
        .agg(F.min("best").alias("best"))
        .select(F.col("best.row").alias(ident))
    )
    chosen = keyed.where(has_words).join(winners, ident, "left_semi").dropDuplicates([ident])
    return chosen.unionByName(keyed.where(~has_words)).drop(key, ident)
