"""A bigram language model by deleted interpolation, learnt from a corpus and applied to it.

Texts are handled in chunks, each as the sequence of its words' places in a list of hashes. A chunk
asks for the corpus counts of its different words and word pairs, once each. The questions are
dealt into buckets by hash; each bucket sums up what all chunks hold and answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed, runs

#: Ends each text and stands before its first word.
END = np.uint64(0x9E3779B97F4A7C15)
#: Tokens after which a chunk is full, and tokens that are scored at once.
CHUNK, SLICE = 3_000_000, 1 << 18
#: Parts of a chunk that are held out one after another when the weights are learnt.
FOLDS = 4
#: Steps in an octave to which ratios of estimates are rounded when the weights are learnt.
FINE = 4
#: Weights are learnt for contexts of each power of two of occurrences.
LEVELS = 64

_CODEC = pa.Codec("zstd", compression_level=6)
_CHUNK_COLUMNS = "chunk long, size long, ids array<string>, train binary, lengths binary, words binary, hashes binary"


def _tokens(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A-Z lower-cased, and of its end."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.append(pd.util.hash_array(np.array(words, dtype=object), categorize=False), END)


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes, each byte of the values apart: high bytes are much alike."""
    kind = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, kind).T
    return len(values).to_bytes(8, "little") + _CODEC.compress(planes.tobytes(), asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    count, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not count:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], count * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(kind).ravel()


def numbered(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different tokens, the most frequent first, and each token's place among them. Most places are
    small numbers then, which take less room when packed."""
    different, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return different[order], np.argsort(order).astype(np.uint32)[places]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts (id, train, text) as chunks. Results are checkpointed, so the numbers hold from then on."""
    number = TaskContext.get().partitionId() << 32
    schema = pa.schema([("chunk", pa.int64()), ("size", pa.int64()), ("ids", pa.list_(pa.string())), *((x, pa.binary()) for x in ("train", "lengths", "words", "hashes"))])
    texts, size = [], 0

    def full() -> pa.RecordBatch:
        ids, train, tokens = zip(*texts, strict=True)
        hashes, words = numbered(np.concatenate(tokens))
        row = [number, size, list(ids), np.array(train, np.uint8), np.array([len(x) for x in tokens], np.int64), words, hashes]
        return pa.RecordBatch.from_arrays([pa.array([_packed(x) if isinstance(x, np.ndarray) else x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

    for batch in batches:
        for name, train, text in zip(*(batch[x] for x in ("id", "train", "text")), strict=True):
            texts.append((name.as_py(), train.as_py(), _tokens(text.as_py())))
            size += len(texts[-1][2])
            if size >= CHUNK:
                yield full()
                texts.clear()
                size, number = 0, number + 1
    if texts:
        yield full()


class _Chunk:
    """A chunk's texts: `now` and `before` are each token's and its forerunner's places in the sorted `hashes`,
    `pair` the place of both in `pairs`."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.train = _unpacked(row["train"], np.uint8).astype(bool)
        self.lengths = _unpacked(row["lengths"], np.int64)
        hashes = _unpacked(row["hashes"], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.now = np.argsort(order).astype(np.uint32)[_unpacked(row["words"], np.uint32)]
        # Each text ends in END, which so stands before the next one's first word, and before the first's.
        self.before = np.roll(self.now, 1)
        mixed = (self.hashes[self.before] * np.uint64(0xD6E8FEB86659FD93)) ^ self.hashes[self.now]
        mixed *= np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
        self.pairs, self.pair = np.unique(mixed, return_inverse=True)

    def counts(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the chosen texts hold each word and each pair."""
        chosen = np.repeat(texts, self.lengths)
        return np.bincount(self.now[chosen], minlength=len(self.hashes)), np.bincount(self.pair[chosen], minlength=len(self.pairs))


def bucket_count(tokens: int, tasks: int) -> int:
    """Buckets for a corpus of so many tokens: enough for all tasks, and so many that a bucket holds about
    as much as a chunk, however large the corpus. A task takes its buckets one after another."""
    return max(tasks, -(-tokens // CHUNK))


def _questions(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(k << 64) // buckets for k in range(1, buckets)], np.uint64)
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row)
                for kind, keys, own in zip((1, 2), (chunk.hashes, chunk.pairs), chunk.counts(chunk.train), strict=True):
                    cuts = np.searchsorted(keys, borders)
                    split = enumerate(zip(np.split(keys, cuts), np.split(own.astype(np.uint32), cuts), strict=True))
                    parts = [(bucket, np.diff(k, prepend=np.uint64(0)), c) for bucket, (k, c) in split if len(k)]
                    yield pa.RecordBatch.from_pydict({
                        "chunk": [row["chunk"]] * len(parts),
                        "kind": pa.array([kind] * len(parts), pa.int32()),
                        "bucket": pa.array([bucket for bucket, _, _ in parts], pa.int32()),
                        "keys": [_packed(k) for _, k, _ in parts],
                        "own": [_packed(c) for _, _, c in parts],
                    })

    return ask


def _answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in runs(batches, ["kind", "bucket"]):
        for (kind, bucket), group in groupby(run.to_pylist(), key=lambda row: (row["kind"], row["bucket"])):
            same = list(group)
            keys = [np.cumsum(_unpacked(x["keys"], np.uint64), dtype=np.uint64) for x in same]
            own = np.concatenate([_unpacked(x["own"], np.uint32) for x in same])
            _, place = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.bincount(place, own).astype(np.uint64)
            answers = np.split(totals[place], np.cumsum([len(x) for x in keys])[:-1])
            rest = [0] * (len(same) - 1)
            yield pa.RecordBatch.from_pydict({
                "chunk": [x["chunk"] for x in same],
                "kind": pa.array([kind] * len(same), pa.int32()),
                "bucket": pa.array([bucket] * len(same), pa.int32()),
                "totals": [_packed(x) for x in answers],
                "tokens": [int(totals.sum()), *rest],
                "types": [int((totals > 0).sum()), *rest],
            })


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Chunk, np.ndarray, np.ndarray]]:
    """Each chunk with the corpus counts of its words and of its pairs."""
    chunk, totals, number = None, {1: [], 2: []}, None
    for batch in batches:
        for row in batch.to_pylist():
            if row["chunk"] != number:
                if chunk:
                    yield chunk, np.concatenate(totals[1]), np.concatenate(totals[2])
                chunk, totals, number = _Chunk(row), {1: [], 2: []}, row["chunk"]
            else:
                totals[row["kind"]].append(_unpacked(row["totals"], np.uint64))
    if chunk:
        yield chunk, np.concatenate(totals[1]), np.concatenate(totals[2])


def _level(context: np.ndarray) -> np.ndarray:
    return np.frexp(context.astype(np.float64))[1]


def _held_out_events(tokens: int, types: int):
    """Counts of the pairs in the training texts of each chunk by context level and by how the estimates for
    them compare, when their own counts are taken away. Each text is held out once, with a part of its chunk."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, corpus_words, corpus_pairs in _answered(batches):
            _, at = np.unique(chunk.pair, return_index=True)
            now, before, fold = chunk.now[at], chunk.before[at], np.arange(len(chunk.train)) % FOLDS
            for k in range(FOLDS):
                own_words, own_pairs = chunk.counts(chunk.train & (fold == k))
                words, pair = corpus_words.astype(np.int64) - own_words, corpus_pairs.astype(np.int64) - own_pairs
                held = own_pairs > 0
                context, word, pair = words[before[held]], words[now[held]], pair[held]
                rest = max(tokens - own_words.sum(), 1)
                with np.errstate(divide="ignore", invalid="ignore"):
                    bigram = np.where(pair > 0, np.rint(FINE * np.log2(pair / context * rest / word)), -999)
                    uniform = np.where(word > 0, np.rint(FINE * np.log2(rest / word / (types + 1))), -999)
                events = pd.DataFrame({"level": _level(context), "bigram": bigram, "uniform": uniform}).astype("int32")
                events["seen"] = own_pairs[held].astype("int64")
                yield pa.RecordBatch.from_pandas(events.groupby(["level", "bigram", "uniform"], as_index=False)["seen"].sum(), preserve_index=False)

    return count


def learn_weights(events: pd.DataFrame, rounds: int = 60) -> np.ndarray:
    """Mixture weights by expectation-maximisation, a row for each context level: of the bigram, word
    and uniform estimates, and of the event that a word is new.

    `events` has, for each `level`, how often (`seen`) the bigram and the uniform estimate were so many
    FINE-ths of octaves (`bigram`, `uniform`) above the word estimate; -999 stands for an estimate of
    nothing, and for `uniform` for a new word. A level without events gets those of all levels."""
    weights = np.full((LEVELS, 4), 0.25)
    seen = events["seen"].to_numpy(float)
    level = events["level"].to_numpy(int)
    new = events["uniform"].to_numpy() == -999
    likely = np.zeros((len(events), 4))
    likely[:, 0] = np.where(events["bigram"] == -999, 0, 2.0 ** (events["bigram"].to_numpy(float) / FINE))
    likely[~new, 1] = 1
    likely[~new, 2] = 2.0 ** (events["uniform"].to_numpy(float)[~new] / FINE)
    likely[new, 3] = 1
    for _ in range(rounds):
        share = likely * weights[level]
        share *= (seen / share.sum(1))[:, None]
        sums = np.stack([np.bincount(level, share[:, k], LEVELS) for k in range(4)], 1).astype(float)
        # A few events of the average kind keep each weight of a rare level above nothing.
        sums += 2 * (sums.sum(0) + 1) / (sums.sum() + 4)
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def _scores(tokens: int, types: int, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, pairs in _answered(batches):
            base, own = np.empty(len(chunk.now)), np.empty(len(chunk.now))
            for first in range(0, len(base), SLICE):
                part = slice(first, first + SLICE)
                word, context = words[chunk.now[part]].astype(float), words[chunk.before[part]].astype(float)
                share = weights[_level(context)]
                # Where the context is new, the bigram estimate is nothing and its weight goes to the others.
                known = np.where(context > 0, 1.0, 1 - share[:, 0])
                chance = share[:, 0] * pairs[chunk.pair[part]] / np.maximum(context, 1)
                chance += share[:, 1] * word / max(tokens, 1) + share[:, 2] / (types + 1) + share[:, 3] * (word == 0)
                own[part] = np.log10(chance / known)
                base[part] = np.log10((word + 0.5) / (tokens + 0.5 * (types + 1)))
            firsts = np.cumsum(chunk.lengths) - chunk.lengths
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(chunk.ids, pa.string()),
                "train": chunk.train,
                "n_tokens": chunk.lengths,
                "n_known": np.add.reduceat((words > 0)[chunk.now].astype(np.int64), firsts),
                "base_score": np.add.reduceat(base, firsts),
                "score": np.add.reduceat(own, firsts),
            })

    return score


def _by_chunk(answered: DataFrame) -> DataFrame:
    return answered.repartition("chunk").sortWithinPartitions("chunk", "kind", "bucket")


def scored(documents: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Learns a bigram model from the documents for which `train` holds and scores all documents.

    Returns a row for each document: (id, train, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are words, A-Z lower-cased and parted by ASCII white space, and an end; `n_known` of them
    are among the `train_tokens` training tokens. `score` is the base-10 logarithm of the text's
    probability; `base_score` that under word counts with a half added. All new words are one type.

    The model mixes the maximum-likelihood estimates of the word after its forerunner and of the word
    alone with a uniform one and the chance of a new word. The weights depend on how often the forerunner
    occurs, and are those that make held-out texts likeliest, when their own counts are deleted.
    A null text is an empty one. Ids may be null or repeat. Without training documents every token is new.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("string").alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_column).alias("text"))
    chunks = checkpointed(rows.mapInArrow(_chunks, _CHUNK_COLUMNS))
    size = chunks.agg(F.sum("size")).first()[0] or 0
    buckets = bucket_count(size, int(spark.conf.get("spark.sql.shuffle.partitions")))
    answers = checkpointed(
        chunks.mapInArrow(_questions(buckets), "chunk long, kind int, bucket int, keys binary, own binary")
        .repartition("kind", "bucket")
        .sortWithinPartitions("kind", "bucket")
        .mapInArrow(_answers, "chunk long, kind int, bucket int, totals binary, tokens long, types long")
    )
    tokens, types = (x or 0 for x in answers.where("kind = 1").agg(F.sum("tokens"), F.sum("types")).first())
    answered = chunks.drop("size").withColumns({"kind": F.lit(0), "bucket": F.lit(0)}).unionByName(
        answers.drop("tokens", "types"), allowMissingColumns=True
    )
    events = _by_chunk(answered.withColumn("ids", F.lit(None).cast("array<string>"))).mapInArrow(
        _held_out_events(tokens, types), "level int, bigram int, uniform int, seen long"
    )
    weights = learn_weights(events.groupBy("level", "bigram", "uniform").agg(F.sum("seen").alias("seen")).toPandas())
    result = _by_chunk(answered).mapInArrow(
        _scores(tokens, types, weights), "id string, train boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return result.select(
        F.col("id").cast(documents.schema[id_column].dataType).alias(id_column),
        "train",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
