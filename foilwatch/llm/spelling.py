"""Groups the spellings of a corpus: rare words one letter away from a much commoner one."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed, in_blocks, runs, starts

#: Letters of a word: those of the Latin alphabet and of the block of accented ones after it.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Words that share an index.
BLOCK = 1 << 14


def words_in(text: Column) -> Column:
    """The runs of letters of a text, A to Z in lower case; null for a null text."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(f"({LETTERS})"), F.lit(1))


def common_words(words: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for the words of at least so many letters that occur so often, from one row for each
    occurrence. Null words are left out."""
    long_enough = words.select("word").where(F.char_length("word") >= least_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class _Index:
    """Which words have which letter at which place, a bit for each word. Python's integers are the
    bit sets, so one operation treats all words."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        at: dict[tuple[int, str], bytearray] = defaultdict(lambda: bytearray(len(words) // 8 + 1))
        lengths: dict[int, bytearray] = defaultdict(lambda: bytearray(len(words) // 8 + 1))
        for k, word in enumerate(words):
            byte, bit = k >> 3, 1 << (k & 7)
            lengths[len(word)][byte] |= bit
            for place in enumerate(word):
                at[place][byte] |= bit
        self.at = {place: int.from_bytes(bits, "little") for place, bits in at.items()}
        self.lengths = {length: int.from_bytes(bits, "little") for length, bits in lengths.items()}

    def near(self, word: str, start: int) -> tuple[int, int]:
        """The words that differ from `word` by exactly one letter, and those that begin with the same
        `start` letters.

        Letter by letter it keeps the words that agree so far, and those with one error so far: a
        letter replaced, one that only `word` has (the others are then a place behind), or one that
        only they have (a place ahead).
        """
        at, same, replaced, behind, ahead, begin = self.at, self.all, 0, 0, self.all, self.all
        for k, letter in enumerate(word):
            replaced = replaced & at.get((k, letter), 0) | same
            behind = behind & at.get((k - 1, letter), 0) | same
            same &= at.get((k, letter), 0)
            ahead = ahead & at.get((k + 1, letter), 0) | same
            if k + 1 == start:
                begin = same
        size, lengths = len(word), self.lengths
        found = replaced & lengths.get(size, 0) & ~same
        return found | behind & lengths.get(size - 1, 0) | ahead & lengths.get(size + 1, 0), begin


def near_words(counts: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for the words of (word, n) that have near ones, which differ by one
    letter inserted, deleted or replaced: how many they are, and the commonest (of equals the first).

    One error leaves the first or the last half of a word as it is. So words meet by halves, for each
    length that the shorter of two may have, and an index of each such group finds all near ones. A large
    group is cut into blocks, each of which meets every other.
    """
    size = F.char_length("word")
    pieces = [
        F.struct(
            F.lit(less).alias("less"),
            F.lit(last).alias("last"),
            (F.right if last else F.left)(F.col("word"), F.floor((size - less) / 2).cast("int")).alias("piece"),
        )
        for less in (0, 1)
        for last in (False, True)
    ]
    keyed = (
        counts.select("word", "n", F.explode(F.array(*pieces)).alias("p"))
        .withColumn("shorter", size - F.col("p.less"))
        .select("word", "n", "shorter", F.col("p.last").alias("last"), F.xxhash64("shorter", "p.last", "p.piece").alias("group"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ["group", "low", "high"]
        for run in runs(batches, keys):
            edges, found = [*starts(run, keys), run.num_rows], []
            for begin, end in zip(edges, edges[1:], strict=False):
                if end - begin < 2:
                    continue
                # The commonest words come first, so the lowest bit of a set is its best word.
                part = run.slice(begin, end - begin)
                words, counts, blocks = (part[c].to_pylist() for c in ("word", "n", "block"))
                shorter, last, across = part["shorter"][0].as_py(), part["last"][0].as_py(), part["low"][0] != part["high"][0]
                index = _Index(words)
                others = {b: sum(1 << k for k, x in enumerate(blocks) if x != b) for b in set(blocks)} if across else {}
                for word, block in zip(words, blocks, strict=True):
                    near, begins = index.near(word, shorter // 2)
                    if len(word) > shorter:  # two long words meet in the group of their own length
                        near &= index.lengths.get(shorter, 0)
                    if last:  # words that agree in the first half too have met there
                        near &= ~begins
                    if across:
                        near &= others[block]
                    if near:
                        best = (near & -near).bit_length() - 1
                        found.append((word, near.bit_count(), counts[best], words[best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["word", "near", "n", "best"])

    met = (
        in_blocks(keyed, group="group", member="word", size=BLOCK)
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", F.desc("n"), "word")
        .select("group", "low", "high", "block", "shorter", "last", "word", "n")
        .mapInArrow(search, "word string, near long, n long, best string")
    )
    best = F.min(F.struct((-F.col("n")).alias("n"), F.col("best").alias("word")))
    return (
        met.groupBy("word")
        .agg(F.sum("near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.word").alias("best"))
    )


def spelling_variants(counts: DataFrame, ratio: int = 5) -> DataFrame:
    """Sends each word of (word, n) to the common spelling that it is probably a variant of.

    Returns (word, form, root, n, n_near, form_n): `form` is the commonest near word (see `near_words`)
    if it is `ratio` times as common, else null; `root` is where following forms ends, the word itself
    if it has none. Words are distinct and not null; no words give an empty result.
    """
    if ratio < 2:
        raise ValueError("a form must be commoner than its variant")
    counts = checkpointed(counts)
    is_form = F.col("best_n") >= ratio * F.col("n")
    rows = checkpointed(
        counts.join(near_words(counts), "word", "left").select(
            "word",
            F.when(is_form, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best_n")).alias("form_n"),
        )
    )
    # Each round doubles the steps that a variant has followed; counts grow with each, so there are few.
    steps = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = checkpointed(steps.join(onward, "root", "left"))
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            break
    return rows.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
